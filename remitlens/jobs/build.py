"""Build the layered warehouse models: staging views, then the fact tables and the mart."""

import logging
import time
from collections.abc import Callable, Container, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitlens.jobs.ingest import read_warehouse_lookups
from remitlens.operators import facts, kpis, staging
from remitlens.sources.warehouse import Warehouse, control_totals

log = logging.getLogger(__name__)

# Keys of the intermediate results that a build caches on the Warehouse instance for downstream steps.
DENIED_REMITS = "denied_remits"
MONTHLY_TOTALS = "monthly_totals"


@dataclass(frozen=True)
class Model:
    """A table or view derived from upstream tables. ``amount`` is the column summed for its control total."""

    name: str
    query: Callable[[Warehouse], DataFrame]
    amount: str
    is_stored: bool = True


class ModelError(RuntimeError):
    """Raised when a model fails to build. The remaining models are skipped."""

    def __init__(self, model: str):
        super().__init__(f"model {model} failed; later models were not built")
        self.model = model


def _build_stg_claims(warehouse: Warehouse) -> DataFrame:
    return staging.stage_claims(
        warehouse["raw_claims"], read_warehouse_lookups(warehouse)
    )


def _build_stg_remits(warehouse: Warehouse) -> DataFrame:
    return staging.stage_remits(warehouse["raw_remits"], warehouse["ref_carc"])


def _build_fct_denials(warehouse: Warehouse) -> DataFrame:
    remits = warehouse.keep(
        DENIED_REMITS, facts.denied_remits(warehouse["stg_remits"]), ["stg_remits"]
    )
    claims = facts.prefilter_denied_claims(warehouse["stg_claims"], remits)
    # Force a sort-merge join: the cached remits are far smaller on disk than in memory and could be auto-broadcast.
    return facts.denial_facts(
        claims,
        remits.hint("merge"),
        read_warehouse_lookups(warehouse),
        warehouse["ref_carc"],
    )


def _build_fct_leakage(warehouse: Warehouse) -> DataFrame:
    return facts.summarize_leakage(warehouse["fct_denials"])


def _build_mart_rcm_kpis(warehouse: Warehouse) -> DataFrame:
    cache_totals = partial(
        warehouse.keep, MONTHLY_TOTALS, sources=["stg_claims", "stg_remits"]
    )
    return kpis.monthly_kpis(
        warehouse["stg_claims"], warehouse["stg_remits"], cache_totals
    )


# In dependency order.
MODELS = (
    Model("stg_claims", _build_stg_claims, "billed_amount", is_stored=False),
    Model("stg_remits", _build_stg_remits, "billed_amount", is_stored=False),
    Model("fct_denials", _build_fct_denials, "denied_amount"),
    Model("fct_leakage", _build_fct_leakage, "denied_dollars"),
    Model("mart_rcm_kpis", _build_mart_rcm_kpis, "denied_dollars"),
)


def select_models(*names: str) -> list[Model]:
    """Return the named standard models in dependency order. Raises ``ValueError`` for an unknown name."""
    known = [model.name for model in MODELS]
    unknown = [name for name in names if name not in known]
    if unknown:
        raise ValueError(
            f"unknown model {', '.join(unknown)}; choose from {', '.join(known)}"
        )
    return [model for model in MODELS if model.name in names]


def include_downstream_models(
    models: Sequence[Model], existing: Container[str]
) -> Sequence[Model]:
    """Extend ``models`` with any ``existing`` standard tables that new inputs would leave stale."""
    by_name = {model.name: model for model in models}
    stale = {
        model.name
        for model in MODELS
        if model.is_stored and model.name not in by_name and model.name in existing
    }
    if not stale:
        return models
    required = {"stg_claims", "stg_remits", "fct_denials", *stale, *by_name}
    return list(
        (
            {model.name: model for model in MODELS if model.name in required} | by_name
        ).values()
    )


def build(
    warehouse: Warehouse,
    models: Sequence[Model] = MODELS,
    on_built: Callable[[str], None] = lambda name: None,
) -> dict[str, float]:
    """Rebuild the models in order and return their durations in seconds. Raises :class:`ModelError` on failure.

    ``on_built`` is called with each model's name as soon as that model is available in the warehouse.
    """
    durations = dict.fromkeys((model.name for model in models), 0.0)
    for model in models:
        start_time = time.monotonic()
        try:
            if model.is_stored:
                warehouse.store(model.name, model.query(warehouse), model.amount)
            else:
                warehouse.expose(model.name, model.query(warehouse))
        except Exception as error:
            raise ModelError(model.name) from error
        durations[model.name] += time.monotonic() - start_time
        log.info("built %s in %.2f s", model.name, durations[model.name])
        on_built(model.name)
    return durations


def build_report(warehouse: Warehouse, models: Sequence[Model] = MODELS) -> DataFrame:
    """Return each model's build order, ``is_stored`` flag, row count and control total in dollars."""
    totals = control_totals(
        {m.name: warehouse[m.name] for m in models}, {m.name: m.amount for m in models}
    )
    table_name = F.col("table_name")
    return totals.select(
        table_name.alias("model"),
        F.array_position(F.lit([m.name for m in models]), table_name)
        .cast("int")
        .alias("build_order"),
        table_name.isin([m.name for m in models if m.is_stored]).alias("is_stored"),
        "row_count",
        F.col("dollars").alias("control_dollars"),
    )
