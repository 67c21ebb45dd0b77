"""Quarantine release job: repair misspelled keys in quarantined claims and update the warehouse."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitlens.functions.columns import is_true
from remitlens.functions.dates import to_day
from remitlens.functions.money import total_dollars
from remitlens.jobs.build import MODELS, MONTHLY_TOTALS, build
from remitlens.jobs.detect import DENIED_VISITS, detect
from remitlens.jobs.ingest import read_warehouse_lookups
from remitlens.operators import audits, duplicates, facts, kpis, staging
from remitlens.operators.rules import STANDARD_RULES, Rules
from remitlens.plans.checkpoints import materialize, release, scratch_tables
from remitlens.plans.concurrency import run_concurrently
from remitlens.plans.key_filter import KeyFilter
from remitlens.sources.warehouse import Warehouse

_FLAG_KEYS = ["claim_id", "detected_cause"]


def release_quarantine(
    warehouse: Warehouse, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Release the rejected claim rows whose keys can all be repaired, and return a diff of the leakage flags.

    Released rows are written to ``released_claims`` with both repaired and original keys, and the rest to
    ``claim_quarantine``. The models and ``detected_leakage`` then include the released rows.
    ``raw_claims`` is left unchanged.

    If ``warehouse`` still holds the cached results of a refresh, the released rows are applied incrementally.
    Otherwise everything is rebuilt, so a rerun or a retry after an interruption neither drops nor duplicates rows.
    """
    raw_claims = warehouse["raw_claims"]
    lookups = read_warehouse_lookups(warehouse)
    totals = warehouse.kept(MONTHLY_TOTALS)
    visits = warehouse.kept(DENIED_VISITS)
    flags_before, repair_candidates = run_concurrently(
        warehouse.spark,
        lambda: materialize(
            warehouse["detected_leakage"].select(*_FLAG_KEYS, "denied_amount")
        ),
        lambda: materialize(
            audits.with_repaired_keys(
                audits.get_rejected_claims(raw_claims, lookups), lookups
            )
        ),
    )
    with warehouse.refreshing():
        repaired, quarantined = audits.split_by_repair(repair_candidates)
        released = warehouse.store("released_claims", repaired, "billed_amount")
        warehouse.store("claim_quarantine", quarantined, "billed_amount")
        # No need to filter out the original rows, since staging drops them.
        warehouse.attach(
            "raw_claims", raw_claims.union(released.select(*raw_claims.columns))
        )
        try:
            if totals is None or visits is None:
                build(warehouse)
                detect(warehouse, rules=rules)
            else:
                _extend_models(warehouse, released, totals)
                detect(
                    warehouse,
                    rules=rules,
                    visits=_update_duplicate_visits(warehouse, released, visits),
                )
        finally:
            warehouse.attach("raw_claims", raw_claims)
    release(repair_candidates)
    return _diff_flags(flags_before, warehouse["detected_leakage"], released)


def _extend_models(
    warehouse: Warehouse, released: DataFrame, totals: DataFrame
) -> None:
    """Update the models incrementally by adding the ``released`` rows to the denial facts and monthly ``totals``."""
    lookups = read_warehouse_lookups(warehouse)
    reasons = warehouse["ref_carc"]
    filtered = KeyFilter.of(released, ["claim_id"]).passed(warehouse["raw_remits"])
    with scratch_tables() as write_scratch:
        pruned = filtered.select(
            "claim_id",
            "remit_date",
            "carc_code",
            "denial_flag",
            "paid_amount",
            "billed_amount",
        )
        # Force a sort-merge join: both tables are far smaller on disk than in memory and could be auto-broadcast.
        remits = write_scratch(pruned).hint("merge")

        def build_denials(warehouse: Warehouse) -> DataFrame:
            return warehouse["fct_denials"].unionByName(
                facts.denial_facts(released, remits, lookups, reasons)
            )

        def build_mart(_: Warehouse) -> DataFrame:
            staged = staging.stage_claims(released, lookups)
            return kpis.monthly_kpis(
                staged,
                remits,
                lambda delta: kpis.merge_monthly_totals(totals.unionByName(delta)),
            )

        overrides = {"fct_denials": build_denials, "mart_rcm_kpis": build_mart}
        # The remits are unchanged. Skipping their view preserves the cached denied remits that detection reads.
        stale_models = [model for model in MODELS if model.name != "stg_remits"]
        build(
            warehouse,
            [
                replace(model, query=overrides.get(model.name, model.query))
                for model in stale_models
            ],
        )


def _update_duplicate_visits(
    warehouse: Warehouse, released: DataFrame, visits: DataFrame
) -> DataFrame:
    """Return the updated duplicate ``visits``, recomputing only those billed by a released row."""
    released_claims = released.withColumn("service_date", to_day("service_date"))
    updates = duplicates.find_denied_duplicate_visits(
        warehouse["stg_claims"], released_claims
    )
    joined = updates.join(
        visits.withColumnRenamed("original_claim_id", "earlier_original"),
        "visit",
        "full",
    )
    return joined.select(
        "visit",
        F.coalesce("original_claim_id", "earlier_original").alias("original_claim_id"),
    )


def _diff_flags(before: DataFrame, after: DataFrame, released: DataFrame) -> DataFrame:
    """Return before and after row counts and dollars for each claim and cause whose flagged row count changed."""
    combined = before.withColumn("is_new", F.lit(False)).union(
        after.select(*before.columns, F.lit(True))
    )
    side_filters = {"before": ~F.col("is_new"), "after": F.col("is_new")}
    totals = combined.groupBy(*_FLAG_KEYS).agg(
        *(
            F.count_if(cond).alias(f"rows_{side}")
            for side, cond in side_filters.items()
        ),
        *(
            total_dollars("denied_amount", cond).alias(f"dollars_{side}")
            for side, cond in side_filters.items()
        ),
    )
    released_ids = released.select(
        "claim_id", F.lit(True).alias("was_released")
    ).distinct()
    changed = totals.filter("rows_before <> rows_after").join(
        released_ids, "claim_id", "left"
    )
    return changed.withColumn("was_released", is_true("was_released"))
