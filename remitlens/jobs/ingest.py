"""Ingest the input files into the warehouse. Labels are never ingested."""

import logging

from pyspark.sql import DataFrame

from remitlens.models import DenialModels
from remitlens.operators.staging import LOOKUP_TABLES, Lookups
from remitlens.plans.concurrency import map_concurrently
from remitlens.sources.inputs import Inputs
from remitlens.sources.storage import is_same_location
from remitlens.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def ingest(
    inputs: Inputs, warehouse: Warehouse, in_place: bool = False
) -> dict[str, DataFrame]:
    """Create or replace the seven source tables, and return them by name.

    Every input is validated before anything is written, and the data is loaded unmodified. With ``in_place``,
    the input files are read from their source location, which avoids copying inputs that will not change or move.
    """
    sources = DenialModels.read(inputs)
    tables = {
        "raw_claims": sources.claims,
        "raw_remits": sources.remits,
        "ref_payers": sources.lookups.payers,
        "ref_departments": sources.lookups.departments,
        "ref_procedures": sources.lookups.procedures,
        "ref_valid_dx_pairs": sources.lookups.dx_pairs,
        "ref_carc": sources.reasons,
    }
    if in_place:
        log.info("reading the inputs in place")
        return {name: warehouse.attach(name, df) for name, df in tables.items()}
    if any(
        is_same_location(inputs.spark, inputs.path(name), warehouse.path(name))
        for name in tables
    ):
        raise ValueError(
            "the warehouse would overwrite its own input; give it a folder of its own"
        )
    stored = map_concurrently(
        inputs.spark, lambda name: warehouse.store(name, tables[name]), tables
    )
    return dict(zip(tables, stored))


def read_warehouse_lookups(warehouse: Warehouse) -> Lookups:
    """Read the lookup tables created by :func:`ingest`."""
    return Lookups(
        *(warehouse[name] for name in (*LOOKUP_TABLES, "ref_valid_dx_pairs"))
    )
