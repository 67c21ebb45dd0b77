"""Scoring job. This is the only job that reads labels, and it never persists them."""

import json
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from remitlens.operators import measures, scoring
from remitlens.plans.literals import literal_table
from remitlens.sources.inputs import Inputs
from remitlens.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def score(
    inputs: Inputs, warehouse: Warehouse, emit: Callable[[str], None] = log.info
) -> DataFrame:
    """Evaluate a completed run against the labels, ``emit`` the scorecard as one JSON object and return it."""
    labels = inputs.read("claim_labels")
    warehouse.require_finished_run()
    facts = measures.union_fact_tables(
        warehouse["fct_denials"], warehouse["detected_leakage"]
    )
    scorecard = scoring.scorecard(facts, labels)
    metrics = scorecard.first().asDict()
    emit(json.dumps(metrics))
    return literal_table(warehouse.spark, [metrics], scorecard.schema.toDDL())
