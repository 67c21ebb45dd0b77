"""Backfill the incremental tables from the inputs, split into loads at the ``cutoffs`` dates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from remitlens.incremental.claims import CurrentClaims
from remitlens.incremental.detection import IncrementalDetection
from remitlens.incremental.kpis import IncrementalMart
from remitlens.incremental.ledger import ClaimLedger
from remitlens.incremental.loads import split_by_received_date
from remitlens.models import DenialModels
from remitlens.queries._setup import load_denial_models, resolve_output_dir
from remitlens.sources.inputs import Inputs

LOAD_CUTOFFS = ("2025-01-01", "2025-07-01")


def claims_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[str] = LOAD_CUTOFFS,
) -> DataFrame:
    """Upsert each load of claims into the current claims table and return the table."""
    table = CurrentClaims(
        spark, resolve_output_dir(spark, output_dir, "current-claims")
    )
    for claims in split_by_received_date(
        Inputs(spark, data_dir).read("raw_claims"), cutoffs
    ):
        table.merge(claims)
    return table.read()


def claim_status_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[str] = LOAD_CUTOFFS,
) -> DataFrame:
    """Post the remits to the per-claim ledger and return the ledger."""
    ledger = ClaimLedger(spark, resolve_output_dir(spark, output_dir, "ledger"))
    for remits in split_by_received_date(
        Inputs(spark, data_dir).read("raw_remits"), cutoffs
    ):
        ledger.post(remits)
    return ledger.read()


def incremental_detection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[str] = LOAD_CUTOFFS,
) -> DataFrame:
    """Incrementally update flagged denials and return those newly flagged or reclassified by each load."""
    models = load_denial_models(spark, data_dir)
    table = IncrementalDetection(
        spark,
        resolve_output_dir(spark, output_dir, "detections"),
        models.lookups,
        models.reasons,
    )
    _backfill(table, models, cutoffs)
    return table.changes()


def incremental_kpis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[str] = LOAD_CUTOFFS,
) -> DataFrame:
    """Incrementally update the monthly mart and return its snapshot after each load."""
    models = load_denial_models(spark, data_dir)
    mart = IncrementalMart(
        spark, resolve_output_dir(spark, output_dir, "mart"), models.lookups
    )
    _backfill(mart, models, cutoffs)
    return mart.history().select(
        "load_number",
        "service_month",
        "total_claims",
        "denied_claims",
        "billed_dollars",
        "paid_dollars",
        "denied_dollars",
        "denial_rate",
        "added_claims",
    )


def _backfill(
    table: IncrementalDetection | IncrementalMart,
    models: DenialModels,
    cutoffs: Sequence[str],
) -> None:
    loads = zip(
        split_by_received_date(models.claims, cutoffs),
        split_by_received_date(models.remits, cutoffs),
    )
    for load_number, (claims, remits) in enumerate(loads, 1):
        table.apply_load(load_number, claims, remits)
