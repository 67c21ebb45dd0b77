"""Incremental load job: merge one batch into all incremental tables, for histories too large to rebuild daily."""

import logging

from pyspark.sql import DataFrame

from remitlens.incremental.claims import CurrentClaims
from remitlens.incremental.detection import IncrementalDetection
from remitlens.incremental.kpis import IncrementalMart
from remitlens.incremental.ledger import ClaimLedger
from remitlens.models import DenialModels
from remitlens.plans.concurrency import run_concurrently
from remitlens.sources.storage import Location, join_path

log = logging.getLogger(__name__)


def apply_load(
    batch: DenialModels, load_id: int, folder: Location
) -> dict[str, DataFrame]:
    """Merge the claims and remits of ``batch`` into the tables in ``folder``, and return the tables by name.

    Load IDs must be increasing. To recover from an interruption, reapply the same load: each table
    completes only its remaining work.
    """
    claims = batch.claims
    remits = batch.remits
    spark = batch.claims.sparkSession
    current_claims = CurrentClaims(spark, join_path(folder, "current_claims"))
    ledger = ClaimLedger(spark, join_path(folder, "ledger"))
    mart = IncrementalMart(spark, join_path(folder, "mart"), batch.lookups)
    detection = IncrementalDetection(
        spark, join_path(folder, "detection"), batch.lookups, batch.reasons, batch.rules
    )

    # These two tables reject out-of-order loads, so update them before the others.
    run_concurrently(
        spark,
        lambda: detection.apply_load(load_id, claims, remits),
        lambda: mart.apply_load(load_id, claims, remits),
    )
    run_concurrently(
        spark, lambda: current_claims.merge(claims), lambda: ledger.post(remits)
    )
    log.info("applied load %d to %s", load_id, folder)
    return {
        "current_claims": current_claims.read(),
        "claim_ledger": ledger.read(),
        "detected_leakage": detection.read(),
        "mart_rcm_kpis": mart.read(),
    }
