"""Data quality audits of the raw inputs and the warehouse built from them."""

from pyspark.sql import DataFrame, SparkSession
from remitlens.jobs.quarantine import release_quarantine
from remitlens.operators import audits, corrections
from remitlens.operators.reconciliation import reconcile
from remitlens.queries._setup import (
    load_claim_models,
    resolve_output_dir,
    open_warehouse,
)
from remitlens.sources.inputs import Inputs
from remitlens.sources.storage import write_table


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each daily load: row counts, duplicates, late and undated rows, denials and dollars."""
    return audits.load_audit(
        *Inputs(spark, data_dir).read_all("raw_claims", "raw_remits")
    )


def claim_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write claim rows rejected in staging to a quarantine table and return them with their rejection reasons."""
    models = load_claim_models(spark, data_dir)
    rejected = audits.get_rejected_claims(models.claims, models.lookups)
    return write_table(
        rejected,
        resolve_output_dir(spark, output_dir, "quarantine"),
        "claim_quarantine",
    ).select(
        "claim_id",
        "received_at",
        "payer_id",
        "department_id",
        "cpt_code",
        "billed_amount",
        "unknown_payer",
        "unknown_department",
        "unknown_procedure",
    )


def key_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest valid lookup key for each unknown key in quarantined claims."""
    models = load_claim_models(spark, data_dir)
    return audits.key_repairs(models.claims, models.lookups)


def correction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the defects that each new claim version fixed, left unresolved or introduced."""
    models = load_claim_models(spark, data_dir)
    return corrections.audit_corrections(
        models.claims, Inputs(spark, data_dir).read("raw_remits"), models.lookups
    )


def remit_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the remits that cannot be posted, with their validation failures."""
    return audits.remit_exceptions(
        *Inputs(spark, data_dir).read_all("raw_remits", "raw_claims", "ref_carc")
    )


def claim_count_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw claim count to the mart's claim count for each month."""
    models = load_claim_models(spark, data_dir)
    return audits.claim_count_bridge(
        models.claims, Inputs(spark, data_dir).read("raw_remits"), models.lookups
    )
