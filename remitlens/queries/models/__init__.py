"""Queries for the input tables, staging models, fact tables and monthly mart."""

from pyspark.sql import DataFrame, SparkSession

from remitlens.operators import kpis, staging
from remitlens.queries._setup import load_claim_models, load_denial_models
from remitlens.sources.inputs import Inputs


def ingest_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the claim file, conformed to its declared schema."""
    return Inputs(spark, data_dir).read("raw_claims")


def ingest_remits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the remit file, conformed to its declared schema."""
    return Inputs(spark, data_dir).read("raw_remits")


def ingest_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the label file, conformed to its declared schema."""
    return Inputs(spark, data_dir).read("claim_labels")


def valid_dx_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid procedure and diagnosis pairs."""
    return staging.valid_dx_pairs(Inputs(spark, data_dir).read("ref_procedures"))


def stg_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claim rows enriched with payer, department and procedure attributes and submission lag."""
    return load_claim_models(spark, data_dir).stg_claims


def stg_remits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return remit rows enriched with their adjustment reason description."""
    return staging.stage_remits(
        *Inputs(spark, data_dir).read_all("raw_remits", "ref_carc")
    )


def fct_denials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each denial with the claim attributes required by the rules."""
    return load_denial_models(spark, data_dir).fct_denials


def fct_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total denied dollars by payer, reason code and department."""
    return load_denial_models(spark, data_dir).fct_leakage


def claim_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claim and remit pairs underlying the monthly mart, for drill-down."""
    models = load_denial_models(spark, data_dir)
    return kpis.kpi_detail(models.stg_claims, models.stg_remits)


def mart_rcm_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, dollars, denial rate, first-pass yield and turnaround times per service month."""
    return load_denial_models(spark, data_dir).mart_rcm_kpis
