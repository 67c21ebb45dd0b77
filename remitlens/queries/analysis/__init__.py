"""Queries for monitoring alerts, receivables analysis and rule discovery."""

from pyspark.sql import DataFrame, SparkSession

from remitlens.operators import (
    detection,
    factors,
    mining,
    monitoring,
    receivables,
    rule_quality,
    themes,
)
from remitlens.queries._setup import load_claim_models, load_denial_models
from remitlens.sources.inputs import Inputs


def rule_coverage_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when unclassified denials exceed 20% of denied dollars for two consecutive months."""
    return monitoring.rule_coverage_alert(
        load_denial_models(spark, data_dir).fact_stack
    )


def leakage_growth_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when preventable dollars grow faster than billed dollars for two consecutive months."""
    models = load_denial_models(spark, data_dir)
    return monitoring.leakage_growth_alert(models.mart_rcm_kpis, models.fact_stack)


def denial_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in each payer's daily denials against a trailing four-week baseline."""
    return monitoring.denial_spikes(
        *Inputs(spark, data_dir).read_all("raw_remits", "ref_payers")
    )


def denial_rate_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the quarterly change in denial rate into mix and rate effects per payer."""
    return monitoring.denial_rate_bridge(
        load_claim_models(spark, data_dir).stg_claims, _read_remits(spark, data_dir)
    )


def open_claims_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize claims with no remit by payer and age."""
    return receivables.open_claims_aging(
        *Inputs(spark, data_dir).read_all("raw_claims", "raw_remits")
    )


def days_in_receivables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each payer's month-end open receivables, in dollars and in days of billing."""
    return receivables.days_in_receivables(
        *Inputs(spark, data_dir).read_all("raw_claims", "raw_remits")
    )


def remit_development(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count adjudicated and denied claims by service month and months elapsed."""
    return receivables.remit_development(
        *Inputs(spark, data_dir).read_all("raw_claims", "raw_remits")
    )


def denial_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize flagged denials that were later paid: count, amount and time to recovery."""
    models = load_denial_models(spark, data_dir)
    return receivables.denial_recovery(models.classified, models.remits)


def payment_band_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payments outside 45% to 75% of the billed amount, by payer and month."""
    return receivables.payment_band_check(_read_remits(spark, data_dir))


def filing_lag_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each department's submission lag with each payer's filing limit."""
    return receivables.filing_lag_exposure(
        load_claim_models(spark, data_dir).stg_claims
    )


def approx_remit_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of each payer's remit lag in days."""
    return receivables.remit_lag_quantiles(
        load_claim_models(spark, data_dir).stg_claims, _read_remits(spark, data_dir)
    )


def answer_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each payer's cumulative response rate by day, treating open claims as censored."""
    return receivables.compute_response_curves(
        *Inputs(spark, data_dir).read_all("raw_claims", "raw_remits")
    )


def rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which rules match the same denials, revealing defects masked by rule precedence."""
    return rule_quality.rule_overlap(
        load_denial_models(spark, data_dir).denial_evidence
    )


def rule_denial_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the denial rate lift for each defect and payer."""
    defects = detection.aggregate_claim_defects(
        load_claim_models(spark, data_dir).claim_evidence
    )
    return rule_quality.denial_lift(defects, _read_remits(spark, data_dir))


def dx_pair_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find procedure and diagnosis pairs that the rules reject but payers mostly accept."""
    return rule_quality.dx_pair_gaps(
        *Inputs(spark, data_dir).read_all("raw_claims", "raw_remits", "ref_procedures")
    )


def payer_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the departments, procedures and diagnoses for which a payer denies clean claims unusually often."""
    models = load_claim_models(spark, data_dir)
    clean_claims = detection.get_clean_claims(
        models.claims, models.lookups, models.resubmissions
    )
    return rule_quality.infer_payer_policies(
        clean_claims, _read_remits(spark, data_dir)
    )


def adjusted_denial_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of each payer, department and procedure on the denial rate, controlling for the others."""
    return factors.adjusted_denial_factors(
        load_claim_models(spark, data_dir).stg_claims, _read_remits(spark, data_dir)
    )


def approx_frequent_denials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent combinations of payer, procedure, diagnosis and reason code among all denials."""
    return mining.frequent_denials(load_denial_models(spark, data_dir).fct_denials)


def unclassified_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent attribute combinations from unclassified denials."""
    return mining.frequent_patterns(
        load_denial_models(spark, data_dir).unclassified_denials
    )


def next_rules_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select ten payer-specific candidate rules to cover the most unclassified dollars."""
    return mining.greedy_rule_cover(
        load_denial_models(spark, data_dir).unclassified_denials
    )


def unclassified_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group unclassified denials into themes, each with a candidate rule condition."""
    return themes.summarize_themes(
        load_denial_models(spark, data_dir).unclassified_denials
    )


def _read_remits(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).read("raw_remits")
