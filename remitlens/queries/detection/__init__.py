"""Rule-based detection queries: duplicates, root causes, explanations and worklists."""

from pyspark.sql import DataFrame, SparkSession

from remitlens.operators import detection, duplicates, families, worklists
from remitlens.operators.deliveries import latest_received_timestamp, get_latest_claims
from remitlens.queries._setup import (
    load_claim_models,
    load_denial_models,
    resolve_output_dir,
)
from remitlens.sources.inputs import Inputs
from remitlens.sources.storage import write_table


def duplicate_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claim rows that match an earlier row on patient, payer, procedure and service date."""
    return duplicates.duplicate_candidates(
        load_claim_models(spark, data_dir).stg_claims
    )


def near_duplicate_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely resubmissions whose service date was shifted by one to three days."""
    return duplicates.find_near_duplicate_claims(
        get_latest_claims(Inputs(spark, data_dir).read("raw_claims"))
    )


def duplicate_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group transitively linked resubmissions into duplicate clusters."""
    return families.find_duplicate_clusters(
        get_latest_claims(Inputs(spark, data_dir).read("raw_claims"))
    )


def detected_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each denial that matches a rule, with the first matching cause."""
    return load_denial_models(spark, data_dir).detected_leakage


def unclassified_denials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the denials that match no rule."""
    return load_denial_models(spark, data_dir).unclassified_denials


def rule_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each denial with all its matching rules, so that every defect can be fixed at once."""
    return detection.compute_rule_flags(
        load_denial_models(spark, data_dir).denial_evidence
    )


def rule_duplicate_claim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return denials that are for a resubmission or have the payer's duplicate reason code."""
    return detection.filter_denials_by_rule(
        load_denial_models(spark, data_dir).denial_evidence, "duplicate_claim"
    )


def rule_coverage_termed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return denials for services provided after coverage ended, regardless of other defects."""
    return detection.filter_denials_by_rule(
        load_denial_models(spark, data_dir).fct_denials, "coverage_termed"
    )


def rule_timely_filing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return denials of claims submitted after the payer's filing limit, regardless of other defects."""
    return detection.filter_denials_by_rule(
        load_denial_models(spark, data_dir).fct_denials, "timely_filing"
    )


def rule_missing_auth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return denials of claims missing a required authorization, regardless of other defects."""
    return detection.filter_denials_by_rule(
        load_denial_models(spark, data_dir).fct_denials, "missing_auth"
    )


def rule_invalid_dx_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return denials of claims whose diagnosis is invalid for the procedure, regardless of other defects."""
    return detection.filter_denials_by_rule(
        load_denial_models(spark, data_dir).fct_denials, "invalid_dx_pair"
    )


def rule_missing_modifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return denials of claims missing a required modifier, regardless of other defects."""
    return detection.filter_denials_by_rule(
        load_denial_models(spark, data_dir).fct_denials, "missing_modifier"
    )


def explained_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flagged denial with a human-readable explanation and supporting evidence."""
    return detection.explain(load_denial_models(spark, data_dir).denial_evidence)


def detection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and total amount of flagged denials."""
    return detection.compute_detection_totals(
        load_denial_models(spark, data_dir).detected_leakage
    )


def top_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top ten payer, cause and department combinations by leakage, directly from the inputs."""
    return detection.get_top_patterns(
        detection.find_leakage_patterns(
            load_denial_models(spark, data_dir).detected_leakage
        )
    )


def claim_scrub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all rule violations for each claim without requiring a remit."""
    return detection.find_rule_violations(
        load_claim_models(spark, data_dir).claim_evidence
    )


def claim_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 flagged denials by amount."""
    return worklists.top_denials_by_amount(
        load_denial_models(spark, data_dir).detected_leakage
    )


def team_worklists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the top 20 unpaid claims by amount for each cause and department, partitioned by cause."""
    models = load_denial_models(spark, data_dir)
    queues = worklists.team_queues(models.detected_leakage, models.remits)
    return write_table(
        queues,
        resolve_output_dir(spark, output_dir, "worklists"),
        "team_worklists",
        ["detected_cause"],
    )


def refile_deadlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return denied claims that can still be corrected and refiled, with the days remaining."""
    models = load_denial_models(spark, data_dir)
    limits = Inputs(spark, data_dir).read("ref_refile_limits")
    as_of = latest_received_timestamp(models.claims, models.remits)
    return worklists.refile_deadlines(
        models.classified, models.stg_claims, models.remits, limits, as_of
    )


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of 25 flagged claims per payer and cause."""
    return worklists.audit_sample(load_denial_models(spark, data_dir).detected_leakage)
