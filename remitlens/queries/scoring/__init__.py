"""Evaluate detection against the labels and validate the labels against the claims."""

from pyspark.sql import DataFrame, SparkSession

from remitlens.functions.dates import to_day
from remitlens.operators import detection, labels, scoring
from remitlens.operators.deliveries import get_latest_claims
from remitlens.operators.rules import rule_set_variants
from remitlens.plans.checkpoints import materialize
from remitlens.queries._setup import load_claim_models, load_denial_models
from remitlens.sources.inputs import Inputs


def labeled_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the latest version of each claim one-to-one with its label."""
    claims, claim_labels = Inputs(spark, data_dir).read_all(
        "raw_claims", "claim_labels"
    )
    latest_claims = get_latest_claims(claims).select(
        "claim_id",
        "payer_id",
        "department_id",
        "cpt_code",
        to_day("service_date").alias("service_date"),
        "billed_amount",
    )
    return labels.attach_labels(materialize(latest_claims), claim_labels)


def label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report labels that are inconsistent with the claim data, by cause."""
    remits, claim_labels = Inputs(spark, data_dir).read_all(
        "raw_remits", "claim_labels"
    )
    evidence = load_claim_models(spark, data_dir).claim_evidence
    return labels.audit_labels(
        claim_labels, detection.aggregate_claim_defects(evidence), remits
    )


def carc_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often a preventable denial's reason code differs from the expected code for its cause."""
    return labels.compute_code_mismatch_rates(
        *Inputs(spark, data_dir).read_all("raw_remits", "claim_labels")
    )


def score_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each true positive, false negative and false positive."""
    classified = load_denial_models(spark, data_dir).classified
    denials = materialize(
        classified.select("claim_id", "denied_amount", "detected_cause")
    )
    return scoring.build_outcomes(
        denials,
        denials.filter("detected_cause IS NOT NULL"),
        _read_labels(spark, data_dir),
    )


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix counts and dollar amounts used by the scorecard."""
    return scoring.confusion_counts(
        load_denial_models(spark, data_dir).fact_stack, _read_labels(spark, data_dir)
    )


def cause_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of labeled versus detected cause."""
    return scoring.cause_confusion(
        load_denial_models(spark, data_dir).fact_stack, _read_labels(spark, data_dir)
    )


def sliced_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute detection quality metrics per payer and quarter."""
    facts = load_denial_models(spark, data_dir).fact_stack
    return scoring.sliced_scorecard(
        facts, _read_labels(spark, data_dir), ["payer_id", "service_quarter"]
    )


def rule_set_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the standard rule set with reverse-order, leave-one-out and reason-code-only variants."""
    evidence = load_denial_models(spark, data_dir).denial_evidence
    return scoring.compare_rule_sets(
        evidence, _read_labels(spark, data_dir), rule_set_variants()
    )


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).read("claim_labels")
