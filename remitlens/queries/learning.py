"""Machine learning queries. Each saves its model to the output directory; reruns there score without retraining."""

from pyspark.sql import DataFrame, SparkSession

from remitlens.learning import causes, payments, risk
from remitlens.queries._setup import (
    load_claim_models,
    load_denial_models,
    resolve_output_dir,
)
from remitlens.sources.inputs import Inputs

TRAINING_CUTOFF = "2025-07-01"


def cause_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict the root cause of each recent denied claim from labeled history, alongside the rule-based cause."""
    evidence = load_denial_models(spark, data_dir).denial_evidence
    labels = Inputs(spark, data_dir).read("claim_labels")
    return causes.classify_by_model(
        evidence, labels, cutoff, resolve_output_dir(spark, output_dir, "cause-model")
    )


def hybrid_detection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = TRAINING_CUTOFF,
) -> DataFrame:
    """Classify recent denied claims by rule, falling back to a trained model when no rule matches."""
    evidence = load_denial_models(spark, data_dir).denial_evidence
    labels = Inputs(spark, data_dir).read("claim_labels")
    return causes.classify_hybrid(
        evidence, labels, cutoff, resolve_output_dir(spark, output_dir, "hybrid-model")
    )


def denial_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict the denial probability of each new claim."""
    models = load_claim_models(spark, data_dir)
    remits = Inputs(spark, data_dir).read("raw_remits")
    model_dir = resolve_output_dir(spark, output_dir, "risk-model")
    return risk.score_denial_risk(
        models.claims, remits, models.lookups, cutoff, model_dir
    )


def expected_payment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict the payment for each new claim, assuming it is accepted."""
    models = load_claim_models(spark, data_dir)
    remits = Inputs(spark, data_dir).read("raw_remits")
    model_dir = resolve_output_dir(spark, output_dir, "fee-schedule")
    return payments.predict_expected_payments(
        models.claims, remits, models.lookups, cutoff, model_dir
    )


def recoverable_leakage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the recoverable amount of unpaid flagged claims using a fee schedule fitted on all settled claims."""
    models = load_denial_models(spark, data_dir)
    settled = payments.get_billable_claims(
        models.claims, models.remits, models.lookups
    ).dropna(subset=["paid_amount"])
    schedule = payments.load_or_fit_schedule(
        resolve_output_dir(spark, output_dir, "fee-schedule"), settled
    )
    return payments.estimate_recoverable_leakage(
        models.detected_leakage, models.remits, schedule
    )
