"""Predict the denial risk of new claims to prioritize them for review."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitlens.functions.columns import is_true, non_empty_strings
from remitlens.functions.dates import start_of_day
from remitlens.learning.classifier import TokenClassifier, token
from remitlens.learning.evaluation import record_evaluation
from remitlens.operators import detection, duplicates, staging
from remitlens.operators.deliveries import get_claim_denial_status, get_earliest_claims
from remitlens.operators.rules import CAUSES, cause_flags
from remitlens.operators.staging import Lookups
from remitlens.plans.checkpoints import materialize
from remitlens.sources.storage import Location

_NUM_FEATURES = 2**16
_HIGH_UNITS_THRESHOLD = 5

# All model inputs. Claims with identical values are aggregated into one weighted example per label.
_FEATURE_COLUMNS = (
    "payer_id",
    "department_id",
    "cpt_code",
    "season",
    "has_many_units",
    "unlisted_diagnosis",
    *CAUSES,
)


def build_claim_features(claims: DataFrame, lookups: Lookups) -> DataFrame:
    """Return one feature row per claim, built from its earliest version. Claims with unknown keys are dropped."""
    earliest_claims = materialize(get_earliest_claims(claims))
    staged = staging.stage_claims(earliest_claims, lookups, keep=["received_at"])
    evidence = detection.claim_evidence(
        staged, lookups, duplicates.find_resubmitted_claims(staged)
    )
    derived_columns = {
        **cause_flags(),
        "season": F.quarter("service_date"),
        "has_many_units": is_true(F.col("units") >= _HIGH_UNITS_THRESHOLD),
        "unlisted_diagnosis": F.when(~F.col("dx_pair_valid"), F.col("icd10_code")),
    }
    return evidence.withColumns(derived_columns).select(
        "claim_id", "billed_amount", "received_at", *_FEATURE_COLUMNS
    )


def fit_risk_model(training: DataFrame) -> TokenClassifier:
    """Fit a binary classifier to claim features labeled with ``is_denied``."""
    weighted = training.groupBy(
        *_FEATURE_COLUMNS, F.col("is_denied").cast("int").alias("label")
    ).count()
    return TokenClassifier.fit(
        weighted.withColumn("tokens", _build_feature_tokens()), [[], []], _NUM_FEATURES
    )


def predict_risk(model: TokenClassifier, features: DataFrame) -> DataFrame:
    """Return each claim with its predicted ``denial_probability``."""
    return model.with_probabilities(
        features.withColumn("tokens", _build_feature_tokens())
    ).select(
        "claim_id",
        "payer_id",
        "billed_amount",
        F.get("probabilities", 1).alias("denial_probability"),
    )


def score_denial_risk(
    claims: DataFrame,
    remits: DataFrame,
    lookups: Lookups,
    cutoff: str,
    model_folder: Location,
) -> DataFrame:
    """Predict the denial probability of each claim first received on or after ``cutoff``.

    A model is trained on claims and remits received before the cutoff unless ``model_folder`` already
    contains one. Later remits are used only to record its error against a constant baseline.
    """
    features = materialize(build_claim_features(claims, lookups))
    is_history = F.col("received_at") < start_of_day(cutoff)
    training = features.filter(is_history).join(
        get_claim_denial_status(remits.filter(is_history)), "claim_id"
    )
    model = TokenClassifier.load_or_fit(
        claims.sparkSession, model_folder, cutoff, lambda: fit_risk_model(training)
    )
    predictions = predict_risk(model, features.filter(~is_history))
    record_evaluation(compute_brier_scores(predictions, remits, training), model_folder)
    return predictions


def compute_brier_scores(
    predictions: DataFrame, remits: DataFrame, training: DataFrame
) -> DataFrame:
    """Return one row with the Brier scores of the model and the training base rate on adjudicated claims."""
    label = F.col("is_denied").cast("double")
    labeled = predictions.join(get_claim_denial_status(remits), "claim_id")
    return labeled.withColumn("base_rate", training.agg(F.avg(label)).scalar()).agg(
        F.count("*").alias("judged_claims"),
        F.avg((F.col("denial_probability") - label) ** 2).alias("model_error"),
        F.avg((F.col("base_rate") - label) ** 2).alias("baseline_error"),
    )


def _build_feature_tokens() -> Column:
    """Build separate feature tokens for defective and clean claims.

    Denial risk depends on payer strictness for defective claims, and on payer-specific policies for clean ones.
    """
    is_defective = F.greatest(*CAUSES)
    defective_tokens = non_empty_strings(
        token("defective"),
        *(F.when(F.col(cause), token(cause)) for cause in CAUSES),
        *(
            F.when(F.col(cause), token(f"{cause} at payer", "payer_id"))
            for cause in CAUSES
        ),
        F.when(
            F.col("invalid_dx_pair"), token("pair", "cpt_code", "unlisted_diagnosis")
        ),
    )
    has_many_units = F.col("has_many_units")
    clean_tokens = non_empty_strings(
        token("payer", "payer_id"),
        token("payer and department", "payer_id", "department_id"),
        token("payer, department and season", "payer_id", "department_id", "season"),
        token("payer and procedure", "payer_id", "cpt_code"),
        F.when(has_many_units, token("many units")),
        F.when(has_many_units, token("many units at payer", "payer_id")),
    )
    return F.when(is_defective, defective_tokens).otherwise(clean_tokens)
