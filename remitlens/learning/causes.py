"""Classify denial root causes with a model trained on labeled history, standalone or as a fallback for the rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitlens.functions.columns import is_true, true_condition_names
from remitlens.functions.money import sum_cents, total_dollars
from remitlens.learning.classifier import TokenClassifier, token
from remitlens.learning.evaluation import record_evaluation
from remitlens.operators.rules import CAUSES, GENERIC_CODES, PRIMARY_CODES, cause_flags
from remitlens.plans.checkpoints import materialize
from remitlens.sources.storage import Location

NO_CAUSE = "none"
CLASSES = (*CAUSES, NO_CAUSE)

_NUM_FEATURES = 2**12


def build_claim_features(evidence: DataFrame, cutoff: str) -> DataFrame:
    """Return one row per denied claim with its ``rule_cause``, ``denied_dollars`` and feature ``tokens``.

    ``is_history`` marks the training claims, which have a service date before ``cutoff``; the rest are scored.
    """
    claims = evidence.groupBy("claim_id").agg(
        is_true(F.min("service_date") < F.lit(cutoff).cast("date")).alias("is_history"),
        total_dollars("denied_amount").alias("denied_dollars"),
        true_condition_names(
            {cause: F.bool_or(flag) for cause, flag in cause_flags().items()}
        ).alias("defects"),
        F.sort_array(F.collect_set(_normalize_reason_code())).alias("codes"),
        F.bool_or("is_resubmission").alias("is_resubmission"),
        (F.count("*") > 1).alias("has_several_rows"),
    )
    defects = F.array_join("defects", "+")
    codes = F.array_join("codes", "+")
    tokens = F.concat(
        F.transform("defects", lambda defect: token("defect", defect)),
        F.transform("codes", lambda code: token("code", code)),
        # A claim ingested twice looks like a resubmission of itself, but it also has multiple rows.
        F.array(
            token("repeat", "is_resubmission", "has_several_rows"),
            token("case", defects, codes),
        ),
    )
    rule_cause = F.coalesce(F.get("defects", 0), F.lit(NO_CAUSE))
    return claims.select(
        "claim_id",
        "is_history",
        rule_cause.alias("rule_cause"),
        "denied_dollars",
        tokens.alias("tokens"),
    )


def fit_cause_model(features: DataFrame, labels: DataFrame) -> TokenClassifier:
    """Fit a classifier to the labeled claims in ``features``. With none, predictions follow the reason code."""
    class_index = (
        F.array_position(F.lit(list(CLASSES)), F.col("true_cause")).cast("int") - 1
    )
    labeled = features.join(_get_true_causes(labels), "claim_id").withColumn(
        "label", class_index
    )
    seed_tokens = [
        *([f"code={PRIMARY_CODES[cause]}", f"defect={cause}"] for cause in CAUSES),
        [],
    ]
    return TokenClassifier.fit(
        labeled.filter("label >= 0").groupBy("tokens", "label").count(),
        seed_tokens,
        _NUM_FEATURES,
    )


def predict_causes(model: TokenClassifier, features: DataFrame) -> DataFrame:
    """Add the most probable class as ``predicted_cause``, and its probability as ``confidence``."""
    confidence = F.array_max("probabilities")
    top_class = F.element_at(
        F.lit(list(CLASSES)), F.array_position("probabilities", confidence).cast("int")
    )
    scored = model.with_probabilities(features)
    return scored.select(
        *features.columns,
        top_class.alias("predicted_cause"),
        confidence.alias("confidence"),
    )


def classify_by_model(
    evidence: DataFrame, labels: DataFrame, cutoff: str, model_folder: Location
) -> DataFrame:
    """Return the rule-based and predicted cause of each denied claim on or after ``cutoff``.

    A model is trained on earlier claims unless ``model_folder`` already contains one. Labels of the scored
    claims are used only to record model and rule accuracy.
    """
    features = materialize(build_claim_features(evidence, cutoff))
    model = TokenClassifier.load_or_fit(
        evidence.sparkSession,
        model_folder,
        cutoff,
        lambda: fit_cause_model(features.filter("is_history"), labels),
    )
    predictions = predict_causes(model, features.filter("NOT is_history")).select(
        "claim_id", "rule_cause", "predicted_cause", "confidence"
    )
    record_evaluation(compute_accuracy(predictions, labels), model_folder)
    return predictions


def classify_hybrid(
    evidence: DataFrame, labels: DataFrame, cutoff: str, model_folder: Location
) -> DataFrame:
    """Classify each denied claim on or after ``cutoff`` by rule, falling back to the model if no rule matches.

    Unless ``model_folder`` already contains a model, one is trained only on earlier claims that match
    no rule. The unclassified share of denied dollars is recorded before and after applying the model.
    """
    features = materialize(build_claim_features(evidence, cutoff))
    matches_rule = F.col("rule_cause") != NO_CAUSE
    unclassified_history = features.filter(F.col("is_history") & ~matches_rule)
    model = TokenClassifier.load_or_fit(
        evidence.sparkSession,
        model_folder,
        cutoff,
        lambda: fit_cause_model(unclassified_history, labels),
    )
    decisions = predict_causes(model, features.filter("NOT is_history")).select(
        "claim_id",
        "rule_cause",
        F.when(matches_rule, "rule").otherwise("model").alias("decided_by"),
        F.when(matches_rule, F.col("rule_cause"))
        .otherwise(F.col("predicted_cause"))
        .alias("final_cause"),
        F.when(matches_rule, 1.0).otherwise(F.col("confidence")).alias("confidence"),
        "denied_dollars",
    )
    record_evaluation(compute_unclassified_shares(decisions), model_folder)
    return decisions


def compute_accuracy(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row with the number of labeled predictions and the accuracy of the model and the rules."""
    return predictions.join(_get_true_causes(labels), "claim_id").agg(
        F.count("*").alias("judged_claims"),
        F.avg((F.col("predicted_cause") == F.col("true_cause")).cast("int")).alias(
            "model_accuracy"
        ),
        F.avg((F.col("rule_cause") == F.col("true_cause")).cast("int")).alias(
            "rule_accuracy"
        ),
    )


def compute_unclassified_shares(decisions: DataFrame) -> DataFrame:
    """Return one row with the unclassified share of denied dollars before and after the model fallback."""

    def share(cause_col: str) -> Column:
        return F.try_divide(
            sum_cents("denied_dollars", F.col(cause_col) == NO_CAUSE),
            sum_cents("denied_dollars"),
        )

    return decisions.agg(
        share("rule_cause").alias("unclassified_share_before"),
        share("final_cause").alias("unclassified_share_after"),
    )


def _get_true_causes(labels: DataFrame) -> DataFrame:
    true_cause = F.when(F.col("is_preventable"), F.col("injected_error")).otherwise(
        NO_CAUSE
    )
    return labels.select("claim_id", true_cause.alias("true_cause")).dropna()


def _normalize_reason_code() -> Column:
    """Keep known reason codes, normalize padded cause codes ('018', '18 ') and map the rest to 'unknown'.

    This bounds the distinct codes per claim to roughly the row count of the reason code table.
    """
    normalized = F.regexp_replace("carc_code", r"^[\s0]+|\s+$", "")
    is_cause_code = normalized.isin(*PRIMARY_CODES.values(), *GENERIC_CODES.values())
    return (
        F.when(F.isnotnull("carc_desc"), F.col("carc_code"))
        .when(is_cause_code, normalized)
        .otherwise("unknown")
    )
