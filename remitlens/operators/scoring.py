"""Evaluate detection results against ground-truth labels.

A *ground-truth row* is a denial of a claim labeled preventable; a preventable claim that was never denied
is not a false negative. An *outcome* is a row of the full outer join of ground-truth and flagged rows on
``claim_id``. A true positive counts regardless of its cause; ``cause_accuracy`` scores the cause separately.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remitlens.functions.columns import is_true, coalesce_zero
from remitlens.functions.money import dollars, sum_cents
from remitlens.functions.ratios import rounded_ratio
from remitlens.operators.rules import Rules, first_cause
from remitlens.plans.joins import join_skewed
from remitlens.plans.literals import literal_table

_COUNTS = ("true_positives", "false_positives", "false_negatives")


def preventable_labels(labels: DataFrame) -> DataFrame:
    """Return the labels of claims with a preventable billing error."""
    return labels.filter("is_preventable").select(
        "claim_id", "injected_error", "is_preventable"
    )


def build_outcomes(
    denials: DataFrame, detected: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return one row per outcome, for inspecting true positives, false positives and false negatives."""
    ground_truth = join_skewed(
        denials.select("claim_id", "denied_amount"),
        preventable_labels(labels),
        "claim_id",
    )
    flagged = detected.select(
        "claim_id", "detected_cause", F.lit(True).alias("is_flagged")
    )
    # A full outer join cannot split a skewed key, so union a left join and an anti join instead.
    actual_positives = join_skewed(ground_truth, flagged, "claim_id", "left")
    false_positives = join_skewed(
        flagged, ground_truth.select("claim_id").distinct(), "claim_id", "left_anti"
    )
    return actual_positives.unionByName(
        false_positives, allowMissingColumns=True
    ).select(
        "claim_id",
        "injected_error",
        "detected_cause",
        is_true("is_preventable").alias("is_true"),
        is_true("is_flagged").alias("is_flagged"),
        coalesce_zero("denied_amount").alias("true_dollars"),
    )


def aggregate_outcomes(
    facts: DataFrame, labels: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count the outcomes in ``facts`` per slice, claim and detected cause.

    A claim with t ground-truth rows and f flagged rows has t * f outcomes. Multiplying the counts avoids
    a many-to-many join. Denials that produce no outcome keep a row with a count of 0.
    """
    counts = facts.groupBy(*by, "claim_id", "detected_cause").agg(
        F.count("detected_cause").alias("flagged"),
        F.count_if("is_denial").alias("denials"),
        sum_cents("denied_amount", F.col("is_denial")).alias("cents"),
    )
    claim_window = Window.partitionBy(*by, "claim_id")
    per_claim = counts.withColumns(
        {
            f"claim_{n}": F.sum(n).over(claim_window)
            for n in ("flagged", "denials", "cents")
        }
    )
    labeled = per_claim.join(preventable_labels(labels), "claim_id", "left")

    is_actual_positive = is_true("is_preventable") & (F.col("claim_denials") > 0)
    is_false_negative = is_actual_positive & (F.col("claim_flagged") == 0)
    multiplier = F.when(is_false_negative, 1).otherwise(F.col("flagged"))
    return labeled.select(
        *by,
        "claim_id",
        is_actual_positive.alias("is_true"),
        F.when(is_actual_positive, F.col("injected_error")).alias("injected_error"),
        "detected_cause",
        (
            multiplier * F.when(is_actual_positive, F.col("claim_denials")).otherwise(1)
        ).alias("outcome_rows"),
        (
            multiplier * coalesce_zero(F.when(is_actual_positive, F.col("claim_cents")))
        ).alias("true_cents"),
    )


def cause_confusion(facts: DataFrame, labels: DataFrame) -> DataFrame:
    """Build the confusion matrix of labeled versus detected cause, in outcomes, claims and dollars."""
    return (
        aggregate_outcomes(facts, labels)
        .filter("outcome_rows > 0")
        .groupBy("is_true", "injected_error", "detected_cause")
        .agg(
            F.sum("outcome_rows").alias("outcome_rows"),
            F.count("*").alias("claims"),
            dollars(F.sum("true_cents")).alias("true_dollars"),
        )
    )


def confusion_counts(
    facts: DataFrame, labels: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return TP, FP, FN and correct-cause counts per slice, with true-positive and ground-truth dollars."""
    return _aggregate_confusion_counts(facts, labels, by).select(
        *by,
        *_COUNTS,
        "cause_correct",
        dollars("tp_cents").alias("tp_dollars"),
        dollars("truth_cents").alias("truth_dollars"),
    )


def sliced_scorecard(
    facts: DataFrame, labels: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return the confusion counts, precision and recall for every slice that has a denial."""
    return confusion_counts(facts, labels, by).select("*", *_precision_and_recall())


def scorecard(facts: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row with the confusion counts, precision, recall, F1, cause accuracy and dollar recall."""
    tp, fp, fn = (F.col(name) for name in _COUNTS)
    return _aggregate_confusion_counts(facts, labels, ()).select(
        *_COUNTS,
        *_precision_and_recall(),
        _ratio_or_zero(2 * tp, 2 * tp + fp + fn).alias("f1"),
        _ratio_or_zero(F.col("cause_correct"), tp).alias("cause_accuracy"),
        _ratio_or_zero(F.col("tp_cents"), F.col("truth_cents")).alias("dollar_recall"),
    )


def compare_rule_sets(
    evidence: DataFrame, labels: DataFrame, rule_sets: Mapping[str, Rules]
) -> DataFrame:
    """Evaluate each named rule set against the labels in a single pass over the denials.

    ``changed_rows`` counts the denials that a rule set classifies differently from the first one.
    """
    cause_cols = [f"verdict_{index}" for index in range(len(rule_sets))]
    classified = evidence.select(
        "claim_id",
        "denied_amount",
        *(
            first_cause(rules).alias(name)
            for name, rules in zip(cause_cols, rule_sets.values())
        ),
    )
    counts = (
        join_skewed(classified, preventable_labels(labels), "claim_id", "left")
        .groupBy(*cause_cols, "is_preventable", "injected_error")
        .agg(F.count("*").alias("denials"), sum_cents("denied_amount").alias("cents"))
    )
    cause_map = F.create_map(
        *(c for name, v in zip(rule_sets, cause_cols) for c in (F.lit(name), F.col(v)))
    )
    all_rule_sets = literal_table(
        evidence.sparkSession, ({"rule_set": n} for n in rule_sets), "rule_set string"
    )
    unpivoted = counts.select(
        "*", F.explode(cause_map).alias("rule_set", "cause")
    ).unionByName(all_rule_sets, allowMissingColumns=True)

    cause = F.col("cause")
    is_preventable = F.col("is_preventable")
    return unpivoted.groupBy("rule_set").agg(
        _sum_where("denials", cause.isNotNull()).alias("flagged_rows"),
        dollars(_sum_where("cents", cause.isNotNull())).alias("flagged_dollars"),
        _sum_where("denials", cause.isNotNull() & is_preventable).alias("true_flagged"),
        _sum_where("denials", cause == F.col("injected_error")).alias("cause_correct"),
        _sum_where("denials", cause.isNull() & is_preventable).alias("missed_rows"),
        _sum_where("denials", ~cause.eqNullSafe(F.col(cause_cols[0]))).alias(
            "changed_rows"
        ),
    )


def _aggregate_confusion_counts(
    facts: DataFrame, labels: DataFrame, by: Sequence[str]
) -> DataFrame:
    is_actual_positive = F.col("is_true")
    is_flagged = F.isnotnull("detected_cause")
    is_cause_correct = F.col("injected_error") == F.col("detected_cause")
    return (
        aggregate_outcomes(facts, labels, by)
        .groupBy(*by)
        .agg(
            _sum_where("outcome_rows", is_actual_positive & is_flagged).alias(
                "true_positives"
            ),
            _sum_where("outcome_rows", ~is_actual_positive & is_flagged).alias(
                "false_positives"
            ),
            _sum_where("outcome_rows", is_actual_positive & ~is_flagged).alias(
                "false_negatives"
            ),
            _sum_where("outcome_rows", is_cause_correct).alias("cause_correct"),
            _sum_where("true_cents", is_flagged).alias("tp_cents"),
            _sum_where("true_cents", is_actual_positive).alias("truth_cents"),
        )
    )


def _sum_where(column: str, condition: Column) -> Column:
    return coalesce_zero(F.sum(F.when(condition, F.col(column))))


def _ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return coalesce_zero(rounded_ratio(numerator, denominator, 4))


def _precision_and_recall() -> list[Column]:
    tp, fp, fn = (F.col(name) for name in _COUNTS)
    return [
        _ratio_or_zero(tp, tp + fp).alias("precision"),
        _ratio_or_zero(tp, tp + fn).alias("recall"),
    ]
