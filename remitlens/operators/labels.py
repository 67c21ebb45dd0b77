"""Join ground-truth labels to claims, audit them, and compare them with payer reason codes."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitlens.functions.columns import is_true, coalesce_zero, translate
from remitlens.operators.rules import PRIMARY_CODES
from remitlens.operators.scoring import preventable_labels
from remitlens.plans.joins import join_skewed
from remitlens.plans.subtotals import rollup_grouping_sets, aggregate_grouping_sets

log = logging.getLogger(__name__)


class DuplicateKeyError(ValueError):
    """Raised when a table that must have one row per claim contains duplicate claim ids."""


def attach_labels(claims: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``has_label`` and the label columns to each claim; unlabeled claims default to not preventable.

    Eagerly validates that the join is one-to-one, raising :class:`DuplicateKeyError` naming the side with
    duplicates, and logs the claim and preventable label counts.
    """
    _require_one_to_one(claims, labels)
    joined = claims.join(
        labels.withColumn("has_label", F.lit(True)), "claim_id", "left"
    )
    return joined.select(
        *claims.columns,
        is_true("has_label").alias("has_label"),
        "injected_error",
        is_true("is_preventable").alias("is_preventable"),
    )


def audit_labels(labels: DataFrame, defects: DataFrame, remits: DataFrame) -> DataFrame:
    """Count the preventable labels that are inconsistent with the claim data, per labeled cause.

    ``defects`` comes from ``detection.aggregate_claim_defects``. A staged claim is inconsistent if it was
    never denied, has no evidence of its labeled cause, or has another, unlabeled defect.
    """
    denied = (
        remits.filter("denial_flag")
        .select("claim_id", F.lit(True).alias("was_denied"))
        .distinct()
    )
    joined = (
        preventable_labels(labels)
        .join(defects, "claim_id", "left")
        .join(denied, "claim_id", "left")
    )
    is_staged = F.isnotnull("defects")
    has_evidence = is_true(F.array_contains("defects", F.col("injected_error")))
    return joined.groupBy("injected_error").agg(
        F.count("*").alias("label_count"),
        F.count_if(~is_staged).alias("not_staged"),
        F.count_if(is_staged & F.isnull("was_denied")).alias("never_denied"),
        F.count_if(is_staged & ~has_evidence).alias("no_evidence"),
        F.count_if(F.array_size("defects") > has_evidence.cast("int")).alias(
            "other_defect"
        ),
    )


def compute_code_mismatch_rates(remits: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute how often a preventable denial's code differs from its cause's primary code, per payer and overall."""
    expected = preventable_labels(labels).select(
        "claim_id", translate("injected_error", PRIMARY_CODES).alias("expected_code")
    )
    per_payer = (
        join_skewed(remits.filter("denial_flag"), expected.dropna(), "claim_id")
        .groupBy("payer_id")
        .agg(
            F.count("*").alias("preventable_denials"),
            F.count_if(~F.col("carc_code").eqNullSafe(F.col("expected_code"))).alias(
                "mismatched"
            ),
        )
    )
    count_cols = ("preventable_denials", "mismatched")
    return aggregate_grouping_sets(
        per_payer,
        rollup_grouping_sets("payer_id"),
        *(coalesce_zero(F.sum(c)).alias(c) for c in count_cols),
    ).select(
        (~F.col("by_payer_id")).alias("is_total"),
        "payer_id",
        *count_cols,
        F.try_divide("mismatched", "preventable_denials").alias("mismatch_rate"),
    )


def _require_one_to_one(claims: DataFrame, labels: DataFrame) -> None:
    def tag_join_side(df: DataFrame, name: str, is_preventable: Column) -> DataFrame:
        return df.select(
            "claim_id",
            F.lit(name).alias("side"),
            is_preventable.alias("is_preventable"),
        )

    sides = ("claims", "labels")
    counts_per_id = (
        tag_join_side(claims, "claims", F.lit(False))
        .unionByName(tag_join_side(labels, "labels", F.col("is_preventable")))
        .groupBy("claim_id")
        .agg(
            *(F.count_if(F.col("side") == s).alias(s) for s in sides),
            F.bool_or("is_preventable").alias("marked"),
        )
    )
    counts = counts_per_id.agg(
        *(F.count_if(F.col(s) > 1).alias(f"repeated_{s}") for s in sides),
        F.count_if(F.col("claims") > 0).alias("claims"),
        F.count_if((F.col("claims") > 0) & F.col("marked")).alias("preventable"),
    ).first()
    errors = [
        f"{counts[f'repeated_{s}']} among the {s}"
        for s in sides
        if counts[f"repeated_{s}"]
    ]
    if errors:
        raise DuplicateKeyError(f"claim ids repeat: {' and '.join(errors)}")
    log.info(
        "labels attached: claims=%d preventable=%d",
        counts["claims"],
        counts["preventable"],
    )
