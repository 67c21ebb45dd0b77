"""Track how defects change between consecutive versions of a claim."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from remitlens.functions.columns import is_true, true_condition_names
from remitlens.operators.detection import claim_evidence
from remitlens.operators.rules import STANDARD_RULES, Rules, cause_flags
from remitlens.operators.staging import Lookups, stage_claims
from remitlens.plans.checkpoints import materialize
from remitlens.plans.joins import join_skewed


def audit_corrections(
    claims: DataFrame,
    remits: DataFrame,
    lookups: Lookups,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Return one row per correction and rule violated by either the correction or the previous staged version.

    ``outcome`` is 'cured', 'introduced' or 'remains'. Each version is evaluated independently, so none is flagged
    as a duplicate. ``after_denial`` indicates whether a denial of the claim was received before the correction.
    """
    had_defect, has_defect = (
        F.array_contains(name, F.col("rule_name"))
        for name in ("earlier_defects", "defects")
    )
    changes = (
        _with_previous_defects(
            materialize(_get_corrected_claim_versions(claims, lookups, rules))
        )
        .withColumn("rule_name", F.explode(F.array_union("earlier_defects", "defects")))
        .withColumn(
            "outcome",
            F.when(~has_defect, "cured")
            .when(~had_defect, "introduced")
            .otherwise("remains"),
        )
    )
    first_denials = (
        remits.filter("denial_flag")
        .groupBy("claim_id")
        .agg(F.min("received_at").alias("denied_at"))
    )
    return join_skewed(changes, first_denials, "claim_id", "left").select(
        *(
            "claim_id",
            "received_at",
            "rule_name",
            "outcome",
            "payer_id",
            "department_id",
            "billed_amount",
        ),
        is_true(F.col("denied_at") < F.col("received_at")).alias("after_denial"),
    )


def _get_corrected_claim_versions(
    claims: DataFrame, lookups: Lookups, rules: Rules
) -> DataFrame:
    evidence = claim_evidence(
        stage_claims(claims, lookups, keep=["received_at"]), lookups, None
    )
    defects = true_condition_names(cause_flags(rules)).alias("defects")
    versions = evidence.select(
        "claim_id", "received_at", "payer_id", "department_id", "billed_amount", defects
    )
    correction_flags = claims.groupBy("claim_id").agg(
        (F.min("received_at") < F.max("received_at")).alias("is_corrected")
    )
    return join_skewed(
        versions, correction_flags.filter("is_corrected"), "claim_id", "left_semi"
    ).distinct()


def _with_previous_defects(versions: DataFrame) -> DataFrame:
    """Add the previous version's defects as ``earlier_defects``, which is null for a claim's first version.

    The window is partitioned by claim and minute so that a claim with many versions is not sorted in a single
    task. The first version in each partition falls back to the last version in the claim's preceding partition.
    """
    partition_cols = ["claim_id", "minute"]
    bucketed = versions.withColumn(
        "minute",
        F.expr("timestampdiff(MINUTE, TIMESTAMP_NTZ '1970-01-01', received_at)"),
    )
    lag_across_minutes = (
        F.lag("last")
        .over(Window.partitionBy("claim_id").orderBy("minute"))
        .alias("carried")
    )
    previous_minute_defects = (
        bucketed.groupBy(*partition_cols)
        .agg(F.max_by("defects", "received_at").alias("last"))
        .select(*partition_cols, lag_across_minutes)
    )
    lag_within_minute = F.lag("defects").over(
        Window.partitionBy(*partition_cols).orderBy("received_at")
    )
    return bucketed.join(previous_minute_defects, partition_cols).withColumn(
        "earlier_defects", F.coalesce(lag_within_minute, "carried")
    )
