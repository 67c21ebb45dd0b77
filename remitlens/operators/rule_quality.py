"""Rule quality metrics computed on production data, without ground-truth labels."""

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from remitlens.functions.columns import true_condition_names, coalesce_zero
from remitlens.functions.money import dollars, sum_cents, total_dollars
from remitlens.functions.ratios import lowest_plausible_rate
from remitlens.operators.deliveries import get_claim_denial_status, get_latest_claims
from remitlens.operators.rules import STANDARD_RULES, Rules, cause_flags
from remitlens.plans.literals import literal_table
from remitlens.plans.sizing import broadcast_if_small

NO_DEFECT = "none"


def rule_overlap(evidence_df: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """For each ordered pair of causes, aggregate the denials assigned the first that also match the second.

    Rows where both causes are equal count denials with no other defect, which a single fix would resolve.
    """
    flags = cause_flags(rules)
    combinations_df = (
        evidence_df.withColumns(flags)
        .groupBy(*flags)
        .agg(F.count("*").alias("denials"), sum_cents("denied_amount").alias("cents"))
        .select(
            "denials",
            "cents",
            true_condition_names({cause: F.col(cause) for cause in flags}).alias(
                "causes"
            ),
        )
    )
    overlapping_causes = F.when(
        F.array_size("causes") > 1, F.slice("causes", 2, len(flags))
    ).otherwise(F.col("causes"))
    observed_pairs_df = combinations_df.select(
        F.get("causes", 0).alias("detected_cause"),
        F.explode(overlapping_causes).alias("also_holds"),
        "denials",
        "cents",
    )
    all_pairs_df = literal_table(
        evidence_df.sparkSession,
        (
            {"detected_cause": first, "also_holds": second}
            for first, second in product(flags, flags)
        ),
        "detected_cause string, also_holds string",
    )
    return (
        observed_pairs_df.unionByName(all_pairs_df, allowMissingColumns=True)
        .groupBy("detected_cause", "also_holds")
        .agg(
            coalesce_zero(F.sum("denials")).alias("denials"),
            dollars(coalesce_zero(F.sum("cents"))).alias("denied_dollars"),
        )
    )


def denial_lift(defects_df: DataFrame, remits: DataFrame) -> DataFrame:
    """Compare the denial rate of adjudicated claims that violate each rule with that of clean claims, per payer.

    ``defects_df`` comes from ``detection.aggregate_claim_defects``. A lift near 1 means the payer does not
    enforce the rule.
    """
    rule_names = F.when(F.array_size("defects") > 0, F.col("defects")).otherwise(
        F.array(F.lit(NO_DEFECT))
    )
    rates_df = (
        defects_df.join(get_claim_denial_status(remits), "claim_id")
        .withColumn("payer_id", F.explode("payer_ids"))
        .withColumn("rule_name", F.explode(rule_names))
        .groupBy("payer_id", "rule_name")
        .agg(
            F.count("*").alias("claims"), F.count_if("is_denied").alias("denied_claims")
        )
        .withColumn("denial_rate", F.col("denied_claims") / F.col("claims"))
    )
    baseline_rate = F.max(F.when(F.col("rule_name") == NO_DEFECT, F.col("denial_rate")))
    return rates_df.withColumn(
        "lift",
        F.try_divide("denial_rate", baseline_rate.over(Window.partitionBy("payer_id"))),
    )


def dx_pair_gaps(
    claims: DataFrame, remits: DataFrame, procedures: DataFrame, min_claims: int = 3
) -> DataFrame:
    """Find procedure and diagnosis pairs that payers usually accept but are missing from the allowlist."""

    def filter_unlisted_diagnoses(df: DataFrame) -> DataFrame:
        joined_df = df.join(broadcast_if_small(procedures), "cpt_code")
        return joined_df.filter(
            "icd10_code IS NOT NULL AND array_position(valid_dx, icd10_code) = 0"
        )

    return (
        filter_unlisted_diagnoses(get_latest_claims(claims))
        .join(get_claim_denial_status(remits), "claim_id")
        .groupBy("cpt_code", "icd10_code")
        .agg(
            F.count("*").alias("claims"),
            F.count_if("is_denied").alias("denied_claims"),
            F.count_distinct(F.when(~F.col("is_denied"), F.col("payer_id"))).alias(
                "accepting_payers"
            ),
        )
        .filter(
            (F.col("claims") >= min_claims)
            & (2 * F.col("denied_claims") < F.col("claims"))
        )
    )


def infer_payer_policies(
    clean_claims: DataFrame,
    remits: DataFrame,
    z_score: float = 3.0,
    min_denials: int = 3,
) -> DataFrame:
    """Find departments, procedures and diagnoses for which a payer denies clean claims unusually often.

    ``clean_claims`` has one row per claim that violates no rule. A pattern mined from denials alone may
    only reflect a high-volume procedure. Accepted claims are therefore included, and a value is reported
    only if its denial rate exceeds the payer's overall rate by a statistically significant margin.
    """
    attribute_cols = ["department_id", "cpt_code", "icd10_code"]
    totals_df = (
        clean_claims.join(get_claim_denial_status(remits), "claim_id")
        .unpivot(
            ["payer_id", "is_denied", "billed_amount"],
            attribute_cols,
            "attribute_name",
            "attribute_value",
        )
        .groupBy("payer_id", "attribute_name", "attribute_value")
        .agg(
            F.count("*").alias("claims"),
            F.count_if("is_denied").alias("denied_claims"),
            total_dollars("billed_amount", F.col("is_denied")).alias("denied_dollars"),
        )
    )
    # Clean claims only contain values from the lookup tables, which bounds the size of each window partition.
    payer_window = Window.partitionBy("payer_id", "attribute_name")
    rate_cols = {
        "denial_rate": F.col("denied_claims") / F.col("claims"),
        "lowest_plausible_rate": lowest_plausible_rate(
            "denied_claims", "claims", z_score
        ),
        "payer_denial_rate": F.sum("denied_claims").over(payer_window)
        / F.sum("claims").over(payer_window),
    }
    is_significant = F.col("lowest_plausible_rate") > F.col("payer_denial_rate")
    return totals_df.withColumns(rate_cols).filter(
        is_significant & (F.col("denied_claims") >= min_denials)
    )
