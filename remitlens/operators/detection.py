"""Rule evaluation: classify denials by root cause and detect claim defects before payer adjudication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitlens.functions.columns import is_true, true_condition_names
from remitlens.functions.money import sum_dollars, total_dollars
from remitlens.operators.deliveries import get_latest_claims
from remitlens.operators.facts import enrich_denials
from remitlens.operators.rules import (
    STANDARD_RULES,
    Rules,
    cause_flags,
    first_cause,
    first_match,
)
from remitlens.operators.staging import Lookups, stage_claims, with_dx_validity
from remitlens.plans.checkpoints import materialize
from remitlens.plans.joins import join_skewed
from remitlens.plans.ranking import global_top_n

MIN_PATTERN_DOLLARS = 500.0
MIN_PATTERN_CLAIMS = 3

# Denial columns included in the worklists.
DENIAL_COLUMNS = (
    "claim_id",
    "patient_id",
    "payer_id",
    "payer_name",
    "department_id",
    "department_name",
    "cpt_code",
    "icd10_code",
    "carc_code",
    "carc_desc",
    "service_date",
    "submission_date",
    "denied_amount",
)

_PATTERN_KEYS = ("payer_name", "detected_cause", "department_name")


def mark_resubmissions(df: DataFrame, resubmissions: DataFrame) -> DataFrame:
    """Left join ``resubmissions`` (one row per claim) and add an ``is_resubmission`` flag."""
    joined = join_skewed(
        df, resubmissions.withColumn("is_resubmission", F.lit(True)), "claim_id", "left"
    )
    return joined.withColumn("is_resubmission", is_true("is_resubmission"))


def denial_evidence(
    pairs: DataFrame, resubmissions: DataFrame, lookups: Lookups, reasons: DataFrame
) -> DataFrame:
    """Build the denial fact with all rule inputs from the narrow ``pairs`` of ``facts.join_denials_to_claims``."""
    extra_cols = [
        "is_resubmission",
        *(name for name in resubmissions.columns if name != "claim_id"),
    ]
    return enrich_denials(
        mark_resubmissions(pairs, resubmissions), lookups, reasons, keep=extra_cols
    )


def claim_evidence(
    stg_claims: DataFrame, lookups: Lookups, resubmissions: DataFrame | None
) -> DataFrame:
    """Add the rule inputs needed to evaluate claims without their remits.

    If ``resubmissions`` is None, each row is evaluated on its own values only.
    """
    evidence = with_dx_validity(stg_claims, lookups.dx_pairs).withColumn(
        "carc_code", F.lit(None).cast("string")
    )
    if resubmissions is None:
        return evidence.withColumn("is_resubmission", F.lit(False))
    # Materialize the ids so their size is known; the join then shuffles the claims only if the id set is large.
    return mark_resubmissions(evidence, materialize(resubmissions))


def classify(evidence: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Add ``detected_cause``: the cause of the first matching rule, or null if none matches."""
    return evidence.withColumn("detected_cause", first_cause(rules))


def flagged(classified: DataFrame) -> DataFrame:
    """Return the denials that match a rule, with their detected cause."""
    return classified.filter("detected_cause IS NOT NULL").select(
        *DENIAL_COLUMNS, "detected_cause"
    )


def unclassified(classified: DataFrame) -> DataFrame:
    """Return the denials that match no rule. Matching is per denial, not per claim."""
    return classified.filter("detected_cause IS NULL").select(*DENIAL_COLUMNS)


def filter_denials_by_rule(
    evidence: DataFrame, cause: str, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return the denials that match the rule for ``cause``, ignoring rule precedence."""
    return evidence.filter(cause_flags(rules)[cause]).select(*DENIAL_COLUMNS)


def compute_rule_flags(evidence: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Return each denial with one flag per cause, ignoring precedence, and the number of flags set."""
    flags = cause_flags(rules)
    flags_df = evidence.withColumns(flags).select(
        "claim_id", "remit_date", "carc_code", "denied_amount", *flags
    )
    return flags_df.withColumn(
        "rules_hit", sum((F.col(cause).cast("int") for cause in flags), F.lit(0))
    )


def explain(evidence: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Return each flagged denial with its explanation, original claim id (for duplicates) and days over the limit.

    ``evidence`` must include ``original_claim_id``; see ``duplicates.find_denied_resubmissions``.
    """
    is_duplicate = F.col("detected_cause") == "duplicate_claim"
    return (
        classify(evidence, rules)
        .filter("detected_cause IS NOT NULL")
        .select(
            "claim_id",
            "carc_code",
            "denied_amount",
            "detected_cause",
            first_match(rules, lambda rule: rule.explanation).alias("explanation"),
            F.when(is_duplicate, F.col("original_claim_id")).alias("original_claim_id"),
            first_match(rules, lambda rule: F.expr(rule.days_over).cast("long")).alias(
                "days_over"
            ),
        )
    )


def find_rule_violations(
    evidence: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return one row per claim and violated rule, with the maximum billed amount among the violating rows."""
    violated_rule = F.explode(true_condition_names(cause_flags(rules))).alias(
        "rule_name"
    )
    return (
        evidence.select("claim_id", violated_rule, "billed_amount")
        .groupBy("claim_id", "rule_name")
        .agg(F.max("billed_amount").alias("billed_amount"))
    )


def get_clean_claims(
    claims: DataFrame,
    lookups: Lookups,
    resubmissions: DataFrame,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Stage the latest version of each claim, excluding resubmissions and claims that violate a rule on any row."""
    evidence = claim_evidence(stage_claims(claims, lookups), lookups, None)
    excluded_ids = (
        evidence.filter(first_cause(rules).isNotNull())
        .select("claim_id")
        .union(resubmissions)
        .distinct()
    )
    return stage_claims(get_latest_claims(claims), lookups).join(
        excluded_ids, "claim_id", "left_anti"
    )


def aggregate_claim_defects(
    evidence: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return one row per staged claim, with arrays of the ``defects`` and ``payer_ids`` across its rows.

    Array sizes are bounded by the number of rules and payers, respectively.
    """
    claim_flags = {cause: F.bool_or(flag) for cause, flag in cause_flags(rules).items()}
    return evidence.groupBy("claim_id").agg(
        true_condition_names(claim_flags).alias("defects"),
        F.collect_set("payer_id").alias("payer_ids"),
    )


def find_leakage_patterns(
    detected: DataFrame,
    min_dollars: float = MIN_PATTERN_DOLLARS,
    min_claims: int = MIN_PATTERN_CLAIMS,
) -> DataFrame:
    """Return the (payer, cause, department) groups that meet both thresholds, by denied dollars descending.

    Grouping is by name, so payers or departments that share a name are merged.
    """
    return (
        detected.groupBy(*_PATTERN_KEYS)
        .agg(
            F.count("*").alias("denied_claims"),
            sum_dollars("denied_amount").alias("denied_dollars"),
        )
        .filter(
            (F.col("denied_dollars") >= min_dollars)
            & (F.col("denied_claims") >= min_claims)
        )
        .orderBy(F.desc("denied_dollars"), *_PATTERN_KEYS)
    )


def get_top_patterns(patterns: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` patterns by denied dollars, with their rank."""
    return global_top_n(
        patterns, [F.desc("denied_dollars"), *_PATTERN_KEYS], n, "pattern_rank"
    )


def compute_detection_totals(detected: DataFrame) -> DataFrame:
    """Return one row with the count and dollar total of flagged denials, both 0 for empty input."""
    return detected.agg(
        F.count("*").alias("flagged_claims"),
        total_dollars("denied_amount").alias("flagged_dollars"),
    )
