"""Worklists and audit samples of flagged claims."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitlens.functions.dates import days_between
from remitlens.functions.draws import DEFAULT_SEED, KeyedRandom
from remitlens.operators.deliveries import get_net_paid_claim_ids
from remitlens.operators.duplicates import VISIT_KEYS
from remitlens.plans.joins import join_skewed
from remitlens.plans.ranking import global_top_n, top_n_per_key
from remitlens.plans.sizing import broadcast_if_small

# Errors that a biller can correct on the claim itself before resubmitting it.
CORRECTABLE_CAUSES = ("missing_auth", "invalid_dx_pair", "missing_modifier")


def top_denials_by_amount(detected: DataFrame, n: int = 100) -> DataFrame:
    """Return the top ``n`` flagged denials, ranked by denied amount."""
    output_cols = (
        "claim_id",
        "detected_cause",
        "payer_name",
        "department_name",
        "carc_code",
        "service_date",
    )
    order = [
        F.desc_nulls_last("denied_amount"),
        *(F.asc_nulls_last(column) for column in output_cols),
    ]
    return global_top_n(
        detected.select(*output_cols, "denied_amount"), order, n, "worklist_rank"
    )


def team_queues(detected: DataFrame, remits: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` unpaid flagged claims by denied amount for each cause and department."""
    team_cols = ("detected_cause", "department_id")
    entries = detected.groupBy(*team_cols, "claim_id").agg(
        F.max("denied_amount").alias("denied_amount")
    )
    unpaid = entries.join(get_net_paid_claim_ids(remits), "claim_id", "left_anti")
    ranked = top_n_per_key(
        unpaid,
        team_cols,
        [F.desc_nulls_last("denied_amount"), "claim_id"],
        n,
        "queue_rank",
    )
    return ranked.select(*team_cols, "queue_rank", "claim_id", "denied_amount")


def refile_deadlines(
    classified: DataFrame,
    stg_claims: DataFrame,
    remits: DataFrame,
    refile_limits: DataFrame,
    as_of: Column,
) -> DataFrame:
    """Return claims denied for a correctable error whose refiling deadline has not passed.

    The payer's refiling limit runs from the denial date. If either is missing, the filing limit from the
    service date applies. A claim is excluded if its visit has been paid under any claim ID, since
    refiling it would bill the visit twice.
    """
    visit = F.struct(*VISIT_KEYS).alias("visit")
    paid = join_skewed(
        stg_claims.select("claim_id", visit),
        get_net_paid_claim_ids(remits),
        "claim_id",
        "left_semi",
    )
    paid_visits = paid.select("visit", F.lit(True).alias("is_paid")).distinct()
    deadline = F.coalesce(
        F.date_add("remit_date", F.col("refile_limit_days").cast("int")),
        F.date_add("service_date", F.col("filing_limit_days").cast("int")),
    )
    group_cols = ("claim_id", "detected_cause", "payer_id", "department_id")
    correctable = (
        classified.filter(F.col("detected_cause").isin(*CORRECTABLE_CAUSES))
        .join(broadcast_if_small(refile_limits), "payer_id", "left")
        .select(*group_cols, visit, "denied_amount", deadline.alias("deadline"))
    )
    return (
        join_skewed(correctable, paid_visits, "visit", "left")
        .groupBy(*group_cols)
        .agg(
            *(F.max(name).alias(name) for name in ("denied_amount", "is_paid")),
            F.min("deadline").alias("refile_by")
        )
        .withColumn("days_left", days_between(as_of, "refile_by"))
        .filter("days_left >= 0 AND is_paid IS NULL")
        .drop("is_paid")
    )


def audit_sample(
    detected: DataFrame, per_stratum: int = 25, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a reproducible sample of flagged claims, stratified by payer and cause, for a compliance audit.

    Claims are sampled uniformly within a stratum, regardless of amount or duplicates. ``sample_weight`` is
    the number of claims that each sampled claim represents.
    """
    strata_cols = ["payer_id", "detected_cause"]
    population = detected.select(*strata_cols, "claim_id").distinct()
    strata_sizes = population.groupBy(*strata_cols).agg(
        F.count("*").alias("stratum_claims")
    )
    random_order = [KeyedRandom(seed).bits("audit", *strata_cols), "claim_id"]
    sampled = top_n_per_key(
        population, strata_cols, random_order, per_stratum, "sample_number"
    )
    weight = F.col("stratum_claims") / F.least("stratum_claims", F.lit(per_stratum))
    return sampled.join(strata_sizes, strata_cols).select(
        *strata_cols,
        "sample_number",
        "claim_id",
        "stratum_claims",
        weight.alias("sample_weight")
    )
