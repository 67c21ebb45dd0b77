"""The monthly revenue-cycle KPI mart.

The mart counts every pair of a staged claim row and a remit row with the same claim id. Each claim row is
weighted by its remit *measures*. Measures and monthly totals are additive, so remits for a hot key, or from
separate loads, can be pre-aggregated without generating every pair.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitlens.functions.dates import to_day, days_between, month_start
from remitlens.functions.money import cents, dollars
from remitlens.functions.ratios import rounded_ratio
from remitlens.plans.joins import preaggregate_hot_keys, join_skewed

# The staged claim columns that the mart depends on.
KPI_CLAIM_COLUMNS = (
    "claim_id",
    "service_date",
    "submission_date",
    "submission_lag_days",
    "billed_amount",
)


def compute_remit_measures(remits: DataFrame) -> DataFrame:
    """Compute additive measures for each raw or staged remit row, pre-aggregating hot claim ids."""
    return preaggregate_hot_keys(_select_remit_measures(remits), "claim_id")


def summarize_remits(remits: DataFrame) -> DataFrame:
    """Aggregate the remit measures (see :func:`compute_remit_measures`) to one row per claim id."""
    measures = _select_remit_measures(remits)
    return measures.groupBy("claim_id").agg(
        *(F.sum(name).alias(name) for name in measures.columns[1:])
    )


def monthly_totals(stg_claims: DataFrame, remit_measures: DataFrame) -> DataFrame:
    """Compute the integer totals per service month from which :func:`kpis_from_totals` derives the mart."""
    claims = stg_claims.select(
        "claim_id",
        month_start("service_date").alias("service_month"),
        cents("billed_amount").alias("billed"),
        F.unix_date("submission_date").alias("submission_day"),
        F.col("submission_lag_days").alias("lag"),
    )
    remits, denials, billed, lag = (
        F.col(name) for name in ("remits", "denials", "billed", "lag")
    )
    dated_remits = F.col("dated_remits")
    submission_day = F.col("submission_day")
    # If the billed amount is null, a non-denied pair still contributes 0, while a denied pair contributes null.
    denied_cents = F.coalesce(billed * denials, F.when(remits > denials, 0))
    return (
        join_skewed(claims, remit_measures, "claim_id")
        .groupBy("service_month")
        .agg(
            F.sum(remits).alias("pairs"),
            F.sum(denials).alias("denied_pairs"),
            F.sum(billed * remits).alias("billed_cents"),
            F.sum("paid_cents").alias("paid_cents"),
            F.sum(denied_cents).alias("denied_cents"),
            F.sum(F.col("remit_day_sum") - submission_day * dated_remits).alias(
                "wait_days"
            ),
            F.sum(F.when(submission_day.isNotNull(), dated_remits)).alias(
                "pairs_with_wait"
            ),
            F.sum(lag * remits).alias("lag_days"),
            F.sum(F.when(lag.isNotNull(), remits)).alias("pairs_with_lag"),
        )
    )


def merge_monthly_totals(totals: DataFrame) -> DataFrame:
    """Merge partial :func:`monthly_totals` into one row per month."""
    sums = (
        F.sum(name).alias(name) for name in totals.columns if name != "service_month"
    )
    return totals.groupBy("service_month").agg(*sums)


def kpis_from_totals(totals: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select ``passthrough_cols`` followed by the KPI columns derived from ``totals``."""
    accepted_pairs = F.col("pairs") - F.col("denied_pairs")
    return totals.select(
        *passthrough_cols,
        "service_month",
        F.col("pairs").alias("total_claims"),
        dollars("billed_cents").alias("billed_dollars"),
        dollars("paid_cents").alias("paid_dollars"),
        F.col("denied_pairs").alias("denied_claims"),
        dollars("denied_cents").alias("denied_dollars"),
        rounded_ratio("denied_pairs", "pairs", 4).alias("denial_rate"),
        rounded_ratio(accepted_pairs, "pairs", 4).alias("first_pass_yield"),
        rounded_ratio("wait_days", "pairs_with_wait", 1).alias("avg_days_to_remit"),
        rounded_ratio("lag_days", "pairs_with_lag", 1).alias("avg_submission_lag_days"),
    )


def monthly_kpis(
    stg_claims: DataFrame,
    stg_remits: DataFrame,
    on_totals: Callable[[DataFrame], DataFrame] = lambda totals: totals,
) -> DataFrame:
    """Compute volume, dollars, denial rate, first-pass yield and turnaround per service month, oldest first.

    Billed and denied dollars come from the claim, whereas the denial fact uses the remit's amount.
    The ``on_totals`` callback receives the :func:`monthly_totals` and may persist them or merge in other totals.
    """
    totals = on_totals(monthly_totals(stg_claims, compute_remit_measures(stg_remits)))
    # There is only one row per month, so sort in a single partition to avoid a shuffle.
    return (
        kpis_from_totals(totals)
        .coalesce(1)
        .sortWithinPartitions(F.asc_nulls_last("service_month"))
    )


def kpi_detail(stg_claims: DataFrame, stg_remits: DataFrame) -> DataFrame:
    """Join each remit to its claim to produce the drill-down rows for the monthly KPIs."""
    claims = stg_claims.select(*KPI_CLAIM_COLUMNS)
    remits = stg_remits.select(
        "claim_id", "remit_id", "remit_date", "denial_flag", "paid_amount"
    )
    return join_skewed(claims, remits, "claim_id").select(
        month_start("service_date").alias("service_month"),
        "claim_id",
        "remit_id",
        "billed_amount",
        "paid_amount",
        "denial_flag",
        days_between("submission_date", "remit_date").alias("days_to_remit"),
        "submission_lag_days",
    )


def _select_remit_measures(remits: DataFrame) -> DataFrame:
    return remits.select(
        "claim_id",
        F.expr("1L AS remits"),
        F.expr("bigint(denial_flag IS TRUE) AS denials"),
        cents("paid_amount").alias("paid_cents"),
        F.expr("bigint(remit_date IS NOT NULL) AS dated_remits"),
        F.unix_date(to_day("remit_date")).alias("remit_day_sum"),
    )
