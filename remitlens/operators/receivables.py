"""Accounts receivable metrics: open claims, denial recovery, payment variance and turnaround times."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remitlens.functions.columns import coalesce_zero
from remitlens.functions.dates import to_day, days_between, month_index, month_start
from remitlens.functions.money import cents, dollars, sum_cents, total_dollars
from remitlens.functions.ratios import exact_fraction
from remitlens.operators.deliveries import (
    deduplicate_remits,
    latest_received_timestamp,
    get_latest_claims,
)
from remitlens.plans.checkpoints import materialize
from remitlens.plans.joins import preaggregate_hot_keys, join_skewed
from remitlens.plans.ranking import histogram_quantiles

# Inclusive upper bound of each aging bucket, in days; older claims fall into an open-ended bucket.
AGE_BUCKET_BOUNDS = (30, 60, 90, 120)

# Minimum and maximum contracted payment, as a share of the billed amount.
PAYMENT_BAND = (0.45, 0.75)


def open_claims_aging(claims: DataFrame, remits: DataFrame) -> DataFrame:
    """Aggregate claims with no remit by payer and aging bucket, as of the latest received date.

    These claims do not appear in the fact tables or the mart.
    """
    open_claims = get_latest_claims(claims).join(
        remits.select("claim_id").distinct(), "claim_id", "left_anti"
    )
    return (
        open_claims.withColumn(
            "age",
            days_between("submission_date", latest_received_timestamp(claims, remits)),
        )
        .groupBy("payer_id", _age_bucket(F.col("age")).alias("age_bucket"))
        .agg(
            F.count("*").alias("open_claims"),
            total_dollars("billed_amount").alias("open_dollars"),
            F.max("age").alias("oldest_days"),
        )
    )


def days_in_receivables(
    claims: DataFrame, remits: DataFrame, trailing_months: int = 3
) -> DataFrame:
    """Compute the month-end open balance and days in accounts receivable (A/R) per payer.

    Each payer has a row for every month from its first submission to the latest received date, including
    months with no activity. A claim's latest version is open from submission until its first dated remit.
    Days in A/R is the open balance divided by the average daily amount submitted over ``trailing_months``.
    """
    first_remits = remits.groupBy("claim_id").agg(F.min("remit_date").alias("answered"))
    submitted_claims = (
        get_latest_claims(claims)
        .filter("submission_date IS NOT NULL")
        .join(first_remits, "claim_id", "left")
    )
    closed_month = F.when(
        F.isnotnull("answered"), month_start(F.greatest("answered", "submission_date"))
    )
    grouped = submitted_claims.groupBy(
        "payer_id",
        month_start("submission_date").alias("opened"),
        closed_month.alias("closed"),
    )
    movements_df = grouped.agg(
        coalesce_zero(sum_cents("billed_amount")).alias("cents")
    ).unpivot(["payer_id", "cents"], ["opened", "closed"], "movement", "month")
    movement_aggs = (
        F.sum(F.when(F.col("movement") == m, F.col("cents")).otherwise(0)).alias(m)
        for m in ("opened", "closed")
    )
    active_months_df = (
        movements_df.filter("month IS NOT NULL")
        .groupBy("payer_id", "month")
        .agg(*movement_aggs)
    )
    as_of = latest_received_timestamp(claims, remits)
    monthly_df = _fill_missing_months(
        active_months_df, "payer_id", ["opened", "closed"], as_of
    )

    cumulative_window = Window.partitionBy("payer_id").orderBy(month_index("month"))
    open_cents = F.sum(F.col("opened") - F.col("closed")).over(cumulative_window)
    trailing_cents = F.sum("opened").over(
        cumulative_window.rangeBetween(1 - trailing_months, 0)
    )
    trailing_days = days_between(
        F.add_months("month", 1 - trailing_months), F.add_months("month", 1)
    )
    return monthly_df.select(
        "payer_id",
        F.last_day("month").alias("month_end"),
        dollars("opened").alias("submitted_dollars"),
        dollars("closed").alias("answered_dollars"),
        dollars(open_cents).alias("open_dollars"),
        F.when(
            trailing_cents > 0, F.try_divide(open_cents, trailing_cents) * trailing_days
        ).alias("days_in_receivables"),
    )


def remit_development(claims: DataFrame, remits: DataFrame) -> DataFrame:
    """Build an actuarial claims development triangle by service month.

    Reports cumulative answered and denied claim counts for each month from the service month to the latest
    received date. This shows how much the mart's recent months are still likely to change.
    """
    first_responses_df = remits.groupBy("claim_id").agg(
        F.min("received_at").alias("answered"),
        F.min(F.when(F.col("denial_flag"), F.col("received_at"))).alias("denied"),
    )
    cohorts_df = (
        get_latest_claims(claims)
        .filter("service_date IS NOT NULL")
        .join(first_responses_df, "claim_id", "left")
        .groupBy(
            *(
                month_start(name).alias(name)
                for name in ("service_date", "answered", "denied")
            )
        )
        .count()
        .withColumn("service_month", F.col("service_date"))
    )
    measure_by_event = {
        "service_date": "claims",
        "answered": "answered_claims",
        "denied": "denied_claims",
    }
    events_df = cohorts_df.unpivot(
        ["service_month", "count"], list(measure_by_event), "event", "month"
    ).dropna()
    active_months_df = events_df.groupBy(
        "service_month", F.greatest("month", "service_month").alias("month")
    ).agg(
        *(
            F.sum(F.when(F.col("event") == e, F.col("count")).otherwise(0)).alias(n)
            for e, n in measure_by_event.items()
        )
    )
    monthly_df = _fill_missing_months(
        active_months_df,
        "service_month",
        list(measure_by_event.values()),
        latest_received_timestamp(claims, remits),
    )
    months_after = (month_index("month") - month_index("service_month")).alias(
        "months_after"
    )
    incremental_df = monthly_df.select(
        "service_month", months_after, *measure_by_event.values()
    )
    cumulative_window = Window.partitionBy("service_month").orderBy("months_after")
    cumulative_df = incremental_df.withColumns(
        {
            name: F.sum(name).over(cumulative_window)
            for name in measure_by_event.values()
        }
    )
    return cumulative_df.withColumn(
        "answered_share", F.col("answered_claims") / F.col("claims")
    )


def denial_recovery(classified_df: DataFrame, remits: DataFrame) -> DataFrame:
    """Compute recovery counts, amounts and average days to recover for flagged claims, per payer and cause.

    A case is recovered if the remits dated after its first denial pay at least one cent, net of recoupments.
    """
    group_cols = ["payer_id", "detected_cause"]
    cases_df = materialize(
        classified_df.dropna(subset=["detected_cause", "remit_date"])
        .groupBy(*group_cols, "claim_id")
        .agg(F.min("remit_date").alias("denial_day"))
    )
    payments = remits.filter("paid_amount <> 0").select(
        "claim_id", "remit_id", "remit_date", "paid_amount"
    )
    # Few payments follow a denial, so deduplicate remits after the join rather than before it.
    post_denial_payments = (
        join_skewed(payments, cases_df, "claim_id")
        .withColumn("days", days_between("denial_day", "remit_date"))
        .filter("days > 0")
    )
    recovered_df = (
        deduplicate_remits(
            post_denial_payments, *group_cols, "claim_id", "days", "paid_amount"
        )
        .groupBy(*group_cols, "claim_id")
        .agg(
            sum_cents("paid_amount").alias("cents"),
            F.min(F.when(F.col("paid_amount") > 0, F.col("days"))).alias("days"),
        )
        .filter("cents > 0")
    )
    return (
        cases_df.unionByName(recovered_df, allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(
            F.count("denial_day").alias("cases"),
            F.count("cents").alias("recovered_cases"),
            dollars(coalesce_zero(F.sum("cents"))).alias("recovered_dollars"),
            F.try_divide(F.sum("days"), F.count("days")).alias("avg_days_to_recover"),
        )
    )


def payment_band_check(
    remits: DataFrame, band: tuple[float, float] = PAYMENT_BAND
) -> DataFrame:
    """Count payments below and above the contracted band and sum their dollar variance, per payer and month."""
    payments = deduplicate_remits(
        remits.filter(
            "NOT denial_flag AND billed_amount > 0 AND paid_amount IS NOT NULL"
        ),
        "payer_id",
        "remit_date",
        "paid_amount",
        "billed_amount",
    )
    min_rate, max_rate = (exact_fraction(share) for share in band)
    paid_cents = cents("paid_amount")
    billed_cents = cents("billed_amount")
    # Scale each difference by its rate's denominator to keep it an integer.
    shortfall = billed_cents * min_rate.numerator - paid_cents * min_rate.denominator
    excess = paid_cents * max_rate.denominator - billed_cents * max_rate.numerator
    return payments.groupBy(
        "payer_id", month_start("remit_date").alias("remit_month")
    ).agg(
        F.count("*").alias("payments"),
        F.count_if(shortfall > 0).alias("underpaid"),
        F.count_if(excess > 0).alias("overpaid"),
        (F.sum(F.greatest(shortfall, F.lit(0))) / (100 * min_rate.denominator)).alias(
            "shortfall_dollars"
        ),
        (F.sum(F.greatest(excess, F.lit(0))) / (100 * max_rate.denominator)).alias(
            "excess_dollars"
        ),
    )


def filing_lag_exposure(stg_claims: DataFrame) -> DataFrame:
    """Compute exact submission lag percentiles and late-filed claims and dollars, per payer and department."""
    group_cols = ("payer_id", "department_id", "filing_limit_days")
    lag_col = "submission_lag_days"
    histogram_df = (
        stg_claims.filter(F.isnotnull(lag_col))
        .groupBy(*group_cols, lag_col)
        .agg(F.count("*").alias("rows"), sum_cents("billed_amount").alias("cents"))
    )
    is_late = F.col(lag_col) > F.col("filing_limit_days")
    return histogram_quantiles(
        histogram_df,
        group_cols,
        lag_col,
        "rows",
        {"median_lag_days": 0.5, "p95_lag_days": 0.95},
        F.sum("rows").alias("claims"),
        F.max(lag_col).alias("max_lag_days"),
        coalesce_zero(F.sum(F.when(is_late, F.col("rows")))).alias("late_claims"),
        dollars(coalesce_zero(F.sum(F.when(is_late, F.col("cents"))))).alias(
            "late_dollars"
        ),
    ).select(
        *group_cols,
        "claims",
        "median_lag_days",
        "p95_lag_days",
        "max_lag_days",
        "late_claims",
        "late_dollars",
    )


def remit_lag_quantiles(stg_claims: DataFrame, remits: DataFrame) -> DataFrame:
    """Compute p50, p90 and p99 of the days from submission to remit, per payer and overall (null payer).

    Lags are whole days, so a histogram is exact and smaller than a quantile sketch.
    """
    remit_days_df = remits.select(
        "claim_id", to_day("remit_date").alias("remit_day"), F.lit(1).alias("remits")
    )
    remit_counts_df = preaggregate_hot_keys(remit_days_df, "claim_id", by=["remit_day"])
    payer_histogram_df = (
        join_skewed(
            stg_claims.select("claim_id", "payer_id", "submission_date"),
            remit_counts_df,
            "claim_id",
        )
        .groupBy("payer_id", days_between("submission_date", "remit_day").alias("wait"))
        .agg(F.sum("remits").alias("pairs"))
        .filter("wait IS NOT NULL")
    )
    histogram_df = payer_histogram_df.groupingSets(
        [["payer_id", "wait"], ["wait"]], "payer_id", "wait"
    ).agg(F.sum("pairs").alias("pairs"))
    quantiles = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
    summary_df = histogram_quantiles(
        histogram_df,
        ["payer_id"],
        "wait",
        "pairs",
        quantiles,
        F.sum("pairs").alias("pairs"),
    )
    return summary_df.select("payer_id", "pairs", *quantiles)


def compute_response_curves(claims: DataFrame, remits: DataFrame) -> DataFrame:
    """Estimate the cumulative share of claims that have received a remit, by payer and days since submission.

    Using only answered claims would understate a slow payer's response time. Open claims are therefore
    right-censored: they count in ``waiting_claims`` up to their current age (Kaplan and Meier, 1958).
    """
    first_remits = remits.groupBy("claim_id").agg(
        F.min("received_at").alias("answered")
    )
    submitted_claims = (
        get_latest_claims(claims)
        .filter("submission_date IS NOT NULL")
        .join(first_remits, "claim_id", "left")
    )
    duration_days = days_between(
        "submission_date",
        F.coalesce("answered", latest_received_timestamp(claims, remits)),
    )
    histogram_df = (
        submitted_claims.withColumn("days_waited", F.greatest(duration_days, F.lit(0)))
        .groupBy("payer_id", "days_waited")
        .agg(F.count("*").alias("claims"), F.count("answered").alias("answered_claims"))
    )
    payer_window = Window.partitionBy("payer_id")
    at_risk_count = (
        F.sum("claims")
        .over(payer_window.orderBy(F.desc("days_waited")))
        .alias("waiting_claims")
    )
    events_df = histogram_df.select(
        "payer_id", "days_waited", at_risk_count, "answered_claims"
    ).filter("answered_claims > 0")
    survival_prob = F.product(
        1 - F.col("answered_claims") / F.col("waiting_claims")
    ).over(payer_window.orderBy("days_waited"))
    return events_df.withColumn("answered_share", 1 - survival_prob)


def _fill_missing_months(
    df: DataFrame, key_col: str, measure_cols: list[str], as_of: Column
) -> DataFrame:
    """Zero-fill ``measure_cols`` for missing months, from each key's first month through the ``as_of`` month."""
    next_active_month = F.lead("month").over(
        Window.partitionBy(key_col).orderBy("month")
    )
    gap_end = F.coalesce(
        F.add_months("next_busy", -1), F.greatest("month", month_start(as_of))
    )
    gaps_df = df.withColumn("next_busy", next_active_month).withColumn(
        "quiet", month_index(gap_end) - month_index("month")
    )
    return gaps_df.withColumn("step", F.explode(F.sequence(F.lit(0), "quiet"))).select(
        key_col,
        F.add_months("month", "step").alias("month"),
        *(
            F.when(F.col("step") == 0, F.col(name)).otherwise(0).alias(name)
            for name in measure_cols
        ),
    )


def _age_bucket(age: Column) -> Column:
    bucket = F.when(age.isNull(), "undated")
    first_day = 0
    for last_day in AGE_BUCKET_BOUNDS:
        bucket = bucket.when(age <= last_day, f"{first_day}-{last_day}")
        first_day = last_day + 1
    return bucket.otherwise(f"{first_day}+")
