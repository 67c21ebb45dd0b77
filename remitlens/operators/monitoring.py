"""Trend metrics and alerts. Windows run over one row per period or payer, regardless of input size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remitlens.functions.columns import is_true, coalesce_zero
from remitlens.functions.dates import to_day, month_index
from remitlens.functions.money import cents, dollars
from remitlens.functions.ratios import decimal_product, share_margin
from remitlens.operators.deliveries import deduplicate_remits
from remitlens.operators.kpis import compute_remit_measures
from remitlens.operators.measures import aggregate_denials
from remitlens.plans.joins import join_skewed
from remitlens.plans.sizing import broadcast_if_small


def rule_coverage_alert(facts: DataFrame, threshold: float = 0.20) -> DataFrame:
    """Compute the share of denied dollars not classified by any rule, per service month.

    ``alert`` is set when the share exceeds ``threshold`` for two consecutive calendar months, which
    indicates that the rules no longer cover what payers deny.
    """
    denied_cents = coalesce_zero("denied_cents")
    unclassified_cents = denied_cents - coalesce_zero("preventable_cents")
    monthly_df = (
        aggregate_denials(facts, "service_month")
        .filter("service_month IS NOT NULL")
        .select(
            "service_month",
            dollars(denied_cents).alias("denied_dollars"),
            dollars(unclassified_cents).alias("unclassified_dollars"),
            F.when(
                denied_cents > 0, F.try_divide(unclassified_cents, denied_cents)
            ).alias("unclassified_share"),
            (
                (denied_cents > 0)
                & (share_margin(unclassified_cents, denied_cents, threshold) > 0)
            ).alias("over_limit"),
        )
    )
    return _alert_on_consecutive_months(monthly_df, "over_limit")


def leakage_growth_alert(mart: DataFrame, facts: DataFrame) -> DataFrame:
    """Compute month-over-month growth in billed and preventable dollars, per service month.

    ``alert`` is set when preventable dollars grow faster for two consecutive calendar months.
    """
    monthly_df = (
        mart.filter("service_month IS NOT NULL")
        .join(aggregate_denials(facts, "service_month"), "service_month", "left")
        .select(
            "service_month",
            coalesce_zero(cents("billed_dollars")).alias("billed"),
            coalesce_zero("preventable_cents").alias("preventable"),
        )
    )
    measures = ("billed", "preventable")
    lagged_df = monthly_df.withColumns(
        {
            f"{m}_base": _previous_month_value(F.when(F.col(m) > 0, F.col(m)))
            for m in measures
        }
    )
    grows_faster = decimal_product("preventable", "billed_base") > decimal_product(
        "billed", "preventable_base"
    )
    growth_df = lagged_df.select(
        "service_month",
        *(dollars(m).alias(f"{m}_dollars") for m in measures),
        *(
            ((F.col(m) - F.col(f"{m}_base")) / F.col(f"{m}_base")).alias(f"{m}_growth")
            for m in measures
        ),
        is_true(grows_faster).alias("grows_faster"),
    )
    return _alert_on_consecutive_months(growth_df, "grows_faster")


def denial_spikes(
    remits: DataFrame,
    payers: DataFrame,
    lookback_days: int = 28,
    spike_factor: int = 2,
    min_denials: int = 3,
) -> DataFrame:
    """Count remits and denials per known payer and remit day, with totals for the preceding ``lookback_days``.

    A spike is a day with at least ``min_denials`` and a denial rate over ``spike_factor`` times the lookback rate.
    """
    valid_remits = remits.filter("remit_date IS NOT NULL").join(
        broadcast_if_small(payers), "payer_id", "left_semi"
    )
    daily_df = (
        deduplicate_remits(valid_remits, "payer_id", "remit_date", "denial_flag")
        .groupBy("payer_id", to_day("remit_date").alias("remit_day"))
        .agg(F.count("*").alias("remits"), F.count_if("denial_flag").alias("denials"))
    )
    lookback_window = (
        Window.partitionBy("payer_id")
        .orderBy(F.unix_date("remit_day"))
        .rangeBetween(-lookback_days, -1)
    )
    rolling_df = daily_df.withColumns(
        {
            f"prior_{n}": coalesce_zero(F.sum(n).over(lookback_window))
            for n in ("remits", "denials")
        }
    )
    exceeds_threshold = decimal_product("denials", "prior_remits") > decimal_product(
        F.col("prior_denials") * spike_factor, "remits"
    )
    return rolling_df.withColumn(
        "is_spike", (F.col("denials") >= min_denials) & exceeds_threshold
    )


def denial_rate_bridge(
    stg_claims: DataFrame, remits: DataFrame, by: str = "payer_id"
) -> DataFrame:
    """Decompose the quarterly change in the mart's denial rate into two effects per ``by`` group (Kitagawa, 1955).

    ``mix_effect`` comes from the group's share of claims, and ``rate_effect`` from its own denial rate.
    A quarter's effects sum to the total change. A quarter is omitted if the previous one has no data.
    """
    claims = stg_claims.select(
        "claim_id", by, F.trunc("service_date", "quarter").alias("after")
    )
    quarterly_df = (
        join_skewed(
            claims.filter("after IS NOT NULL"),
            compute_remit_measures(remits),
            "claim_id",
        )
        .groupBy(by, "after")
        .agg(
            F.sum("remits").alias("pairs"),
            (F.sum("denials") / F.sum("remits")).alias("rate"),
        )
        .withColumn(
            "share", F.col("pairs") / F.sum("pairs").over(Window.partitionBy("after"))
        )
        .withColumn("before", F.add_months("after", 3))
    )
    # Each row supplies the "after" values for its own quarter and the "before" values for the next.
    sides = ["before", "after"]
    grouped = quarterly_df.unpivot(
        [by, "share", "rate"], sides, "side", "service_quarter"
    ).groupBy("service_quarter", by)
    pivot_keys = ((name, side) for name in ("share", "rate") for side in sides)
    pivoted_df = grouped.agg(
        *(
            F.max(F.when(F.col("side") == s, F.col(name))).alias(f"{name}_{s}")
            for name, s in pivot_keys
        )
    )

    quarter_window = Window.partitionBy("service_quarter")
    has_both_quarters = (
        F.least(*(F.count(f"share_{side}").over(quarter_window) for side in sides)) > 0
    )
    comparable_df = (
        pivoted_df.withColumn("is_compared", has_both_quarters)
        .filter("is_compared")
        .drop("is_compared")
    )
    mean_rate_sql = "coalesce((rate_before + rate_after) / 2, rate_before, rate_after)"
    return comparable_df.fillna(0, ["share_before", "share_after"]).selectExpr(
        "*",
        f"(share_after - share_before) * {mean_rate_sql} AS mix_effect",
        "coalesce(rate_after - rate_before, 0) * (share_before + share_after) / 2 AS rate_effect",
    )


def _previous_month_value(value: Column) -> Column:
    """Return ``value`` for the previous calendar month, or null if that month has no row."""
    return F.first(value).over(
        Window.orderBy(month_index("service_month")).rangeBetween(-1, -1)
    )


def _alert_on_consecutive_months(monthly_df: DataFrame, flag_col: str) -> DataFrame:
    return monthly_df.withColumn(
        "alert", is_true(F.col(flag_col) & _previous_month_value(F.col(flag_col)))
    )
