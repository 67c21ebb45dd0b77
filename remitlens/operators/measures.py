"""Report measures, aggregated by any combination of dimensions.

The denial fact table and the flagged denials share dimensions but are never joined at row level. The
measures and the scorer read both through one *combined facts* DataFrame, in which a row counts as a
denial if ``is_denial`` is true, and as preventable if it has a ``detected_cause``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitlens.functions.dates import month_start
from remitlens.functions.money import dollars, sum_cents
from remitlens.operators.rules import CAUSES
from remitlens.plans.subtotals import cube_grouping_sets, aggregate_grouping_sets

CAUSE = "detected_cause"
PERIODS = ("month", "quarter", "year")

_STORED_DIMENSIONS = (
    "payer_id",
    "payer_name",
    "department_id",
    "department_name",
    "service_date",
)
DIMENSIONS = (*_STORED_DIMENSIONS, *(f"service_{period}" for period in PERIODS), CAUSE)


def facts_from_classified(classified_df: DataFrame) -> DataFrame:
    """Build the combined facts from classified denials; a flagged row counts as both denied and preventable."""
    return _select_fact_columns(classified_df, F.col(CAUSE), is_denial=True)


def union_fact_tables(denials: DataFrame, detected_leakage: DataFrame) -> DataFrame:
    """Build the combined facts by unioning the stored denial and detected leakage tables."""
    return _select_fact_columns(
        denials, F.lit(None).cast("string"), is_denial=True
    ).unionByName(_select_fact_columns(detected_leakage, F.col(CAUSE), is_denial=False))


def denial_measures(
    facts: DataFrame,
    by: Sequence[str] = (),
    where: Column | str | None = None,
    causes: Sequence[str] = CAUSES,
) -> DataFrame:
    """Compute denied and preventable claims and dollars, and the preventable share, grouped by ``by``.

    ``where`` filters both facts on payer, department or date. Only flagged denials have a cause, so
    ``causes`` and grouping by ``detected_cause`` affect only the preventable measures. Grouping by cause
    gives each group one row per cause, all with the same denied measures. A measure with no rows is null.
    """
    unknown_dims = [name for name in by if name not in DIMENSIONS]
    if unknown_dims:
        raise ValueError(
            f"cannot slice by {', '.join(unknown_dims)}; choose from {', '.join(DIMENSIONS)}"
        )
    shared_dims = [name for name in by if name != CAUSE]
    grouped = (facts if where is None else facts.filter(where)).groupBy(*shared_dims)
    denied_aggs = _count_and_amount_aggs("denied", F.col("is_denial"))
    if CAUSE not in by:
        return grouped.agg(
            *denied_aggs,
            *_count_and_amount_aggs("preventable", F.col(CAUSE).isin(*causes)),
        ).select(*by, *_measure_columns())
    cause_aggs = (
        F.struct(
            F.lit(c).alias(CAUSE),
            *_count_and_amount_aggs("preventable", F.col(CAUSE) == c),
        )
        for c in causes
    )
    totals_df = grouped.agg(*denied_aggs, F.array(*cause_aggs).alias("per_cause"))
    return totals_df.select("*", F.inline("per_cause")).select(*by, *_measure_columns())


def denial_measure_cube(facts: DataFrame) -> DataFrame:
    """Compute the denial measures for every combination of the payer, department and month dimensions."""
    dim_flags = {
        "payer_id": "by_payer",
        "department_id": "by_department",
        "service_month": "by_month",
    }
    totals_df = aggregate_denials(facts, *dim_flags)
    sum_aggs = (
        F.sum(name).alias(name) for name in totals_df.columns if name not in dim_flags
    )
    flag_cols = (
        F.col(f"by_{column}").alias(flag) for column, flag in dim_flags.items()
    )
    return aggregate_grouping_sets(
        totals_df, cube_grouping_sets(*dim_flags), *sum_aggs
    ).select(*flag_cols, *dim_flags, *_measure_columns())


def aggregate_denials(facts: DataFrame, *by: str) -> DataFrame:
    """Aggregate additive denied and preventable claim counts and cents per group; null if no rows match."""
    return facts.groupBy(*by).agg(
        *_count_and_amount_aggs("denied", F.col("is_denial")),
        *_count_and_amount_aggs("preventable", F.isnotnull(CAUSE)),
    )


def kpi_measures(mart: DataFrame, by: Sequence[str] = ("quarter", "year")) -> DataFrame:
    """Roll up the monthly mart to each period in ``by`` and to a grand total.

    Rates are ratios of sums, not means of monthly rates. Undated claims count in the total only. Time
    is the mart's only dimension, so any other raises ``ValueError``.
    """
    unknown_periods = [name for name in by if name not in PERIODS]
    if unknown_periods:
        raise ValueError(
            f"the monthly mart cannot be sliced by {', '.join(unknown_periods)}; only by {PERIODS}"
        )
    periods_df = mart.withColumns(
        {period: F.trunc("service_month", period) for period in PERIODS}
    )
    totals_df = aggregate_grouping_sets(
        periods_df,
        [[], *([period] for period in PERIODS)],
        F.sum("total_claims").alias("total_claims"),
        F.sum("denied_claims").alias("denied_claims"),
        *(
            sum_cents(f"{name}_dollars").alias(name)
            for name in ("billed", "paid", "denied")
        ),
    )
    grain = F.coalesce(
        *(F.when(F.col(f"by_{period}"), period) for period in PERIODS), F.lit("total")
    )
    period_start = F.coalesce(*PERIODS)
    return totals_df.filter(
        (grain == "total") | (grain.isin(*by) & period_start.isNotNull())
    ).select(
        grain.alias("grain"),
        period_start.alias("period_start"),
        "total_claims",
        "denied_claims",
        *(
            dollars(name).alias(f"{name}_dollars")
            for name in ("billed", "paid", "denied")
        ),
        *claim_rates("denied_claims", "total_claims"),
        F.try_divide("paid", F.col("billed") - F.col("denied")).alias(
            "net_collection_proxy"
        ),
    )


def claim_rates(denied_col: str, total_col: str) -> list[Column]:
    """Return ``denial_rate`` and its complement ``first_pass_yield``; both are null if there are no claims."""
    denial_rate = F.try_divide(denied_col, total_col)
    return [
        denial_rate.alias("denial_rate"),
        (1 - denial_rate).alias("first_pass_yield"),
    ]


def _select_fact_columns(df: DataFrame, cause: Column, is_denial: bool) -> DataFrame:
    return df.select(
        "claim_id",
        *_STORED_DIMENSIONS,
        month_start("service_date").alias("service_month"),
        F.trunc("service_date", "quarter").alias("service_quarter"),
        F.trunc("service_date", "year").alias("service_year"),
        "denied_amount",
        cause.alias(CAUSE),
        F.lit(is_denial).alias("is_denial"),
    )


def _count_and_amount_aggs(prefix: str, condition: Column) -> list[Column]:
    return [
        F.sum(F.when(condition, 1)).alias(f"{prefix}_claims"),
        sum_cents("denied_amount", condition).alias(f"{prefix}_cents"),
    ]


def _measure_columns() -> list[Column | str]:
    return [
        "denied_claims",
        dollars("denied_cents").alias("denied_dollars"),
        "preventable_claims",
        dollars("preventable_cents").alias("preventable_dollars"),
        F.try_divide("preventable_cents", "denied_cents").alias("preventable_share"),
    ]
