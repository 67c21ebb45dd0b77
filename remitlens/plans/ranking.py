"""Ranks, running totals and quantiles that never sort a whole group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remitlens.functions.columns import ColumnOrName, coalesce_zero
from remitlens.functions.ratios import share_margin
from remitlens.plans.checkpoints import materialize

_BUCKETS_PER_PARTITION = 16


def top_n_per_key(
    df: DataFrame,
    key: Sequence[ColumnOrName],
    order: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so a hot key shuffles ``n`` rows per input partition.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    )
    return ranked.filter(F.col(rank_col) <= n)


def first_per_key(
    df: DataFrame, key: Sequence[ColumnOrName], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key according to ``order``."""
    return top_n_per_key(df, key, order, 1, "_rank").drop("_rank")


def global_top_n(
    df: DataFrame, order: Sequence[ColumnOrName], n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows in order, numbered from 1 in a leading ``rank_col`` column.

    Each partition keeps its local top ``n``; only the global top ``n`` rows are numbered.
    """
    top_rows = df.orderBy(*order).limit(n)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order)).alias(rank_col), "*"
    )


def with_running_totals(
    df: DataFrame,
    totals: Mapping[str, Column],
    order: Sequence[ColumnOrName],
    key: Sequence[str] = (),
) -> DataFrame:
    """Add a running sum for each of ``totals``, including the current row, within each non-null key.

    Rows are split into range partitions of similar size, so a hot key spans several. Each partition computes
    a local running sum, offset by the totals of the preceding partitions. ``order`` must have no ties.
    """
    # Range boundaries vary between evaluations, so materialize the partitions before reading them twice.
    partitioned = materialize(
        df.repartitionByRange(*key, *order).withColumn("_slice", F.spark_partition_id())
    )
    partition_cols = [*key, "_slice"]
    offset_cols = {name: f"_carried_{name}" for name in totals}

    offset_window = (
        Window.partitionBy(*key)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*partition_cols)
        .agg(*(F.sum(value).alias(name) for name, value in totals.items()))
        .select(
            *partition_cols,
            *(
                F.sum(name).over(offset_window).alias(offset_cols[name])
                for name in totals
            ),
        )
        .dropna(how="all", subset=list(offset_cols.values()))
    )

    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running = {
        name: coalesce_zero(offset_cols[name]) + F.sum(value).over(window)
        for name, value in totals.items()
    }
    # Only a partition's first key can continue from an earlier one, so at most one row per partition is broadcast.
    joined = partitioned.join(F.broadcast(offsets), partition_cols, "left")
    return joined.withColumns(running).select(*df.columns, *totals)


def with_random_position(
    df: DataFrame, random_bits: Column, tie_breaker: str
) -> DataFrame:
    """Number the rows by the 64-bit ``random_bits``, adding ``position`` from 1 to ``population``.

    The leading bits distribute rows evenly into buckets. Each bucket is numbered independently, offset by
    the row count of the preceding buckets; the offset table has a few rows per shuffle partition.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_bits = (num_partitions * _BUCKETS_PER_PARTITION).bit_length()
    bucketed = df.withColumn("_bucket", F.shiftright(random_bits, 64 - bucket_bits))
    bucket_window = Window.orderBy("_bucket")
    full_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        bucketed.groupBy("_bucket")
        .count()
        .select(
            "_bucket",
            (F.sum("count").over(bucket_window) - F.col("count")).alias("_before"),
            F.sum("count").over(full_window).alias("population"),
        )
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("_bucket").orderBy(random_bits, tie_breaker)
    )
    return bucketed.join(F.broadcast(offsets), "_bucket").select(
        *df.columns, (F.col("_before") + rank_in_bucket).alias("position"), "population"
    )


def histogram_quantiles(
    histogram: DataFrame,
    key: Sequence[str],
    value_col: str,
    weight_col: str,
    quantiles: Mapping[str, float],
    *aggregates: Column,
) -> DataFrame:
    """Compute exact quantiles of ``value_col`` and any additional ``aggregates`` per key.

    ``histogram`` has one row per key and distinct value, so only those are sorted, not the rows counted in
    ``weight_col``. Quantile q is the smallest value whose cumulative share of the weight is at least q.
    """
    key_window = Window.partitionBy(*key)
    cumulative = histogram.withColumns(
        {
            "_reached": F.sum(weight_col).over(key_window.orderBy(value_col)),
            "_all": F.sum(weight_col).over(key_window),
        }
    )
    quantile_exprs = (
        F.min(
            F.when(share_margin("_reached", "_all", probability) >= 0, F.col(value_col))
        ).alias(name)
        for name, probability in quantiles.items()
    )
    return cumulative.groupBy(*key).agg(*quantile_exprs, *aggregates)
