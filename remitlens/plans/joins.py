"""Skew-resistant joins for large tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitlens.plans.key_filter import KeyFilter
from remitlens.plans.literals import literal_table

# Sample fraction and minimum sampled count for a hot key. Qualifying takes a few hundred input rows.
_PROBE_SHARE, _PROBE_HITS = 0.01, 4
_MAX_HOT_KEYS = 10_000


def join_skewed(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Equi-join two large tables so that a hot key is split across many tasks.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle and
    nothing downstream relies on the join's partitioning. An aggregate or a second join on the same key
    silently disables it. Prepending a hash to the join keys forces dedicated shuffles for this join. It also
    speeds up the sort, which otherwise compares whole rows because IDs share a common prefix.

    An inner join may be skewed on either side. In a left, semi or anti join only ``left`` is split, so
    reduce ``right`` to a few rows per key first. If both sides already have few rows per key, a
    plain join is cheaper. Join keys must have the same types on both sides.
    """
    keys = [on] if isinstance(on, str) else list(on)
    right_keys = {name: f"_right_{name}" for name in keys}
    operator = "<=>" if null_safe else "="
    condition = F.expr(
        " AND ".join(f"{name} {operator} {alias}" for name, alias in right_keys.items())
    )
    # Compute the hash inline: as a column it would be shuffled with every row, and it does not compress.
    hashes_match = F.hash(*keys) == F.hash(*right_keys.values())
    return left.join(
        right.withColumnsRenamed(right_keys), hashes_match & condition, how
    ).drop(*right_keys.values())


def join_sparse(
    left: DataFrame, right: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Run a left or anti :func:`join_skewed` where few rows match; a Bloom filter lets most skip the shuffle.

    Both sides are read more than once, so they should be scans or similarly cheap to recompute.
    """
    bloom_filter = KeyFilter.of(right, [key])
    joined = join_skewed(bloom_filter.passed(left), right, key, how)
    return joined.unionByName(bloom_filter.stopped(left), allowMissingColumns=True)


def preaggregate_hot_keys(df: DataFrame, key: str, by: Sequence[str] = ()) -> DataFrame:
    """Sum the rows of each hot string ``key``, grouped by ``by``; leave all other rows unchanged.

    The other columns of ``df`` must be additive. Joining on ``key`` and summing then gives the same result without
    a row explosion for keys that are hot on both sides. Aggregating every key would shuffle the whole table again
    to remove only a few percent of the rows. Hot keys are detected by sampling, which does not affect the totals.
    """
    counts = df.select(key).sample(_PROBE_SHARE, seed=0).dropna().groupBy(key).count()
    top_keys = (
        counts.filter(F.col("count") >= _PROBE_HITS)
        .orderBy(F.desc("count"))
        .limit(_MAX_HOT_KEYS)
        .collect()
    )
    if not top_keys:
        return df
    hot_keys = F.broadcast(
        literal_table(
            df.sparkSession, ({key: row[key]} for row in top_keys), f"{key} string"
        )
    )
    sums = (F.sum(name).alias(name) for name in df.drop(key, *by).columns)
    aggregated = df.join(hot_keys, key, "left_semi").groupBy(key, *by).agg(*sums)
    return df.join(hot_keys, key, "left_anti").unionByName(aggregated)
