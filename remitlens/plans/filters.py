"""Prefilter a table to the relevant keys before operations that cost more than a join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitlens.plans.joins import join_skewed

KEY_HASH = "key_hash"


def filter_duplicate_candidates(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return rows with a duplicate ``key``, plus any hash collisions, with the hash added as ``key_hash``.

    Counting by hash aggregates narrow rows map-side, and usually leaves a few percent of the rows.
    """
    hashed = df.withColumn(KEY_HASH, F.xxhash64(*key))
    return join_skewed(
        hashed,
        hashed.groupBy(KEY_HASH).count().filter("count > 1"),
        KEY_HASH,
        "left_semi",
    )
