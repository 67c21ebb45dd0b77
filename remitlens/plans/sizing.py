"""Estimate DataFrame sizes without running a job, and apply size-based broadcast hints."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_LIMIT_BYTES = 8 * 1024**2


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's file-based size estimate for ``df``. An unknown size yields a very large value."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_if_small(
    lookup: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Mark a lookup table for broadcast if it is within the limit; a larger one is shuffled as usual."""
    return F.broadcast(lookup) if estimate_size_bytes(lookup) <= limit_bytes else lookup
