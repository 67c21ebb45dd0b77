"""Spark session setup for the CLI. Library functions work with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Let AQE split skewed join partitions and prefer shuffled hash join to sort-merge join when partitions are small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Allow smaller input splits: even a few megabytes of compressed claims benefit from multiple cores.
    "spark.sql.files.openCostInBytes": "1m",
    # pandas writes nanosecond timestamps, which Spark reads only as integers; the readers convert them.
    "spark.sql.legacy.parquet.nanosAsLong": "true",
    # Pipeline steps share much of their generated code; maximize codegen cache hits to avoid recompiling it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # A run builds many expressions, so avoid the overhead of capturing a Python call site for each.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``.

    Omit ``master`` when running under ``spark-submit``, which supplies it.
    """
    builder = SparkSession.builder.appName("remitlens")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
