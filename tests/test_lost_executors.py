"""Tests that results are unchanged when lost shuffle files and cached partitions are recomputed."""

import pytest

from remitlens.queries.catalog import all_queries, sql_statements
from tests.compare import assert_same_rows, records


def simulate_executor_loss(spark) -> None:
    """Drop all shuffle outputs and cached RDD blocks held by the session's only executor."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs().keySet()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "name", ["duplicate_candidates", "inject_labels", "audit_sample"]
)
def test_row_numbering_and_sampling_are_deterministic_after_executor_loss(
    spark, messy_dir, name
):
    result = all_queries()[name](spark, messy_dir)
    before = records(result)
    simulate_executor_loss(spark)
    assert_same_rows(records(result), before)
