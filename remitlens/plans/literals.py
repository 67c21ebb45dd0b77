"""Literal arrays and small literal tables, such as the list of causes or a computed scorecard."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def literal_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal from ``values`` with a single JVM call rather than one per element."""
    return F.from_json(
        F.lit(json.dumps(list(values))), f"array<{element_type}>", {"mode": "FAILFAST"}
    )


def literal_table(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Build a DataFrame from ``rows`` with the DDL ``schema``; missing fields are null.

    The rows are embedded in the query plan, avoiding the Python workers that ``createDataFrame`` would start.
    """
    return spark.range(0, 1, 1, 1).select(
        F.inline(literal_array(rows, f"struct<{schema}>"))
    )
