"""Subtotals for report tables."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitlens.plans.literals import literal_table

GroupingSets = Sequence[Sequence[str]]


def rollup_grouping_sets(*columns: str) -> GroupingSets:
    """Return every prefix of ``columns``, including the empty one for the grand total."""
    return [columns[:size] for size in range(len(columns) + 1)]


def cube_grouping_sets(*columns: str) -> GroupingSets:
    """Return every subset of ``columns``, including the empty one for the grand total."""
    return [
        subset
        for size in range(len(columns) + 1)
        for subset in combinations(columns, size)
    ]


def aggregate_grouping_sets(
    df: DataFrame, grouping_sets: GroupingSets, *aggregates: Column
) -> DataFrame:
    """Aggregate ``df`` by each grouping set; ``by_<column>`` indicates whether a row is grouped by that column.

    Every input row is replicated once per grouping set, so pre-aggregate ``df`` to the finest grain. Unlike
    Spark's built-in rollup, the empty grouping set yields a grand total even for empty input. This requires
    a placeholder row of nulls, so use aggregates that ignore nulls.
    """
    columns = list(
        dict.fromkeys(column for group_cols in grouping_sets for column in group_cols)
    )
    placeholder = literal_table(
        df.sparkSession, [{"_has_rows": False}], "_has_rows boolean"
    )
    padded = df.withColumn("_has_rows", F.lit(True)).unionByName(
        placeholder, allowMissingColumns=True
    )
    is_grand_total = F.grouping_id() == 2 ** len(columns) - 1
    grouped = padded.groupingSets(
        [list(group_cols) for group_cols in grouping_sets], *columns
    ).agg(
        *aggregates,
        *((F.grouping(column) == 0).alias(f"by_{column}") for column in columns),
        (F.bool_or("_has_rows") | is_grand_total).alias("_keep"),
    )
    return grouped.filter("_keep").drop("_keep")
