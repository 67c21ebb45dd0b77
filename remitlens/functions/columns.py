"""Helpers for building column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def coalesce_zero(value: ColumnOrName) -> Column:
    """Replace nulls in ``value`` with 0."""
    return F.coalesce(value, F.lit(0))


def is_true(condition: ColumnOrName) -> Column:
    """Return ``condition``, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def translate(key: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Look up ``key`` in ``mapping``, returning null if it is missing."""
    map_col = F.create_map(*(F.lit(item) for pair in mapping.items() for item in pair))
    return F.try_element_at(map_col, as_column(key))


def non_empty_strings(*cols: Column) -> Column:
    """Return an array of the non-null, non-empty strings in ``cols``, preserving order."""
    # Unlike array_compact, array_remove supports whole-stage code generation.
    values = F.array(*(F.coalesce(col, F.lit("")) for col in cols))
    return F.array_remove(values.cast("array<string>"), "")


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, preserving order."""
    return non_empty_strings(
        *(F.when(condition, name) for name, condition in conditions.items())
    )
