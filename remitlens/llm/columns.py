"""Column expression and naming helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitlens.functions.columns import ColumnOrName, as_column


def text_or_empty(text_col: ColumnOrName) -> Column:
    """Cast ``text_col`` to string, replacing null with the empty string."""
    return F.coalesce(as_column(text_col).cast("string"), F.lit(""))


def sanitize_utf8(text_col: ColumnOrName) -> Column:
    """Apply :func:`text_or_empty` and replace invalid UTF-8 with U+FFFD so Python can decode the result."""
    return F.make_valid_utf8(text_or_empty(text_col))


def hash_uniform(*key_cols: ColumnOrName) -> Column:
    """Hash ``key_cols`` to a uniform value in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*key_cols), 11) / float(2**53)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name.lower() in existing_names:
        base_name += "_"
    return base_name


def all_columns(df: DataFrame) -> list[Column]:
    """Return all columns of ``df``, quoting their names to handle special characters."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in df.columns]


def with_nullable_struct_fields(df: DataFrame, *struct_cols: str) -> DataFrame:
    """Make all fields of ``struct_cols`` nullable, as they may be after a write/read round trip.

    Otherwise, joining to a stored struct key would cast the join key and reshuffle already partitioned rows.
    """
    return df.withColumns(
        {
            name: F.col(name).cast(df.schema[name].dataType.toNullable())
            for name in struct_cols
        }
    )
