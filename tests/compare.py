"""Helpers for comparing Spark results with expected rows, ignoring row order."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from remitlens.queries.catalog import sql_statements
from remitlens.sources.schemas import SCHEMAS

_SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def connect(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir) / f"{table}.parquet"
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def records(df: DataFrame) -> list[dict]:
    """Collect the rows of ``df`` as dictionaries."""
    return df.toArrow().to_pylist()


def sql_records(data_dir, query_name: str) -> list[dict]:
    """Run the named query's SQL in DuckDB and return the rows as dictionaries."""
    result = connect(data_dir).sql(sql_statements()[query_name])
    return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows are equal as multisets. Doubles are compared with a tolerance far below one cent."""
    assert len(actual) == len(expected)
    for left, right in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(left) == list(right)
        assert left == right or all(
            map(_values_equal, left.values(), right.values())
        ), (left, right)


def by_key(df: DataFrame, key_col: str, value_col: str | None = None) -> dict:
    """Index the rows of ``df``, or just their ``value_col``, by ``key_col``, asserting that the keys are unique."""
    rows = records(df)
    indexed = {row[key_col]: row[value_col] if value_col else row for row in rows}
    assert len(indexed) == len(rows)
    return indexed


def assert_matches_sql(df: DataFrame, data_dir, statement: str) -> None:
    """Assert that ``df`` has the same schema and rows as ``statement`` run in DuckDB on the tables in ``data_dir``."""
    result = connect(data_dir).sql(statement)
    assert df.dtypes == [
        (name, _SPARK_TYPES[str(dtype)])
        for name, dtype in zip(result.columns, result.types)
    ]
    assert_same_rows(
        records(df), [dict(zip(result.columns, row)) for row in result.fetchall()]
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-12)
    return left == right


def _sort_key(row: dict) -> list:
    return [
        (value is not None, round(value, 6) if isinstance(value, float) else value)
        for value in row.values()
    ]
