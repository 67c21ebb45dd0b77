"""Reader for the input tables."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from remitlens.plans.concurrency import map_concurrently
from remitlens.sources.schemas import conform_to_schema
from remitlens.sources.storage import Location, exists, table_path


@dataclass(frozen=True)
class Inputs:
    """Read input tables from ``<folder>/<table>.parquet``, unless ``paths`` overrides the location.

    Each table's files are listed once, so all steps of a job see a consistent snapshot as new files arrive.
    Missing ``optional_columns`` are filled with nulls; any other missing column is an error.
    """

    spark: SparkSession
    folder: Location
    paths: Mapping[str, Location] = field(default_factory=dict)
    optional_columns: Collection[str] = ()
    _opened: dict[str, DataFrame] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def path(self, table: str) -> str:
        """Return the expected path of ``table``."""
        return str(self.paths.get(table) or table_path(self.folder, table))

    def locate(self, table: str) -> str:
        """Return the path of ``table``, raising ``FileNotFoundError`` with that path if it does not exist."""
        path = self.path(table)
        if not exists(self.spark, path):
            raise FileNotFoundError(f"input {table} not found at {path}")
        return path

    def read(self, table: str) -> DataFrame:
        """Read all rows of ``table``, conformed to its declared schema."""
        if table not in self._opened:
            path = self.locate(table)
            self._opened[table] = conform_to_schema(
                self.spark.read.parquet(path), table, path, self.optional_columns
            )
        return self._opened[table]

    def read_all(self, *tables: str) -> list[DataFrame]:
        """Read multiple tables, fetching their file listings and Parquet footers concurrently."""
        map_concurrently(
            self.spark,
            self.read,
            [table for table in tables if table not in self._opened],
        )
        return [self.read(table) for table in tables]
