"""The warehouse: a directory of Parquet tables that each run replaces, and the views defined over them."""

import logging
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from remitlens.functions.money import total_dollars
from remitlens.plans.checkpoints import materialize, release
from remitlens.sources import storage
from remitlens.sources.storage import Location

log = logging.getLogger(__name__)

_REFRESH_MARKER = "refreshing"


class UnfinishedRunError(RuntimeError):
    """Raised when the stored tables may be inconsistent because a run is in progress or was interrupted."""


class Warehouse:
    """A collection of named tables under one directory.

    Stored tables persist across sessions. Views are lazy queries; they are also registered with the
    session, so ``spark.sql`` can use them.
    """

    def __init__(self, spark: SparkSession, folder: Location):
        self.spark = spark
        self.folder = str(folder)
        self._status_file = storage.join_path(folder, "_STATUS")
        self._open: dict[str, DataFrame] = {}
        self._drafts: dict[str, storage.PendingTableWrite] = {}
        self._kept: dict[str, tuple[DataFrame, dict[str, DataFrame | None]]] = {}

    def path(self, name: str) -> str:
        """Return the storage path of the table ``name``."""
        return storage.table_path(self.folder, name)

    def store(
        self, name: str, df: DataFrame, amount_col: str | None = None
    ) -> DataFrame:
        """Create or overwrite a stored table and read it back.

        The row count and the dollar total of ``amount_col`` are collected during the write and logged. If the
        write fails, :class:`~remitlens.sources.storage.TableWriteError` is raised and the table is unchanged.
        """
        with self.drafting(name):
            self.prepare(name, df, amount_col)
            return self.publish(name)

    @contextmanager
    def drafting(self, name: str) -> Iterator[None]:
        """Open a pending write to stage a table and publish it later. Unpublished data is discarded on exit."""
        self._drafts[name] = storage.PendingTableWrite(self.spark, self.folder, name)
        try:
            yield
        finally:
            self._drafts.pop(name).close()

    def prepare(self, name: str, df: DataFrame, amount_col: str | None = None) -> None:
        """Stage ``df`` without exposing it to readers and log its control totals (step one of :meth:`store`)."""
        observation = Observation()
        self._drafts[name].write(df.observe(observation, *_totals(amount_col)))
        log.info("stored %s: %s", name, observation.get)

    def publish(self, name: str) -> DataFrame:
        """Replace the table with its staged version (step two of :meth:`store`)."""
        self._open[name] = self._drafts[name].publish()
        return self._open[name]

    def attach(self, name: str, df: DataFrame) -> DataFrame:
        """Register ``df`` as the table ``name`` in this process, without writing it to storage."""
        self._open[name] = df
        return df

    def expose(self, name: str, df: DataFrame) -> DataFrame:
        """Create or replace a view."""
        df.createOrReplaceTempView(name)
        return self.attach(name, df)

    def keep(self, name: str, df: DataFrame, sources: Iterable[str]) -> DataFrame:
        """Materialize an intermediate result of the ``sources`` tables and cache it on this instance for later steps.

        The result is not a warehouse table. It lasts until it is replaced under the same name or the application ends.
        """
        materialized = materialize(df)
        if name in self._kept:
            release(self._kept[name][0])
        self._kept[name] = materialized, {
            source: self._open.get(source) for source in sources
        }
        return materialized

    def kept(self, name: str) -> DataFrame | None:
        """Return the result cached by :meth:`keep`, or ``None`` if it is missing or a source has been replaced."""
        cached, sources = self._kept.get(name, (None, {}))
        return (
            cached
            if all(self._open.get(source) is table for source, table in sources.items())
            else None
        )

    @contextmanager
    def refreshing(self) -> Iterator[None]:
        """Mark the warehouse as refreshing, and so possibly inconsistent, until the block completes successfully."""
        storage.write_text(self.spark, self._status_file, _REFRESH_MARKER)
        yield
        storage.write_text(self.spark, self._status_file, "complete")

    def require_finished_run(self) -> None:
        """Raise :class:`UnfinishedRunError` if a refresh is in progress or was interrupted."""
        if storage.read_text(self.spark, self._status_file) == _REFRESH_MARKER:
            raise UnfinishedRunError(
                f"the last run in {self.folder} did not finish; run it again"
            )

    def tables(self) -> dict[str, DataFrame]:
        """Return all views and committed tables, keyed by name."""
        names = sorted({*self._open, *storage.list_tables(self.spark, self.folder)})
        return {name: self[name] for name in names if name in self}

    def __contains__(self, name: str) -> bool:
        return name in self._open or storage.is_committed(self.spark, self.path(name))

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self:
            raise FileNotFoundError(
                f"warehouse table {name} not found at {self.path(name)}"
            )
        return (
            self._open[name]
            if name in self._open
            else self.spark.read.parquet(self.path(name))
        )


def control_totals(
    tables: Mapping[str, DataFrame], amount_cols: Mapping[str, str] | None = None
) -> DataFrame:
    """Return ``table_name`` and ``row_count`` per table, plus ``dollars`` if ``amount_cols`` maps each to a column."""
    amount_cols = amount_cols or {}
    totals = (
        df.agg(F.lit(name).alias("table_name"), *_totals(amount_cols.get(name)))
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, totals)


def _totals(amount_col: str | None) -> list[Column]:
    row_count = F.count("*").alias("row_count")
    return (
        [row_count, total_dollars(amount_col).alias("dollars")]
        if amount_col
        else [row_count]
    )
