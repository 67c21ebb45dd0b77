"""File stream sources and the base class for streaming jobs that write to tables."""

import json
import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from remitlens.operators.rules import STANDARD_RULES, Rules
from remitlens.plans.checkpoints import is_single_machine
from remitlens.sources import storage
from remitlens.sources.inputs import Inputs
from remitlens.sources.schemas import require_columns, schema_ddl
from remitlens.sources.storage import Location

# A stateful operator sends all of a micro-batch's rows for a key to one task. Capping the micro-batch size
# bounds that task regardless of key skew; files beyond the cap are deferred to the next micro-batch.
MAX_BATCH_BYTES = 8 * 1024**3

# Files can arrive months late, so IDs stay in state indefinitely. RocksDB keeps them off-heap, and changelog
# checkpointing makes the commit cost scale with the micro-batch size rather than the state size.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Otherwise each state store preallocates 4 MB of disk, and every partition has up to six stores.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

# For high-churn state that each micro-batch largely replaces. A changelog, or the 100 versions retained by default,
# would hold every row ever processed; compacted snapshots hold only the rows that are still pending.
TURNOVER_SETTINGS = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false",
    "spark.sql.streaming.stateStore.rocksdb.compactOnCommit": "true",
    "spark.sql.streaming.minBatchesToRetain": "2",
}

# Queries started from different threads must not see each other's temporary session settings.
_start_lock = threading.Lock()


def watch(
    spark: SparkSession,
    path: Location,
    table: str,
    max_batch_bytes: int | None = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream existing and new Parquet files at ``path``, oldest first, using the schema of the input ``table``.

    Files must be moved into place atomically. If ``max_batch_bytes`` is ``None``, a micro-batch reads all new files.
    """
    source = str(path)
    if storage.is_file(spark, source):
        # The file source rejects a single file path, so use a glob pattern that matches it.
        folder, separator, name = source.rpartition("/")
        source = f"{folder}{separator}{{{name}}}"
    # By default a file is skipped if it was last modified over a week before the newest one seen.
    reader = spark.readStream.schema(schema_ddl(table)).option("maxFileAge", "36500d")
    if max_batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return reader.parquet(source)


def read_input_stream(inputs: Inputs, table: str) -> DataFrame:
    """Read an input table as a file stream."""
    return watch(inputs.spark, inputs.locate(table), table)


class StreamJob(ABC):
    """Base class for a streaming job with its own directory and trigger interval.

    With an ``interval`` such as ``"5 minutes"`` the job keeps running. Without one it processes the
    available data and stops, which suits scheduled runs. Jobs that classify claims apply ``rules``.

    A file missing a required column fails the job before its micro-batch updates state; the error names the file.
    Replace the file, or remove it and have it redelivered, then restart the job.
    """

    # The input tables that the job reads as streams, in the same order as the arguments to its ``start`` method.
    feeds: tuple[str, ...]

    def __init__(
        self,
        spark: SparkSession,
        folder: Location,
        interval: str | None = None,
        rules: Rules = STANDARD_RULES,
    ):
        self.spark = spark
        self.folder = folder
        self.interval = interval
        self.rules = rules
        self._checkpoint = storage.join_path(folder, "checkpoint")

    @abstractmethod
    def start_on(self, inputs: Inputs) -> StreamingQuery:
        """Start the query on the files in ``inputs`` with the default parameters."""

    def _start(
        self,
        df: DataFrame,
        mode: str,
        sink: Callable[[int, DataFrame], None],
        overrides: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch to ``sink``, which must skip batch IDs it has already written.

        Session settings take precedence over the job's ``overrides``, which take precedence over ``STATE_SETTINGS``.
        """

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            for source_id, table in enumerate(self.feeds):
                for file in self._files_of_batch(source_id, batch_id):
                    require_columns(
                        storage.parquet_columns(self.spark, file), table, file
                    )
            # State is committed only for the partitions that are computed, so even an already written batch
            # must be fully evaluated. Persisting it also lets ``sink`` reuse it.
            batch.persist()
            try:
                batch.count()
                sink(batch_id, batch)
            finally:
                batch.unpersist()

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            df.writeStream.outputMode(mode).trigger(**trigger).foreachBatch(write_batch)
        )
        settings = {**STATE_SETTINGS, **(overrides or {})}
        if is_single_machine(self.spark):
            # Each partition opens its own state stores, and streaming queries never coalesce small partitions.
            settings["spark.sql.shuffle.partitions"] = str(
                self.spark.sparkContext.defaultParallelism
            )
        with _start_lock, _with_default_settings(self.spark, settings):
            return writer.option("checkpointLocation", self._checkpoint).start()

    def _files_of_batch(self, source_id: int, batch_id: int) -> Iterator[str]:
        """Yield one source's files for a micro-batch from the checkpoint logs, skipping any that no longer exist."""

        def read_log(*parts: str) -> list:
            text = (
                storage.read_text(
                    self.spark, storage.join_path(self._checkpoint, *parts)
                )
                or ""
            )
            return [
                json.loads(line) if line.startswith("{") else {}
                for line in text.splitlines()[1:]
            ]

        def get_log_offset(batch: int) -> int:
            # The first entry is the batch metadata, followed by one offset per source.
            return (
                read_log("offsets", str(batch))[1 + source_id].get("logOffset", -1)
                if batch >= 0
                else -1
            )

        for offset in range(
            get_log_offset(batch_id - 1) + 1, get_log_offset(batch_id) + 1
        ):
            entries = read_log("sources", str(source_id), str(offset)) or read_log(
                "sources", str(source_id), f"{offset}.compact"
            )
            paths = (
                unquote(entry["path"])
                for entry in entries
                if entry["batchId"] == offset
            )
            yield from (path for path in paths if storage.exists(self.spark, path))


@contextmanager
def _with_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the ``settings`` that are unset in the session. A query keeps those it was started with."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
