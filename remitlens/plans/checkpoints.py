"""Materialize intermediate results to shared storage so they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from remitlens.sources.storage import join_path, resolve_hadoop_path, write_parquet

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Directories that this process created for intermediate results.
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_init_lock = threading.Lock()


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in one JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a folder that ends with the process.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_single_machine(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    with _init_lock:
        return f"file:{_get_temp_dir().name}"


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return join_path(get_checkpoint_dir(spark), f"{prefix}-{uuid.uuid4().hex}")


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a checkpoint subdirectory that is deleted when the application exits."""
    path = new_work_dir(spark, prefix)
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch directory and read it back. The files remain until :func:`release` or exit.

    Parquet supports column pruning and has accurate size statistics. ``checkpoint()`` would inherit the
    plan's size estimate, which iterative joins multiply until planning itself takes minutes.
    """
    path = new_scratch_dir(df.sparkSession, "intermediate")
    materialized = write_parquet(df, path)
    _materialized_paths[materialized] = path
    return materialized


def release(*tables: DataFrame) -> None:
    """Delete the files backing :func:`materialize` results. The tables must not be read afterwards."""
    for table in tables:
        file_system, hadoop_path = resolve_hadoop_path(
            table.sparkSession, _materialized_paths.pop(table)
        )
        file_system.delete(hadoop_path, True)
        file_system.cancelDeleteOnExit(hadoop_path)


@contextmanager
def scratch_tables() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a :func:`materialize` wrapper whose tables are released when the block exits, even on error."""
    tables: list[DataFrame] = []

    def materialize_scoped(df: DataFrame) -> DataFrame:
        table = materialize(df)
        tables.append(table)
        return table

    try:
        yield materialize_scoped
    finally:
        release(*tables)


@cache
def _get_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="remitlens-", ignore_cleanup_errors=True)
