"""File and table I/O on any Hadoop-compatible file system: local disk, HDFS or an object store."""

import uuid
from collections.abc import Sequence
from contextlib import closing
from datetime import UTC, datetime
from os import PathLike

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

Location = str | PathLike

TABLE_SUFFIX = ".parquet"

# Spark writes this file last, so a directory without it is an incomplete write.
_COMMIT_MARKER = "_SUCCESS"

# Used unless the session sets a codec. Claims data is about a third smaller than with Spark's default.
_COMPRESSION_CODEC = "zstd"

# Subdirectories next to the tables, holding in-progress writes and replaced versions respectively.
STAGING, RETIRED = "_staging", "_retired"


class TableWriteError(RuntimeError):
    """Raised when a table cannot be replaced. Its previous version remains readable."""

    def __init__(self, table: str, folder: Location):
        super().__init__(
            f"table {table} in {folder} could not be written; its previous version is unchanged"
        )
        self.table = table


def join_path(folder: Location, *parts: str) -> str:
    """Append the path segments ``parts`` to ``folder``."""
    return "/".join([str(folder).rstrip("/"), *parts])


def table_path(folder: Location, table: str) -> str:
    """Return the path of ``table`` in ``folder``, which may be a single Parquet file or a directory."""
    return join_path(folder, table + TABLE_SUFFIX)


def exists(spark: SparkSession, path: Location) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: Location) -> bool:
    """Return whether ``path`` is a single file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).isFile()
    )


def qualify_path(spark: SparkSession, path: Location) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def is_same_location(spark: SparkSession, first: Location, second: Location) -> bool:
    """Return whether two paths have the same fully qualified form."""
    return qualify_path(spark, first) == qualify_path(spark, second)


def move(spark: SparkSession, source: Location, target: Location) -> None:
    """Rename a file or directory. ``target`` must not already exist."""
    (file_system, source_path), (_, target_path) = resolve_hadoop_path(
        spark, source
    ), resolve_hadoop_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"{source} could not be moved to {target}")


def list_tables(spark: SparkSession, folder: Location) -> list[str]:
    """Return the sorted table names in ``folder``, or an empty list if it does not exist."""
    names = (
        status.getPath().getName()
        for status in _glob_status(spark, table_path(folder, "*"))
    )
    return sorted(name.removesuffix(TABLE_SUFFIX) for name in names)


def is_committed(spark: SparkSession, path: Location) -> bool:
    """Return whether a :func:`write_parquet` to ``path`` has been committed."""
    return exists(spark, join_path(path, _COMMIT_MARKER))


def list_committed_subdirs(spark: SparkSession, folder: Location) -> list[str]:
    """Return the names of the subdirectories of ``folder`` that contain a commit marker."""
    markers = _glob_status(spark, join_path(folder, "*", _COMMIT_MARKER))
    return [marker.getPath().getParent().getName() for marker in markers]


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer that overwrites any existing or partial output and writes a commit marker."""
    options = {
        "partitionOverwriteMode": "static",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    }
    codec = (
        df.sparkSession.conf.get("spark.sql.parquet.compression.codec", None)
        or _COMPRESSION_CODEC
    )
    return (
        df.write.format("parquet")
        .mode("overwrite")
        .options(compression=codec, **options)
    )


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back. The path must have no active readers."""
    parquet_writer(df).save(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class PendingTableWrite:
    """A staged write of a new table version. The current version stays readable until the new one is published.

    :meth:`write` and :meth:`publish` raise :class:`TableWriteError` on failure. Closing discards unpublished data.
    """

    def __init__(self, spark: SparkSession, folder: Location, table: str):
        self.spark = spark
        self.folder = folder
        self.table = table
        version = f"{table}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        self._staged = join_path(folder, STAGING, version)
        self._retired = join_path(folder, RETIRED, version)
        self._schema: StructType | None = None

    def write(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Write ``df`` to the staging directory."""
        try:
            parquet_writer(df).save(
                self._staged, partitionBy=list(partition_by) or None
            )
        except Exception as error:
            raise TableWriteError(self.table, self.folder) from error
        self._schema = df.schema

    def publish(self) -> DataFrame:
        """Swap in the staged version using two renames and return the published table.

        The previous version is kept under ``_retired`` for rollback until the storage retention policy expires it.
        """
        if self._schema is None:
            raise TableWriteError(self.table, self.folder)
        spark = self.spark
        path = table_path(self.folder, self.table)
        try:
            if exists(spark, path):
                move(spark, path, self._retired)
            move(spark, self._staged, path)
        except Exception as error:
            if exists(spark, self._retired):
                move(spark, self._retired, path)
            raise TableWriteError(self.table, self.folder) from error
        return spark.read.schema(self._schema).parquet(path)

    def close(self) -> None:
        """Delete any data this write staged but did not publish."""
        file_system, staging_path = resolve_hadoop_path(self.spark, self._staged)
        file_system.delete(staging_path, True)


def write_table(
    df: DataFrame, folder: Location, table: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Create or replace ``table`` in ``folder`` using a :class:`PendingTableWrite`, and read it back."""
    with closing(PendingTableWrite(df.sparkSession, folder, table)) as pending_write:
        pending_write.write(df, partition_by)
        published = pending_write.publish()
    return published.select(*df.columns) if partition_by else published


def parquet_columns(spark: SparkSession, file: Location) -> list[str]:
    """Read the column names from a Parquet file's footer. Unlike ``spark.read``, this triggers no Spark job."""
    parquet = spark._jvm.org.apache.parquet.hadoop
    input_file = parquet.util.HadoopInputFile.fromPath(
        resolve_hadoop_path(spark, file)[1], spark._jsc.hadoopConfiguration()
    )
    with closing(parquet.ParquetFileReader.open(input_file)) as reader:
        return [
            field.getName()
            for field in reader.getFileMetaData().getSchema().getFields()
        ]


def write_text(spark: SparkSession, path: Location, text: str) -> None:
    """Create or overwrite a small text file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: Location) -> str | None:
    """Return the contents of a small text file, or ``None`` if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def resolve_hadoop_path(spark: SparkSession, path: Location):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _glob_status(spark: SparkSession, pattern: str) -> list:
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return list(file_system.globStatus(hadoop_path) or ())
