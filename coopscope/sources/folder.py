"""Read and write Parquet tables and JSON records on any Hadoop-compatible file system."""

import json
import uuid
from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession

from coopscope.frames import create_local_df
from coopscope.schemas import TABLE_SCHEMAS, get_ddl, get_key_column
from coopscope.session import get_checkpoint_dir

# Minimum compressed input size that justifies the overhead of a task.
_MIN_TASK_BYTES = 128 << 10
# Files of this size have enough row groups for Spark to split them without repartitioning.
_ROW_GROUP_BYTES = 128 << 20


class MissingInputError(FileNotFoundError):
    """Raised when a required table, column or record is missing."""


class StaleInputError(MissingInputError):
    """Raised when a stored input was derived from a different dataset than the one it is used with."""


@dataclass(frozen=True)
class Folder:
    """A data directory that stores table `name` as the Parquet file or directory `name.parquet`.

    Jobs write tables under the names that downstream jobs read, so one job's output directory can be
    the next job's input directory.
    """

    spark: SparkSession
    root: str

    @classmethod
    def for_output(cls, spark: SparkSession, out_dir: str | None) -> Self:
        """Return a folder at `out_dir`, defaulting to a unique path under the checkpoint directory."""
        return cls(
            spark, out_dir or f"{get_checkpoint_dir(spark)}/output-{uuid.uuid4().hex}"
        )

    def path(self, name: str) -> str:
        return f"{str(self.root).rstrip('/')}/{name}"

    def child(self, name: str) -> Self:
        return type(self)(self.spark, self.path(name))

    def exists(self, name: str) -> bool:
        file_system, path = resolve_hadoop_path(self.spark, self.path(name))
        return file_system.exists(path)

    def is_complete(self, name: str) -> bool:
        """Return whether the directory has the `_SUCCESS` marker of a completed Spark write."""
        return self.exists(f"{name}/_SUCCESS")

    def version(self, name: str) -> str | None:
        """Return a fingerprint that changes when a file or directory is rewritten, or None if it does not exist."""
        file_system, path = resolve_hadoop_path(self.spark, self.path(name))
        if not file_system.exists(path):
            return None
        # Object stores have no modification time for directories, so use that of the `_SUCCESS` marker.
        mtime_path = (
            path.suffix("/_SUCCESS")
            if file_system.isDirectory(path) and self.is_complete(name)
            else path
        )
        mtime = file_system.getFileStatus(mtime_path).getModificationTime()
        summary = file_system.getContentSummary(path)
        return f"{summary.getLength()} bytes at {mtime}"

    def entries(self, name: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        file_system, path = resolve_hadoop_path(self.spark, self.path(name))
        if not file_system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def has_table(self, name: str) -> bool:
        return self.exists(f"{name}.parquet")

    def require(self, *names: str) -> None:
        """Validate that the tables exist with all declared columns, since a scan reads missing columns as null."""
        for name in names:
            actual_columns = self.spark.read.parquet(
                self._existing(f"{name}.parquet")
            ).columns
            if missing_columns := [
                column for column in TABLE_SCHEMAS[name] if column not in actual_columns
            ]:
                raise MissingInputError(
                    f"table {name} in {self.root} lacks the columns {', '.join(missing_columns)}"
                )

    def table(self, name: str, *, spread: bool = False) -> DataFrame:
        """Read a table with its declared schema.

        Set `spread` before expensive per-row work. A table with only a few small files, which Spark would
        scan with low parallelism, is then repartitioned across the available cores. Large tables are never shuffled.
        """
        df = self.spark.read.schema(get_ddl(name)).parquet(
            self._existing(f"{name}.parquet")
        )
        num_partitions = choose_scan_partitions(df) if spread else None
        return (
            df.repartition(num_partitions, get_key_column(name))
            if num_partitions
            else df
        )

    def table_or_empty(self, name: str, *, spread: bool = False) -> DataFrame:
        """Like `table`, but return an empty DataFrame if the table does not exist."""
        return (
            self.table(name, spread=spread)
            if self.has_table(name)
            else create_local_df(self.spark, [], get_ddl(name))
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream, repartitioned as in `table` with `spread=True`."""
        reader = self.spark.readStream.schema(get_ddl(name))
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The streaming file source rejects a single-file path but accepts a glob that matches one.
        df = reader.parquet(self.path(f"{{{name}}}.parquet"))
        num_partitions = choose_scan_partitions(self.table(name))
        return (
            df.repartition(num_partitions, get_key_column(name))
            if num_partitions
            else df
        )

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return a DataFrame that reads the written files."""
        path = self.path(f"{name}.parquet")
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        file_system, path = resolve_hadoop_path(self.spark, self._existing(name))
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Overwrite a small UTF-8 file, such as a report."""
        file_system, path = resolve_hadoop_path(self.spark, self.path(name))
        stream = file_system.create(path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_record(self, name: str) -> dict[str, Any]:
        return json.loads(self.read_text(f"{name}.json"))

    def write_record(self, name: str, record: dict[str, Any]) -> None:
        """Overwrite the JSON document `name.json`, such as a model or its scores."""
        self.write_text(
            f"{name}.json", json.dumps(record, indent=2, ensure_ascii=False) + "\n"
        )

    def _existing(self, name: str) -> str:
        if not self.exists(name):
            raise MissingInputError(f"input {name} is missing from {self.root}")
        return self.path(name)


def choose_scan_partitions(df: DataFrame) -> int | None:
    """Return a partition count for a scan of a few small files, or None if Spark's default splits are sufficient."""
    files = df.inputFiles()
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if len(files) >= parallelism:
        return None
    total_bytes = sum(_file_size(df.sparkSession, uri) for uri in files)
    num_partitions = min(parallelism, total_bytes // _MIN_TASK_BYTES)
    return (
        num_partitions
        if num_partitions >= 2 * max(len(files), total_bytes // _ROW_GROUP_BYTES)
        else None
    )


def resolve_hadoop_path(spark: SparkSession, location: Any) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _file_size(spark: SparkSession, uri: str) -> int:
    file_system, path = resolve_hadoop_path(spark, spark._jvm.java.net.URI(uri))
    return file_system.getFileStatus(path).getLen()
