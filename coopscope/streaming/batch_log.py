"""Merge-on-read keyed tables that a stream can update without a full rewrite in every micro-batch."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from coopscope.frames import create_local_df
from coopscope.sources.folder import Folder, MissingInputError

# Number of batches between full snapshots, which bounds the number of folders that a read opens.
SNAPSHOT_INTERVAL = 16


@dataclass(frozen=True)
class BatchLog:
    """A merge-on-read change log with one Parquet folder per micro-batch.

    `merge` reduces rows to one per key. It must be associative: merging partial results must give the same
    output as merging all rows at once. Readers may omit `schema` once a batch has been written.
    """

    folder: Folder
    merge: Callable[[DataFrame], DataFrame]
    schema: StructType | None = None
    snapshot_interval: int = SNAPSHOT_INTERVAL

    def commit(self, df: DataFrame, batch_id: int) -> None:
        """Commit a batch idempotently. A committed batch that is replayed after a restart is skipped."""
        if self._has(batch_id):
            return
        if batch_id > 0 and batch_id % self.snapshot_interval == 0:
            df = self.read().unionByName(df)
        self.folder.write_table(self._name(batch_id), self.merge(df))

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        batch_ids = self._live_batches()
        df = self._scan(batch_ids)
        return self.merge(df) if len(batch_ids) > 1 else df

    def _live_batches(self) -> range:
        """Return the batch ids from the latest snapshot through the last committed batch."""
        written_ids = (
            int(entry.partition(".")[0]) for entry in reversed(self.folder.entries(""))
        )
        last_id = next(filter(self._has, written_ids), None)
        return (
            range(0)
            if last_id is None
            else range(last_id - last_id % self.snapshot_interval, last_id + 1)
        )

    def _scan(self, batch_ids: range) -> DataFrame:
        spark = self.folder.spark
        if batch_ids:
            reader = spark.read.schema(self.schema) if self.schema else spark.read
            return reader.parquet(
                *(
                    self.folder.path(f"{self._name(batch_id)}.parquet")
                    for batch_id in batch_ids
                )
            )
        if self.schema is None:
            raise MissingInputError(f"no stream has written to {self.folder.root}")
        return create_local_df(spark, [], self.schema)

    def _has(self, batch_id: int) -> bool:
        return self.folder.is_complete(f"{self._name(batch_id)}.parquet")

    @staticmethod
    def _name(batch_id: int) -> str:
        return f"{batch_id:012d}"


@dataclass(frozen=True)
class BucketedLog:
    """Like `BatchLog`, but partitioned by an integer expression over the key, so a batch reads only affected buckets.

    A per-batch manifest maps each bucket to the batches that hold its rows. A bucket is compacted at `max_parts` batches.
    """

    folder: Folder
    merge: Callable[[DataFrame], DataFrame]
    bucket: str
    max_parts: int = SNAPSHOT_INTERVAL

    def commit(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Commit a batch and return all rows in the affected buckets. A replayed batch overwrites its earlier output."""
        manifest = self.folder.read_record(f"{batch_id - 1:012d}") if batch_id else {}

        def read_buckets(buckets: Iterable[str]) -> DataFrame:
            paths = [
                self.folder.path(f"{part:012d}.parquet/{bucket}")
                for bucket in buckets
                for part in manifest[bucket]
            ]
            spark = self.folder.spark
            return (
                spark.read.schema(df.schema).parquet(*paths)
                if paths
                else create_local_df(spark, [], df.schema)
            )

        name = f"{batch_id:012d}"
        to_compact = [
            bucket
            for bucket, batch_ids in manifest.items()
            if len(batch_ids) >= self.max_parts
        ]
        changes_df = self.merge(df.unionByName(read_buckets(to_compact))).selectExpr(
            "*", f"{self.bucket} AS bucket"
        )
        changes_df.hint("rebalance", "bucket").write.parquet(
            self.folder.path(f"{name}.parquet"), "overwrite", "bucket"
        )
        affected = [
            entry
            for entry in self.folder.entries(f"{name}.parquet")
            if entry.startswith("bucket=")
        ]
        manifest |= {
            bucket: [
                *([] if bucket in to_compact else manifest.get(bucket, [])),
                batch_id,
            ]
            for bucket in affected
        }
        self.folder.write_record(name, manifest)
        return (
            self.merge(read_buckets(affected)) if batch_id else read_buckets(affected)
        )
