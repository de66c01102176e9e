"""Intermediate tables in the checkpoint directory, and size-aware helpers for joining with them."""

import uuid
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coopscope.session import setting, get_checkpoint_dir
from coopscope.sources.folder import resolve_hadoop_path

MAX_BROADCAST_BYTES = 32 << 20
# Estimated hash table footprint of a row with a few numeric columns.
NARROW_ROW_BYTES = 64

# Keep row groups small: a row may contain megabytes of arrays, and a reader buffers an entire row group.
_PARQUET = {
    "compression": "zstd",
    "parquet.block.size": 4 << 20,
    "parquet.page.size.row.check.min": 1,
}
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _new_table_path(spark: SparkSession) -> str:
    return f"{get_checkpoint_dir(spark)}/table-{uuid.uuid4().hex}"


def _write_and_reload(
    df: DataFrame, path: str, read_session: SparkSession
) -> DataFrame:
    with setting(df.sparkSession, _SHUFFLE_CLEANUP, "true"):
        df.write.options(**_PARQUET).parquet(path)
    return read_session.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write `df` to the checkpoint directory, which survives executor loss, and read it back.

    Unlike a Spark checkpoint, the table is compressed, supports column pruning, and frees upstream shuffle files.
    """
    return _write_and_reload(df, _new_table_path(df.sparkSession), df.sparkSession)


class ScratchTables:
    """Context manager for temporary materialized tables, which are deleted on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._paths: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.discard(*self._paths)

    def store(self, df: DataFrame) -> DataFrame:
        path = _new_table_path(self._spark)
        table = _write_and_reload(df, path, self._spark)
        self._paths[table] = path
        return table

    def discard(self, *tables: DataFrame) -> None:
        """Delete tables created by `store`."""
        for table in tables:
            file_system, path = resolve_hadoop_path(self._spark, self._paths.pop(table))
            file_system.delete(path, True)


def total(table: DataFrame, amount: Column | str) -> int:
    """Return the sum of a column, or 0 for an empty table."""
    return table.agg(F.sum(amount)).first()[0] or 0


def broadcast_if_small(table: DataFrame, payload_bytes: Column | int = 0) -> DataFrame:
    """Add a broadcast hint to a materialized table if its measured size fits. Otherwise leave it for a shuffle join."""
    size_bytes = total(table, F.lit(payload_bytes).cast("long") + NARROW_ROW_BYTES)
    return F.broadcast(table) if size_bytes <= MAX_BROADCAST_BYTES else table


def lookup(
    df: DataFrame,
    table: DataFrame,
    key: str,
    row_bytes: int = NARROW_ROW_BYTES,
    how: str = "inner",
) -> DataFrame:
    """Join with a materialized lookup table that has one row per key, with the key's weight in `df` as `uses`.

    `how` is 'inner' or 'left'. Hot keys are never shuffled. If the table is too large to broadcast, only the keys
    with more than 1 / n of all uses are broadcast, where n is the broadcast row limit; fewer than n keys qualify.
    """
    max_broadcast_rows = max(MAX_BROADCAST_BYTES // row_bytes, 1)
    n_keys, total_uses = table.agg(F.count("*"), F.sum("uses")).first()
    if n_keys <= max_broadcast_rows:
        return df.join(F.broadcast(table), key, how)
    hot_keys = F.broadcast(table.where(F.col("uses") > total_uses / max_broadcast_rows))
    return df.join(hot_keys, key).unionByName(
        df.join(hot_keys, key, "left_anti").join(table, key, how)
    )
