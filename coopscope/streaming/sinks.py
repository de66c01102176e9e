"""Streaming sinks that process all available files and resume from their checkpoint on the next run."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from coopscope.frames import create_local_df
from coopscope.operators.ordering import keep_last
from coopscope.session import checkpoint_rows
from coopscope.sources.folder import Folder
from coopscope.streaming.batch_log import BatchLog, BucketedLog


def run_available_now(writer: DataStreamWriter, out: Folder, name: str) -> None:
    """Run a checkpointed query with the `availableNow` trigger and wait for it to finish."""
    checkpointed_writer = writer.option(
        "checkpointLocation", out.path(f"{name}.checkpoint")
    )
    checkpointed_writer.trigger(availableNow=True).start().awaitTermination()


def append_to_table(stream_df: DataFrame, out: Folder, name: str) -> DataFrame:
    """Append each row exactly once to a Parquet table, and return the whole table."""
    path = out.path(f"{name}.parquet")
    run_available_now(
        stream_df.writeStream.format("parquet").option("path", path), out, name
    )
    return out.spark.read.schema(stream_df.schema).parquet(path)


def append_in_batches(
    stream_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    out: Folder,
    name: str,
) -> DataFrame:
    """Like `append_to_table`, but apply a batch-only transform first. A replayed batch overwrites its own partition."""
    path = out.path(f"{name}.parquet")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        transform(checkpoint_rows(batch_df)).write.mode("overwrite").parquet(
            f"{path}/batch_id={batch_id}"
        )

    run_available_now(stream_df.writeStream.foreachBatch(write_batch), out, name)
    if not out.has_table(name):
        return transform(create_local_df(out.spark, [], stream_df.schema))
    return out.spark.read.parquet(path).drop("batch_id")


def make_latest_batch_merge(
    group_keys: Sequence[str],
) -> Callable[[DataFrame], DataFrame]:
    """Return a rollup merge function that keeps the row from the latest batch for each group."""
    return partial(keep_last, keys=group_keys, order=["batch_id"])


def maintain_rollup(
    stream_df: DataFrame,
    merge: Callable[[DataFrame], DataFrame],
    group_keys: Sequence[str],
    bucket_expr: str,
    aggregates: Sequence[Column],
    out: Folder,
    name: str,
) -> DataFrame:
    """Incrementally maintain an aggregate table over a keyed detail table, and return the aggregates.

    Spark cannot chain streaming aggregations in update mode. Instead, each batch is merged into the detail
    table and the affected buckets are re-aggregated. No other buckets are read.
    `bucket_expr` is an expression over `group_keys` with bounded cardinality.
    """
    detail_log = BucketedLog(out.child(f"{name}_details.log"), merge, bucket_expr)

    def aggregate(df: DataFrame, batch_id: int) -> DataFrame:
        return (
            df.groupBy(*group_keys)
            .agg(*aggregates)
            .withColumn("batch_id", F.expr(f"{batch_id:d}L"))
        )

    rollup_log = BatchLog(
        out.child(f"{name}.log"),
        make_latest_batch_merge(group_keys),
        aggregate(stream_df, 0).schema,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        rollup_log.commit(
            aggregate(detail_log.commit(batch_df, batch_id), batch_id), batch_id
        )

    run_available_now(stream_df.writeStream.foreachBatch(process_batch), out, name)
    return rollup_log.read().drop("batch_id")
