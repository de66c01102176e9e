"""Tests that streaming jobs match batch results regardless of input batching, ordering, restarts and replays."""

import random
from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from coopscope.functions.sql import named_columns
from coopscope.settings import Settings
from coopscope.sources.folder import Folder, MissingInputError
from coopscope.streaming import jobs, jobs_sql
from coopscope.streaming.batch_log import BatchLog, BucketedLog
from tests import awkward_tables, brute_force
from tests.helpers import (
    make_arrow_table,
    assert_same_rows,
    run_sql,
    read_stored_rows,
    write_tables,
)

ONE_FILE_PER_BATCH = Settings(files_per_batch=1)


class ShuffledFileSource:
    """Streaming file source that shuffles one table's rows and splits them across three Parquet files."""

    def __init__(self, base_dir: Path, table: str) -> None:
        self.data_dir = write_tables(
            base_dir / "in",
            {k: v for k, v in awkward_tables.TABLES.items() if k != table},
        )
        self.out_dir = str(base_dir / "out")
        self.table = table
        self.rows = random.Random(1).sample(
            awkward_tables.TABLES[table], len(awkward_tables.TABLES[table])
        )

    def deliver(self, *parts: int) -> None:
        table_dir = Path(self.data_dir) / f"{self.table}.parquet"
        table_dir.mkdir(exist_ok=True)
        for part in parts:
            pq.write_table(
                make_arrow_table(self.table, self.rows[part::3]),
                table_dir / f"{part}.parquet",
            )

    def run(self, spark, job: Callable) -> DataFrame:
        return job(spark, self.data_dir, self.out_dir, ONE_FILE_PER_BATCH)


def run_batch_reference(data_dir: str, job: Callable) -> list[tuple]:
    return run_sql(data_dir, getattr(jobs_sql, job.__name__.upper()))[1]


def distinct_page_rows(data_dir: str) -> list[tuple]:
    rows_by_source = brute_force.extract_distinct_rows(
        read_stored_rows(data_dir, "fetched_pages")
    )
    rows_by_source.pop(None, None)
    return [
        (source, len(cells), "|".join(cells))
        for source, rows in rows_by_source.items()
        for cells in rows
    ]


def test_page_extraction_in_one_batch(spark, data_dir):
    assert_same_rows(
        jobs.stream_page_extract(spark, data_dir), distinct_page_rows(data_dir)
    )


def test_page_extraction_deduplicates_across_runs(spark, awkward_dir, tmp_path):
    source = ShuffledFileSource(tmp_path, "fetched_pages")
    for parts in ([0], [1, 2]):
        source.deliver(*parts)
        result_df = source.run(spark, jobs.stream_page_extract)
    assert_same_rows(result_df, distinct_page_rows(awkward_dir))


@pytest.mark.parametrize(
    "job",
    [
        jobs.stream_regency_upsert,
        jobs.stream_province_totals,
        jobs.stream_fetch_progress,
        jobs.stream_cluster_assign,
    ],
)
def test_stream_resumes_with_new_files(spark, tmp_path, job):
    source = ShuffledFileSource(tmp_path, "raw_regencies")
    for parts in ([0], [1, 2], []):
        source.deliver(*parts)
        assert_same_rows(
            source.run(spark, job), run_batch_reference(source.data_dir, job)
        )


@pytest.mark.parametrize(
    "job", [jobs.stream_regency_upsert, jobs.stream_fetch_progress]
)
def test_replaying_interrupted_batch_is_idempotent(
    spark, awkward_dir, tmp_path, monkeypatch, job
):
    source = ShuffledFileSource(tmp_path, "raw_regencies")
    source.deliver(0, 1, 2)
    original_commit = BatchLog.commit

    def commit_then_fail(log: BatchLog, batch_df: DataFrame, batch_id: int) -> object:
        commit_result = original_commit(log, batch_df, batch_id)
        if batch_id == 1:
            raise InterruptedError
        return commit_result

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(BatchLog, "commit", commit_then_fail)
        source.run(spark, job)
    assert_same_rows(source.run(spark, job), run_batch_reference(awkward_dir, job))


def test_short_and_out_of_range_rows_are_stored_with_rejection_reason(
    spark, awkward_dir, tmp_path
):
    jobs.stream_regency_upsert(spark, awkward_dir, str(tmp_path))
    rejected_df = spark.read.parquet(
        str(tmp_path / "rejected_live_regencies.parquet")
    ).selectExpr("cells[1]", "reason")
    expected_rows = [
        ("SERIBU", "number_out_of_range"),
        ("MINUS", "number_out_of_range"),
        ("PENDEK", "too_few_cells"),
    ]
    assert_same_rows(rejected_df, expected_rows * 3)


def test_batch_log_reads_from_latest_snapshot(spark, tmp_path):
    batch_df = spark.range(1).selectExpr("'a' AS k", "1L AS n")
    agg_exprs = named_columns(n="sum(n)")
    log = BatchLog(
        Folder(spark, str(tmp_path)),
        lambda df: df.groupBy("k").agg(*agg_exprs),
        batch_df.schema,
        3,
    )
    assert log.read().collect() == []
    for batch_id in (0, 1, 1, 2, 3, 3, 4):
        log.commit(batch_df, batch_id)
        assert_same_rows(log.read(), [("a", batch_id + 1)])
    assert len({Path(file).parent for file in log.read().inputFiles()}) == 2


def test_small_batch_reads_and_rewrites_only_affected_bucket(spark, tmp_path):
    agg_exprs = named_columns(n="sum(n)")
    log = BucketedLog(
        Folder(spark, str(tmp_path)),
        lambda df: df.groupBy("k").agg(*agg_exprs),
        "k DIV 100",
        3,
    )
    assert (
        log.commit(spark.range(1000).selectExpr("id AS k", "1L AS n"), 0).count()
        == 1000
    )
    for batch_id in (1, 2, 3, 3, 4):
        bucket_df = log.commit(
            spark.range(1).selectExpr("250L AS k", "1L AS n"), batch_id
        )
        assert_same_rows(
            bucket_df, [(k, 1 + batch_id * (k == 250)) for k in range(200, 300)]
        )
        assert {Path(file).parent.name for file in bucket_df.inputFiles()} == {
            "bucket=2"
        }
    assert len(bucket_df.inputFiles()) == 2
    assert len(list(tmp_path.glob("*/bucket=7"))) == 1


def test_live_table_can_be_read_without_running_stream(spark, awkward_dir, tmp_path):
    with pytest.raises(MissingInputError):
        jobs.read_live_table(spark, str(tmp_path), table="live_province_totals")
    totals_df = jobs.stream_province_totals(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        jobs.read_live_table(spark, str(tmp_path), table="live_province_totals"),
        totals_df,
    )
