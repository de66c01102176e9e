"""Structured Streaming jobs.

Each job processes the available files in its input table, stops, and returns its stored result. A rerun
with the same `out_dir` processes only new files. No job uses a watermark, so late rows are never
dropped and the result does not depend on micro-batch boundaries.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from coopscope.frames import filter_without_pushdown
from coopscope.functions.cells import verdict
from coopscope.functions.exact import total
from coopscope.functions.sql import named_columns
from coopscope.operators.cleaning import clean_regencies, parse_regencies, rejected_rows
from coopscope.operators.clusters import reconstruct_clustering
from coopscope.operators.extraction import data_rows, with_row_text
from coopscope.operators.loading import (
    is_regency_number_in_range,
    regency_id,
    integer_counts,
)
from coopscope.operators.ordering import keep_last
from coopscope.plans.transform import load_lookup
from coopscope.schemas import COUNT_TOTALS, REGENCY_KEY, TABLE_SCHEMAS
from coopscope.session import run_concurrently
from coopscope.settings import DEFAULTS, Settings
from coopscope.sources.folder import Folder
from coopscope.sources.html_tables import page_tables
from coopscope.sources.landing import REGENCY_GEO
from coopscope.streaming.batch_log import BatchLog
from coopscope.streaming.sinks import (
    append_in_batches,
    append_to_table,
    run_available_now,
    maintain_rollup,
    make_latest_batch_merge,
)

_HOUR = ("fetch_day", "fetch_hour")
_PROGRESS_COUNTS = ("row_count", "usable_count", "rejected_count")
# Partition expressions for rollup detail tables. Provinces are fetched in order, so consecutive ids share a bucket.
_PROVINCE_BUCKET = "pmod(province_id DIV 128, 1024)"
_DAY_BUCKET = "pmod(unix_date(fetch_day), 1024)"

_keep_latest_regencies = partial(
    keep_last, keys=REGENCY_KEY, order=("fetched_at", "row_no")
)


def _parse_regency_versions(raw_df: DataFrame, settings: Settings) -> DataFrame:
    """Parse the serving columns from usable raw rows whose regency number is in range for an id."""
    valid_df = filter_without_pushdown(
        parse_regencies(raw_df, settings.province_recoding),
        is_regency_number_in_range(settings.id_multiplier),
    )
    metric_columns = [*named_columns(**integer_counts()), "nilai_transaksi"]
    return valid_df.select(
        "row_no", "fetched_at", *REGENCY_KEY, "regency_name", *metric_columns
    )


def _find_rejected_rows(raw_df: DataFrame, settings: Settings) -> DataFrame:
    """Return raw rows that have too few cells or an out-of-range regency number, with a `reason` column."""
    parsed_df = parse_regencies(
        raw_df.select("*", *named_columns(original="cells")), {}
    ).withColumnRenamed("original", "cells")
    out_of_range_df = filter_without_pushdown(
        parsed_df, f"NOT {is_regency_number_in_range(settings.id_multiplier)}"
    )
    return rejected_rows(raw_df).union(
        out_of_range_df.select(
            *raw_df.columns, *named_columns(reason="'number_out_of_range'")
        )
    )


def stream_page_extract(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Extract regency rows from incoming pages, deduplicate them per source and append them to the output table."""
    pages_df = Folder(spark, data_dir).stream("fetched_pages", settings.files_per_batch)
    tables_df = page_tables(
        pages_df.where("source_id IS NOT NULL").select("source_id", "html"),
        settings.table_index,
    )
    deduplicated_df = data_rows(tables_df).select("source_id", "cells").dropDuplicates()
    return with_row_text(
        append_to_table(
            deduplicated_df, Folder.for_output(spark, out_dir), "extracted_regencies"
        )
    )


def stream_regency_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert the latest record for each regency from incoming raw rows. Late rows never overwrite newer records."""
    raw_df = Folder(spark, data_dir).stream("raw_regencies", settings.files_per_batch)
    out = Folder.for_output(spark, out_dir)
    regency_log = BatchLog(
        out.child("live_regencies.log"),
        _keep_latest_regencies,
        _parse_regency_versions(raw_df, settings).schema,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        rejects_writer = _find_rejected_rows(batch_df, settings).write.mode("overwrite")
        run_concurrently(
            spark,
            lambda: regency_log.commit(
                _parse_regency_versions(batch_df, settings), batch_id
            ),
            lambda: rejects_writer.parquet(
                out.path(f"rejected_live_regencies.parquet/batch_id={batch_id}")
            ),
        )

    run_available_now(
        raw_df.writeStream.foreachBatch(process_batch), out, "live_regencies"
    )
    return (
        regency_log.read()
        .select(*named_columns(id=regency_id(settings.id_multiplier)), "*")
        .drop("fetched_at", "regency_no")
    )


def stream_province_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain province totals from incoming raw rows, using only the latest record for each regency."""
    raw_df = Folder(spark, data_dir).stream("raw_regencies", settings.files_per_batch)
    totals = named_columns(
        regency_count="count(*)",
        **{name: f"sum({column})" for name, column in COUNT_TOTALS.items()},
        total_nilai_transaksi=total("nilai_transaksi"),
    )
    metrics_df = _parse_regency_versions(raw_df, settings).drop("regency_name")
    out = Folder.for_output(spark, out_dir)
    return maintain_rollup(
        metrics_df,
        _keep_latest_regencies,
        ["province_id"],
        _PROVINCE_BUCKET,
        totals,
        out,
        "live_province_totals",
    )


def stream_fetch_progress(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain hourly counts of total rows, usable rows, rejected rows and active sources for a running fetch."""
    raw_df = Folder(spark, data_dir).stream("raw_regencies", settings.files_per_batch)
    counts_df = raw_df.select("*", *named_columns(verdict=verdict("cells"))).select(
        *named_columns(fetch_day="date(fetched_at)", fetch_hour="hour(fetched_at)"),
        "source_id",
        *named_columns(
            row_count="1L",
            **{
                f"{kind}_count": f"bigint(verdict = '{kind}')"
                for kind in ("usable", "rejected")
            },
        ),
    )
    sums = named_columns(**{name: f"sum({name})" for name in _PROGRESS_COUNTS})
    return maintain_rollup(
        counts_df,
        lambda df: df.groupBy(*_HOUR, "source_id").agg(*sums),
        _HOUR,
        _DAY_BUCKET,
        [*sums, *named_columns(source_count="count(*)")],
        Folder.for_output(spark, out_dir),
        "fetch_progress",
    )


def stream_cluster_assign(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Clean incoming raw rows, add coordinates and assign each row to the nearest centre of the stored clustering.

    Results are appended to `labelled_regencies`. With over 1,000 centres, assignment needs a join that can only run
    per micro-batch, so results are written to `labelled_regency_batches` instead.
    """
    data = Folder(spark, data_dir)
    out = Folder.for_output(spark, out_dir)
    # Materialize the lookup table once to avoid reparsing the coordinate files in every batch.
    lookup_df, clustering = run_concurrently(
        spark,
        lambda: out.write_table("regency_lookup", load_lookup(data, REGENCY_GEO)),
        lambda: reconstruct_clustering(data.table("clustered_regencies")),
    )
    raw_df = data.stream("raw_regencies", settings.files_per_batch)
    cleaned_df = clean_regencies(raw_df, lookup_df, settings.province_recoding)

    def assign_clusters(df: DataFrame) -> DataFrame:
        return clustering.predict(df).select(
            *TABLE_SCHEMAS["clustered_regencies"], "centre_distance"
        )

    if clustering.is_small:
        labelled_df = append_to_table(
            assign_clusters(cleaned_df), out, "labelled_regencies"
        )
    else:
        labelled_df = append_in_batches(
            cleaned_df, assign_clusters, out, "labelled_regency_batches"
        )
    return labelled_df.select(
        "row_no", *REGENCY_KEY, "cluster_label", "centre_distance"
    )


def read_live_table(spark: SparkSession, data_dir: str, *, table: str) -> DataFrame:
    """Read a keyed table from a streaming job's output folder, as of its last committed batch."""
    merge_functions = {
        "live_regencies": _keep_latest_regencies,
        "live_province_totals": make_latest_batch_merge(["province_id"]),
        "fetch_progress": make_latest_batch_merge(_HOUR),
    }
    if table not in merge_functions:
        raise ValueError(
            f"unknown table {table!r}; choose from {', '.join(merge_functions)}"
        )
    return (
        BatchLog(Folder(spark, data_dir).child(f"{table}.log"), merge_functions[table])
        .read()
        .drop("batch_id")
    )
