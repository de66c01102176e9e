"""Queries for the individual ingestion steps over pages, raw rows and landed files."""

from pyspark.sql import DataFrame, SparkSession

from coopscope.functions.sql import named_columns, string
from coopscope.operators.cleaning import measure_cells, rejected_rows, triage
from coopscope.operators.extraction import (
    count_copies,
    header_and_data_rows,
    with_row_text,
)
from coopscope.operators.profiling import province_records
from coopscope.settings import DEFAULTS, Settings
from coopscope.sources.csv_files import (
    read_typed_csv,
    scan_raw,
    scan_regency_stats,
    write_typed_csv,
)
from coopscope.sources.folder import Folder
from coopscope.sources.html_tables import page_tables
from coopscope.sources.json_files import (
    geo_lookup,
    read_geo_lookup,
    read_json_records,
    write_json_records,
)
from coopscope.sources.landing import (
    GEO_KINDS,
    REGENCY_CSV,
    REGENCY_GEO,
    STATS_CSV,
    landed,
    read_files,
)
from coopscope.sources.pieces import CSV


def _read_csv_chunks(
    spark: SparkSession, data_dir: str, kind: str, path: str | None
) -> DataFrame:
    if path is not None:
        return read_files(spark, path).pieces()
    return landed(
        Folder(spark, data_dir).table("landed_files", spread=True), [kind], CSV
    ).pieces()


def html_table_extract(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extract the header (row 0) and data rows from the listing table on each fetched page."""
    pages_df = (
        Folder(spark, data_dir)
        .table("fetched_pages", spread=True)
        .select("page_id", "html")
    )
    return with_row_text(
        header_and_data_rows(page_tables(pages_df, settings.table_index).distinct())
    )


def raw_row_triage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Classify each raw row, and write rejected rows with their cells to `rejected_raw_rows`."""
    data = Folder(spark, data_dir)
    provinces_df, regencies_df = (
        data.table(name).select(
            *named_columns(table_name=string(name)), "row_no", "cells"
        )
        for name in ("raw_provinces", "raw_regencies")
    )
    raw_df = provinces_df.union(regencies_df)
    Folder.for_output(spark, out_dir).write_table(
        "rejected_raw_rows", rejected_rows(raw_df)
    )
    return triage(raw_df).drop("cells")


def raw_row_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw regency rows per source, reporting each row's occurrence count and last row number."""
    deduplicated_df = count_copies(Folder(spark, data_dir).table("raw_regencies"))
    return with_row_text(deduplicated_df).select(
        "row_no", "source_id", "row_text", "copies", "last_row_no"
    )


def locale_number_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each measure cell in the raw regency rows as a number, flagging parse failures."""
    cells_df = measure_cells(
        Folder(spark, data_dir).table("raw_regencies", spread=True)
    )
    return cells_df.select("row_no", "cell_index", "parsed_value", "parse_failed")


def geo_lookup_load(
    spark: SparkSession,
    data_dir: str,
    *,
    path: str | None = None,
    kind: str = REGENCY_GEO
) -> DataFrame:
    """Load region coordinates from the landed JSON files, or from files of the given `kind` at `path`."""
    if path is not None:
        return read_geo_lookup(spark, path, kind)
    return geo_lookup(
        Folder(spark, data_dir).table("landed_files", spread=True), *GEO_KINDS
    )


def csv_scan_raw(
    spark: SparkSession, data_dir: str, *, path: str | None = None
) -> DataFrame:
    """Read the landed raw CSV files, or those at `path`, preserving record order and field counts."""
    return with_row_text(scan_raw(_read_csv_chunks(spark, data_dir, REGENCY_CSV, path)))


def csv_scan_typed(
    spark: SparkSession, data_dir: str, *, path: str | None = None
) -> DataFrame:
    """Read the landed CSV files of cleaned regencies, or those at `path`, into typed columns matched by name."""
    return scan_regency_stats(_read_csv_chunks(spark, data_dir, STATS_CSV, path))


def csv_export_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the cleaned regencies as CSV and read them back."""
    regencies_df = Folder(spark, data_dir).table("regency_stats", spread=True)
    path = Folder.for_output(spark, out_dir).path("regency_stats.csv")
    write_typed_csv(regencies_df, path)
    return read_typed_csv(spark, path, regencies_df.schema)


def province_records_json(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export a nested JSON profile for each province, then read the records back and flatten them."""
    records_df = province_records(Folder(spark, data_dir).table("regency_stats"))
    path = Folder.for_output(spark, out_dir).path("province_records.json")
    write_json_records(records_df, path)
    return read_json_records(spark, path, records_df.schema).select(
        "province_id",
        "summary.*",
        *named_columns(
            top_regency_name="top_regency.name", top_regency_count="top_regency.count"
        )
    )
