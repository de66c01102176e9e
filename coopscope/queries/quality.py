"""Data quality checks on the fetched pages and the cleaned tables."""

from pyspark.sql import DataFrame, SparkSession

from coopscope.functions.sql import named_columns, string
from coopscope.operators.extraction import PAGE_ORDER, rejected_pages
from coopscope.operators.plausibility import (
    impute_coordinates,
    find_implausible_rows,
    find_revised_regencies,
)
from coopscope.operators.quality import (
    find_id_collisions,
    summarize_crawl_status,
    summarize_header_layouts,
    compute_lookup_coverage,
    count_parse_failures,
)
from coopscope.settings import DEFAULTS, Settings
from coopscope.sources.folder import Folder
from coopscope.sources.html_tables import page_tables
from coopscope.sources.json_files import geo_lookup
from coopscope.sources.landing import REGENCY_GEO


def crawl_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which sources need refetching because the crawl failed, skipped pages or stopped early."""
    return summarize_crawl_status(
        Folder(spark, data_dir).table("fetched_pages", spread=True)
    )


def unreadable_pages(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return fetched pages that yield no header or rows in any batch or streaming job, with the rejection reason."""
    pages_df = Folder(spark, data_dir).table("fetched_pages", spread=True)
    tables_df = page_tables(
        pages_df.select(
            *PAGE_ORDER, *named_columns(fetched="html IS NOT NULL"), "html"
        ),
        settings.table_index,
    )
    reason_expr = "coalesce(problem, CASE WHEN NOT fetched THEN 'no_html' WHEN size(header) = 0 THEN 'no_table_rows' END)"
    return rejected_pages(
        tables_df.select(*PAGE_ORDER, *named_columns(problem=reason_expr))
    ).distinct()


def header_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize page header layouts to detect schema drift. Cleaning reads cells by position and would miss it."""
    pages_df = (
        Folder(spark, data_dir)
        .table("fetched_pages", spread=True)
        .select(*PAGE_ORDER, "html")
    )
    return summarize_header_layouts(page_tables(pages_df, settings.table_index))


def parse_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the blank and unparseable cells that cleaning defaults to 0, per raw table and measure."""
    folder = Folder(spark, data_dir)
    provinces_df, regencies_df = (
        count_parse_failures(folder.table(name, spread=True)).select(
            *named_columns(table_name=string(name)), "*"
        )
        for name in ("raw_provinces", "raw_regencies")
    )
    return provinces_df.union(regencies_df)


def geo_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report geo lookup coverage per source: regencies that would be clustered at (0, 0) and unused coordinates."""
    folder = Folder(spark, data_dir)
    lookup_df = geo_lookup(folder.table("landed_files", spread=True), REGENCY_GEO)
    return compute_lookup_coverage(folder.table("raw_regencies"), lookup_df)


def id_collisions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find serving IDs shared by multiple raw rows due to repeated fetches or recoding, and the row retained."""
    raw_df = Folder(spark, data_dir).table("raw_regencies")
    return find_id_collisions(
        raw_df, settings.province_recoding, settings.id_multiplier
    )


def implausible_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cleaned rows with missing or inconsistent measures, or invalid coordinates."""
    folder = Folder(spark, data_dir)
    provinces_df, regencies_df = (
        find_implausible_rows(folder.table(f"{level}_stats")).select(
            *named_columns(level_name=string(level)), "*"
        )
        for level in ("province", "regency")
    )
    return provinces_df.union(regencies_df)


def coordinate_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing regency coordinates with the province mean to avoid a spurious cluster at (0, 0)."""
    return impute_coordinates(Folder(spark, data_dir).table("regency_stats"))


def regency_revisions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find regencies whose measures changed between fetches, with the deltas."""
    return find_revised_regencies(
        Folder(spark, data_dir).table("raw_regencies", spread=True),
        settings.province_recoding,
    )
