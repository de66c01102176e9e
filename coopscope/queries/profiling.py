"""Descriptive statistics, rankings and reconciliation queries over the cleaned tables."""

from pyspark.sql import DataFrame, SparkSession

from coopscope.operators.describe import describe, describe_approximately
from coopscope.operators.profiling import (
    chart_series,
    compliance_rates,
    leading_regencies,
    ranked_lists,
    reconcile_levels,
)
from coopscope.settings import DEFAULTS, Settings
from coopscope.sources.folder import Folder


def _read_cleaned_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    folder = Folder(spark, data_dir)
    return folder.table("province_stats"), folder.table("regency_stats")


def describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute descriptive statistics for each province and regency measure, with exact quartiles."""
    provinces_df, regencies_df = _read_cleaned_tables(spark, data_dir)
    return describe({"province": provinces_df, "regency": regencies_df})


def describe_measures_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute descriptive statistics in a single scan, with approximate quartiles (rank error below 0.1%)."""
    provinces_df, regencies_df = _read_cleaned_tables(spark, data_dir)
    return describe_approximately({"province": provinces_df, "regency": regencies_df})


def ranked_top_lists(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the report's top-N province and regency rankings."""
    return ranked_lists(
        *_read_cleaned_tables(spark, data_dir),
        settings.top_provinces,
        settings.top_regencies
    )


def top_chart_series(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the series for the report's two bar charts, with bars in ascending order."""
    return chart_series(*_read_cleaned_tables(spark, data_dir), settings.chart_bars)


def compliance_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each province's business ID, tax ID and annual meeting compliance rates and national rank."""
    return compliance_rates(*_read_cleaned_tables(spark, data_dir))


def province_regency_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile province totals against regency sums. Report and dashboard totals differ in the same way."""
    return reconcile_levels(*_read_cleaned_tables(spark, data_dir))


def top_regencies_per_province(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each province's top regencies by transaction value, with their share of the province total."""
    return leading_regencies(
        Folder(spark, data_dir).table("regency_stats"), settings.top_regencies
    )
