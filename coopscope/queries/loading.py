"""Queries that preview a load or upsert into individual serving tables."""

from pyspark.sql import DataFrame, SparkSession

from coopscope.functions.sql import named_columns
from coopscope.operators.loading import (
    audit_constraints,
    prepare_incoming_metrics,
    stage_provinces,
    stage_regencies,
    count_label_transitions,
    diff_incoming,
    with_refreshed_flag,
)
from coopscope.operators.metrics import flatten_scores
from coopscope.plans.publish import load_table
from coopscope.settings import DEFAULTS, Settings
from coopscope.sources.folder import Folder
from coopscope.sources.served import read_serving_table


def metrics_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each run's scores into string key-value pairs, using the serving table's metric names."""
    return flatten_scores(Folder(spark, data_dir).table("run_records"))


def constraint_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report incoming rows with a duplicate key, null name, out-of-range regency number or unknown province."""
    data = Folder(spark, data_dir)
    served_df = read_serving_table(data, "served_provinces")
    return audit_constraints(
        data.table("province_stats"),
        data.table("clustered_regencies"),
        served_df,
        settings.id_multiplier,
    )


def refresh_change_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Preview a load, classifying each regency as inserted, changed, unchanged or retained."""
    data = Folder(spark, data_dir)
    incoming = stage_regencies(
        data.table("clustered_regencies"), settings.id_multiplier
    )
    return diff_incoming(read_serving_table(data, incoming.table), incoming)


def cluster_migration(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the label transitions that loading the stored clustering would cause for served regencies."""
    data = Folder(spark, data_dir)
    incoming = stage_regencies(
        data.table("clustered_regencies"), settings.id_multiplier
    )
    return count_label_transitions(read_serving_table(data, incoming.table), incoming)


def upsert_provinces(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the last cleaned row per province ID into the serving table, retaining unmatched target rows."""
    data = Folder(spark, data_dir)
    incoming = stage_provinces(data.table("province_stats"))
    return with_refreshed_flag(
        load_table(incoming, data, Folder.for_output(spark, out_dir)).rows, incoming
    )


def upsert_regencies(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert the last clustered row per regency ID into the serving table, retaining unmatched target rows."""
    data = Folder(spark, data_dir)
    incoming = stage_regencies(
        data.table("clustered_regencies"), settings.id_multiplier
    )
    return with_refreshed_flag(
        load_table(incoming, data, Folder.for_output(spark, out_dir)).rows, incoming
    )


def upsert_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each metric from the latest run that reports it, and return the served metrics with source run IDs."""
    data = Folder(spark, data_dir)
    incoming = prepare_incoming_metrics(flatten_scores(data.table("run_records")))
    served_df = load_table(incoming, data, Folder.for_output(spark, out_dir)).rows
    return served_df.join(
        incoming.rows.select("metric_key", *named_columns(run_id="origin")),
        "metric_key",
        "left",
    )
