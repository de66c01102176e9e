"""Queries that prepare the cluster naming prompt and parse stored LLM responses and reports."""

from pyspark.sql import DataFrame, SparkSession

from coopscope.operators.clusters import cluster_means
from coopscope.operators.naming import (
    completions,
    digest,
    label_entries,
    payloads,
    with_label_summary,
)
from coopscope.sources.folder import Folder
from coopscope.sources.served import read_serving_table


def profile_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a text summary of all clusters for the naming prompt."""
    return digest(cluster_means(Folder(spark, data_dir).table("clustered_regencies")))


def completion_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the completion text or a failure status from each stored LLM response, in any supported format."""
    return completions(Folder(spark, data_dir).table("run_records", spread=True))


def response_payload_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the report and cluster names from each stored LLM response."""
    return with_label_summary(
        payloads(Folder(spark, data_dir).table("run_records", spread=True))
    )


def label_map_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each stored report's label map into one row per cluster."""
    return label_entries(
        read_serving_table(Folder(spark, data_dir), "served_reports").select(
            "id", "labels_json"
        )
    )
