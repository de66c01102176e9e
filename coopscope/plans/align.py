"""Keep cluster labels consistent with cluster names when a model is retrained."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coopscope.frames import prepare_for_skew_join
from coopscope.functions.sql import named_columns
from coopscope.operators.alignment import match_labels, build_label_mapping
from coopscope.operators.clusters import filter_labelled
from coopscope.operators.dashboard import get_active_report
from coopscope.operators.loading import is_regency_number_in_range, regency_id
from coopscope.operators.naming import (
    LABEL_FIELDS,
    label_entries,
    newest_reply,
    with_cluster_names,
)
from coopscope.operators.ordering import keep_last
from coopscope.settings import DEFAULTS, Settings
from coopscope.sources.folder import Folder
from coopscope.sources.served import read_serving_table

CARRIED_LABELS_RECORD = "carried_labels"


def cluster_label_alignment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Relabel each run's clusters to match the served clusters they overlap most, so that stored names stay valid.

    Clusters are never merged or split. An unmatched cluster gets a label that has no name yet. Writes the tables
    `label_renumbering` and `aligned_labels`. Input is deduplicated to the last row per run and regency.
    """
    data = Folder(spark, data_dir)
    out = Folder.for_output(spark, out_dir)
    run_labels = keep_last(data.table("run_labels"), ["run_id", "regency_id"]).drop(
        "row_no"
    )
    report = get_active_report(read_serving_table(data, "served_reports"))
    named_labels = (
        label_entries(report)
        .where("label_key = string(cluster_label)")
        .select("cluster_label")
    )
    label_mapping = build_label_mapping(
        run_labels, read_serving_table(data, "served_regencies"), named_labels
    )
    stored_mapping = out.write_table(
        "label_renumbering", with_cluster_names(label_mapping, report, "aligned_label")
    )
    aligned = prepare_for_skew_join(run_labels).join(
        stored_mapping, ["run_id", "cluster_label"], "left"
    )
    columns = (*run_labels.columns, "aligned_label", "shared_count", "label_name")
    return out.write_table("aligned_labels", aligned.select(*columns))


def cluster_name_transfer(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Transfer a stored reply's names to the current clusters, matching by regency overlap instead of by label.

    Uses the latest usable reply whose run has stored labels. Writes the table `carried_names`, and the
    names as `carried_labels.json`, keyed by the current labels.
    """
    data = Folder(spark, data_dir)
    out = Folder.for_output(spark, out_dir)
    data.require("clustered_regencies", "run_labels", "run_records")
    clustered = data.table("clustered_regencies")
    run_labels = data.table("run_labels")
    reply = newest_reply(
        data.table("run_records").join(
            run_labels.select("run_id").distinct(), "run_id", "left_semi"
        )
    )
    run_id = F.lit(next((row.run_id for row in reply.collect()), None)).cast("long")

    previous_labels = (
        run_labels.where(F.col("run_id") == run_id)
        .drop("run_id")
        .withColumnRenamed("cluster_label", "partner")
    )
    with_ids = clustered.where(
        is_regency_number_in_range(settings.id_multiplier)
    ).select(
        "row_no",
        "cluster_label",
        *named_columns(regency_id=regency_id(settings.id_multiplier))
    )
    current_labels = keep_last(with_ids, ["regency_id"])
    label_matches = match_labels(
        current_labels.join(
            keep_last(previous_labels, ["regency_id"]), "regency_id"
        ).withColumn("run_id", run_id)
    )

    membership = current_labels.selectExpr("cluster_label", "1L AS member").union(
        clustered.selectExpr("cluster_label", "0L")
    )
    cluster_sizes = (
        filter_labelled(membership)
        .groupBy("cluster_label")
        .agg(*named_columns(member_count="sum(member)"))
    )
    label_mapping = cluster_sizes.join(label_matches, "cluster_label", "left").select(
        *cluster_sizes.columns,
        run_id.alias("run_id"),
        *named_columns(named_label="partner", shared_count="coalesce(shared_count, 0)")
    )
    transferred_names = out.write_table(
        "carried_names", with_cluster_names(label_mapping, reply, "named_label")
    )
    # The entries come from a single reply, so there are few enough to collect.
    entries = sorted(
        transferred_names.dropna(how="all", subset=list(LABEL_FIELDS)).collect()
    )
    out.write_record(
        CARRIED_LABELS_RECORD,
        {row[0]: {field: row[field] for field in LABEL_FIELDS} for row in entries},
    )
    return transferred_names
