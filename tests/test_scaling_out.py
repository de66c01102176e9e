"""Tests for physical plans, checkpointing and temporary Spark config overrides."""

import re

import numpy as np
import pytest
from pyspark.sql import DataFrame
from coopscope.operators.ordering import with_global_row_number
from coopscope.queries import (
    clustering,
    ingestion,
    loading,
    naming,
    profiling,
    quality,
    serving,
)
from coopscope.session import setting, get_checkpoint_dir
from coopscope.sources.folder import Folder


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [
        ingestion.locale_number_clean,
        ingestion.geo_lookup_load,
        ingestion.csv_scan_typed,
        quality.crawl_completeness,
        quality.geo_coverage,
        clustering.knee_select,
        clustering.cluster_assign,
        naming.response_payload_extract,
        loading.constraint_audit,
        serving.serving_summary,
        serving.regency_name_search,
        serving.province_cluster_mix,
    ],
)
def test_plan_has_no_python_udf_cartesian_product_or_forced_broadcast(
    spark, awkward_dir, many_partitions, query
):
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|Broadcast",
        get_physical_plan(query(spark, awkward_dir)),
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, awkward_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    plan = get_physical_plan(serving.saved_search_page(spark, awkward_dir))
    assert all(
        pred in plan
        for pred in (
            "EqualTo(province_id,7)",
            "EqualTo(cluster_label,0)",
            "EqualTo(id,7)",
        )
    )
    assert "response_json" not in get_physical_plan(
        loading.metrics_flatten(spark, awkward_dir)
    )
    assert "simpanan_pokok" not in get_physical_plan(
        profiling.province_regency_reconcile(spark, awkward_dir)
    )


@pytest.mark.parametrize(
    "query",
    [profiling.ranked_top_lists, serving.dashboard_top_lists, serving.regency_page],
)
def test_top_k_queries_avoid_global_sort(spark, awkward_dir, query):
    plan = get_physical_plan(query(spark, awkward_dir))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


@pytest.mark.parametrize("query", [profiling.top_regencies_per_province])
def test_window_group_limit_is_applied_before_shuffle(spark, awkward_dir, query):
    assert re.search(
        r"WindowGroupLimit .*, 5, Partial", get_physical_plan(query(spark, awkward_dir))
    )


def test_global_row_number_checkpoints_to_shared_directory(spark, many_partitions):
    checkpoint_folder = Folder(spark, get_checkpoint_dir(spark))
    entries_before = set(checkpoint_folder.entries(""))
    numbered_df = with_global_row_number(
        spark.range(100).repartition(3), ["id"], "place"
    )
    assert spark.conf.get("spark.checkpoint.dir", "") in checkpoint_folder.root
    assert [
        entry[:4] for entry in set(checkpoint_folder.entries("")) - entries_before
    ] == ["rdd-"]
    assert "Exchange" not in get_physical_plan(numbered_df)


def test_overlapping_config_overrides_can_exit_in_any_order(spark):
    config_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(config_key)
    first_override = setting(spark, config_key, "3")
    second_override = setting(spark, config_key, "5")
    first_override.__enter__()
    with second_override:
        first_override.__exit__(None, None, None)
        assert spark.conf.get(config_key) == "5"
    assert spark.conf.get(config_key) == original_value
