"""Tests for loading the serving tables and for the SQL export."""

import json
import sqlite3

import pyarrow.parquet as pq
import pytest
from coopscope.queries.loading import upsert_regencies
from coopscope.settings import Settings
from coopscope.sources.folder import Folder
from coopscope.sources.served import read_serving_table, write_serving_table
from tests.awkward_tables import make_features
from tests.helpers import assert_same_rows, write_tables

SERVING_TABLES = (
    "served_provinces",
    "served_regencies",
    "served_metrics",
    "served_reports",
)
DATABASE_DDL = """
CREATE TABLE provinces (id INTEGER PRIMARY KEY, province_name, jumlah_koperasi, koperasi_nib, koperasi_npwp,
    koperasi_rat);
CREATE TABLE regencies (id INTEGER PRIMARY KEY, province_id, regency_name, jumlah_koperasi, koperasi_nib, koperasi_npwp,
    koperasi_rat, nilai_transaksi, cluster_label);
CREATE TABLE metrics (key PRIMARY KEY, value);
CREATE TABLE ai_report (id INTEGER PRIMARY KEY, report_text, labels_json);
"""


def collect_serving_tables(spark, data_dir) -> dict[str, list]:
    return {
        name: read_serving_table(Folder(spark, str(data_dir)), name).collect()
        for name in SERVING_TABLES
    }


def test_failed_write_leaves_previous_table_readable(spark, tmp_path):
    output_folder = Folder(spark, str(tmp_path))

    def write_metrics(value_expr: str) -> None:
        metrics_df = spark.range(2, numPartitions=2).selectExpr(
            "string(id) AS metric_key", f"{value_expr} AS metric_value"
        )
        write_serving_table(output_folder, "served_metrics", metrics_df)

    write_metrics("'first'")
    with pytest.raises(Exception, match="stopped"):
        write_metrics("if(id = 1, raise_error('stopped'), 'second')")
    assert_same_rows(
        read_serving_table(output_folder, "served_metrics"),
        [("0", "first"), ("1", "first")],
    )
    write_metrics("'third'")
    assert_same_rows(
        read_serving_table(output_folder, "served_metrics"),
        [("0", "third"), ("1", "third")],
    )


def test_id_multiplier_sets_regency_number_range(spark, awkward_dir):
    regencies_df = upsert_regencies(
        spark, awkward_dir, settings=Settings(id_multiplier=10_000)
    )
    assert regencies_df.where("regency_name = 'SERIBU'").first().id == 71_000


@pytest.mark.parametrize("ansi", [True, False])
def test_id_overflow_raises(spark, tmp_path, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    data_dir = write_tables(
        tmp_path, {"clustered_regencies": [(1, 2**62, 1, "A", *make_features(1.0), 0)]}
    )
    with pytest.raises(Exception, match="exceed 64 bits"):
        upsert_regencies(spark, data_dir)
