"""Column groups and the declared schemas of the stored tables."""

from collections.abc import Iterable

# Cooperative counts: total, with a business ID, with a tax ID, and having held an annual meeting.
COUNTS = ("jumlah_koperasi", "koperasi_nib", "koperasi_npwp", "koperasi_rat")
# Cooperative counts, principal and mandatory savings, transaction count and transaction value.
MEASURES = (
    *COUNTS,
    "simpanan_pokok",
    "simpanan_wajib",
    "volume_transaksi",
    "nilai_transaksi",
)
COORDINATES = ("latitude", "longitude")
FEATURES = (*MEASURES, *COORDINATES)
# Land mapped, its percentage, and the percentage of outlets built. Only provinces report these.
PROVINCE_EXTRAS = ("pemetahaan_lahan", "pemetahaan_lahan_pct", "pembangunan_gerai_pct")

REGENCY_KEY = ("province_id", "regency_no")

# Number of low bits in a generated row number that hold the offset within a partition or file. The high
# bits identify the partition or file. This matches the layout of Spark's `monotonically_increasing_id`.
RUN_BITS = 33

# Report columns mapped to their source columns.
COUNT_TOTALS = {
    "total_koperasi": "jumlah_koperasi",
    "total_nib": "koperasi_nib",
    "total_npwp": "koperasi_npwp",
    "total_rat": "koperasi_rat",
}
PROFILE_MEANS = {
    "avg_koperasi": "jumlah_koperasi",
    "avg_nib": "koperasi_nib",
    "avg_npwp": "koperasi_npwp",
    "avg_rat": "koperasi_rat",
    "avg_nilai_transaksi": "nilai_transaksi",
}


def _columns_of_type(names: Iterable[str], sql_type: str) -> dict[str, str]:
    return dict.fromkeys(names, sql_type)


_REGENCY_STATS_SCHEMA = {
    **_columns_of_type(("row_no", *REGENCY_KEY), "bigint"),
    "regency_name": "string",
    **_columns_of_type(FEATURES, "double"),
}

# Column types by table. The first column is the primary key. `row_no` also defines row order: it is
# monotonically increasing but not necessarily consecutive.
TABLE_SCHEMAS = {
    "fetched_pages": {
        "page_id": "bigint",
        "source_id": "bigint",
        "page_no": "int",
        "fetched_at": "timestamp_ntz",
        "html": "string",
    },
    "landed_files": {"file_no": "bigint", "file_kind": "string", "file_text": "string"},
    "raw_provinces": {"row_no": "bigint", "cells": "array<string>"},
    "raw_regencies": {
        "row_no": "bigint",
        "source_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "cells": "array<string>",
    },
    "listed_provinces": {"row_no": "bigint", "cells": "array<string>"},
    "listed_regencies": {
        "row_no": "bigint",
        "source_id": "bigint",
        "cells": "array<string>",
    },
    "province_stats": {
        "row_no": "bigint",
        "province_id": "bigint",
        "province_name": "string",
        **_columns_of_type((*MEASURES, *PROVINCE_EXTRAS, *COORDINATES), "double"),
    },
    "regency_stats": _REGENCY_STATS_SCHEMA,
    "scaled_features": {
        "row_no": "bigint",
        **_columns_of_type((f"scaled_{name}" for name in FEATURES), "double"),
    },
    "clustered_regencies": {**_REGENCY_STATS_SCHEMA, "cluster_label": "int"},
    "run_records": {
        "run_id": "bigint",
        "elbow_points": "array<struct<k:int,inertia:double>>",
        "scores_json": "string",
        "response_json": "string",
    },
    "run_labels": {
        **_columns_of_type(("row_no", "run_id", "regency_id"), "bigint"),
        "cluster_label": "int",
    },
    "chosen_reply": {
        "run_id": "bigint",
        "report_text": "string",
        "labels_json": "string",
    },
    "served_provinces": {
        "id": "bigint",
        "province_name": "string",
        **_columns_of_type(COUNTS, "bigint"),
    },
    "served_regencies": {
        "id": "bigint",
        "province_id": "bigint",
        "regency_name": "string",
        **_columns_of_type(COUNTS, "bigint"),
        "nilai_transaksi": "double",
        "cluster_label": "int",
    },
    "served_metrics": {"metric_key": "string", "metric_value": "string"},
    "served_reports": {
        "id": "bigint",
        "report_text": "string",
        "labels_json": "string",
    },
}


def get_ddl(table: str) -> str:
    """Return a table's schema as a DDL string."""
    return ", ".join(
        f"{name} {sql_type}" for name, sql_type in TABLE_SCHEMAS[table].items()
    )


def get_key_column(table: str) -> str:
    """Return the name of a table's primary key column."""
    return next(iter(TABLE_SCHEMAS[table]))
