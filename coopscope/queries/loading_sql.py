"""DuckDB reference SQL for the `loading` queries."""

from coopscope.queries.common_sql import (
    INCOMING_PROVINCES,
    INCOMING_REGENCIES,
    try_parse_json,
)
from coopscope.schemas import TABLE_SCHEMAS


def _deduplicate_sql(source_sql: str) -> str:
    return f"SELECT * EXCLUDE (row_no) FROM ({source_sql}) QUALIFY row_no = max(row_no) OVER (PARTITION BY id)"


def _upsert_sql(source_sql: str, target_table: str) -> str:
    return f"""
    SELECT *, true AS refreshed FROM ({_deduplicate_sql(source_sql)})
    UNION ALL SELECT *, false FROM {target_table} WHERE id NOT IN (SELECT id FROM ({source_sql}))"""


def _metric_sql(field: str, key: str, json_types: str, sql_type: str) -> str:
    return f"""
    SELECT run_id, '{key}' AS metric_key, score::{sql_type}::VARCHAR AS metric_value
    FROM (
        SELECT run_id, json_extract({try_parse_json("scores_json")}, '$.clustering_metrics.{field}') AS score FROM run_records
    )
    WHERE json_type(score) IN ({json_types})"""


_JSON_INTEGER_TYPES = "'BIGINT', 'UBIGINT'"
_JSON_NUMERIC_TYPES = f"{_JSON_INTEGER_TYPES}, 'DOUBLE'"

_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN stored.{name} IS DISTINCT FROM incoming.{name} THEN '{name}' END"
    for name in TABLE_SCHEMAS["served_regencies"]
)

METRICS_FLATTEN = f"""
{_metric_sql("silhouette_score", "silhouette_score", _JSON_NUMERIC_TYPES, "DOUBLE")}
UNION ALL {_metric_sql("calinski_harabasz_score", "calinski_harabasz_index", _JSON_NUMERIC_TYPES, "DOUBLE")}
UNION ALL {_metric_sql("davies_bouldin_score", "davies_bouldin_index", _JSON_NUMERIC_TYPES, "DOUBLE")}
UNION ALL {_metric_sql("number_of_clusters", "number_of_clusters", _JSON_INTEGER_TYPES, "BIGINT")}"""

CONSTRAINT_AUDIT = """
SELECT 'provinces' AS table_name, row_no, 'duplicate_key' AS violation, province_id
FROM province_stats QUALIFY count(*) OVER (PARTITION BY province_id) > 1
UNION ALL SELECT 'provinces', row_no, 'null_name', province_id FROM province_stats WHERE province_name IS NULL
UNION ALL SELECT 'regencies', row_no, 'duplicate_key', province_id
FROM clustered_regencies QUALIFY count(*) OVER (PARTITION BY province_id, regency_no) > 1
UNION ALL SELECT 'regencies', row_no, 'null_name', province_id FROM clustered_regencies WHERE regency_name IS NULL
UNION ALL SELECT 'regencies', row_no, 'number_out_of_range', province_id
FROM clustered_regencies WHERE regency_no NOT BETWEEN 0 AND 999
UNION ALL SELECT 'regencies', row_no, 'no_province', province_id FROM clustered_regencies
WHERE province_id NOT IN (SELECT province_id FROM province_stats UNION SELECT id FROM served_provinces)"""

REFRESH_CHANGE_REPORT = f"""
SELECT coalesce(stored.id, incoming.id) AS id,
    CASE WHEN stored.id IS NULL THEN 'inserted' WHEN incoming.id IS NULL THEN 'retained'
        WHEN concat({_CHANGED_COLUMNS}) = '' THEN 'unchanged' ELSE 'changed' END AS change_kind,
    CASE WHEN change_kind = 'changed' THEN concat_ws(',', {_CHANGED_COLUMNS}) ELSE '' END AS changed_columns
FROM served_regencies AS stored FULL JOIN ({_deduplicate_sql(INCOMING_REGENCIES)}) AS incoming ON stored.id = incoming.id"""

CLUSTER_MIGRATION = f"""
SELECT old_label, new_label, count(*) AS regency_count,
    count(*) / sum(count(*)) OVER (PARTITION BY old_label) AS old_label_share
FROM (
    SELECT coalesce(stored.cluster_label, 0) AS old_label, incoming.cluster_label AS new_label
    FROM served_regencies AS stored JOIN ({_deduplicate_sql(INCOMING_REGENCIES)}) AS incoming USING (id)
)
GROUP BY old_label, new_label"""

UPSERT_PROVINCES = _upsert_sql(INCOMING_PROVINCES, "served_provinces")

UPSERT_REGENCIES = _upsert_sql(INCOMING_REGENCIES, "served_regencies")

UPSERT_METRICS = f"""
SELECT metric_key, metric_value, run_id
FROM (SELECT * FROM ({METRICS_FLATTEN}) UNION ALL BY NAME SELECT * FROM served_metrics)
QUALIFY row_number() OVER (PARTITION BY metric_key ORDER BY run_id DESC NULLS LAST) = 1"""
