"""DuckDB reference SQL for the seed statements exported by the `publish` plan."""

from coopscope.queries.common_sql import INCOMING_PROVINCES, INCOMING_REGENCIES
from coopscope.queries.loading_sql import METRICS_FLATTEN
from coopscope.schemas import COUNTS

_COUNT_COLUMNS = ", ".join(COUNTS)


def _quote_literal(text: str) -> str:
    return f"chr(39) || replace({text}, chr(39), repeat(chr(39), 2)) || chr(39)"


def _insert_sql(table: str, columns: str, values: str) -> str:
    return f"'INSERT OR REPLACE INTO {table} ({columns}) VALUES (' || concat_ws(', ', {values}) || ');'"


_PROVINCE_INSERT = _insert_sql(
    "provinces",
    f"id, province_name, {_COUNT_COLUMNS}",
    f"id, {_quote_literal('province_name')}, {_COUNT_COLUMNS}",
)
_REGENCY_INSERT = _insert_sql(
    "regencies",
    f"id, province_id, regency_name, {_COUNT_COLUMNS}, nilai_transaksi, cluster_label",
    f"id, province_id, {_quote_literal('regency_name')}, {_COUNT_COLUMNS}, nilai_transaksi, cluster_label",
)
_METRIC_INSERT = _insert_sql(
    "metrics",
    "key, value",
    f"{_quote_literal('metric_key')}, {_quote_literal('arg_max(metric_value, run_id)')}",
)

EXPORT_SQL_SEED = f"""
SELECT 'provinces' AS table_name, row_no::VARCHAR AS origin, {_PROVINCE_INSERT} AS sql_text FROM ({INCOMING_PROVINCES})
UNION ALL SELECT 'regencies', row_no::VARCHAR, {_REGENCY_INSERT} FROM ({INCOMING_REGENCIES})
UNION ALL SELECT 'metrics', metric_key, {_METRIC_INSERT} FROM ({METRICS_FLATTEN}) GROUP BY metric_key"""
