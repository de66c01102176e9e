"""DuckDB SQL equivalents of the `serving` queries."""

from string import ascii_lowercase, ascii_uppercase

from coopscope.queries.common_sql import exact_sum, filled, rounded_ratio
from coopscope.queries.naming_sql import LABEL_MAP_EXPLODE
from coopscope.schemas import COUNT_TOTALS, PROFILE_MEANS

_REGENCY_LISTING = "SELECT r.*, province_name FROM served_regencies r JOIN served_provinces p ON r.province_id = p.id"


def _ilike_sql(expr: str, pattern: str) -> str:
    return " LIKE ".join(
        f"translate({operand}, '{ascii_lowercase}', '{ascii_uppercase}')"
        for operand in (expr, pattern)
    )


def _page_sql(condition: str, page: int, limit: int) -> str:
    return f"""
    SELECT row_number() OVER (ORDER BY regency_name, id) AS list_position, *, count(*) OVER () AS total_rows,
        ceil(count(*) OVER () / {limit})::BIGINT AS total_pages
    FROM ({_REGENCY_LISTING}) WHERE {condition} QUALIFY ceil(list_position / {limit}) = {page}"""


def _request_sql(
    name: str, condition: str, order: str, qualify_condition: str = "true"
) -> str:
    return f"""
    SELECT '{name}' AS request_name, row_number() OVER (ORDER BY {order}) AS list_position,
        id, regency_name, jumlah_koperasi, count(*) OVER () AS match_count
    FROM served_regencies WHERE {condition} QUALIFY {qualify_condition}"""


def _metric_value_sql(key: str, default: str) -> str:
    return f"coalesce((SELECT nullif(metric_value, '') FROM served_metrics WHERE metric_key = '{key}'), '{default}')"


SERVING_SUMMARY = f"""
SELECT (SELECT count(*) FROM served_provinces) AS total_provinces, count(*) AS total_regencies,
    {", ".join(f"coalesce(sum({column}), 0)::BIGINT AS {name}" for name, column in COUNT_TOTALS.items())},
    coalesce({exact_sum("nullif(nilai_transaksi, 'NaN')")}, 0)::DOUBLE AS total_nilai_transaksi,
    (SELECT coalesce(string_agg(metric_key || '=' || metric_value, ';' ORDER BY metric_key), '') FROM served_metrics)
        AS metrics_text
FROM served_regencies"""

DASHBOARD_CARDS = f"""
SELECT format('{{:,}}', total_koperasi) AS koperasi_text, format('{{:,}}', total_nib) AS nib_text,
    format('{{:,}}', total_rat) AS rat_text,
    format('{{}} Provinsi / {{}} Kota', total_provinces, total_regencies) AS regions_text,
    format('{{:.1f}}%', {rounded_ratio("100 * total_nib", "total_koperasi", 1)}) AS nib_pct_text,
    format('{{:.1f}}%', {rounded_ratio("100 * total_rat", "total_koperasi", 1)}) AS rat_pct_text,
    format('Rp {{:.2f}} T', {rounded_ratio("total_nilai_transaksi::VARCHAR", str(10**12), 2)}) AS transaksi_text,
    {_metric_value_sql("silhouette_score", "0.0")} AS silhouette_text,
    {_metric_value_sql("calinski_harabasz_index", "0.0")} AS calinski_harabasz_text,
    {_metric_value_sql("davies_bouldin_index", "0.0")} AS davies_bouldin_text,
    {_metric_value_sql("number_of_clusters", "0")} AS clusters_text
FROM ({SERVING_SUMMARY})"""

DASHBOARD_TOP_LISTS = f"""
SELECT list_name, (row_number() OVER (PARTITION BY list_name ORDER BY amount DESC, id))::INT AS list_rank,
    id, province_name, regency_name, amount, koperasi_rat, cluster_label
FROM (
    SELECT 'provinces' AS list_name, id, province_name, coalesce(jumlah_koperasi, 0)::DOUBLE AS amount, koperasi_rat
    FROM served_provinces
    UNION ALL BY NAME
    SELECT 'regencies' AS list_name, id, province_name, regency_name, cluster_label,
        coalesce(nullif(nilai_transaksi, 'NaN'), 0) AS amount
    FROM ({_REGENCY_LISTING})
)
QUALIFY list_rank <= 5"""

SERVING_CLUSTER_PROFILES = f"""
SELECT cluster_label, count(*) AS member_count,
    {", ".join(f"avg(nullif({column}::DOUBLE, 'NaN')) AS {name}" for name, column in PROFILE_MEANS.items())}
FROM served_regencies GROUP BY cluster_label"""

LATEST_REPORT = rf"""
SELECT coalesce(label_key, '') AS label_key, label_name, description,
    replace(coalesce(report_text, ''), '\n', chr(10)) AS report_text
FROM (SELECT 1 AS id) LEFT JOIN served_reports USING (id) LEFT JOIN ({LABEL_MAP_EXPLODE}) USING (id)"""

MEASURE_FORMAT = f"""
SELECT id, format('{{:,}}', coalesce(jumlah_koperasi, 0)) AS koperasi_text,
    format('Rp {{:,.2f}}', {rounded_ratio("amount", "1", 2)}) AS nilai_text,
    format('{{:,.2f}}', {rounded_ratio("amount", str(10**6), 2)}) AS millions_text,
    format('Rp {{:.1f}} M', {rounded_ratio("amount", str(10**9), 1)}) AS billions_text,
    format('Rp {{:.2f}} T', {rounded_ratio("amount", str(10**12), 2)}) AS trillions_text,
    'Klaster ' || coalesce(cluster_label, 0) AS cluster_text
FROM (SELECT *, {filled("nilai_transaksi")}::VARCHAR AS amount FROM served_regencies)"""

PROVINCE_LISTING = "SELECT row_number() OVER (ORDER BY province_name, id) AS list_position, * FROM served_provinces"

REGENCY_PAGE = _page_sql("true", page=1, limit=10)

REGENCY_SEARCH_PAGE = _page_sql(
    "province_id = 7 AND cluster_label = 0 AND "
    + _ilike_sql("regency_name", "'%kab%'"),
    page=2,
    limit=5,
)

REGENCY_ALL_PAGES = f"""
SELECT id, regency_name, province_name, place // 10 + 1 AS page_no, (place % 10 + 1)::INT AS page_position,
    max(place // 10 + 1) OVER () AS total_pages
FROM (SELECT *, row_number() OVER (ORDER BY regency_name, id) - 1 AS place FROM ({_REGENCY_LISTING}))"""

REGENCY_NAME_SEARCH = rf"""
SELECT search_term, id, regency_name, province_name, cluster_label
FROM (SELECT *, unnest(['zen', 'Va_e', 'kota%barat', '''', '\']) AS search_term FROM ({_REGENCY_LISTING}))
WHERE {_ilike_sql("regency_name", "'%' || search_term || '%'")}"""

FILTER_COUNTS = f"""
SELECT coalesce(province_id::VARCHAR, '*') AS province_filter, coalesce(cluster_label::VARCHAR, '*') AS cluster_filter,
    count(*) AS total_rows, ceil(count(*) / 10)::BIGINT AS total_pages
FROM ({_REGENCY_LISTING}) GROUP BY CUBE (province_id, cluster_label)
HAVING grouping(cluster_label) = 1 OR cluster_label IS NOT NULL"""

PROVINCE_CLUSTER_MIX = f"""
WITH cells AS (
    SELECT province_id, cluster_label, province_name, count(*) AS member_count,
        sum(coalesce(jumlah_koperasi, 0))::BIGINT AS total_koperasi
    FROM ({_REGENCY_LISTING}) WHERE cluster_label IS NOT NULL GROUP BY ALL
), names AS (SELECT label_key, label_name FROM ({LABEL_MAP_EXPLODE}) WHERE id = 1)
SELECT province_id, cluster_label, province_name, label_name, member_count, total_koperasi,
    member_count / sum(member_count) OVER (PARTITION BY province_id) AS province_share,
    row_number() OVER (PARTITION BY province_id ORDER BY member_count DESC, cluster_label) = 1 AS is_dominant
FROM cells LEFT JOIN names ON label_key = cluster_label::VARCHAR"""

DYNAMIC_FILTER = " UNION ALL ".join(
    [
        _request_sql("unlabelled", "cluster_label IS NULL", "id"),
        _request_sql(
            "large_towns",
            "cluster_label = 1 AND jumlah_koperasi >= 100 AND "
            + _ilike_sql("regency_name", "'KOTA%'"),
            "jumlah_koperasi DESC, id",
            "list_position BETWEEN 3 AND 22",
        ),
        _request_sql("no_meetings", "koperasi_rat < 1 AND jumlah_koperasi <> 0", "id"),
        _request_sql("lookup", "id = 7001", "id", "list_position = 1"),
    ]
)
