"""DuckDB SQL equivalents of the `quality` queries."""

from coopscope.queries.common_sql import (
    PARSED_REGENCIES,
    VERDICT,
    strip_currency,
    parse_locale_number,
)
from coopscope.queries.ingestion_sql import GEO_LOOKUP_LOAD
from coopscope.schemas import MEASURES

PARSE_FAILURE_REPORT = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{measure}' AS measure_name, count(*) AS cell_count,
        count(*) FILTER (blank) AS blank_count, count(*) FILTER (failed) AS failed_count,
        first(cell ORDER BY row_no) FILTER (failed) AS first_failed_text
    FROM (
        SELECT *, {strip_currency("cell")} IN ('', '-') AS blank, NOT blank AND {parse_locale_number("cell")} IS NULL AS failed
        FROM (SELECT row_no, cells[{cell_index}] AS cell FROM {table} WHERE {VERDICT} = 'usable')
    )"""
    for table in ("raw_provinces", "raw_regencies")
    for cell_index, measure in enumerate(MEASURES, start=3)
)

GEO_COVERAGE = f"""
WITH regencies AS (SELECT DISTINCT source_id, regency_no FROM ({PARSED_REGENCIES})),
lookup AS (SELECT * FROM ({GEO_LOOKUP_LOAD}) WHERE file_kind = 'regency_geo')
SELECT coalesce(r.source_id, l.province_id) AS source_id, count(r.source_id) AS regency_count,
    count(r.source_id) FILTER (latitude <> 0 AND longitude <> 0) AS located_count,
    count(r.source_id) FILTER (latitude = 0 OR longitude = 0) AS zero_count,
    count(*) FILTER (l.province_id IS NULL) AS unmatched_count,
    count(*) FILTER (r.source_id IS NULL) AS unused_count
FROM regencies r FULL JOIN lookup l ON r.source_id = l.province_id AND r.regency_no = l.regency_no
GROUP BY 1"""

ID_COLLISIONS = f"""
SELECT province_id * 1000 + regency_no AS id, count(*) AS row_count, count(DISTINCT source_id) AS source_count,
    count(DISTINCT regency_name) AS name_count, max(row_no) AS winner_row_no,
    arg_max(source_id, row_no) AS winner_source_id, arg_max(regency_name, row_no) AS winner_name
FROM ({PARSED_REGENCIES}) WHERE regency_no BETWEEN 0 AND 999
GROUP BY id HAVING count(*) >= 2"""

_HAS_COORDINATES = "coalesce(isfinite(latitude) AND isfinite(longitude) AND abs(latitude) + abs(longitude) > 0, false)"
# Parquet min/max statistics exclude NaN, so a range predicate alone could be optimized to always true.
_IN_COUNTRY = f"({_HAS_COORDINATES} AND latitude BETWEEN -11.5 AND 6.5 AND longitude BETWEEN 94.5 AND 141.5)"

IMPLAUSIBLE_FIGURES = f"""
WITH regions AS (
    SELECT *, [CASE WHEN isfinite(v) THEN v END FOR v IN [{", ".join(MEASURES)}]] AS m
    FROM (
        SELECT 'province' AS level_name, * FROM province_stats
        UNION ALL BY NAME SELECT 'regency' AS level_name, * FROM regency_stats
    )
), tested AS (
    SELECT level_name, row_no, province_id, list_count(m) < 8 AS missing_measure, list_min(m) < 0 AS negative_measure,
        list_bool_or([v % 1 <> 0 FOR v IN m[1:4]]) AS fractional_count, list_max(m[2:4]) > m[1] AS part_exceeds_total,
        m[7] = 0 AND m[8] > 0 AS value_without_transactions, NOT {_HAS_COORDINATES} AS no_place,
        {_HAS_COORDINATES} AND NOT {_IN_COUNTRY} AS outside_country
    FROM regions
)
SELECT level_name, row_no, province_id, finding
FROM (UNPIVOT tested ON COLUMNS(* EXCLUDE (level_name, row_no, province_id)) INTO NAME finding VALUE applies)
WHERE applies"""

COORDINATE_BACKFILL = f"""
SELECT * EXCLUDE (placed, place_source) REPLACE (
    if(place_source = 'province', avg(latitude) FILTER (placed) OVER province, latitude) AS latitude,
    if(place_source = 'province', avg(longitude) FILTER (placed) OVER province, longitude) AS longitude
), place_source
FROM (
    SELECT *, CASE WHEN placed THEN 'own' WHEN bool_or(placed) OVER (PARTITION BY province_id) THEN 'province'
        ELSE 'none' END AS place_source
    FROM (SELECT *, {_IN_COUNTRY} AS placed FROM regency_stats)
)
WINDOW province AS (PARTITION BY province_id)"""

REGENCY_REVISIONS = f"""
SELECT province_id, regency_no, count(*) AS fetch_count, count(DISTINCT [{", ".join(MEASURES)}]) AS version_count,
    arg_min(row_no, arrival) AS first_row_no, arg_max(row_no, arrival) AS last_row_no,
    arg_max(jumlah_koperasi, arrival) - arg_min(jumlah_koperasi, arrival) AS koperasi_change,
    arg_max(nilai_transaksi, arrival) - arg_min(nilai_transaksi, arrival) AS nilai_change
FROM (SELECT *, row_number() OVER (ORDER BY fetched_at, row_no) AS arrival FROM ({PARSED_REGENCIES}))
GROUP BY province_id, regency_no HAVING version_count > 1"""
