"""DuckDB reference SQL for the `ingestion` queries."""

from coopscope.queries.common_sql import (
    VERDICT,
    strip_currency,
    map_columns,
    exact_sum,
    filled,
    parse_geo_key,
    try_parse_json,
    parse_locale_number,
    truncated,
)
from coopscope.schemas import COORDINATES, FEATURES, MEASURES, REGENCY_KEY

_QUOTED_FIELD_PATTERN = '"((?:[^"]|"")*)"?'


def _coordinate_sql(field: str) -> str:
    return f"""CASE WHEN json_type(entry, '{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN json_extract(entry, '{field}')::DOUBLE ELSE 0 END"""


def _csv_records_sql(kind: str) -> str:
    """Build a query parsing CSV files of `kind` into (file_no, record_no, cells). The header is record 0."""
    field_pattern = rf"(?:{_QUOTED_FIELD_PATTERN})?[^,\n]*"
    return rf"""
    SELECT file_no, generate_subscripts(records, 1) - 1 AS record_no, [
        replace(regexp_extract(c, '^{_QUOTED_FIELD_PATTERN}', 1), '""', '"') || regexp_replace(c, '^{_QUOTED_FIELD_PATTERN}', '')
        FOR c IN regexp_extract_all(',' || unnest(records), ',({field_pattern})', 1)
    ] AS cells
    FROM (
        SELECT file_no, [r FOR r IN regexp_extract_all(text, '({field_pattern}?(?:,{field_pattern}?)*)(?:\r?\n|$)', 1) IF r <> ''] records
        FROM (SELECT *, regexp_replace(file_text, '^\x{{feff}}', '') AS text FROM landed_files)
        WHERE file_kind = '{kind}'
    )"""


def _cell_by_name_sql(name: str) -> str:
    return f"if('{name}' IN header, coalesce(cells[list_position(header, '{name}')], ''), NULL)"


def _parse_integer_sql(text: str) -> str:
    return f"if(regexp_full_match({text}, ' *[+-]?[0-9]+ *'), try_cast({text} AS BIGINT), NULL)"


def _parse_number_sql(text: str) -> str:
    is_numeric = (
        rf"regexp_full_match({text}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"
    )
    return (
        f"[n FOR n IN [try_cast({text} AS DOUBLE)] IF isfinite(n) AND {is_numeric}][1]"
    )


RAW_ROW_TRIAGE = f"""
SELECT table_name, row_no, len(cells)::INT AS cell_count, {VERDICT} AS verdict
FROM (
    SELECT 'raw_provinces' AS table_name, row_no, cells FROM raw_provinces
    UNION ALL SELECT 'raw_regencies', row_no, cells FROM raw_regencies
)"""

RAW_ROW_DEDUP = """
SELECT min(row_no) AS row_no, source_id, coalesce(array_to_string(texts, '|'), '') AS row_text,
    count(*) AS copies, max(row_no) AS last_row_no
FROM (SELECT *, [coalesce(cell, '') FOR cell IN cells] AS texts FROM raw_regencies)
GROUP BY source_id, texts"""

LOCALE_NUMBER_CLEAN = f"""
SELECT row_no, cell_index, coalesce(number, 0) AS parsed_value,
    number IS NULL AND {strip_currency("cell")} NOT IN ('', '-') AS parse_failed
FROM (
    SELECT *, {parse_locale_number("cell")} AS number
    FROM (SELECT *, unnest(cells) AS cell, (generate_subscripts(cells, 1) - 1)::INT AS cell_index FROM raw_regencies)
)
WHERE cell_index BETWEEN 2 AND 9"""

GEO_LOOKUP_LOAD = f"""
WITH files AS (
    SELECT file_kind, file_no, json_extract({try_parse_json("file_text")}, '$[*]') AS entries
    FROM landed_files WHERE file_kind IN ('province_geo', 'regency_geo')
), entries AS (
    SELECT file_kind, file_no, place, {parse_geo_key("province_id")} AS province_id,
        if(file_kind = 'province_geo', 0, {parse_geo_key("regency_no")}) AS regency_no,
        {_coordinate_sql("latitude")} AS latitude, {_coordinate_sql("longitude")} AS longitude
    FROM (SELECT file_kind, file_no, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place FROM files)
)
SELECT file_kind, province_id, regency_no, last(latitude ORDER BY file_no, place) AS latitude,
    last(longitude ORDER BY file_no, place) AS longitude, count(*) AS entry_count
FROM entries WHERE province_id IS NOT NULL AND regency_no IS NOT NULL GROUP BY ALL"""

CSV_SCAN_RAW = f"""
SELECT file_no, record_no, len(cells)::INT AS cell_count, array_to_string(cells, '|') AS row_text
FROM ({_csv_records_sql("regency_csv")}) WHERE record_no > 0"""

CSV_SCAN_TYPED = f"""
WITH records AS ({_csv_records_sql("stats_csv")}), texts AS (
    SELECT file_no, record_no, {map_columns(_cell_by_name_sql, (*REGENCY_KEY, "regency_name", *FEATURES))}
    FROM records JOIN (SELECT file_no, cells AS header FROM records WHERE record_no = 0) USING (file_no)
    WHERE record_no > 0
)
SELECT file_no, record_no, {map_columns(_parse_integer_sql, REGENCY_KEY)}, nullif(regency_name, '') AS regency_name,
    {map_columns(lambda name: f"if({name} IS NULL, NULL, coalesce({_parse_number_sql(name)}, 0))", MEASURES)},
    {map_columns(_parse_number_sql, COORDINATES)}
FROM texts"""

CSV_EXPORT_ROUND_TRIP = f"""
SELECT * REPLACE (
    nullif(regency_name, '') AS regency_name, {map_columns(lambda name: f"if(isnan({name}), NULL, {name})", FEATURES)}
)
FROM regency_stats"""

PROVINCE_RECORDS_JSON = f"""
SELECT province_id, count(*) AS regency_rows, {truncated(exact_sum("koperasi"))} AS total_koperasi,
    sum({filled("nilai_transaksi")}) AS total_nilai_transaksi,
    first(regency_name ORDER BY koperasi DESC, row_no) AS top_regency_name,
    {truncated("max(koperasi)")} AS top_regency_count
FROM (SELECT *, {filled("jumlah_koperasi")} AS koperasi FROM regency_stats) GROUP BY province_id"""
