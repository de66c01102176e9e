"""DuckDB reference SQL for the `audit` plan."""

from coopscope.queries.common_sql import parse_geo_key, try_parse_json

# Mask quoted fields first so that CSV text can be split safely on newlines and commas.
LANDED_FILE_AUDIT = rf"""
WITH geo AS (
    SELECT file_no, json_type(document) = 'ARRAY' AS is_array, json_extract(document, '$[*]') AS entries,
        len([
            1 FOR entry IN entries
            IF {parse_geo_key("province_id")} IS NULL OR file_kind = 'regency_geo' AND {parse_geo_key("regency_no")} IS NULL
        ]) AS flawed
    FROM (SELECT *, {try_parse_json("file_text")} AS document FROM landed_files)
    WHERE file_kind IN ('province_geo', 'regency_geo')
), csv AS (
    SELECT file_no,
        regexp_replace(
            chr(10) || regexp_replace(file_text, '^\x{{feff}}', ''), '([,\n])"(?:[^"]|"")*("?)', '\1"q\2', 'g'
        ) AS unquoted,
        [len(string_split(line, ',')) FOR line IN regexp_split_to_array(unquoted, '\r?\n') IF line <> ''] AS widths
    FROM landed_files WHERE file_kind IN ('regency_csv', 'stats_csv')
)
SELECT file_no, file_kind,
    CASE WHEN geo.file_no IS NULL AND csv.file_no IS NULL THEN 'unknown_kind'
        WHEN coalesce(file_text, '') = '' THEN 'empty'
        WHEN geo.file_no IS NOT NULL AND is_array IS NOT TRUE THEN 'broken'
        WHEN regexp_matches(unquoted, '[,\n]"q$') THEN 'unclosed_quote'
        ELSE 'ok' END AS status,
    greatest(if(is_array, len(entries), len(widths) - 1), 0) AS record_count,
    coalesce(if(is_array, flawed, len([1 FOR width IN widths IF width <> widths[1]])), 0) AS flawed_count
FROM landed_files LEFT JOIN geo USING (file_no) LEFT JOIN csv USING (file_no)"""
