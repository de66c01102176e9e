"""DuckDB reference SQL for the `naming` queries."""

from coopscope.queries.common_sql import try_parse_json, json_string, trim_whitespace
from coopscope.queries.evaluation_sql import CLUSTER_PROFILE


def _mean_line_sql(caption: str, column: str) -> str:
    return f"'  - Rata-rata {caption}' || regexp_replace(format('{{:,.2f}}', {column}), '0$', '') || chr(10)"


PROFILE_DIGEST = f"""
SELECT count(*)::INT AS cluster_count, coalesce(string_agg(
    '- **Klaster ' || cluster_label || '** (' || named_count || ' Kabupaten/Kota):' || chr(10)
    || {_mean_line_sql("Jumlah Koperasi: ", "avg_koperasi")}
    || {_mean_line_sql("Koperasi NIB: ", "avg_nib")}
    || {_mean_line_sql("Koperasi NPWP: ", "avg_npwp")}
    || {_mean_line_sql("Koperasi RAT: ", "avg_rat")}
    || {_mean_line_sql("Nilai Transaksi: Rp ", "avg_nilai_transaksi")} || chr(10),
    '' ORDER BY cluster_label), '') AS digest
FROM ({CLUSTER_PROFILE})"""

COMPLETION_EXTRACT = f"""
WITH replies AS (
    SELECT run_id, reply, coalesce(
        nullif({json_string("reply", "$.result.choices[0].message.content")}, ''),
        nullif({json_string("reply", "$.result.response")}, ''),
        nullif({json_string("reply", "$.result.text")}, '')) AS content
    FROM (SELECT run_id, {try_parse_json("response_json")} AS reply FROM run_records)
)
SELECT run_id,
    CASE WHEN json_type(reply) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
        WHEN json_extract(reply, '$.success')::VARCHAR IS DISTINCT FROM 'true' THEN 'failed'
        WHEN content IS NULL THEN 'no_text' ELSE 'ok' END AS status,
    CASE WHEN status = 'ok' THEN content END AS completion_text
FROM replies"""

RESPONSE_PAYLOAD_EXTRACT = rf"""
WITH texts AS (
    SELECT run_id, status, {trim_whitespace("completion_text")} AS text,
        if(text ^@ '```', regexp_replace(regexp_replace(text, '^```(json)?\n', ''), '\n```$', ''), text) AS body
    FROM ({COMPLETION_EXTRACT})
), repaired AS (
    SELECT run_id, status, array_to_string([
        if(part ^@ '"', replace(replace(part, chr(10), '\n'), chr(13), '\r'), part)
        FOR part IN regexp_extract_all(body, '"(?:[^"\\]|\\[^\r\n])*"|[^"]+|"')
    ], '') AS text
    FROM texts
), payloads AS (
    SELECT run_id, payload, json_extract(payload, '$.labels') AS labels,
        if(status = 'ok' AND json_type(payload) IS DISTINCT FROM 'OBJECT', 'broken', status) AS status
    FROM (SELECT *, {try_parse_json("text")} AS payload FROM repaired)
), names AS (
    SELECT run_id, count(*) AS label_count, string_agg(key || '=' || name, '|' ORDER BY key) AS label_names
    FROM (
        SELECT run_id, entry.key, arg_max(coalesce({json_string("entry.value", "$.label_name")}, ''), entry.id) AS name
        FROM payloads, json_each(labels) AS entry WHERE json_type(labels) = 'OBJECT' GROUP BY ALL
    )
    GROUP BY run_id
)
SELECT run_id, status, if(status = 'ok', coalesce({json_string("payload", "$.report")}, ''), NULL) AS report_text,
    if(status = 'ok', coalesce(label_count, 0), NULL)::INT AS label_count,
    if(status = 'ok', coalesce(label_names, ''), NULL) AS label_names
FROM payloads LEFT JOIN names USING (run_id)"""

LABEL_MAP_EXPLODE = f"""
WITH reports AS (SELECT id, {try_parse_json("labels_json")} AS labels FROM served_reports)
SELECT reports.id, entry.key AS label_key,
    CASE WHEN regexp_full_match(entry.key, '-?[0-9]+') THEN try_cast(entry.key AS INT) END AS cluster_label,
    {json_string("entry.value", "$.label_name")} AS label_name,
    {json_string("entry.value", "$.description")} AS description
FROM reports, json_each(labels) AS entry
WHERE json_type(labels) = 'OBJECT'
QUALIFY entry.id = max(entry.id) OVER (PARTITION BY reports.id, entry.key)"""
