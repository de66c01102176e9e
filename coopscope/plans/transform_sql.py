"""DuckDB reference SQL for the `transform` plan."""

from coopscope.queries.common_sql import (
    PARSED_REGENCIES,
    VERDICT,
    parse_numeric_cells,
    parse_locale_number,
    trim_whitespace,
    truncated,
)
from coopscope.queries.ingestion_sql import GEO_LOOKUP_LOAD
from coopscope.schemas import MEASURES, PROVINCE_EXTRAS

_COORDINATES = (
    "coalesce(geo.latitude, 0) AS latitude, coalesce(geo.longitude, 0) AS longitude"
)

TRANSFORM_PROVINCES = f"""
SELECT parsed.*, {_COORDINATES}
FROM (
    SELECT row_no, {truncated(parse_locale_number("cells[1]"))} AS province_id, {trim_whitespace("cells[2]")} AS province_name,
        {parse_numeric_cells((*MEASURES, *PROVINCE_EXTRAS))}
    FROM raw_provinces WHERE {VERDICT} = 'usable'
) AS parsed
LEFT JOIN ({GEO_LOOKUP_LOAD}) AS geo ON geo.file_kind = 'province_geo' AND geo.province_id = parsed.province_id"""

TRANSFORM_REGENCIES = f"""
SELECT parsed.* EXCLUDE (source_id, fetched_at), {_COORDINATES}
FROM ({PARSED_REGENCIES}) AS parsed
LEFT JOIN ({GEO_LOOKUP_LOAD}) AS geo
    ON geo.file_kind = 'regency_geo' AND geo.province_id = parsed.source_id AND geo.regency_no = parsed.regency_no"""
