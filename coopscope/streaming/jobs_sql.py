"""DuckDB batch queries that reproduce the final results of the streaming jobs."""

from coopscope.plans.transform_sql import TRANSFORM_REGENCIES
from coopscope.queries.clustering_sql import nearest_centres_sql
from coopscope.queries.common_sql import (
    PARSED_REGENCIES,
    VERDICT,
    map_columns,
    truncated,
)
from coopscope.schemas import COUNTS, COUNT_TOTALS

STREAM_REGENCY_UPSERT = f"""
SELECT province_id * 1000 + regency_no AS id, row_no, province_id, regency_name, {map_columns(truncated, COUNTS)},
    nilai_transaksi
FROM ({PARSED_REGENCIES}) WHERE regency_no BETWEEN 0 AND 999
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, row_no DESC) = 1"""

STREAM_PROVINCE_TOTALS = f"""
SELECT province_id, count(*) AS regency_count,
    {", ".join(f"sum({column})::BIGINT AS {name}" for name, column in COUNT_TOTALS.items())},
    sum(nilai_transaksi) AS total_nilai_transaksi
FROM ({STREAM_REGENCY_UPSERT}) GROUP BY province_id"""

STREAM_FETCH_PROGRESS = f"""
SELECT fetched_at::DATE AS fetch_day, hour(fetched_at)::INT AS fetch_hour, count(*) AS row_count,
    count(*) FILTER ({VERDICT} = 'usable') AS usable_count, count(*) FILTER ({VERDICT} = 'rejected') AS rejected_count,
    count(DISTINCT source_id) AS source_count
FROM raw_regencies GROUP BY fetch_day, fetch_hour"""

STREAM_CLUSTER_ASSIGN = nearest_centres_sql(f"({TRANSFORM_REGENCIES})")
