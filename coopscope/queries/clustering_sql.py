"""DuckDB reference SQL for the `clustering` queries that do not train a model."""

from coopscope.queries.common_sql import CENTRES, filled, with_scaled_features
from coopscope.schemas import FEATURES


def nearest_centres_sql(table: str) -> str:
    """Build a query assigning each regency in `table` to the nearest centroid of the stored clustering."""
    return f"""
    SELECT row_no, province_id, regency_no, cluster_label, list_distance(point, centre) AS centre_distance
    FROM ({with_scaled_features(table)}) LEFT JOIN ({CENTRES}) ON true
    QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY centre_distance, cluster_label) = 1"""


FEATURE_SCALER_STATS = " UNION ALL ".join(f"""
    SELECT {index} AS feature_index, '{name}' AS feature_name, count(*) AS row_count,
        count(*) - count(*) FILTER (isfinite({name})) AS missing_count,
        avg({filled(name)}) AS mean_value, stddev_pop({filled(name)}) AS std_dev
    FROM regency_stats""" for index, name in enumerate(FEATURES))

CLUSTER_ASSIGN = nearest_centres_sql("regency_stats")

KNEE_SELECT = """
WITH points AS (
    SELECT run_id, k, min(inertia) AS inertia
    FROM (SELECT run_id, unnest(elbow_points, recursive := true) FROM run_records)
    WHERE k IS NOT NULL AND isfinite(inertia) GROUP BY ALL
), gaps AS (
    SELECT run_id, k, count(*) OVER run AS m,
        1 - (inertia - min(inertia) OVER run) / nullif(max(inertia) OVER run - min(inertia) OVER run, 0)
            - (k - min(k) OVER run) / nullif(max(k) OVER run - min(k) OVER run, 0) AS d
    FROM points WINDOW run AS (PARTITION BY run_id)
), turns AS (
    SELECT *, lead(d) OVER curve AS next_d,
        d >= greatest(lag(d) OVER curve, lead(d) OVER curve) AS is_peak,
        d <= least(lag(d) OVER curve, lead(d) OVER curve) AS is_dip
    FROM gaps WINDOW curve AS (PARTITION BY run_id ORDER BY k)
), walk AS (
    SELECT *, max(k) FILTER (is_peak) OVER curve AS candidate,
        last_value(CASE WHEN is_dip THEN 0 WHEN is_peak THEN d - 1 / nullif(m - 1, 0) END IGNORE NULLS) OVER curve
            AS threshold
    FROM turns WINDOW curve AS (PARTITION BY run_id ORDER BY k)
), knees AS (
    SELECT run_id, max(m) AS m, min(candidate) FILTER (m >= 3 AND next_d < threshold) AS knee FROM walk GROUP BY run_id
)
SELECT run_id, coalesce(m, 0)::INT AS point_count, coalesce(knee, 3) AS chosen_k, knee IS NOT NULL AS knee_found
FROM run_records LEFT JOIN knees USING (run_id)"""
