"""DuckDB reference SQL for the `evaluation` queries. These naive implementations only suit small tables."""

from coopscope.queries.clustering_sql import nearest_centres_sql
from coopscope.queries.common_sql import (
    CENTRES,
    LABELLED_POINTS,
    exact_sum,
    filled,
    rounded_ratio,
)
from coopscope.schemas import FEATURES, PROFILE_MEANS

_MEMBER_DISTANCES = f"""
SELECT *, list_distance(point, centre) AS centre_distance
FROM ({LABELLED_POINTS}) JOIN ({CENTRES}) USING (cluster_label)"""

_IS_SCORABLE = f"(SELECT count(*) BETWEEN 2 AND sum(member_count) - 1 FROM ({CENTRES}))"

_MEANS = ", ".join(
    f"{rounded_ratio(exact_sum(filled(column)), 'count(*)', 2)} AS {alias}"
    for alias, column in PROFILE_MEANS.items()
)

CLUSTER_PROFILE = f"""
SELECT cluster_label, count(*) AS member_count, count(regency_name) AS named_count, {_MEANS},
    (count(*) OVER ())::INT AS cluster_count
FROM clustered_regencies WHERE cluster_label IS NOT NULL GROUP BY cluster_label"""

SILHOUETTE_PER_REGENCY = f"""
WITH points AS MATERIALIZED (SELECT row_no, cluster_label, point FROM ({LABELLED_POINTS})),
means AS (
    SELECT p.row_no, q.cluster_label AS other, avg(list_distance(p.point, q.point)) AS distance
    FROM points p JOIN points q ON p.row_no <> q.row_no GROUP BY ALL
), sides AS (
    SELECT row_no, cluster_label, min(distance) FILTER (other = cluster_label) AS a,
        first(other ORDER BY round(distance, 10), other) FILTER (other <> cluster_label) AS neighbour_label,
        min(distance) FILTER (other <> cluster_label) AS b
    FROM points LEFT JOIN means USING (row_no) GROUP BY ALL
)
SELECT row_no, cluster_label, coalesce(a, 0) AS own_distance, neighbour_label, b AS neighbour_distance,
    CASE WHEN b IS NULL THEN NULL WHEN a IS NULL OR a + b = 0 THEN 0 ELSE (b - a) / greatest(a, b) END AS silhouette
FROM sides"""

CALINSKI_HARABASZ_BY_CLUSTER = f"""
WITH squares AS (
    SELECT cluster_label, member_count, sum(centre_distance ^ 2) AS within_ss,
        sum(list_dot_product(centre, centre)) AS between_ss
    FROM ({_MEMBER_DISTANCES}) GROUP BY ALL
)
SELECT *, (
    SELECT CASE WHEN NOT {_IS_SCORABLE} THEN NULL WHEN sum(within_ss) = 0 THEN 1
        ELSE sum(between_ss) / (count(*) - 1) / (sum(within_ss) / (sum(member_count) - count(*))) END
    FROM squares
) AS score
FROM squares"""

DAVIES_BOULDIN_BY_CLUSTER = f"""
WITH clusters AS (SELECT cluster_label, centre, avg(centre_distance) AS scatter FROM ({_MEMBER_DISTANCES}) GROUP BY ALL),
rivals AS (
    SELECT a.cluster_label, b.cluster_label AS rival_label, list_distance(a.centre, b.centre) AS rival_distance,
        coalesce((a.scatter + b.scatter) / nullif(rival_distance, 0), 0) AS worst_ratio
    FROM clusters a JOIN clusters b ON a.cluster_label <> b.cluster_label
    WHERE {_IS_SCORABLE}
    QUALIFY row_number() OVER (PARTITION BY a.cluster_label ORDER BY worst_ratio DESC, rival_label) = 1
)
SELECT cluster_label, scatter, rival_label, rival_distance, worst_ratio, avg(worst_ratio) OVER () AS score
FROM clusters LEFT JOIN rivals USING (cluster_label)"""

CLUSTER_EXTREMES = " UNION ALL ".join(
    f"""
    SELECT cluster_label, '{list_name}' AS list_name,
        (row_number() OVER (PARTITION BY cluster_label ORDER BY round(centre_distance, 10) {direction}, row_no))::INT
            AS list_rank,
        row_no, regency_name, centre_distance
    FROM ({_MEMBER_DISTANCES}) QUALIFY list_rank <= 5"""
    for list_name, direction in (("typical", "ASC"), ("outlying", "DESC"))
)

_FEATURE_MEANS = " UNION ALL ".join(
    f"""
    SELECT cluster_label, {index} AS place, '{name}' AS feature_name, count(*) AS members,
        avg({filled(name)}) AS mean_value, avg(point[{index}]) AS mean_scaled
    FROM points GROUP BY cluster_label"""
    for index, name in enumerate(FEATURES, start=1)
)

CLUSTER_FEATURE_CONTRAST = f"""
WITH points AS MATERIALIZED ({LABELLED_POINTS})
SELECT cluster_label, feature_name,
    (row_number() OVER (PARTITION BY cluster_label ORDER BY round(abs(mean_scaled), 10) DESC, place))::INT
        AS contrast_rank,
    mean_value, mean_scaled, sum(members * mean_scaled ^ 2) OVER feature / sum(members) OVER feature AS explained_share
FROM ({_FEATURE_MEANS}) WINDOW feature AS (PARTITION BY place)"""

CLUSTER_DRIFT = f"""
WITH stored AS ({nearest_centres_sql(f"(SELECT * EXCLUDE (cluster_label, point) FROM ({LABELLED_POINTS}))")}),
fresh AS ({nearest_centres_sql("regency_stats")})
SELECT cluster_label, count(stored_distance) AS stored_count, count(new_distance) AS new_count,
    avg(stored_distance) AS stored_distance, avg(new_distance) AS new_distance,
    new_count / nullif((SELECT count(*) FROM fresh), 0) - stored_count / (SELECT count(*) FROM stored) AS share_shift
FROM (
    SELECT cluster_label, centre_distance AS stored_distance FROM stored
    UNION ALL BY NAME SELECT cluster_label, centre_distance AS new_distance FROM fresh
)
WHERE cluster_label IS NOT NULL GROUP BY cluster_label"""
