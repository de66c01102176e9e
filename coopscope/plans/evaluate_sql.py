"""DuckDB reference SQL for the `evaluate` plan."""

from coopscope.queries.evaluation_sql import (
    CALINSKI_HARABASZ_BY_CLUSTER,
    DAVIES_BOULDIN_BY_CLUSTER,
    SILHOUETTE_PER_REGENCY,
)

EVALUATE_CLUSTERS = f"""
SELECT count(cluster_label) AS row_count, count(DISTINCT cluster_label)::INT AS number_of_clusters,
    CASE WHEN number_of_clusters BETWEEN 2 AND row_count - 1
        THEN (SELECT round(avg(silhouette), 4) FROM ({SILHOUETTE_PER_REGENCY})) END AS silhouette_score,
    (SELECT round(max(score), 2) FROM ({CALINSKI_HARABASZ_BY_CLUSTER})) AS calinski_harabasz_score,
    (SELECT round(max(score), 4) FROM ({DAVIES_BOULDIN_BY_CLUSTER})) AS davies_bouldin_score
FROM clustered_regencies"""
