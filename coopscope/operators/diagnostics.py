"""Diagnostics for a stored clustering: distinguishing features per cluster, and drift on new data."""

from pyspark.sql import DataFrame

from coopscope.frames import with_scalar_subqueries
from coopscope.functions.sql import array, named_columns, string
from coopscope.operators.clusters import Clustering


def feature_contrast(clustering: Clustering) -> DataFrame:
    """Return each cluster's mean of each feature, both unscaled and in standard deviations from the global mean.

    `contrast_rank` 1 is the cluster's most distinctive feature. `explained_share` is the ratio of a
    feature's between-cluster variance to its total variance, which shows which features drive the clustering.
    """
    scaler = clustering.scaler
    between_ss = (
        f"sum(member_count * pow(centre[{index}], 2))"
        for index in range(len(scaler.features))
    )
    shares = clustering.clusters.agg(
        *named_columns(
            shares=array(f"{sum_sq} / sum(member_count)" for sum_sq in between_ss)
        )
    )
    exploded = with_scalar_subqueries(clustering.clusters, shares).selectExpr(
        "*", "posexplode(centre) AS (place, mean_scaled)"
    )
    return exploded.select(
        "cluster_label",
        *named_columns(
            feature_name=f"{array(map(string, scaler.features))}[place]",
            contrast_rank="row_number() OVER (PARTITION BY cluster_label ORDER BY -round(abs(mean_scaled), 10), place)",
            mean_value="means[place]",
            mean_scaled="mean_scaled",
            explained_share="shares[place]",
        ),
    )


def assignment_drift(clustering: Clustering, new_df: DataFrame) -> DataFrame:
    """Compare stored and new rows by the share assigned to each centroid and their mean distance to it.

    Shifting shares or growing distances indicate that the model should be retrained.
    """
    assignment_columns = ("cluster_label", "centre_distance")
    stored_assignments = clustering.assign(clustering.rows).select(
        *assignment_columns, *named_columns(is_new="false")
    )
    new_assignments = clustering.predict(new_df).select(
        *assignment_columns, *named_columns(is_new="true")
    )
    by_cluster = (
        stored_assignments.union(
            new_assignments if clustering.cluster_count else new_assignments.limit(0)
        )
        .groupBy("cluster_label")
        .agg(
            *named_columns(
                stored_count="count_if(NOT is_new)",
                new_count="count_if(is_new)",
                stored_distance="avg(centre_distance) FILTER (WHERE NOT is_new)",
                new_distance="avg(centre_distance) FILTER (WHERE is_new)",
            )
        )
    )
    share_shift = f"try_divide(new_count, new_total) - try_divide(stored_count, {clustering.scaler.row_count}L)"
    with_total = with_scalar_subqueries(
        by_cluster, new_df.agg(*named_columns(new_total="count(*)"))
    )
    return with_total.select("*", *named_columns(share_shift=share_shift)).drop(
        "new_total"
    )
