"""Clustering models: centroids, nearest-centroid assignment and cluster profiles."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any, NamedTuple, Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coopscope.frames import (
    skew_aware_join,
    create_local_df,
    with_scalar_subqueries,
    fill_invalid_with_zero,
)
from coopscope.functions.exact import rounded_mean
from coopscope.functions.numbers import distance_sort_key
from coopscope.functions.sql import array, double, named_columns, string
from coopscope.operators.nearest import nearest_centres
from coopscope.operators.ordering import top_per_group
from coopscope.operators.scaling import Scaler, fit_scaler, build_moment_aggregates
from coopscope.schemas import FEATURES, PROFILE_MEANS
from coopscope.session import checkpoint_rows

# Statistics for up to this many clusters are small enough to collect and broadcast. Larger sets stay on the executors.
LOCAL_CLUSTERS = 1_000
# Every task holds a full `ClusterModel`. This many centroids take about 16 MB; use a `CentroidTable` for more.
MAX_MODEL_CENTRES = 200_000
# Unrolled distances to this many centroids fit in generated code that the JVM still compiles. Larger models use a loop.
_UNROLLED_CENTRES = 12


@dataclass(frozen=True, eq=False)
class ClusterModel:
    """Centroids in scaled feature space, one per label, in ascending label order."""

    scaler: Scaler
    labels: tuple[int, ...]
    centres: np.ndarray

    def assign(self, scaled: DataFrame) -> DataFrame:
        """Set `cluster_label` and `centre_distance` from the nearest centroid. Ties go to the lower label.

        This is a projection, so it needs no shuffle and works on a stream. Without centroids both columns are null.
        """
        if not self.labels:
            return scaled.withColumns(
                {
                    "cluster_label": F.expr("int(NULL)"),
                    "centre_distance": F.expr("double(NULL)"),
                }
            )
        if len(self.labels) <= _UNROLLED_CENTRES:
            squared_distances = array(
                _squared_distance(self.scaler, list(map(double, centre)))
                for centre in self.centres
            )
        else:
            squared_distances = f"transform({self._centre_arrays()}, centre -> {_squared_distance(self.scaler, 'centre')})"
        nearest_label = f"element_at({self._label_array()}, int(array_position(_squares, array_min(_squares))))"
        return (
            scaled.withColumn("_squares", F.expr(squared_distances))
            .withColumns(
                {
                    "cluster_label": F.expr(nearest_label),
                    "centre_distance": F.expr("sqrt(array_min(_squares))"),
                }
            )
            .drop("_squares")
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Scale rows with the model's own scaler and `assign` them."""
        return self.assign(self.scaler.transform(df))

    def with_own_distance(self, scaled: DataFrame) -> DataFrame:
        """Add `centre_distance`: the distance to the centroid of the row's existing `cluster_label`."""
        if not self.labels:
            return scaled.withColumn("centre_distance", F.expr("double(NULL)"))
        centroid_map = (
            f"map_from_arrays({self._label_array()}, {self._centre_arrays()})"
        )
        return (
            scaled.withColumn(
                "_centre", F.expr(f"try_element_at({centroid_map}, cluster_label)")
            )
            .withColumn(
                "centre_distance",
                F.expr(f"sqrt({_squared_distance(self.scaler, '_centre')})"),
            )
            .drop("_centre")
        )

    def to_record(self) -> dict[str, Any]:
        """Return the model as a JSON-serializable dict."""
        return {
            "scaler": self.scaler.to_record(),
            "labels": list(self.labels),
            "centres": self.centres.tolist(),
        }

    @classmethod
    def from_record(cls, record: dict[str, Any]) -> Self:
        scaler = Scaler.from_record(record["scaler"])
        return cls(
            scaler,
            tuple(record["labels"]),
            np.array(record["centres"]).reshape(-1, len(scaler.features)),
        )

    def _label_array(self) -> str:
        return f"from_json('{json.dumps(self.labels)}', 'array<int>')"

    def _centre_arrays(self) -> str:
        return (
            f"from_json('{json.dumps(self.centres.tolist())}', 'array<array<double>>')"
        )


@dataclass(frozen=True, eq=False)
class CentroidTable:
    """Any number of centroids in scaled feature space, stored as (cluster_label, centre) rows and never collected."""

    scaler: Scaler
    centres: DataFrame

    def assign(self, scaled: DataFrame) -> DataFrame:
        """Assign rows like `ClusterModel.assign`, but using a join. Each row must have a unique `row_no`."""
        points = scaled.select(
            "row_no", *named_columns(point=array(self.scaler.columns))
        )
        assignments = nearest_centres(points, self.centres, len(self.scaler.columns))
        return scaled.drop("cluster_label", "centre_distance").join(
            assignments, "row_no"
        )


def _squared_distance(scaler: Scaler, centre: str | Sequence[str]) -> str:
    """Build SQL for a scaled row's squared distance to `centre`, an array column or one expression per feature."""
    coordinates = (
        [f"{centre}[{index}]" for index in range(len(scaler.features))]
        if isinstance(centre, str)
        else centre
    )
    return " + ".join(
        f"pow({column} - {coord}, 2)"
        for column, coord in zip(scaler.columns, coordinates, strict=True)
    )


@dataclass(frozen=True, eq=False)
class Clustering:
    """Labelled rows with their scaled columns, plus one row of statistics per cluster.

    `clusters` has cluster_label, member_count, the arrays `means` (unscaled) and `centre` (scaled), and
    `within_ss`, the within-cluster sum of squared distances to the centroid.
    """

    rows: DataFrame
    scaler: Scaler
    clusters: DataFrame
    cluster_count: int

    @property
    def is_scorable(self) -> bool:
        """Whether quality scores are defined. They need at least two clusters, and fewer clusters than rows."""
        return 2 <= self.cluster_count < self.scaler.row_count

    @property
    def is_small(self) -> bool:
        """Whether every task can hold and scan all clusters. This affects query plans, never results."""
        return self.cluster_count <= LOCAL_CLUSTERS

    @cached_property
    def model(self) -> ClusterModel:
        """The centroids collected to the driver. Not required for profiling, scoring or assigning rows to clusters."""
        if self.cluster_count > MAX_MODEL_CENTRES:
            raise ValueError(
                f"cluster_label has more than {MAX_MODEL_CENTRES} distinct values, too many for a model"
            )
        centroid_rows = sorted(
            self.clusters.select("cluster_label", "centre").collect()
        )
        centroids = np.array([centre for _, centre in centroid_rows]).reshape(
            -1, len(self.scaler.features)
        )
        return ClusterModel(
            self.scaler, tuple(label for label, _ in centroid_rows), centroids
        )

    def assign(self, scaled: DataFrame) -> DataFrame:
        """Set `cluster_label` and `centre_distance` from the nearest centroid, for any number of clusters."""
        return (
            self.model if self.is_small else CentroidTable(self.scaler, self.clusters)
        ).assign(scaled)

    def predict(self, df: DataFrame) -> DataFrame:
        """Scale rows with this clustering's scaler and `assign` them."""
        return self.assign(self.scaler.transform(df))

    def members(self) -> DataFrame:
        """Join each row to its cluster's statistics and add `centre_distance`."""
        join_keys = ["cluster_label"]
        if self.is_small:
            joined = self.rows.join(F.broadcast(self.clusters), join_keys)
        else:
            joined = skew_aware_join(
                self.rows,
                self.clusters,
                join_keys,
                "member_count",
                self.scaler.row_count,
            )
        return joined.withColumn(
            "centre_distance",
            F.expr(f"sqrt({_squared_distance(self.scaler, 'centre')})"),
        )


class QualityScore(NamedTuple):
    """A quality score (None if undefined) and its per-cluster breakdown."""

    value: float | None
    by_cluster: DataFrame


def filter_labelled(clustered: DataFrame) -> DataFrame:
    """Return the rows with a non-null `cluster_label`."""
    return clustered.where("cluster_label IS NOT NULL")


def reconstruct_clustering(
    clustered: DataFrame, features: Sequence[str] = FEATURES
) -> Clustering:
    """Rebuild the scaler and centroids from labelled rows. Each centroid is its cluster's mean."""
    labelled = filter_labelled(clustered)
    by_label = (
        fill_invalid_with_zero(labelled, features)
        .groupBy("cluster_label")
        .agg(*build_moment_aggregates(features))
    )
    stats = by_label.orderBy("cluster_label").take(LOCAL_CLUSTERS + 1)
    if (cluster_count := len(stats)) <= LOCAL_CLUSTERS:
        by_label = create_local_df(labelled.sparkSession, stats, by_label.schema)
        scaler = _pooled_scaler(stats, features)
    else:
        by_label = checkpoint_rows(by_label)
        scaler = fit_scaler(labelled, features)
        cluster_count = by_label.count()

    scaler_params = list(
        enumerate(
            zip(map(double, scaler.means), map(double, scaler.factors), strict=True)
        )
    )
    centre = array(
        f"(means[{index}] - {mean}) * {factor}"
        for index, (mean, factor) in scaler_params
    )
    variance = " + ".join(
        f"variances[{index}] * pow({factor}, 2)" for index, (_, factor) in scaler_params
    )
    columns = named_columns(
        member_count="row_count",
        means="means",
        centre=centre,
        within_ss=f"row_count * ({variance})",
    )
    return Clustering(
        scaler.transform(labelled),
        scaler,
        by_label.select("cluster_label", *columns),
        cluster_count,
    )


def _pooled_scaler(stats: Sequence[Any], features: Sequence[str]) -> Scaler:
    """Build the global scaler from per-cluster moments using the law of total variance, avoiding another scan."""
    sizes = np.array([cluster.row_count for cluster in stats], dtype=np.int64)
    means = np.array([cluster.means for cluster in stats]).reshape(-1, len(features))
    variances = np.array([cluster.variances for cluster in stats]).reshape(
        -1, len(features)
    )
    # Shift by one cluster's mean to avoid floating-point error on constant features.
    weights = sizes / max(sizes.sum(), 1)
    origin = means[:1].sum(axis=0)
    mean = origin + weights @ (means - origin)
    return Scaler(
        tuple(features),
        int(sizes.sum()),
        mean,
        np.sqrt(weights @ (variances + (means - mean) ** 2)),
    )


def cluster_means(clustered: DataFrame) -> DataFrame:
    """Compute each cluster's size, count of non-null regency names, and profile means rounded to two decimals."""
    means = {name: rounded_mean(column) for name, column in PROFILE_MEANS.items()}
    return (
        fill_invalid_with_zero(filter_labelled(clustered), list(PROFILE_MEANS.values()))
        .groupBy("cluster_label")
        .agg(
            *named_columns(
                member_count="count(*)", named_count="count(regency_name)", **means
            )
        )
    )


def profile_table(clustered: DataFrame) -> DataFrame:
    """Return `cluster_means` with the total cluster count added to every row."""
    cluster_count = clustered.agg(
        *named_columns(cluster_count="int(count(DISTINCT cluster_label))")
    )
    return with_scalar_subqueries(cluster_means(clustered), cluster_count)


def extreme_members(clustering: Clustering, limit: int) -> DataFrame:
    """Return each cluster's rows nearest to its centroid ('typical') and farthest from it ('outlying')."""
    members = clustering.members().select(
        "cluster_label", "row_no", "regency_name", "centre_distance"
    )

    def rank_members(list_name: str, sort_expr: str) -> DataFrame:
        top = top_per_group(
            members, ["cluster_label"], [F.expr(sort_expr), "row_no"], limit
        )
        return top.select(
            "cluster_label",
            *named_columns(list_name=string(list_name)),
            "list_rank",
            *members.columns[1:],
        )

    distance = distance_sort_key("centre_distance")
    return rank_members("typical", distance).union(
        rank_members("outlying", f"-{distance}")
    )
