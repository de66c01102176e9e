"""Tests for k-means, k selection and the training jobs against NumPy references."""

import json

import numpy as np
import pyarrow.parquet as pq
import pytest
from coopscope.operators import clusters
from coopscope.operators.clusters import reconstruct_clustering
from coopscope.operators.scaling import fit_scaler
from coopscope.queries import clustering
from coopscope.schemas import FEATURES
from coopscope.settings import Settings
from coopscope.streaming.jobs import stream_cluster_assign
from tests import brute_force
from tests.helpers import assert_same_rows, make_distributed_df, read_stored_rows

XY = ("x", "y")


def make_points_df(spark, points):
    return make_distributed_df(
        spark,
        [(n, *point) for n, point in enumerate(points)],
        "row_no bigint, x double, y double",
    )


def read_scaled_points(data_dir: str) -> np.ndarray:
    return brute_force.z_scores(
        brute_force.features(sorted(read_stored_rows(data_dir, "regency_stats")))
    )


def test_scaler_uses_population_stddev_and_zeroes_constant_features(spark):
    points_df = make_points_df(
        spark, [(0, 0.1), (2, 0.1), (10, 0.1), (14, 0.1)]
    ).repartition(3)
    scaler = fit_scaler(points_df, XY)
    assert (scaler.means.tolist(), scaler.deviations.tolist()) == (
        [6.5, 0.1],
        [pytest.approx(5.7228, abs=1e-4), 0],
    )
    assert {row.scaled_y for row in scaler.transform(points_df).collect()} == {0}


@pytest.mark.parametrize("label_count", [3, 40])
def test_predict_assigns_nearest_centroid(spark, label_count):
    points = np.random.default_rng(0).normal(size=(200, 2))
    points_df = make_points_df(spark, points).selectExpr(
        "*", f"int(row_no % {label_count} * 2 - 4) AS cluster_label"
    )
    predictions = (
        reconstruct_clustering(points_df, XY)
        .model.predict(points_df)
        .orderBy("row_no")
        .toPandas()
    )
    scaled = brute_force.z_scores(points)
    distances = brute_force.pairwise_distances(
        scaled,
        np.array([scaled[j::label_count].mean(axis=0) for j in range(label_count)]),
    )
    assert (
        predictions.cluster_label.tolist()
        == (distances.argmin(axis=1) * 2 - 4).tolist()
    )
    assert predictions.centre_distance.to_numpy() == pytest.approx(
        distances.min(axis=1)
    )


def test_centroid_ties_prefer_lower_label(spark):
    points_df = make_points_df(spark, [(1, 1), (1, 1), (4, 0)]).selectExpr(
        "*", "int(9 - row_no) AS cluster_label"
    )
    predictions_df = (
        reconstruct_clustering(points_df, XY)
        .model.predict(points_df)
        .select("row_no", "cluster_label", "centre_distance")
    )
    assert_same_rows(
        predictions_df, [(0, 8, 0.0), (1, 8, 0.0), (2, 7, 0.0)], tolerance=0
    )


def test_model_with_too_many_centroids_raises(spark, monkeypatch):
    monkeypatch.setattr(clusters, "MAX_MODEL_CENTRES", 2)
    points_df = make_points_df(spark, [(1, 1)] * 3).selectExpr(
        "*", "int(row_no) AS cluster_label"
    )
    with pytest.raises(ValueError, match="distinct values"):
        reconstruct_clustering(points_df, XY).model.predict(points_df)


def test_elbow_sweep_inertia_is_comparable_to_reference(spark, filled_dir):
    points = read_scaled_points(filled_dir)
    curve = clustering.elbow_sweep(spark, filled_dir).collect()
    assert [(row.k, row.row_count) for row in curve] == [
        (k, len(points)) for k in range(2, 9)
    ]
    for row in curve:
        assert 0 < row.inertia <= 1.15 * brute_force.find_min_inertia(points, row.k)


def test_saved_centroids_match_cluster_means(spark, filled_dir):
    features = brute_force.features(read_stored_rows(filled_dir, "regency_stats"))
    points = brute_force.z_scores(features)
    pivoted = (
        clustering.kmeans_centres(spark, filled_dir)
        .toPandas()
        .pivot(index="cluster_label", columns="feature_name")
    )
    centroids = pivoted.centre_scaled[list(FEATURES)].to_numpy()
    labels = brute_force.pairwise_distances(points, centroids).argmin(axis=1)
    assert pivoted.index.tolist() == [0, 1, 2, 3, 4]
    assert pivoted.member_count.latitude.tolist() == np.bincount(labels).tolist()
    assert (
        pivoted.centre_value[list(FEATURES)].to_numpy() - features.mean(0)
    ) / features.std(0) == pytest.approx(centroids)
    assert all(
        np.linalg.norm(points[labels == j].mean(axis=0) - centroid) <= 0.01
        for j, centroid in enumerate(centroids)
    )


def test_segments_are_ordered_and_match_input_totals(spark, filled_dir):
    features = brute_force.features(read_stored_rows(filled_dir, "regency_stats"))
    segments = (
        clustering.segment_profiles(spark, filled_dir)
        .orderBy("cluster_label")
        .toPandas()
    )
    assert segments.cluster_label.tolist() == [0, 1, 2]
    assert segments.avg_koperasi.is_monotonic_increasing
    assert segments.member_count.sum() == len(features)
    assert segments.member_count @ segments.avg_nilai_transaksi == pytest.approx(
        features[:, 7].sum()
    )
    assert segments.inertia.sum() <= 1.15 * brute_force.find_min_inertia(
        brute_force.z_scores(features), 3
    )


def test_kmeans_refine_matches_lloyd_reference(spark, filled_dir):
    rows = [
        row
        for row in read_stored_rows(filled_dir, "clustered_regencies")
        if row[-1] is not None
    ]
    points = brute_force.z_scores(brute_force.features(rows))
    initial_labels = np.array([row[-1] for row in rows])
    labels = np.unique(initial_labels).tolist()
    centroids, iterations = brute_force.run_lloyd(
        points,
        np.array([points[initial_labels == label].mean(axis=0) for label in labels]),
    )
    expected = [
        (
            row[0],
            row[-1],
            labels[distances.argmin()],
            float(distances.min()),
            iterations,
        )
        for row, distances in zip(
            rows, brute_force.pairwise_distances(points, centroids), strict=True
        )
    ]
    assert_same_rows(clustering.kmeans_refine(spark, filled_dir), expected)


def test_restart_stability_is_consistent_with_fitted_model(spark, sample_dir):
    restarts = clustering.kmeans_restart_stability(spark, sample_dir, k=8).toPandas()
    (best,) = restarts[restarts.is_best].itertuples()
    assert restarts.start_no.tolist() == list(range(1, 11))
    assert best.inertia == pytest.approx(
        clustering.elbow_sweep(spark, sample_dir, Settings(min_k=8)).first().inertia
    )
    assert (best.inertia_ratio, best.adjusted_rand_index, best.matched_share) == (
        1,
        1,
        1,
    )
    assert restarts.inertia_ratio.min() == 1
    assert 0 < restarts.adjusted_rand_index.min() < 1
