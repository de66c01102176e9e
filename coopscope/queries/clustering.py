"""Queries for feature scaling, selecting k, and k-means training and prediction."""

from pyspark.sql import DataFrame, SparkSession

from coopscope.frames import create_local_df
from coopscope.functions.sql import named_columns
from coopscope.operators.clusters import reconstruct_clustering
from coopscope.operators.kmeans import (
    ELBOW_SCHEMA,
    compare_starts,
    elbow_points,
    fit_kmeans,
    refine,
    segment_means,
)
from coopscope.operators.knee import select_knees
from coopscope.operators.scaling import Scaler, fit_scaler, compute_scaler_stats
from coopscope.plans.train import load_model, save_model
from coopscope.schemas import REGENCY_KEY
from coopscope.settings import DEFAULTS, Settings
from coopscope.sources.folder import Folder


def _scale_regencies(data: Folder, *, spread: bool = False) -> tuple[DataFrame, Scaler]:
    scaler = fit_scaler(data.table("regency_stats"))
    return scaler.transform(data.table("regency_stats", spread=spread)), scaler


def feature_scaler_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and standard deviation used to standardize each regency feature."""
    return compute_scaler_stats(Folder(spark, data_dir).table("regency_stats"))


def elbow_sweep(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the elbow curve: the lowest k-means inertia found for each k."""
    scaled_df, scaler = _scale_regencies(Folder(spark, data_dir), spread=True)
    fits = fit_kmeans(
        scaled_df, scaler, settings.k_range, settings.starts, settings.seed
    )
    return create_local_df(spark, elbow_points(fits), ELBOW_SCHEMA)


def knee_select(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Select k at the knee of each stored elbow curve."""
    curves_df = (
        Folder(spark, data_dir).table("run_records").select("run_id", "elbow_points")
    )
    return select_knees(
        curves_df, settings.curve_shape, settings.curve_direction, settings.fallback_k
    )


def kmeans_centres(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    *,
    k: int = 5
) -> DataFrame:
    """Train and save a model for the given k, and return the saved centroids in scaled and original units."""
    out = Folder.for_output(spark, out_dir)
    fit = fit_kmeans(
        *_scale_regencies(Folder(spark, data_dir)), [k], settings.starts, settings.seed
    )[k]
    save_model(out, fit.model)
    model = load_model(out)
    rows = [
        (label, feature, scaled, unscaled, size)
        for label, centroid, size in zip(
            model.labels, model.centres, fit.sizes, strict=True
        )
        for feature, scaled, unscaled in zip(
            model.scaler.features, centroid, model.scaler.unscale(centroid), strict=True
        )
    ]
    schema = "cluster_label int, feature_name string, centre_scaled double, centre_value double, member_count bigint"
    return create_local_df(spark, rows, schema)


def segment_profiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, *, k: int = 3
) -> DataFrame:
    """Cluster the regencies and profile each segment, in ascending order of cooperative count."""
    data = Folder(spark, data_dir)
    fit = fit_kmeans(*_scale_regencies(data), [k], settings.starts, settings.seed)[k]
    return segment_means(data.table("regency_stats"), fit.model)


def kmeans_restart_stability(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, *, k: int = 3
) -> DataFrame:
    """Compare each k-means restart with the best one by inertia and cluster assignments."""
    return compare_starts(
        *_scale_regencies(Folder(spark, data_dir)), k, settings.starts, settings.seed
    )


def kmeans_refine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means to convergence, warm-starting from the stored labels to preserve cluster identities."""
    clustering = reconstruct_clustering(
        Folder(spark, data_dir).table("clustered_regencies")
    )
    model, iterations = refine(clustering)
    reassigned_df = model.assign(
        clustering.rows.withColumnRenamed("cluster_label", "old_label")
    )
    return reassigned_df.select(
        "row_no",
        "old_label",
        *named_columns(new_label="cluster_label"),
        "centre_distance",
        *named_columns(round_count=str(iterations))
    )


def cluster_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign cleaned regencies to the nearest centroid of the stored clustering, without retraining."""
    data = Folder(spark, data_dir)
    labelled_df = reconstruct_clustering(data.table("clustered_regencies")).predict(
        data.table("regency_stats")
    )
    return labelled_df.select(
        "row_no", *REGENCY_KEY, "cluster_label", "centre_distance"
    )
