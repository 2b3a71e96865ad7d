"""Queries that cluster tracks by audio features, and profile and evaluate the clusters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get, lit

from tracklake.frames import create_small_df
from tracklake.models.clustering import (
    CLUSTER_COUNT,
    SWEPT_CLUSTER_COUNTS,
    ClusterModel,
    sweep_cluster_counts,
)
from tracklake.operators import clusters, scaling
from tracklake.operators import silhouette as silhouettes
from tracklake.operators.kmeans import refine_centers
from tracklake.plans import gold, training
from tracklake.queries import inputs
from tracklake.schemas import AUDIO_FEATURES
from tracklake.sources.scratch import materialize

_FEATURE_COLUMNS = ", ".join(f"{name} double" for name in AUDIO_FEATURES)


def _assign_to_start_centers(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Assign each track with complete audio features to the nearest initial center."""
    tracks = inputs.catalogue(spark, data_dir, *columns).tracks
    return clusters.assign_clusters(
        tracks, inputs.load_initial_centers(spark, data_dir)
    )


def complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audio features of tracks with no missing feature values."""
    tracks = inputs.silver(spark, data_dir)
    features = scaling.available_features(tracks, AUDIO_FEATURES)
    return scaling.complete_cases(tracks, features).select("id", *features)


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the audio features of the complete tracks to z-scores."""
    return training.standardize(
        inputs.create_scratch_lake(spark), inputs.load_complete_tracks(spark, data_dir)
    )


def cluster_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complete track's nearest initial center and the distance to it."""
    return _assign_to_start_centers(spark, data_dir).select("id", "cluster", "distance")


def cluster_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tracks assigned to each initial center."""
    return clusters.cluster_counts(_assign_to_start_centers(spark, data_dir))


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each initial cluster's size, mean popularity and mean audio features."""
    return clusters.cluster_profile(
        _assign_to_start_centers(spark, data_dir, "popularity")
    )


def cluster_feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of every audio feature for each initial cluster."""
    return clusters.cluster_feature_means(
        _assign_to_start_centers(spark, data_dir), AUDIO_FEATURES
    )


def profile_transpose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transpose the cluster profiles to one row per metric and one column per cluster."""
    labels = list(inputs.load_initial_centers(spark, data_dir))
    return clusters.transpose_profile(cluster_profile(spark, data_dir), labels)


def segment_cluster_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tracks per popularity segment, pivoted by cluster."""
    labels = list(inputs.load_initial_centers(spark, data_dir))
    return clusters.segment_cluster_pivot(
        _assign_to_start_centers(spark, data_dir, "popularity"), labels
    )


def centers_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's feature means in long format, as z-scores and in original units."""
    return clusters.feature_means_long(
        _assign_to_start_centers(spark, data_dir), AUDIO_FEATURES
    )


def center_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of the cluster means for each feature."""
    return clusters.center_box_stats(centers_unpivot(spark, data_dir))


def genre_cluster_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each genre's distribution across clusters."""
    return clusters.genre_cluster_mix(
        _assign_to_start_centers(spark, data_dir, "track_genre", "popularity")
    )


def silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Euclidean silhouette score for each initial cluster and overall."""
    return silhouettes.silhouette_table(
        _assign_to_start_centers(spark, data_dir), len(AUDIO_FEATURES)
    )


def squared_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each track's exact squared-distance silhouette. Borderline tracks score lowest."""
    assignments = materialize(
        _assign_to_start_centers(spark, data_dir).select("id", "cluster", "vector")
    )
    return silhouettes.squared_silhouette(assignments, len(AUDIO_FEATURES)).drop(
        "vector"
    )


def cluster_refine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the initial centers with k-means, preserving their cluster labels."""
    centers = inputs.load_initial_centers(spark, data_dir)
    fit = refine_centers(
        inputs.catalogue(spark, data_dir).tracks, list(centers.values())
    )
    rows = [
        (label, int(size), *center, fit.iterations)
        for label, size, center in zip(centers, fit.sizes, fit.centers.tolist())
    ]
    return create_small_df(
        spark, rows, f"cluster long, cluster_size long, {_FEATURE_COLUMNS}, rounds int"
    )


@inputs.empty_if_insufficient(
    "id string, name string, artists array<string>, popularity int, cluster int"
)
def audio_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the gold table that assigns the complete tracks to five fitted clusters."""
    tracks = inputs.load_complete_tracks(
        spark, data_dir, "name", "artists", "popularity"
    )
    return inputs.build_gold_table(tracks, gold.AUDIO_CLUSTERS, gold.TRACK_CLUSTERS)


@inputs.empty_if_insufficient(
    f"cluster int, cluster_size long, {_FEATURE_COLUMNS},"
    " n_samples long, inertia double, silhouette double"
)
def cluster_model(
    spark: SparkSession, data_dir: str, *, k: int = CLUSTER_COUNT
) -> DataFrame:
    """Train and save a clustering model, and return its cluster profiles and metrics."""
    tracks = inputs.load_complete_tracks(spark, data_dir)
    return training.train_cluster_model(
        inputs.create_scratch_lake(spark), tracks, k
    ).profile


@inputs.empty_if_insufficient(
    "k int, cluster int, center array<double>, cluster_size long,"
    " n_samples long, inertia double, silhouette double"
)
def cluster_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare k-means fits for k from 2 to 8."""
    return sweep_cluster_counts(inputs.catalogue(spark, data_dir), SWEPT_CLUSTER_COUNTS)


@inputs.empty_if_insufficient(
    "id string, cluster int, center array<double>, distance double"
)
def saved_cluster_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the export, save and reload it, then assign the dated tracks to clusters."""
    lake = inputs.create_scratch_lake(spark)
    trained_model = ClusterModel.fit(inputs.catalogue(spark, data_dir))
    training.save_model(lake, training.CLUSTER_MODEL, trained_model)
    loaded_model = training.load_cluster_model(lake)
    center = get(lit(list(loaded_model.centers.values())), "cluster").alias("center")
    assignments = loaded_model.transform(inputs.load_dated_tracks(spark, data_dir))
    return assignments.select("id", "cluster", center, "distance")
