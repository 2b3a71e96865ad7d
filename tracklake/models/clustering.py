"""K-means clustering of tracks by their audio features."""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, posexplode_outer, sqrt, when

from tracklake.frames import require_columns, create_small_df
from tracklake.functions.geometry import nearest_centers
from tracklake.functions.sql_text import identifier
from tracklake.operators.clusters import assign_clusters
from tracklake.operators.kmeans import SEED, STARTS, fit_kmeans
from tracklake.operators.scaling import Catalogue, Scaler, is_complete
from tracklake.operators.silhouette import evaluate_clusters, overall_silhouette
from tracklake.sources import files
from tracklake.sources.scratch import materialize, scratch_scope

CLUSTER_COUNT = 5
MIN_TRACKS_TO_CLUSTER = 100
SWEPT_CLUSTER_COUNTS = range(2, 9)

# Only the overall silhouette is reported, and its error is within half of this tolerance.
_CLUSTER_TOLERANCE = 0.04

_CENTERS_FILE = "centers.json"


@dataclass(frozen=True)
class ClusterModel:
    """K-means centres keyed by cluster label, with the feature scaler used to fit them."""

    scaler: Scaler
    centers: dict[int, list[float]]

    @classmethod
    def fit(
        cls,
        catalogue: Catalogue,
        k: int = CLUSTER_COUNT,
        starts: int = STARTS,
        seed: int = SEED,
    ) -> "ClusterModel":
        """Fit k-means from `starts` initialisations and return the best model."""
        catalogue.require(MIN_TRACKS_TO_CLUSTER, "clustering")
        centers = fit_kmeans(
            catalogue.tracks.select("id", "vector"), [k], starts, seed
        )[k].centers
        return cls(catalogue.scaler, dict(enumerate(centers.tolist())))

    def transform(self, tracks: DataFrame) -> DataFrame:
        """Add `vector`, nearest `cluster` and `distance`, dropping tracks with missing features."""
        labelled = assign_clusters(self.scaler.vectorize(tracks), self.centers)
        return labelled.withColumn("cluster", col("cluster").cast("int"))

    def label(self, tracks: DataFrame) -> DataFrame:
        """Add the nearest `cluster` to every track, or null if the track has missing features."""
        features = self.scaler.features
        require_columns(tracks, *features)
        has_all_features = is_complete(features)
        zero_vector = lit([0.0] * len(features))
        vector = when(has_all_features, self.scaler.vector()).otherwise(zero_vector)
        labelled = assign_clusters(tracks.withColumn("vector", vector), self.centers)
        cluster = when(has_all_features, col("cluster").cast("int"))
        return labelled.withColumn("cluster", cluster).drop("vector", "distance")

    def evaluate(self, tracks: DataFrame) -> DataFrame:
        """Return cluster sizes and feature means, with `n_samples`, `inertia` and `silhouette`.

        Inertia is the sum of squared distances from each track to its cluster's mean.
        """
        features = self.scaler.features
        with scratch_scope():
            labelled = materialize(
                self.transform(tracks)["id", "vector", "cluster", "distance"]
            )
            scores = evaluate_clusters(labelled, len(features), _CLUSTER_TOLERANCE)
        n_samples = sum(s.size for s in scores)
        # Distances were measured from the centres, which may differ slightly from the means.
        correction = sum(
            s.size * math.dist(s.centroid, self.centers[s.cluster]) ** 2 for s in scores
        )
        inertia = max(0.0, sum(s.inertia for s in scores) - correction)
        profiles = (
            (s.cluster, s.size, *self.scaler.unscale(s.centroid)) for s in scores
        )
        means_ddl = ", ".join(f"{identifier(name)} double" for name in features)
        return create_small_df(
            tracks.sparkSession,
            [
                (*profile, n_samples, inertia, overall_silhouette(scores))
                for profile in profiles
            ],
            f"cluster int, cluster_size long, {means_ddl},"
            " n_samples long, inertia double, silhouette double",
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the centres and the scaler to a new folder, as JSON."""
        self.scaler.save(spark, path)
        files.write_text(spark, f"{path}/{_CENTERS_FILE}", json.dumps(self.centers))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ClusterModel":
        """Load a model written by `save`."""
        centers = json.loads(files.read_text(spark, f"{path}/{_CENTERS_FILE}"))
        return cls(
            Scaler.load(spark, path), {int(label): c for label, c in centers.items()}
        )


def sweep_cluster_counts(
    catalogue: Catalogue,
    cluster_counts: Sequence[int],
    starts: int = STARTS,
    seed: int = SEED,
) -> DataFrame:
    """Fit and evaluate a clustering for each candidate k, sharing passes over the data.

    Returns one row per `k` and `cluster`: its `center` and size, and the fit's inertia and
    silhouette.
    """
    catalogue.require(MIN_TRACKS_TO_CLUSTER, "clustering")
    points = catalogue.tracks.select("id", "vector")
    fits = fit_kmeans(points, list(cluster_counts), starts, seed)
    nearest = nearest_centers(
        "vector", [dict(enumerate(fit.centers)) for fit in fits.values()]
    )
    labelled = points.select("*", posexplode_outer(nearest)).select(
        "id",
        "vector",
        get(lit(list(fits)), "pos").alias("clustering"),
        "col.cluster",
        sqrt("col.squared").alias("distance"),
    )
    rows = []
    all_scores = evaluate_clusters(
        labelled, len(catalogue.scaler.features), _CLUSTER_TOLERANCE
    )
    for k, fit in fits.items():
        scores = [score for score in all_scores if score.clustering == k]
        metrics = (
            catalogue.size,
            sum(s.inertia for s in scores),
            overall_silhouette(scores),
        )
        rows += [
            (k, s.cluster, fit.centers[s.cluster].tolist(), s.size, *metrics)
            for s in scores
        ]
    return create_small_df(
        points.sparkSession,
        rows,
        "k int, cluster int, center array<double>, cluster_size long, n_samples long,"
        " inertia double, silhouette double",
    )
