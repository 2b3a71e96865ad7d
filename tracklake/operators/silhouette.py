"""Silhouette scores, computed in time linear in the number of tracks.

A track's score is (b - a) / max(a, b), where a is its mean distance to the other tracks in its
cluster and b is its lowest mean distance to the tracks of any other cluster. The score is 0 for a
singleton cluster, or if there is only one cluster.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    broadcast,
    col,
    count,
    expr,
    get,
    greatest,
    least,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from tracklake.frames import collect_bounded, create_small_df
from tracklake.functions.columns import stable_uniform
from tracklake.functions.geometry import squared_distance
from tracklake.kernels.silhouette import ClusterSample, score_sums
from tracklake.operators.clusters import MAX_CLUSTERS, with_coordinates

# Error tolerance for a cluster's estimated silhouette. The overall score's tolerance is half this.
TOLERANCE = 0.02

# The standard error is estimated from independent replicate samples of each cluster. Multiplied by
# the Student's t critical value for 99% confidence, it must be within the tolerance.
_NUM_REPLICATES = 4
_SAFETY_FACTOR = 5.84

# Limit on sampled points across all clusters. A tolerance that needs more raises `ValueError`.
MAX_REFERENCE_POINTS = 2_000_000

_KEYS = ["clustering", "cluster"]

# Ridge penalty that keeps weight calibration stable along a sample's low-variance directions.
_RIDGE = 1e-3


def squared_silhouette(labelled: DataFrame, dimensions: int) -> DataFrame:
    """Add each track's exact silhouette `score`, using squared Euclidean distance.

    The mean squared distance to a cluster's tracks equals the squared distance to their centroid
    plus their variance, so no pairwise comparison is needed. The input is scanned twice.
    """
    variance = " + ".join(f"var_pop(vector[{axis}])" for axis in range(dimensions))
    clusters = _summarize_clusters(
        labelled, ["cluster"], dimensions, expr(f"{variance} AS variance")
    )
    if len(clusters) < 2:
        return labelled.withColumn("score", lit(0.0))

    points, coordinates = with_coordinates(labelled, dimensions)
    means = array(
        *(squared_distance(coordinates, c.centroid) + c.variance for c in clusters)
    )
    idx = (
        array_position(lit([c.cluster for c in clusters]), col("cluster")).cast("int")
        - 1
    )
    size = get(lit([float(c.size) for c in clusters]), idx)
    inter = (when(idx != i, col("means")[i]) for i in range(len(clusters)))
    with_distances = points.withColumn("means", means).withColumns(
        {
            "within": get("means", idx) * try_divide(size, size - 1),
            "between": least(*inter),
        }
    )
    score = try_divide(col("between") - col("within"), greatest("within", "between"))
    return with_distances.select(*labelled.columns, zeroifnull(score).alias("score"))


class ClusterScore(NamedTuple):
    """A cluster's size, centroid, inertia (sum of squared distances) and mean silhouette score."""

    clustering: int
    cluster: int
    size: int
    centroid: list[float]
    inertia: float
    silhouette: float


def overall_silhouette(scores: Sequence[ClusterScore]) -> float:
    """Return the mean silhouette score across clusters, weighted by cluster size."""
    return sum(s.silhouette * s.size for s in scores) / sum(s.size for s in scores)


def silhouette_table(labelled: DataFrame, dimensions: int) -> DataFrame:
    """Return each cluster's size and Euclidean silhouette score, along with the overall score."""
    scores = evaluate_clusters(labelled, dimensions)
    return create_small_df(
        labelled.sparkSession,
        [(s.cluster, s.size, s.silhouette, overall_silhouette(scores)) for s in scores],
        "cluster long, cluster_size long, silhouette double, overall_silhouette double",
    )


def evaluate_clusters(
    labelled: DataFrame, dimensions: int, tolerance: float = TOLERANCE
) -> list[ClusterScore]:
    """Estimate each cluster's Euclidean silhouette score. Results are sorted by cluster label.

    The input needs `id`, `vector`, `cluster` and `distance` (to the cluster centre) columns. Add a
    `clustering` column to evaluate several clusterings at once.

    Every track is scored against a reference sample of each cluster. Sample weights are calibrated
    to match the cluster's centroid and mean distance from the centre (the regression estimator
    from survey sampling), which removes most of the sampling error. The remaining error is
    estimated from independent replicates, and the sample size grows until the error is within
    `tolerance`. A cluster no larger than the sample size is used in full, with no sampling error.
    """
    clustering = col("clustering") if "clustering" in labelled.columns else lit(0)
    labelled = labelled.withColumn("clustering", clustering)
    clusters = _summarize_clusters(
        labelled,
        _KEYS,
        dimensions,
        expr("avg(distance) AS radius"),
        expr("sum(distance * distance) AS inertia"),
    )
    if not clusters:
        return []
    sample_size = math.ceil(2 / tolerance)
    while True:
        scores = _mean_scores(
            labelled, clusters, _draw_panels(labelled, clusters, sample_size)
        )
        error_ratio = _SAFETY_FACTOR * _max_standard_error(clusters, scores) / tolerance
        if error_ratio <= 1 or sample_size >= max(cluster.size for cluster in clusters):
            break
        sample_size = math.ceil(sample_size * min(max(error_ratio**2, 2), 16))
    return [
        ClusterScore(c.clustering, c.cluster, c.size, c.centroid, c.inertia, score)
        for c, score in zip(clusters, scores[:, 0].tolist())
    ]


def _mean_scores(labelled: DataFrame, clusters: list[Row], samples: dict) -> np.ndarray:
    """Return one row per cluster: the pooled mean score, then the mean score per replicate."""
    partial_sums = labelled.select(*_KEYS, "vector").mapInArrow(
        partial(score_sums, samples),
        "clustering long, cluster long, totals array<double>",
    )
    sums = (F.sum(col("totals")[i]) for i in range(1 + _NUM_REPLICATES))
    totals = {
        row[:2]: row[2:] for row in partial_sums.groupBy(_KEYS).agg(*sums).collect()
    }
    return np.array(
        [np.divide(totals[cluster[:2]], cluster.size) for cluster in clusters]
    )


def _max_standard_error(clusters: list[Row], scores: np.ndarray) -> float:
    """Return the maximum of the per-cluster standard errors and the doubled overall ones."""
    deviations = scores[:, 1:] - scores[:, :1]
    clusterings, sizes = np.array(
        [(cluster.clustering, cluster.size) for cluster in clusters]
    ).T
    overall = [
        2 * np.average(deviations, axis=0, weights=sizes * (clusterings == clustering))
        for clustering in set(clusterings)
    ]
    return math.sqrt(
        (np.vstack([deviations, *overall]) ** 2).mean(axis=1).max()
        / (_NUM_REPLICATES - 1)
    )


def _summarize_clusters(
    labelled: DataFrame, keys: list[str], dimensions: int, *aggs: Column
) -> list[Row]:
    """Collect each cluster's keys, `size`, `centroid` and any extra aggregates, sorted by key."""
    centroid = ", ".join(f"avg(vector[{axis}])" for axis in range(dimensions))
    summary = labelled.groupBy(keys).agg(
        count("*").alias("size"), expr(f"array({centroid}) AS centroid"), *aggs
    )
    return sorted(collect_bounded(summary, MAX_CLUSTERS ** len(keys)))


def _draw_panels(
    labelled: DataFrame, clusters: list[Row], size: int
) -> dict[int, list[ClusterSample]]:
    """Sample about `size` tracks per cluster and replicate, and group the samples by clustering.

    Inclusion probability increases with distance from the centre, offset by inverse probability
    weighting, so outliers that skew the mean distances are always sampled.
    """

    def get_sampling_rates(cluster: Row) -> tuple[float, float]:
        base_rate = 1.0 if cluster.size <= size else size / (2 * cluster.size)
        return base_rate, base_rate / cluster.radius if cluster.radius else 0.0

    if (
        _NUM_REPLICATES * sum(min(size, cluster.size) for cluster in clusters)
        > MAX_REFERENCE_POINTS
    ):
        raise ValueError(
            "these clusters cannot be judged so closely; allow a larger tolerance"
        )
    rates = create_small_df(
        labelled.sparkSession,
        [(*cluster[:2], *get_sampling_rates(cluster)) for cluster in clusters],
        "clustering int, cluster long, base double, per_distance double",
    )
    is_sampled = (
        stable_uniform(col("id"), i) < col("chance") for i in range(_NUM_REPLICATES)
    )
    sampled = (
        labelled.join(broadcast(rates), _KEYS)
        .withColumn("chance", expr("least(1D, base + per_distance * distance)"))
        .select(
            *_KEYS, "vector", "distance", "chance", array(*is_sampled).alias("draws")
        )
        .where(array_contains("draws", True))
    )
    grouped = sampled.toArrow().to_pandas().groupby(_KEYS)
    samples = defaultdict(list)
    for cluster in clusters:
        cluster_pdf = grouped.get_group(cluster[:2])
        vectors = np.stack(cluster_pdf["vector"])
        replicate_mask = np.stack(cluster_pdf["draws"])
        covariates = np.column_stack([vectors, cluster_pdf["distance"]])
        targets = np.array([*cluster.centroid, cluster.radius])
        design_weights = replicate_mask.T / cluster_pdf["chance"].to_numpy()
        weights = [_calibrate_weights(w, covariates, targets) for w in design_weights]
        sample = ClusterSample(
            cluster.cluster, cluster.size, vectors, np.column_stack(weights)
        )
        samples[cluster.clustering].append(sample)
    return dict(samples)


def _calibrate_weights(
    weights: np.ndarray, covariates: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Minimally adjust weights so they sum to 1 and the covariate means match `targets`."""
    weights = weights / weights.sum()
    means = weights @ covariates
    centered = covariates - means
    residual = targets - means
    covariance = (centered.T * weights) @ centered
    # Include the residual in the ridge term to avoid extreme weights for a sample of duplicates.
    ridge = _RIDGE * (np.trace(covariance) / len(targets) + residual @ residual) + 1e-12
    adjustment = centered @ np.linalg.solve(
        covariance + ridge * np.eye(len(targets)), residual
    )
    return weights * (1 + adjustment)
