"""Per-task computation of Euclidean silhouette scores."""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tracklake.kernels.vectors import left_factor, right_factor, row_slices, to_matrix

# Small enough that a batch's distances to a cluster sample fit in the CPU cache.
_ROWS_PER_BATCH = 128


class ClusterSample(NamedTuple):
    """A weighted sample representing a cluster of `size` tracks.

    `weights` has one column per independent draw of members. Each column sums to 1.
    """

    cluster: int
    size: int
    members: np.ndarray
    weights: np.ndarray


def score_sums(
    cluster_samples: Mapping[int, Sequence[ClusterSample]],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum silhouette scores per batch and cluster: for all draws pooled, then for each draw."""
    factors = {
        clustering: [*map(_distance_factors, samples)]
        for clustering, samples in cluster_samples.items()
    }
    for batch in filter(len, batches):
        points = left_factor(to_matrix(batch["vector"])).astype(np.float32)
        clusterings = batch["clustering"].to_numpy()
        clusters = batch["cluster"].to_numpy()
        sums = []
        for clustering, samples in cluster_samples.items():
            subset, labels = (
                points[clusterings == clustering],
                clusters[clusterings == clustering],
            )
            means = np.array(
                [_mean_distances(subset, *pair) for pair in factors[clustering]]
            )
            means = np.concatenate([means.mean(axis=1, keepdims=True), means], axis=1)
            for cluster_index, sample in enumerate(samples):
                cluster_means = means.compress(labels == sample.cluster, axis=2)
                totals = _silhouette_scores(
                    cluster_means, cluster_index, sample.size
                ).sum(axis=1)
                sums.append(
                    {
                        "clustering": clustering,
                        "cluster": sample.cluster,
                        "totals": totals,
                    }
                )
        yield pa.RecordBatch.from_pylist(sums)


def _silhouette_scores(
    means: np.ndarray, cluster_index: int, cluster_size: int
) -> np.ndarray:
    """Compute scores of shape (draw, track) from mean distances of shape (cluster, draw, track)."""
    scores = np.zeros(means.shape[1:])
    if cluster_size == 1 or len(means) == 1:
        return scores
    # Rescale the intra-cluster mean to exclude each track's distance to itself.
    intra_dist = means[cluster_index] * cluster_size / (cluster_size - 1)
    nearest_dist = np.delete(means, cluster_index, axis=0).min(axis=0)
    max_dist = np.maximum(intra_dist, nearest_dist)
    return np.divide(
        nearest_dist - intra_dist, max_dist, out=scores, where=max_dist > 0
    )


def _distance_factors(sample: ClusterSample) -> tuple[np.ndarray, np.ndarray]:
    """Return the right factor and weights as float32 (3x faster, accurate to 0.001 in z-score)."""
    right = np.ascontiguousarray(right_factor(sample.members).T, np.float32)
    return right, sample.weights.astype(np.float32)


def _mean_distances(
    left: np.ndarray, right: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    means = np.empty((weights.shape[1], len(left)))
    for rows in row_slices(len(left), _ROWS_PER_BATCH):
        squared = left[rows] @ right
        means[:, rows] = (
            np.sqrt(np.abs(squared, out=squared), out=squared) @ weights
        ).T
    return np.maximum(means, 0)
