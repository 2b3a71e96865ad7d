"""K-means with multiple restarts or user-supplied initial centres.

MLlib's `KMeans` exposes neither in Python, and fitting it ten times would scan the data hundreds of
times. Here, a single pass updates any number of clusterings: each task aggregates its points by
nearest centre, and only the partial sums are sent over the network.

Each point is a row with a unique `id`, a `vector` and an optional `weight`.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from itertools import islice
from operator import attrgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, posexplode, struct

from tracklake.errors import InsufficientData
from tracklake.functions.columns import stable_uniform
from tracklake.kernels import kmeans as kernel
from tracklake.operators.clusters import MAX_CLUSTERS, assign_clusters
from tracklake.operators.dedupe import top_n_per_key

SEED = 42
STARTS = 10
MAX_ITERATIONS = 300

# A run has converged when the sum of squared centre shifts is at most this value.
TOLERANCE = 1e-4

# Each initialisation pass samples max(2 * k, MIN_SAMPLES_PER_PASS) candidates per restart.
SEEDING_PASSES = 3
MIN_SAMPLES_PER_PASS = 64

# Above this partition count, partial sums are aggregated in Spark before being collected.
MAX_COLLECTED_PARTITIONS = 512

# Point-to-centre distances within this tolerance are treated as rounding error.
_SAME_POINT_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Clustering:
    """Cluster centres, with the weighted sizes and inertia from the latest assignment step."""

    centers: np.ndarray
    sizes: np.ndarray
    inertia: float
    iterations: int
    settled: bool


def refine_centers(
    points: DataFrame,
    centers: Sequence[Sequence[float]],
    max_iterations: int = MAX_ITERATIONS,
) -> Clustering:
    """Run Lloyd's algorithm from `centers`, preserving their order. Ties go to the first centre."""
    with _cached_point_blocks(points) as blocks:
        return _run_lloyd_iterations(
            blocks, [_init_clustering(centers)], max_iterations
        )[0]


def fit_kmeans(
    points: DataFrame, k_values: Sequence[int], starts: int = STARTS, seed: int = SEED
) -> dict[int, Clustering]:
    """Return the best of `starts` runs for each k, with centres sorted in ascending order.

    Each run is initialised with k-means|| (Bahmani et al., 2012) and iterated to convergence, both
    on the full dataset. The run with the lowest final inertia is selected. Fewer than k centres
    are returned if there are fewer than k distinct points.
    """
    if starts < 1 or not all(1 <= k <= MAX_CLUSTERS for k in k_values):
        raise ValueError(f"k must be from 1 to {MAX_CLUSTERS}, with at least one start")
    with _cached_point_blocks(points, seed) as blocks:
        candidates = _sample_candidate_centers(
            blocks, max(2 * max(k_values), MIN_SAMPLES_PER_PASS), starts
        )
        runs = [
            _init_clustering(
                kernel.first_centers(
                    *sample, k, np.random.default_rng([seed, start, k])
                )
            )
            for k in k_values
            for start, sample in enumerate(candidates)
        ]
        fitted_runs = iter(_run_lloyd_iterations(blocks, runs, MAX_ITERATIONS))
        best_runs = {
            k: min(islice(fitted_runs, starts), key=attrgetter("inertia"))
            for k in k_values
        }
        return {
            k: _finalize_clustering(points, blocks, run, k)
            for k, run in best_runs.items()
        }


@contextmanager
def _cached_point_blocks(points: DataFrame, seed: int = SEED) -> Iterator[DataFrame]:
    """Yield the points as cached binary blocks, which are recomputed if an executor is lost."""
    weight = col("weight") if "weight" in points.columns else lit(1)
    weighted_df = points.select(
        "vector",
        weight.cast("double").alias("weight"),
        stable_uniform(col("id"), seed).alias("draw"),
    )
    blocks = weighted_df.mapInArrow(kernel.pack, "block binary, size long")
    blocks.persist()
    try:
        yield blocks
    finally:
        blocks.unpersist()


def _sample_candidate_centers(
    blocks: DataFrame, count: int, starts: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Sample well-spread candidate centres per restart, each weighted by its assigned points."""
    candidates = [np.zeros(0)] * starts
    for step in range(SEEDING_PASSES):
        sampled_df = blocks.mapInArrow(
            partial(kernel.draw_candidates, candidates, count, step),
            "start long, priority double, point array<double>",
        )
        top_samples = top_n_per_key(
            sampled_df, ["start"], [desc("priority")], count
        ).collect()
        if not top_samples:
            raise InsufficientData("there is nothing to cluster")
        candidates = [
            np.unique(
                [*existing, *(row.point for row in top_samples if row.start == start)],
                axis=0,
            )
            for start, existing in enumerate(candidates)
        ]
    weights = (
        kernel.sizes_and_inertia(sums)[0] for sums in _cluster_sums(blocks, candidates)
    )
    return list(zip(candidates, weights))


def _init_clustering(centers: Sequence[Sequence[float]]) -> Clustering:
    return Clustering(
        np.array(centers, float), np.zeros(len(centers)), np.inf, 0, settled=False
    )


def _run_lloyd_iterations(
    blocks: DataFrame, runs: list[Clustering], max_iterations: int
) -> list[Clustering]:
    states = dict(enumerate(runs))
    while active_runs := {
        run_id: run
        for run_id, run in states.items()
        if not run.settled and run.iterations < max_iterations
    }:
        states.update(zip(active_runs, _advance(blocks, list(active_runs.values()))))
    return list(states.values())


def _advance(blocks: DataFrame, runs: list[Clustering]) -> list[Clustering]:
    """Perform one Lloyd iteration for all runs in a single pass over the data."""
    updated_runs = []
    for run, sums in zip(runs, _cluster_sums(blocks, [run.centers for run in runs])):
        centers = kernel.update_centers(run.centers, sums)
        sizes, inertia = kernel.sizes_and_inertia(sums)
        converged = ((centers - run.centers) ** 2).sum() <= TOLERANCE
        updated_runs.append(
            Clustering(centers, sizes, inertia, run.iterations + 1, converged)
        )
    return updated_runs


def _cluster_sums(blocks: DataFrame, center_sets: list[np.ndarray]) -> list[np.ndarray]:
    partials = blocks.mapInArrow(
        partial(kernel.partition_sums, center_sets), "sums array<double>"
    )
    if blocks.rdd.getNumPartitions() <= MAX_COLLECTED_PARTITIONS:
        sums = np.sum([row.sums for row in partials.collect()], axis=0)
    else:
        totals = partials.select(posexplode("sums")).groupBy("pos").sum("col")
        sums = np.array([total for _, total in sorted(totals.collect())])
    end_offsets = np.cumsum([len(centers) for centers in center_sets])
    return np.split(sums.reshape(end_offsets[-1], -1), end_offsets[:-1])


def _finalize_clustering(
    points: DataFrame, blocks: DataFrame, run: Clustering, k: int
) -> Clustering:
    """Reinitialise empty clusters at the farthest points, then sort the centres."""
    while np.count_nonzero(run.sizes) < k:
        used_centers = run.centers[run.sizes > 0]
        clustered_df = assign_clusters(points, dict(enumerate(used_centers)))
        distance, farthest = clustered_df.agg(
            F.max(struct("distance", "vector"))
        ).first()[0]
        if distance <= _SAME_POINT_TOLERANCE:
            break
        [run] = _run_lloyd_iterations(
            blocks, [_init_clustering([*used_centers, farthest])], MAX_ITERATIONS
        )
    order = [index for index in np.lexsort(run.centers.T[::-1]) if run.sizes[index] > 0]
    return replace(run, centers=run.centers[order], sizes=run.sizes[order])
