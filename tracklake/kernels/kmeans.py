"""Per-task kernels for k-means clustering."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa

from tracklake.kernels.vectors import (
    left_factor,
    right_factor,
    row_slices,
    squared_norms,
    to_matrix,
)

# Column layout of a block of points. A draw is a deterministic pseudo-random number from 0 to 1.
_COORDINATES, _WEIGHT, _DRAW = slice(-2), -2, -1

# Spark sends 10,000 rows per Arrow batch, so wider rows would load a whole partition at once.
_POINTS_PER_ROW = 8

# Up to this many centers, a vectorized comparison over all points beats a per-point search.
_FEW_CENTERS = 16
_SETS_PER_BATCH = 10
_SCORES_PER_BATCH = 65_536

# More than twice the per-term error of a single-precision dot product, relative to the norms.
_TOLERANCE = 5e-7

# The odd number nearest to 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WeightedPoints:
    """A block of weighted points, prepared for aggregation by nearest center."""

    def __init__(self, block: np.ndarray):
        self.points = points = np.ascontiguousarray(block[:, _COORDINATES])
        self.weights = block[:, _WEIGHT]
        factors = left_factor(points)
        self._moments = factors * self.weights[:, None]
        self._norms = factors[:, -1].copy()
        self._rough = np.ascontiguousarray(factors[:, :-1].T, np.float32)

    def cluster_sums(self, *center_sets: np.ndarray) -> np.ndarray:
        """Return a row per center with its points' summed coordinates, weights and squared norms.

        All center sets must be the same size. Their rows are concatenated in order.
        """
        k = len(center_sets[0])
        if k <= _FEW_CENTERS:
            return self._members(np.array(center_sets)).astype(float) @ self._moments
        assignments = (_nearest(self.points, centers) for centers in center_sets)
        sums = [
            [np.bincount(ids, moment, k) for moment in self._moments.T]
            for ids in assignments
        ]
        return np.hstack(sums).T

    def _members(self, center_sets: np.ndarray) -> np.ndarray:
        """Return a membership mask per center, marking the points nearest to it within its set.

        Distances are compared in single precision. Ties and near-ties are recomputed in double.
        """
        factors = right_factor(np.vstack(center_sets))[:, :-1]
        scores = (factors.astype(np.float32) @ self._rough).reshape(
            *center_sets.shape[:2], -1
        )
        tolerance = (_TOLERANCE * (1 + self._norms + 2 * factors[:, -1].max())).astype(
            np.float32
        )
        members = (
            scores <= scores.min(axis=1, keepdims=True) + tolerance * factors.shape[1]
        )
        is_ambiguous = members.view(np.uint8).sum(axis=1, dtype=np.uint8) != 1
        for set_idx in np.flatnonzero(is_ambiguous.any(axis=1)):
            rows = np.flatnonzero(is_ambiguous[set_idx])
            nearest = _nearest(self.points[rows], center_sets[set_idx])
            members[set_idx][:, rows] = (
                nearest == np.arange(center_sets.shape[1])[:, None]
            )
        return members.reshape(len(factors), -1)


def update_centers(centers: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Return each cluster's mean as its new center. Empty clusters keep their current center."""
    weight = sums[:, -2:-1]
    return np.divide(sums[:, :-2], weight, out=centers.copy(), where=weight > 0)


def sizes_and_inertia(sums: np.ndarray) -> tuple[np.ndarray, float]:
    """Return each cluster's total weight and the within-cluster sum of squared distances."""
    totals = sums[:, :-2]
    sizes = sums[:, -2]
    squares = sums[:, -1]
    non_empty = sizes > 0
    return sizes, max(
        0.0, squares.sum() - (squared_norms(totals[non_empty]) / sizes[non_empty]).sum()
    )


def make_center_finder(
    center_sets: Sequence[Mapping],
) -> Callable[[pa.Array], pa.Array]:
    """Build a function that finds each vector's nearest center (squared distance, label) per set."""

    def find_nearest_centers(vectors: pa.Array) -> pa.Array:
        points = to_matrix(vectors)
        sq_dists, labels = [], []
        for centers_by_label in center_sets:
            center_labels = np.array(sorted(centers_by_label), np.int64)
            centers = np.array(
                [centers_by_label[label] for label in center_labels], float
            )
            nearest = _nearest(points, centers)
            sq_dists.append(squared_norms(points - centers[nearest]))
            labels.append(center_labels[nearest])
        field_arrays = [
            np.column_stack(sq_dists).ravel(),
            np.column_stack(labels).ravel(),
        ]
        offsets = np.arange(len(points) + 1, dtype=np.int32) * len(center_sets)
        assignments = pa.StructArray.from_arrays(field_arrays, ["squared", "cluster"])
        return pa.ListArray.from_arrays(offsets, assignments)

    return find_nearest_centers


def _nearest(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest center. Ties are broken by the lowest index."""
    nearest = np.empty(len(points), np.int64)
    norms = squared_norms(centers)
    factors = np.ascontiguousarray(-2 * centers.T)
    for chunk in row_slices(len(points), max(1, _SCORES_PER_BATCH // len(centers))):
        scores = points[chunk] @ factors
        scores += norms
        nearest[chunk] = scores.argmin(axis=1)
    return nearest


def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack the `vector`, `weight` and `draw` of several points into each row for cheap rescans."""
    for batch in filter(len, batches):
        block = np.column_stack(
            [to_matrix(batch["vector"]), batch["weight"], batch["draw"]]
        )
        rows = [block[chunk] for chunk in row_slices(len(block), _POINTS_PER_ROW)]
        yield pa.record_batch(
            {"block": [row.tobytes() for row in rows], "size": [*map(len, rows)]}
        )


def _unpack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in filter(len, batches):
        packed = b"".join(batch["block"].to_numpy(zero_copy_only=False))
        block = np.frombuffer(packed).reshape(batch["size"].to_numpy().sum(), -1)
        yield from (block[chunk] for chunk in row_slices(len(block)))


def draw_candidates(
    chosen: Sequence[np.ndarray],
    count: int,
    step: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield this partition's top `count` points by `priority` for each k-means run.

    The priority is a point's weight times its squared distance to the run's nearest `chosen` point,
    divided by an exponential variate. This is weighted reservoir sampling: the top points across
    all partitions are sampled in proportion to that product, without any task needing its total.
    """
    reservoirs = {}
    for block in _unpack_blocks(batches):
        points = np.ascontiguousarray(block[:, _COORDINATES])
        for run, centers in enumerate(chosen):
            sq_dists = (
                squared_norms(points - centers[_nearest(points, centers)])
                if len(centers)
                else 1.0
            )
            variates = _exponential_variates(block[:, _DRAW], step * len(chosen) + run)
            priorities = block[:, _WEIGHT] * sq_dists / variates
            top = reservoirs.get(run, np.zeros((0, 1 + points.shape[1])))
            eligible = np.flatnonzero(
                priorities >= (top[-1, 0] if len(top) == count else -np.inf)
            )
            entries = np.vstack(
                [top, np.column_stack([priorities[eligible], points[eligible]])]
            )
            reservoirs[run] = entries[np.argsort(-entries[:, 0])[:count]]
    for run, entries in reservoirs.items():
        candidates = {"priority": entries[:, 0], "point": list(entries[:, 1:])}
        yield pa.record_batch({"start": [run] * len(entries), **candidates})


def _exponential_variates(draws: np.ndarray, stream: int) -> np.ndarray:
    """Hash each draw to a positive exponential variate, uncorrelated across streams."""
    bits = (draws * 2**53).astype(np.uint64) + np.uint64(stream)
    for _ in range(3):
        bits *= _HASH_MULTIPLIER
        bits ^= bits >> np.uint64(32)
    return -np.log(((bits >> np.uint64(12)) + 0.5) / 2**52)


def partition_sums(
    center_sets: Sequence[np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Aggregate a partition of packed points into one row of cluster sums for all center sets."""
    total = np.zeros((sum(map(len, center_sets)), center_sets[0].shape[1] + 2))
    size_groups = (list(sets) for _, sets in groupby(center_sets, len))
    set_batches = [
        sets[chunk]
        for sets in size_groups
        for chunk in row_slices(len(sets), _SETS_PER_BATCH)
    ]
    for block in _unpack_blocks(batches):
        points = WeightedPoints(block)
        total += np.vstack([points.cluster_sums(*sets) for sets in set_batches])
    yield pa.record_batch({"sums": [total.ravel()]})


def first_centers(
    candidates: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Compute up to `k` initial centers by clustering the weighted candidates."""
    points = WeightedPoints(
        np.column_stack([candidates, weights, np.zeros(len(weights))])
    )
    centers = _kmeans_plus_plus(points, k, rng)
    best_inertia = np.inf
    while (
        inertia := sizes_and_inertia(sums := points.cluster_sums(centers))[1]
    ) < best_inertia:
        centers = update_centers(centers, sums)
        best_inertia = inertia
    return centers


def _kmeans_plus_plus(
    sample: WeightedPoints, count: int, rng: np.random.Generator
) -> np.ndarray:
    """Select up to `count` distinct points by greedy k-means++ (Arthur and Vassilvitskii, 2007)."""
    chosen = []
    sq_dists = np.full(len(sample.points), np.inf)
    sampling_weights = sample.weights
    while len(chosen) < count and sampling_weights.sum() > 0:
        num_trials = 2 + int(np.log(count)) if chosen else 1
        trial_sq_dists = {
            idx: np.minimum(sq_dists, squared_norms(sample.points - sample.points[idx]))
            for idx in rng.choice(
                len(sampling_weights),
                num_trials,
                p=sampling_weights / sampling_weights.sum(),
            )
        }
        best = min(trial_sq_dists, key=lambda idx: trial_sq_dists[idx] @ sample.weights)
        chosen.append(best)
        sq_dists = trial_sq_dists[best]
        sampling_weights = sample.weights * sq_dists
    return sample.points[chosen]
