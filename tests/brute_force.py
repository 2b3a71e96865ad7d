"""Brute-force NumPy reference implementations of the library's distributed algorithms."""

import numpy as np

from tests.compare import run_sql
from tracklake.queries.clusters_sql import STANDARDIZE


def compute_z_scores(data_dir: str) -> tuple[list[str], np.ndarray]:
    """Return the ids and standardized vectors of complete tracks in `data_dir`, sorted by id."""
    rows = sorted(run_sql(data_dir, STANDARDIZE)[1])
    return [row[0] for row in rows], np.array([row[1:] for row in rows], order="F")


def load_initial_centers(data_dir: str) -> np.ndarray:
    return np.array(run_sql(data_dir, "FROM start_centers ORDER BY cluster")[1])[:, 1:]


def pairwise_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    other_points = np.asfortranarray(other_points)
    return np.array(
        [np.sqrt(((other_points - point) ** 2).sum(axis=1)) for point in points]
    )


def find_nearest_neighbors(
    ids: list[str], points: np.ndarray, k_by_index: dict[int, int]
) -> list[tuple]:
    """Return (id, rank, neighbor id, distance) rows for each query point's k nearest neighbors."""
    rows = []
    for query_index, k in k_by_index.items():
        [distances] = pairwise_distances(points[[query_index]], points)
        kth = min(max(k, 0), len(distances) - 1)
        candidates = np.flatnonzero(distances <= np.partition(distances, kth)[kth])
        ranked = candidates[np.argsort(distances[candidates], kind="stable")]
        for rank, neighbor in enumerate(
            ranked[ranked != query_index][: max(k, 0)], start=1
        ):
            rows.append(
                (ids[query_index], rank, ids[neighbor], float(distances[neighbor]))
            )
    return rows


def nearest(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return pairwise_distances(centers, points).argmin(axis=0)


def run_lloyd(
    points: np.ndarray, centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Run Lloyd's algorithm and return the final centers, last labels and iteration count."""
    for iteration in range(1, 301):
        labels, previous_centers = nearest(points, centers), centers
        centers = np.array(
            [
                (
                    points[labels == label].mean(axis=0)
                    if (labels == label).any()
                    else center
                )
                for label, center in enumerate(centers)
            ]
        )
        if ((centers - previous_centers) ** 2).sum() <= 1e-4:
            break
    return centers, labels, iteration


def inertia(points: np.ndarray, labels: np.ndarray) -> float:
    clusters = (points[labels == label] for label in np.unique(labels))
    return float(
        sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)
    )


def best_inertia_of_ten_starts(points: np.ndarray, k: int) -> float:
    rng = np.random.default_rng(0)
    initializations = (rng.choice(points, k, replace=False) for _ in range(10))
    return min(
        inertia(points, run_lloyd(points, centers)[1]) for centers in initializations
    )


def optimal_inertia_1d(values: np.ndarray, k: int) -> float:
    """Compute the optimal 1-D inertia by dynamic programming over the sorted distinct values."""
    distinct, counts = np.unique(values, return_counts=True)

    def cost(start: int, stop: int) -> float:
        x = distinct[start:stop]
        weights = counts[start:stop]
        return (
            weights @ (x - np.average(x, weights=weights)) ** 2 if stop > start else 0.0
        )

    stops = range(len(distinct) + 1)
    best = [cost(0, stop) for stop in stops]
    for _ in range(k - 1):
        best = [
            min(best[split] + cost(split, stop) for split in range(stop + 1))
            for stop in stops
        ]
    return best[-1]


def silhouette_scores(
    points: np.ndarray, labels: np.ndarray, power: int = 1
) -> np.ndarray:
    points = np.asfortranarray(points)
    sizes = np.bincount(labels)
    scores = np.zeros(len(points))
    for index, (point, label) in enumerate(zip(points, labels)):
        distance_sums = np.bincount(
            labels, ((points - point) ** 2).sum(axis=1) ** (power / 2)
        )
        other_means = [
            distance_sums[c] / sizes[c] for c in np.flatnonzero(sizes) if c != label
        ]
        if other_means and sizes[label] > 1:
            within = distance_sums[label] / (sizes[label] - 1)
            between = min(other_means)
            scores[index] = (between - within) / max(within, between)
    return scores
