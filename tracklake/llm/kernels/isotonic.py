"""Isotonic calibration: a non-decreasing mapping from raw scores to observed positive rates."""

from typing import NamedTuple

import numpy as np


class Calibration(NamedTuple):
    """Knots of a piecewise linear calibration curve that is constant outside their range."""

    scores: np.ndarray
    rates: np.ndarray

    def __call__(self, raw: np.ndarray) -> np.ndarray:
        return np.interp(raw, self.scores, self.rates)


def fit_isotonic(
    scores: np.ndarray, positives: np.ndarray, counts: np.ndarray
) -> Calibration:
    """Fit a calibration curve with the pool adjacent violators algorithm (PAVA).

    `positives` and `counts` are the positive and total example counts for each score. Each pool is
    placed at its mean score, so the curve still increases within the pool and preserves ranking
    (Oron and Flournoy, "Centered Isotonic Regression", 2017). Runs of examples with the same label
    are not pooled, so the curve stays at 0 or 1 there. With no examples, every score maps to 0.
    """
    if not len(scores):
        return Calibration(np.zeros(1), np.zeros(1))
    unique_scores, group_ids = np.unique(scores, return_inverse=True)
    positives = np.bincount(group_ids, positives)
    counts = np.bincount(group_ids, counts)
    pools = []
    for pool in np.column_stack([positives, counts, unique_scores * counts]):
        while pools and _should_merge_pools(pools[-1], pool):
            pool = pool + pools.pop()
        pools.append(pool)
    positives, counts, score_sums = np.array(pools).T
    return Calibration(score_sums / counts, positives / counts)


def _should_merge_pools(lower: np.ndarray, upper: np.ndarray) -> bool:
    lower_rate = lower[0] / lower[1]
    upper_rate = upper[0] / upper[1]
    return lower_rate > upper_rate or 0 < lower_rate == upper_rate < 1
