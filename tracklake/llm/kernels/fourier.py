"""Ridge regression on random Fourier features: feature map, normal equations and scoring."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tracklake.llm.kernels.isotonic import Calibration
from tracklake.llm.kernels.text_statistics import STATISTICS, describe

_ROWS_PER_BATCH = 2048


class FourierMap(NamedTuple):
    """Features whose dot products approximate a Gaussian kernel (Rahimi and Recht, 2007)."""

    centre: np.ndarray
    frequencies: np.ndarray

    def __call__(self, points: np.ndarray) -> np.ndarray:
        angles = ((points - self.centre) @ self.frequencies).astype(np.float32)
        return np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            self.frequencies.shape[1]
        )


class Ridge(NamedTuple):
    """Linear model on Fourier features. Far from the training data it tends to the mean label."""

    features: FourierMap
    weights: np.ndarray
    mean_label: float

    def __call__(self, points: np.ndarray) -> np.ndarray:
        return self.features(points) @ self.weights + self.mean_label


def normal_equations(
    features: FourierMap, mean_label: float, rows: Iterator[Sequence[float]]
) -> Iterator[np.ndarray]:
    """Accumulate `[Z'Z | Z'y]` over a partition's (statistics..., label) rows, with y centred."""
    num_features = 2 * features.frequencies.shape[1]
    sums = np.zeros((num_features, num_features + 1))
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        matrix = np.array(chunk, float)
        design_matrix = features(matrix[:, :-1])
        sums += design_matrix.T @ np.column_stack(
            [design_matrix, matrix[:, -1] - mean_label]
        )
    yield sums


def leave_one_out(
    ridge: Ridge, gram_inverse: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each example's `label` and its `raw` leave-one-out prediction.

    The prediction is derived from the example's leverage, so no refit or holdout set is needed.
    """
    for batch, points in _iter_point_batches(batches):
        design_matrix = ridge.features(points)
        labels = batch["label"].to_numpy()
        leverage = ((design_matrix @ gram_inverse) * design_matrix).sum(axis=1)
        raw_scores = (ridge(points) - leverage * labels) / (1 - leverage)
        yield pa.record_batch({"label": labels, "raw": raw_scores})


def judge(
    stop_words: Sequence[str],
    ridge: Ridge,
    calibration: Calibration,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute each text's calibrated `score` and uncalibrated `ridge_score`."""
    for batch, points in _iter_point_batches(describe(stop_words, batches)):
        raw_scores = ridge(points)
        scores = {"score": calibration(raw_scores), "ridge_score": raw_scores}
        yield pa.record_batch({"doc_id": batch["doc_id"], **scores})


def _iter_point_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_BATCH):
            sub_batch = batch.slice(start, _ROWS_PER_BATCH)
            yield sub_batch, np.column_stack(
                [sub_batch[name].to_numpy() for name in STATISTICS]
            )
