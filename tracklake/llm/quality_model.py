"""Quality classifier: kernel ridge regression on document statistics with isotonic calibration.

The statistics are standardised over the whole corpus and mapped to random Fourier features. Each
partition accumulates the normal equations for its labelled rows, and `treeReduce` combines them, so
every label is used and only fixed-size matrices are transferred. The calibration is fitted to
leave-one-out scores, which Spark aggregates into narrow bins.

- Null text is treated as empty, so its statistics are all 0. Long texts are not truncated.
- All rows are scored, including duplicates and null `doc_id`s. Identical texts get equal scores.
- With no valid labels (see `extract_binary_labels`) all scores are 0; with one class, they equal it.
- Columns other than `doc_id` and `text` are ignored, and empty input produces empty output.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, lit, stddev_pop, width_bucket

from tracklake.llm.columns import select_id_and_text
from tracklake.llm.kernels import fourier
from tracklake.llm.kernels.isotonic import Calibration, fit_isotonic
from tracklake.llm.kernels.text_statistics import STATISTICS, describe
from tracklake.llm.labels import extract_binary_labels
from tracklake.llm.stop_words import STOP_WORDS
from tracklake.sources.scratch import materialize

_BINS_PER_UNIT = 500
_BINNED_RANGE = (-1.0, 2.0)
_MIN_STDDEV = 1e-9


@dataclass(frozen=True)
class QualitySettings:
    """Hyperparameters. Each frequency yields two features; `bandwidth` is in standard deviations."""

    frequencies: int = 256
    bandwidth: float = 4.0
    penalty: float = 0.1
    seed: int = 0
    stop_words: Sequence[str] = STOP_WORDS


@dataclass(frozen=True)
class QualityModel:
    """A fitted ridge regression and the calibration that maps its score to P(label = 1)."""

    stop_words: Sequence[str]
    ridge: fourier.Ridge
    calibration: Calibration

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id, score, ridge_score` for each row."""
        score_batches = partial(
            fourier.judge, self.stop_words, self.ridge, self.calibration
        )
        return select_id_and_text(docs).mapInArrow(
            score_batches, "doc_id long, score double, ridge_score double"
        )


def text_statistics(
    docs: DataFrame, stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """Return each row's `doc_id` and the text statistics used as classifier input."""
    schema = ", ".join(["doc_id long", *(f"{name} double" for name in STATISTICS)])
    return select_id_and_text(docs).mapInArrow(partial(describe, stop_words), schema)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    settings: QualitySettings = QualitySettings(),
) -> QualityModel:
    """Fit a quality model on a corpus, given binary `labels` for a subset of its `doc_id`s."""
    statistics = materialize(text_statistics(docs, settings.stop_words))
    feature_map = _build_fourier_map(statistics, settings)
    train_df = statistics.join(
        materialize(extract_binary_labels(labels, label_column)), "doc_id"
    )
    train_df = materialize(train_df.select(*STATISTICS, "label"))
    mean_label = train_df.agg(avg("label")).first()[0] or 0.0

    accumulate_partition = partial(fourier.normal_equations, feature_map, mean_label)
    normal_equations = train_df.rdd.mapPartitions(accumulate_partition).treeReduce(
        np.add, depth=3
    )
    # Avoid `linalg.inv`: its threaded solver can deadlock in a process that has forked the JVM.
    eigenvalues, eigenvectors = np.linalg.eigh(normal_equations[:, :-1])
    gram_inverse = eigenvectors / (eigenvalues + settings.penalty) @ eigenvectors.T
    ridge = fourier.Ridge(
        feature_map, gram_inverse @ normal_equations[:, -1], mean_label
    )
    return QualityModel(
        settings.stop_words, ridge, _calibrate(train_df, ridge, gram_inverse)
    )


def _build_fourier_map(
    statistics: DataFrame, settings: QualitySettings
) -> fourier.FourierMap:
    moments = [array(*map(agg_func, STATISTICS)) for agg_func in (avg, stddev_pop)]
    means, stddevs = np.nan_to_num(np.array(statistics.agg(*moments).first(), float))
    length_scales = np.where(stddevs > _MIN_STDDEV, stddevs, 1.0) * settings.bandwidth
    rng = np.random.default_rng(settings.seed)
    frequencies = rng.standard_normal((len(STATISTICS), settings.frequencies))
    return fourier.FourierMap(means, frequencies / length_scales[:, None])


def _calibrate(
    train_df: DataFrame, ridge: fourier.Ridge, gram_inverse: np.ndarray
) -> Calibration:
    leave_one_out = partial(fourier.leave_one_out, ridge, gram_inverse)
    scored = train_df.mapInArrow(leave_one_out, "label long, raw double")
    low, high = _BINNED_RANGE
    bucket = width_bucket(
        "raw", lit(low), lit(high), int((high - low) * _BINS_PER_UNIT)
    )
    bins = scored.groupBy(bucket).agg(avg("raw"), F.sum("label"), count("*")).collect()
    return fit_isotonic(*np.array(bins, float).reshape(-1, 4).T[1:])
