"""K-nearest-neighbour toxicity scoring using exact TF-IDF cosine similarity.

Toxicity depends on a few words, while the rest of a text only reflects its topic. Vectors are
therefore restricted to terms associated with the labels, following the feature selection of Yang
and Pedersen (1997) for nearest-neighbour classifiers (see `term_selection`). An extra wildcard term
counts all words, which distinguishes an isolated word in a long text from sustained abuse. Document
frequencies are computed over the whole corpus.

The examples are sent to every task as a block-max inverted index, so scoring needs no shuffle. The
neighbours' distance-weighted vote is calibrated by cross-validation: each example is scored against
the other folds, using only the terms selected from those folds.

- A text with no words, including a null or empty one, has no neighbours and a vote of 0.
- Every row is scored on its full text, including duplicates and rows with a null `doc_id`.
- Examples with identical vectors vote as a group. Other ties are broken by the examples' terms.
- Without usable labels (see `extract_binary_labels`), all scores are 0.
- Columns other than `doc_id` and `text` are ignored, and an empty table gives an empty result.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from tracklake.functions.columns import stable_bucket
from tracklake.llm.columns import select_id_and_text
from tracklake.llm.kernels import votes
from tracklake.llm.kernels.isotonic import Calibration, fit_isotonic
from tracklake.llm.labels import extract_binary_labels
from tracklake.llm.term_selection import select_terms
from tracklake.operators.dedupe import keep_first
from tracklake.sources.scratch import materialize

SCORES_SCHEMA = """
    doc_id long, score double, vote double, terms array<string>,
    neighbours array<struct<example_id: long, cosine: double, examples: long, toxic: long>>
"""


@dataclass(frozen=True)
class ToxicitySettings:
    """Model settings. Training uses at most `max_examples` labelled documents, sampled by id hash.

    The vocabulary is capped at `max_terms`, so the product of the two limits bounds the postings
    held on the submitting machine and sent to tasks. A term is selected if its likelihood-ratio
    statistic against the label reaches `min_evidence`; 18 corresponds to a p-value of 2e-5.
    """

    neighbours: int = 15
    max_examples: int = 30_000
    max_terms: int = 1_000
    min_evidence: float = 18.0
    folds: int = 5


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted vocabulary, k-NN classifier, example ids and vote-to-score calibration curve."""

    vocabulary: pa.Array
    jury: votes.KnnClassifier
    example_ids: np.ndarray
    calibration: Calibration

    def score(self, docs: DataFrame) -> DataFrame:
        """Return one `SCORES_SCHEMA` row per input row. `terms` and `neighbours` explain it."""
        score_batches = partial(
            votes.judge, self.vocabulary, self.jury, self.example_ids, self.calibration
        )
        return select_id_and_text(docs).mapInArrow(score_batches, SCORES_SCHEMA)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Fit a toxicity model on a corpus, given binary `labels` for a subset of its `doc_id`s."""
    texts = select_id_and_text(docs)
    examples = _sample_training_examples(
        texts, extract_binary_labels(labels, label_column), settings
    )
    vocabulary, fold_masks = select_terms(
        examples, settings.folds, settings.max_terms, settings.min_evidence
    )
    idf = _idf(texts, vocabulary)

    table = _with_term_counts(examples, vocabulary).toArrow().sort_by("doc_id")
    ids, label, fold = (table[name].to_numpy() for name in ("doc_id", "label", "fold"))
    counts = votes.Vectors.of(table)
    held_out_votes = np.zeros(len(ids))
    for held_out_fold, term_mask in enumerate(fold_masks):
        is_held_out = fold[counts.rows] == held_out_fold
        fold_knn = votes.KnnClassifier(
            counts.where(~is_held_out), label, idf * term_mask, settings.neighbours
        )
        held_out_votes += fold_knn.votes(
            *fold_knn.nearest(counts.where(is_held_out), len(ids))
        )
    calibration = fit_isotonic(held_out_votes, label, np.ones(len(ids)))
    knn = votes.KnnClassifier(counts, label, idf, settings.neighbours)
    return ToxicityModel(vocabulary, knn, ids, calibration)


def _sample_training_examples(
    texts: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    """Sample labelled texts and assign each to a cross-validation `fold`.

    Near-duplicates are removed. Otherwise, every rare word in a heavily duplicated text would
    appear discriminative.
    """
    sample = labels.orderBy(xxhash64("doc_id")).limit(settings.max_examples)
    labelled = texts.join(broadcast(sample), "doc_id").mapInArrow(
        votes.with_families, "doc_id long, text string, label long, family long"
    )
    deduplicated = keep_first(labelled, ["family", "label"], ["text", "doc_id"])
    return materialize(
        deduplicated.withColumn("fold", stable_bucket(col("family"), settings.folds))
    )


def _with_term_counts(texts: DataFrame, vocabulary: pa.Array) -> DataFrame:
    schema = (
        f"{texts.drop('text').schema.toDDL()}, terms array<long>, counts array<long>"
    )
    return texts.mapInArrow(partial(votes.with_counts, vocabulary), schema)


def _idf(texts: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute smoothed inverse document frequencies over all texts."""
    partial_counts = texts.mapInArrow(
        partial(votes.count_holders, vocabulary), "term long, holders long"
    )
    frequencies = np.zeros(len(vocabulary))
    for term, frequency in partial_counts.groupBy("term").sum("holders").collect():
        frequencies[term] = frequency
    return 1 + np.log((1 + texts.count()) / (1 + frequencies))
