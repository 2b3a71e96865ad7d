"""Feature selection for toxicity labels, ranking terms by their likelihood-ratio statistic.

Selection runs in two passes. The second pass excludes toxic examples already covered by a selected
term (sequential covering). Otherwise, insults in a minority language would be too rare among the
toxic examples to reach significance.

Cross-validation needs several selections, which are computed in the same scans of the examples:
selection n holds out fold n, and the last selection uses all folds.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    col,
    greatest,
    lit,
    log,
    transform,
)

from tracklake.llm.kernels import votes
from tracklake.sources.scratch import materialize

# When toxic examples are very rare, a word found in just one or two would appear significant.
MIN_DOC_FREQUENCY = 3


def select_terms(
    examples: DataFrame, folds: int, max_terms: int, min_evidence: float
) -> tuple[pa.Array, np.ndarray]:
    """Return the most discriminative terms plus `WILDCARD_TERM`, and a term mask for each fold.

    Each mask marks the terms selected when that fold is held out. `examples` must have `text`,
    `label` and `fold` columns and should be materialized. Terms from the first pass take priority,
    and the second pass fills the remaining slots up to `max_terms`.
    """
    selections = range(folds + 1)
    doc_freqs = materialize(_document_frequencies(examples, [[] for _ in selections]))
    first_pass = _top_discriminative_terms(doc_freqs, max_terms, min_evidence)

    toxic_term_rows = [row for row in first_pass if row.leans_toxic]
    covering_terms = [
        [row.term for row in toxic_term_rows if row.chosen[n]] for n in selections
    ]
    uncovered_freqs = _document_frequencies(
        examples.where(col("label") == 1), covering_terms
    ).drop("clean")
    remaining_freqs = materialize(uncovered_freqs.join(doc_freqs.drop("toxic"), "term"))
    second_pass = _top_discriminative_terms(remaining_freqs, max_terms, min_evidence)

    term_masks = {}
    for row in first_pass + second_pass:
        term_masks[row.term] = np.logical_or(
            term_masks.get(row.term, False), row.chosen
        )
    terms = [term for term, mask in term_masks.items() if mask[folds]][:max_terms]
    fold_masks = [term_masks[term][:folds] for term in terms] + [[True] * folds]
    return pa.array([*terms, votes.WILDCARD_TERM]), np.array(fold_masks).T


def _document_frequencies(
    examples: DataFrame, covering_terms: Sequence[Sequence[str]]
) -> DataFrame:
    """Count the `clean` and `toxic` examples containing each `term`, per selection."""
    count_columns = votes.doc_frequency_columns(len(covering_terms))
    partial_counts = examples.select("text", "label", "fold").mapInArrow(
        partial(votes.count_by_selection, covering_terms),
        ", ".join(["term string", *(f"{name} long" for name in count_columns)]),
    )
    doc_freqs = partial_counts.groupBy("term").agg(
        array(*map(F.sum, count_columns[0::2])).alias("clean"),
        array(*map(F.sum, count_columns[1::2])).alias("toxic"),
    )
    return doc_freqs.where(array_max("clean") + array_max("toxic") >= MIN_DOC_FREQUENCY)


def _top_discriminative_terms(
    doc_freqs: DataFrame, max_terms: int, min_evidence: float
) -> list[Row]:
    """Return up to `max_terms` rows of `term`, `leans_toxic` and per-selection `chosen` flags."""
    totals = doc_freqs.where(col("term") == votes.WILDCARD_TERM).first()
    if totals is None:
        return []
    clean = col("clean")
    toxic = col("toxic")
    last = len(totals.clean) - 1
    g_statistics = [
        _likelihood_ratio([clean[n], toxic[n]], [totals.clean[n], totals.toxic[n]])
        for n in range(last + 1)
    ]
    leans_toxic = toxic[last] * totals.clean[last] > clean[last] * totals.toxic[last]
    selection_mask = transform("evidence", lambda statistic: statistic >= min_evidence)
    return (
        doc_freqs.withColumns(
            {"leans_toxic": leans_toxic, "evidence": array(g_statistics)}
        )
        .orderBy(array_max("evidence").desc(), "term")
        .limit(max_terms)
        .select("term", "leans_toxic", selection_mask.alias("chosen"))
        .where(array_contains("chosen", True) & (col("term") != votes.WILDCARD_TERM))
        .collect()
    )


def _likelihood_ratio(present_counts: list[Column], class_sizes: list[int]) -> Column:
    """Compute a term's G statistic from its per-class document counts and the class sizes."""

    def x_log_x(*counts: Column | int) -> Column:
        return sum(lit(count) * log(greatest(lit(count), lit(1))) for count in counts)

    absent_counts = [size - count for size, count in zip(class_sizes, present_counts)]
    marginals = x_log_x(sum(present_counts), sum(absent_counts), *class_sizes)
    return 2 * (x_log_x(*present_counts, *absent_counts, sum(class_sizes)) - marginals)
