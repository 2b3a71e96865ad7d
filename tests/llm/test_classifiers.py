import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    generate_text,
)
from tests.llm.plans import count_shuffles
from tracklake.frames import create_small_df
from tracklake.llm import quality_model, queries, toxicity
from tracklake.llm.kernels.block_max import BlockMaxIndex
from tracklake.llm.kernels.fourier import FourierMap
from tracklake.llm.term_selection import select_terms

# Each value is (query, label column, held-out fold, number of folds, decision threshold).
QUERIES = {
    "toxicity": (queries.toxicity_scores, "toxic", 0, 5, 0.5),
    "quality": (queries.quality_scores, "quality", 2, 4, 0.7),
}


def make_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id long, mark int")


def roc_auc(scores: np.ndarray, y_true: np.ndarray) -> float:
    return (1 + np.sign(scores[y_true == 1, None] - scores[y_true == 0]).mean()) / 2


@pytest.mark.parametrize(
    "name, accuracy, area", [("toxicity", 0.98, 0.95), ("quality", 0.99, 0.99)]
)
def test_predicts_held_out_labels(spark, name, accuracy, area):
    # Smaller scale factors have too few held-out toxic documents for meaningful metrics.
    sf_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    query, label_col, *_ = QUERIES[name]
    scored_df = query(spark, sf_dir).join(
        queries.table(spark, sf_dir, "labels"), "doc_id"
    )
    rows = scored_df.where("held_out").select("score", "predicted", label_col).collect()
    scores, y_pred, y_true = np.array(rows).T
    assert np.mean(y_pred == y_true) >= accuracy and roc_auc(scores, y_true) >= area
    assert scores.mean() == pytest.approx(y_true.mean(), abs=0.015)


@pytest.mark.parametrize("name", QUERIES)
def test_held_out_labels_do_not_leak(spark, data_dir, corpus, labels, tmp_path, name):
    query, label_col, held_out_fold, n_folds, threshold = QUERIES[name]
    rows = sorted(query(spark, data_dir).collect())
    assert [row.doc_id for row in rows] == sorted(corpus)
    for row in rows:
        assert row.held_out == (
            zlib.crc32(str(row.doc_id).encode()) % n_folds == held_out_fold
        )
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= threshold)

    labelled = [row for row in rows if row.doc_id in labels]
    flipped = [
        (row.doc_id, labels[row.doc_id][label_col] ^ row.held_out) for row in labelled
    ]
    flipped_df = make_labels_df(spark, flipped).withColumnRenamed("mark", label_col)
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    rescored = sorted(query(spark, str(tmp_path)).collect())
    assert [row.score for row in rescored] == pytest.approx(
        [row.score for row in rows], abs=1e-6
    )


@pytest.mark.parametrize("fit", [toxicity.fit_toxicity, quality_model.fit_quality])
def test_scores_edge_case_rows_with_single_class_or_empty_training_set(
    spark, odd, empty, fit
):
    labels_df = make_labels_df(
        spark, [(6, 1), (6, 1), (1, 1), (4, None), (None, 0), (99, 0)]
    )
    scored_df = fit(odd, labels_df, "mark").score(odd)
    assert sort_rows(row[:2] for row in scored_df.collect()) == sort_rows(
        (r[0], 1.0) for r in EDGE_CASE_ROWS
    )
    assert count_shuffles(scored_df) == 0

    untrained_model = fit(empty, labels_df, "mark")
    assert {row.score for row in untrained_model.score(odd).collect()} == {0.0}
    assert untrained_model.score(empty).collect() == []


def test_toxicity_neighbors_match_exact_cosine_search(spark):
    rng = random.Random(0)
    # Synthetic insults, made up for this test.
    insults = ["Blorfing", "blorfed!", "snarg", "grukk", "vexil"]
    texts = {
        n: " ".join([generate_text(n, 30), *rng.choices(insults, k=3 * (n % 2))])
        for n in range(160)
    }
    docs = make_documents_df(spark, texts.items())
    label_rows = [(n, n % 2) for n in range(120)]
    model = toxicity.fit_toxicity(docs, make_labels_df(spark, label_rows), "mark")
    vocabulary = set(model.vocabulary.to_pylist())

    def count_terms(text):
        words = re.findall(r"\w+", text.lower())
        stems = [
            f"{word[:n]}-" for word in words for n in (0, 3, 4, 5, 6) if len(word) >= n
        ]
        return Counter(term for term in words + stems if term in vocabulary)

    term_freqs = {n: count_terms(text) for n, text in texts.items()}
    doc_freqs = Counter(term for tf in term_freqs.values() for term in tf)
    idf = {term: 1 + math.log(161 / (1 + count)) for term, count in doc_freqs.items()}
    vectors = np.array(
        [
            [tf[t] and (1 + math.log(tf[t])) * idf[t] for t in idf]
            for tf in term_freqs.values()
        ]
    )
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
    for row in model.score(docs).collect():
        cosines = vectors[:120] @ vectors[row.doc_id]
        actual = [neighbor.cosine for neighbor in row.neighbours]
        example_cosines = np.repeat(
            actual, [neighbor.examples for neighbor in row.neighbours]
        )
        assert len(actual) == 15 and example_cosines == pytest.approx(
            np.sort(cosines)[::-1][: len(example_cosines)]
        )
        assert actual == pytest.approx(
            [cosines[neighbor.example_id] for neighbor in row.neighbours]
        )
        assert {*row.terms, "-"} == set(term_freqs[row.doc_id]) and round(
            row.score
        ) == row.doc_id % 2


def test_toxicity_model_learns_rare_insults(spark):
    # Synthetic insults. The second appears in only 5 of the 65 toxic training examples.
    insults = dict.fromkeys(range(60), "snarg") | dict.fromkeys(
        [*range(60, 65), 300], "vexil"
    )
    texts = [
        (n, " ".join([generate_text(n, 30), *[insults.get(n, "")] * 3]))
        for n in range(310)
    ]
    docs = make_documents_df(spark, texts)
    label_rows = [(n, int(n in insults)) for n in range(300)]
    model = toxicity.fit_toxicity(docs, make_labels_df(spark, label_rows), "mark")
    assert {
        row.doc_id for row in model.score(docs).where("score >= 0.5").collect()
    } == set(insults)


def test_term_selection_ignores_single_mislabelled_document(spark):
    rows = [(n, f"own{n} words here", int(n == 0), n % 5) for n in range(9000)]
    examples_df = create_small_df(
        spark, rows, "doc_id long, text string, label long, fold long"
    )
    vocabulary, fold_masks = select_terms(
        examples_df, folds=5, max_terms=10, min_evidence=18
    )
    assert vocabulary.to_pylist() == ["-"] and fold_masks.tolist() == [[True]] * 5


@settings(max_examples=60, deadline=None, database=None)
@given(st.integers(0, 999), st.integers(1, 300), st.integers(1, 12), st.integers(1, 40))
def test_block_max_search_matches_brute_force(seed, n_examples, k, block_size):
    rng = np.random.default_rng(seed)
    matrix = (
        rng.integers(1, 4, (n_examples, 9)) * (rng.random((n_examples, 9)) < 0.25) / 4
    )
    query_vectors = rng.integers(0, 3, (7, 9)) / 2
    index = BlockMaxIndex(*matrix.nonzero(), matrix[matrix > 0], 9, block_size)
    assert list(zip(*index.search(query_vectors, k))) == [
        (query, example, exact_scores[example])
        for query, exact_scores in enumerate(query_vectors @ matrix.T)
        for example in np.argsort(-exact_scores, kind="stable")[:k]
        if exact_scores[example] > 0
    ]


def test_block_max_search_prunes_low_scoring_blocks(monkeypatch):
    index = BlockMaxIndex(
        np.arange(3200), np.zeros(3200, int), np.linspace(0.1, 1, 3200), 1, 32
    )
    score_block, scored_blocks = index._score, []
    monkeypatch.setattr(
        index,
        "_score",
        lambda *args: scored_blocks.append(args[0]) or score_block(*args),
    )
    assert list(index.search(np.ones((1, 1)), 2)[1]) == [
        3199,
        3198,
    ] and scored_blocks == [99]


def test_fourier_features_approximate_gaussian_kernel():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(30, 4))
    features = FourierMap(np.zeros(4), rng.normal(size=(4, 8000)) / 2)(points)
    squared_distances = ((points[:, None] - points) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / 8), abs=0.04
    )


def test_aggregated_normal_equations_match_ridge_solution(spark):
    docs = make_documents_df(
        spark, [(n, generate_text(n, 20 + n) + " ###" * (n % 3) * n) for n in range(60)]
    )
    y_true = np.arange(60) % 3 == 0
    labels_df = make_labels_df(spark, enumerate(y_true.astype(int).tolist()))
    options = quality_model.QualitySettings(frequencies=8)
    model = quality_model.fit_quality(docs.repartition(7), labels_df, "mark", options)
    statistics = np.array(sorted(quality_model.text_statistics(docs).collect()))[:, 1:]
    features = model.ridge.features(statistics)
    gram = features.T @ features + options.penalty * np.eye(16)
    weights = np.linalg.solve(gram, features.T @ (y_true - y_true.mean()))
    assert model.ridge.weights == pytest.approx(weights, abs=1e-5)


def test_computes_text_statistics_for_short_document(spark):
    docs = make_documents_df(spark, [(0, "The a a #1.\n\nThe a a #1.")])
    ratios = [1 / 8, 1 / 8, 1 / 8, 1 / 4, 3 / 4, 3 / 8, 1 / 2, 1 / 4, 1 / 3, 1 / 2]
    expected = [0, *np.log1p([8, 2, 4]), *ratios]
    assert list(quality_model.text_statistics(docs).first()) == pytest.approx(expected)
