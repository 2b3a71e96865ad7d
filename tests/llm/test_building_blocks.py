import random
import subprocess
import sys

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import col, lit, sequence

from tests.llm.plans import count_shuffles
from tracklake.frames import create_small_df
from tracklake.llm.bloom import BloomFilter
from tracklake.llm.columns import running_totals
from tracklake.llm.components import connected_components
from tracklake.llm.kernels import (
    archives,
    arrays,
    bins,
    fourier,
    minhash,
    suffixes,
    votes,
)
from tracklake.llm.kernels.isotonic import fit_isotonic
from tracklake.llm.labels import extract_binary_labels
from tracklake.sources.scratch import materialize


def test_bloom_filter_matches_all_keys_with_few_false_positives(spark):
    bloom_filter = BloomFilter.of(spark.range(0, 50_000, 10), col("id"))
    materialized_filter = BloomFilter(
        materialize(bloom_filter.bitmaps), bloom_filter.blocks
    )
    matched_df, unmatched_df = materialized_filter.split(spark.range(50_000), col("id"))
    assert unmatched_df.where("id % 10 = 0").isEmpty()
    assert matched_df.count() == 50_000 - unmatched_df.count() < 5_050
    assert count_shuffles(matched_df) == count_shuffles(unmatched_df) == 0


@pytest.mark.parametrize(
    "max_blocks, most", [(2**15, 1_100), (1, 5_000)], ids=["roomy", "folded"]
)
def test_bloom_filter_of_duplicates_has_no_false_negatives(spark, max_blocks, most):
    df = spark.range(100_000).union(spark.range(500))
    candidates_df, _ = BloomFilter.of_repeats(df, col("id"), max_blocks).split(
        df, col("id")
    )
    candidate_ids = [row.id for row in candidates_df.collect()]
    assert (
        sum(key < 500 for key in candidate_ids) == 1_000 and len(candidate_ids) < most
    )


def test_running_totals_carry_across_chunk_boundaries(spark):
    sizes_df = create_small_df(spark, [(1,), (256,), (257,), (3000,)], "n int")
    for n, totals in sizes_df.select(
        "n", running_totals(sequence(lit(1), "n"))
    ).collect():
        assert totals == list(np.cumsum(range(1, n + 1)))


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 400)),
        (500, 500),
    ]
    roots = dict(
        connected_components(create_small_df(spark, edges, "a long, b long")).collect()
    )
    assert roots == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 400), 999], 100
    )


def test_isotonic_calibration_pools_violators_and_ties():
    curve = fit_isotonic(
        np.array([4, 1, 2, 3, 4.0]), np.array([1, 0, 1, 0, 1]), np.ones(5)
    )
    assert curve(np.array([-9, 1, 2.5, 4, 9])) == pytest.approx([0, 0, 0.5, 1, 1])


def test_label_extraction_drops_non_binary_values_and_null_ids(spark):
    rows = [(1, 0), (1, 1), (2, 0), (2, 0), (3, None), (4, 7), (None, 1)]
    labels_df = extract_binary_labels(
        create_small_df(spark, rows, "doc_id long, toxic int"), "toxic"
    )
    assert sorted(labels_df.collect()) == [(1, 1), (2, 0)]


def test_batch_slices_respect_size_limit_except_for_oversized_rows(monkeypatch):
    monkeypatch.setattr(arrays, "SLICE_BYTES", 100)
    texts = ["x" * size for size in (10, 500, 30, 30, 30, 0, 60)]
    batches = list(arrays.split_batches([pa.record_batch({"text": texts})]))
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts
    assert all(batch.nbytes <= 100 or len(batch) == 1 for batch in batches)


def test_kernels_unpickle_without_library_installed(tmp_path):
    kernels = [
        archives.normalise_files,
        bins.examples,
        fourier.judge,
        minhash.sign,
        votes.judge,
    ]
    script = "import pickle, sys; sys.modules['tracklake'] = None; pickle.load(sys.stdin.buffer)"
    payload = cloudpickle.dumps([*kernels, suffixes.match_neighbours])
    subprocess.run(
        [sys.executable, "-c", script], input=payload, cwd=tmp_path, check=True
    )


def test_calibration_returns_zero_or_one_where_labels_agree():
    scores = np.array([0, 0.1, 0.2, 0.3, 0.9, 1])
    y_true = np.array([0, 0, 0, 1, 1, 1])
    curve = fit_isotonic(scores, y_true, np.ones(6))
    assert curve(np.append(scores, 0.25)) == pytest.approx([*y_true, 0.5])
