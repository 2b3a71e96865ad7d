import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import sort_rows
from tests.llm.plans import uses_python_workers, count_shuffles
from tracklake.frames import create_small_df
from tracklake.llm import mixing, queries


@pytest.fixture(scope="module")
def docs(spark):
    """Build 9,000 short web documents, 900 long books and 100 short null-source documents."""
    return spark.range(10_000).selectExpr(
        "id AS doc_id",
        "CASE WHEN id < 9000 THEN 'web' WHEN id < 9900 THEN 'books' END AS source",
        "repeat('x', if(source = 'books', 50, 10)) AS text",
    )


def rates(spark, *rows):
    return create_small_df(spark, rows, "source string, rate double")


def test_mix_matches_target_weights_and_size(docs):
    weights = {"web": 2, "books": 1, None: 1, "absent": 9}
    mixed_df = mixing.mix_sources(docs, weights, epochs=3).selectExpr(
        "source", "length(text) AS size"
    )
    total = 3 * (90_000 + 45_000 + 1_000)
    expected = {"web": total / 2, "books": total / 4, None: total / 4}
    assert dict(mixed_df.groupBy("source").sum().collect()) == pytest.approx(
        expected, rel=0.07
    )


def test_missing_weight_gives_zero_share_and_temperature_flattens_shares(docs):
    books_only_df = mixing.compute_source_rates(docs, {"books": 5}).select(
        "source", "share"
    )
    assert dict(books_only_df.collect()) == {"web": 0, "books": 1, None: 0}
    shares = dict(
        mixing.compute_source_rates(docs, temperature=2)
        .select("source", "share")
        .collect()
    )
    assert shares["web"] / shares[None] == pytest.approx(math.sqrt(90))


def test_copy_counts_follow_poisson_distribution(spark, docs):
    replicated_df = mixing.replicate(docs, rates(spark, ("web", 2.5))).select(
        "document.doc_id"
    )
    histogram = Counter(Counter(replicated_df.collect()).values())
    histogram[0] = 9000 - histogram.total()
    for count in range(9):
        expected = 9000 * math.exp(-2.5) * 2.5**count / math.factorial(count)
        assert abs(histogram[count] - expected) < 4 * math.sqrt(expected)


def test_high_rate_is_sampled_correctly_with_unique_copy_numbers(spark, docs):
    replicated_df = mixing.replicate(docs, rates(spark, (None, 2500.0)))
    copies_pdf = (
        replicated_df.select("document.doc_id", "copy_no", "copies")
        .toArrow()
        .to_pandas()
    )
    counts = copies_pdf.groupby("doc_id").copy_no.nunique()
    assert (
        counts.sum() == len(copies_pdf)
        and (copies_pdf.copy_no < copies_pdf.copies).all()
    )
    assert counts.mean() == pytest.approx(2500, abs=20)
    assert counts.std() == pytest.approx(50, abs=15)


def test_order_is_random_but_independent_of_partitioning(docs, spark_setting):
    baseline = mixing.mix_sources(docs).select("doc_id").collect()
    spark_setting("spark.sql.shuffle.partitions", "3")
    assert (
        mixing.mix_sources(docs.repartition(5)).select("doc_id").collect() == baseline
    )
    assert mixing.mix_sources(docs, seed=1).select("doc_id").collect() != baseline
    assert (
        abs(np.corrcoef(np.array(baseline).ravel(), range(len(baseline)))[0, 1]) < 0.05
    )


def test_query_shuffles_once_without_python_workers(spark, data_dir, corpus):
    result_df = queries.source_mix(spark, data_dir)
    rows = result_df.collect()
    assert all(corpus[row.doc_id] == row.text for row in rows)
    assert [row.shuffle_key for row in rows] == sorted(row.shuffle_key for row in rows)
    assert len(rows) == pytest.approx(len(corpus), rel=0.15)
    assert count_shuffles(result_df) == 1 and not uses_python_workers(result_df)


def test_edge_case_rows_pass_through_unchanged(odd, empty):
    mixed_df = mixing.mix_sources(odd, temperature=1, epochs=12)
    assert mixed_df.columns == odd.columns
    assert sort_rows(set(mixed_df.collect())) == sort_rows(set(odd.collect()))
    assert mixing.mix_sources(empty).collect() == []


def test_large_duplicate_group_matches_weight_without_partition_skew(spark):
    def collect_mixed_rows(partitions):
        docs = spark.range(0, 30_000, 1, partitions).selectExpr(
            "CASE id % 3 WHEN 0 THEN id WHEN 1 THEN -1 END AS doc_id",
            "'same text' AS text",
            "string(id % 3) AS source",
        )
        mixed_df = mixing.mix_sources(docs, {"0": 1, "1": 2, "2": 3})
        return mixed_df.selectExpr(
            "doc_id", "source", "spark_partition_id() AS task"
        ).collect()

    rows = collect_mixed_rows(partitions=7)
    source_counts = Counter(row.source for row in rows)
    assert source_counts == pytest.approx(
        {"0": 5_000, "1": 10_000, "2": 15_000}, rel=0.05
    )
    assert max(Counter(row.task for row in rows).values()) < 1.1 * len(rows) / 8
    assert collect_mixed_rows(partitions=2) == rows
