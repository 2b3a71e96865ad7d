import hashlib
from collections import defaultdict

from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, sort_rows, split_words
from tests.llm.plans import get_executed_plan, uses_python_workers
from tracklake.llm import exact_dedup, queries


def expected_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        digest = hashlib.sha256("".join(split_words(text)).encode()).hexdigest()
        groups[digest].append((-len(text or ""), doc_id is None, doc_id))
    return [
        (member[2], members[0][2], len(members), rank == 0, digest)
        for digest, members in zip(groups, map(sorted, groups.values()))
        for rank, member in enumerate(members)
    ]


def test_query_matches_python_reference(spark, data_dir, corpus):
    result_df = queries.exact_duplicates(spark, data_dir)
    assert sorted(result_df.collect()) == sorted(expected_groups(corpus.items()))
    assert not uses_python_workers(result_df)


def test_keeps_longest_text_and_ignores_only_ascii_whitespace(spark):
    texts = ["ab c", "a\tb\r\nc", "a\x0bb\x0c c", "abc", "a bc", "Abc"]
    deduped_df = exact_dedup.drop_exact_duplicates(
        make_documents_df(spark, enumerate(texts))
    )
    assert sorted(row.doc_id for row in deduped_df.collect()) == [1, 4, 5]


def test_handles_skewed_group_and_saturated_bloom_filter(spark):
    text_expr = (
        "string(CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id ELSE -2 - id DIV 6 END)"
    )
    docs = spark.range(60_000).selectExpr("id AS doc_id", f"{text_expr} AS text")
    expected = expected_groups(docs.collect())
    assert sorted(
        exact_dedup.find_duplicate_groups(docs, max_blocks=1).collect()
    ) == sorted(expected)
    deduped_df = exact_dedup.drop_exact_duplicates(docs, max_blocks=1)
    assert sorted(row.doc_id for row in deduped_df.collect()) == sorted(
        {row[1] for row in expected}
    )
    assert "row_number(), 1, Partial" in get_executed_plan(deduped_df)


def test_keeps_one_row_per_group_for_edge_case_rows(odd):
    expected = expected_groups(row[:2] for row in EDGE_CASE_ROWS)
    assert sort_rows(exact_dedup.find_duplicate_groups(odd).collect()) == sort_rows(
        expected
    )
    deduped_rows = exact_dedup.drop_exact_duplicates(odd).collect()
    assert (
        set(deduped_rows) < set(odd.collect())
        and list(deduped_rows[0].asDict()) == odd.columns
    )
    assert sort_rows(row[:1] for row in deduped_rows) == sort_rows(
        row[:1] for row in expected if row[3]
    )


def test_empty_input_returns_no_groups(empty):
    assert exact_dedup.find_duplicate_groups(empty).collect() == []
