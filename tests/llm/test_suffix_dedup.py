import random
import re
from collections import defaultdict
from itertools import groupby

import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    generate_text,
    split_words,
)
from tests.llm.plans import get_executed_plan
from tracklake.llm import queries
from tracklake.llm.suffix_dedup import remove_repeated_passages


def expected_spans(texts: dict, window_size: int) -> dict:
    """Compute repeated spans by brute force, enumerating every word window of every text."""
    windows = {}
    for doc_id, text in texts.items():
        words = split_words(text)
        starts = range(len(words) - window_size + 1)
        windows[doc_id] = [hash(tuple(words[i : i + window_size])) for i in starts]
    postings = defaultdict(list)
    for doc_id in sorted(texts):
        for window in set(windows[doc_id]):
            postings[window].append(doc_id)

    def iter_spans(doc_id):
        is_removed = {}
        for i, window in enumerate(windows[doc_id]):
            for pos in range(i, i + window_size) if len(postings[window]) > 1 else ():
                is_removed[pos] = is_removed.get(pos) or postings[window][0] < doc_id
        matches = enumerate(re.finditer(r"[^\x20\x09-\x0D]+", texts[doc_id]))
        for removed, run in groupby(matches, lambda entry: is_removed.get(entry[0])):
            if removed is not None:
                run = [match for _, match in run]
                yield run[0].start(), run[-1].end(), removed

    return {doc_id: list(iter_spans(doc_id)) for doc_id in texts}


def test_repeated_passages_match_brute_force(spark, data_dir, corpus, spark_setting):
    spark_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    result = queries.repeated_passages(spark, data_dir)
    rows = result.collect()
    assert {row.doc_id: row.spans for row in rows} == expected_spans(corpus, 50)
    assert all(
        len(split_words(row.text)) == row.n_words - row.removed_words for row in rows
    )
    assert re.search(r"ReusedExchange \[doc_id#\d+L, text", get_executed_plan(result))


@pytest.mark.parametrize(
    "batch_rows, per_part", [(10_000, 2000), (23, 4)], ids=["whole", "split"]
)
def test_spans_are_exact_for_skewed_and_periodic_passages(
    spark, spark_setting, batch_rows, per_part
):
    spark_setting("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_rows))
    rng = random.Random(0)

    def random_text():
        return " ".join(
            rng.choices(["a", "a\x01", "ab"], [6, 1, 1], k=rng.randrange(30))
        )

    texts = {
        n: f"{random_text()} {generate_text(0, 15) * (n % 3 == 0)}\n{random_text()}"
        for n in range(120)
    }
    rows = remove_repeated_passages(
        make_documents_df(spark, texts.items()), 12, 3, per_part
    ).collect()
    assert {row.doc_id: row.spans for row in rows} == expected_spans(texts, 12)


def test_min_length_passage_is_kept_only_in_first_document(spark):
    passage = split_words(generate_text(0, 50))
    texts = [
        "🎵 " + " ".join(passage),
        "🎵🎵 before\n" + "\t ".join(passage) + "  after",
        " ".join(passage[:49]) + " other",
    ]
    rows = sorted(
        remove_repeated_passages(make_documents_df(spark, enumerate(texts))).collect()
    )
    assert [row.text for row in rows] == [texts[0], "🎵🎵 before\nafter", texts[2]]
    assert [(row.repeated_words, row.removed_words) for row in rows] == [
        (50, 0),
        (50, 50),
        (0, 0),
    ]


def test_invalid_utf8_does_not_fail_task(spark):
    # Synthetic text, deliberately corrupted for this test.
    docs = spark.sql("SELECT 1 AS doc_id, string(X'61FF2062') AS text")
    assert remove_repeated_passages(docs).first().text == "a\ufffd b"


def test_edge_case_rows_are_deduplicated_only_across_doc_ids(odd, empty):
    rows = remove_repeated_passages(odd).select("doc_id", "text").collect()
    expected = [
        (doc_id, "" if doc_id == 7 else text or "")
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert sort_rows(rows) == sort_rows(expected)
    assert remove_repeated_passages(empty).collect() == []
