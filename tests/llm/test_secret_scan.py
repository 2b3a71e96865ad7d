import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import make_documents_df, sort_rows
from tests.llm.plans import get_executed_plan, uses_python_workers, count_shuffles
from tracklake.llm import queries, secret_scan
from tracklake.llm.secret_scan import RULES
from tracklake.llm.trigram_queries import MATCH_ALL, AllOf, trigram_query, trigrams_in
from tracklake.sources.scratch import materialize

# (kind, pattern, capture group to check, minimum length of that group)
REFERENCE_RULES = [
    ("assign", RULES[0].pattern, 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
    *((rule.kind, rule.pattern, 0, 0) for rule in RULES[3:]),
]

# All credentials below are fake test data.
TEXTS_WITH_SECRETS = [
    '🎵 İ PassWord\' : "abcdefghijkl" and api_key=tooshort, APIKEY=0123456789abcdef0',
    "token=token: abcdefghijklmnop; secret = 12345678901",
    "AKIA" + "X" * 13 + " AKIA" + "X" * 14 + " akia" + "x" * 20,
    "f" * 15 + " " + "f" * 16 + "F" + "0" * 40,
    "-----BEGIN RSA PRIVATE KEY----- ghp_" + "x" * 36 + " xoxb-" + "x" * 12,
    "sk_live_" + "x" * 20 + " AIza" + "x" * 35 + " ftp://user:madeup@example.com",
    "eyJ" + "x" * 9 + ".eyJ" + "x" * 9 + "." + "x" * 9,
    *("-" * pad + "AKIA" + "X" * 16 for pad in range(4092, 4099)),
    ("a" * 16 + " ") * 5000,
]


def expected_spans(text, rules=REFERENCE_RULES):
    matches = [
        (match.start(), rule_index, match.end(), kind)
        for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return [(start, end, kind) for start, _, end, kind in sorted(matches)]


def matches_query(query, text) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if isinstance(query, AllOf) else any)(
        matches_query(part, text) for part in query.parts
    )


def test_secret_spans_match_full_scan(spark, data_dir, corpus):
    def format_spans(spans):
        return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)

    def expected_row(doc_id, text):
        base_spans = format_spans(expected_spans(text, REFERENCE_RULES[:3]))
        counts = [base_spans.count(f"{kind}:") for kind in ("assign", "access", "hex")]
        return (
            doc_id,
            *counts,
            hashlib.sha256(base_spans.encode()).hexdigest(),
            format_spans(expected_spans(text)),
        )

    result = queries.secret_spans(spark, data_dir)
    assert sorted(result.collect()) == sorted(
        expected_row(*row) for row in corpus.items()
    )
    assert count_shuffles(result) == 0 and not uses_python_workers(result)


@pytest.mark.parametrize("slots", [secret_scan.MAX_SLOTS, 2], ids=["roomy", "folded"])
def test_detects_every_secret_kind_and_handles_edge_case_rows(spark, odd, slots):
    rows = [
        *zip(range(-700, 9000, 97), TEXTS_WITH_SECRETS),
        (63, TEXTS_WITH_SECRETS[0]),
        (63, TEXTS_WITH_SECRETS[2]),
        (None, TEXTS_WITH_SECRETS[0]),
    ]
    docs = odd.unionByName(make_documents_df(spark, rows), allowMissingColumns=True)
    actual = secret_scan.find_secrets(docs, max_slots=slots).collect()
    expected = [(row.doc_id, expected_spans(row.text)) for row in docs.collect()]
    assert sort_rows(
        (row.doc_id, [*map(tuple, row.spans)]) for row in actual
    ) == sort_rows(expected)
    assert {span.kind for row in actual for span in row.spans} == {
        rule.kind for rule in RULES
    }


def test_stored_index_determines_candidate_documents(spark, spark_setting):
    spark_setting("spark.sql.maxMetadataStringLength", "1000")
    docs = make_documents_df(
        spark, [(1, TEXTS_WITH_SECRETS[0]), (2, TEXTS_WITH_SECRETS[0])]
    )
    postings = materialize(secret_scan.trigram_postings(docs.where("doc_id = 1")))
    lowered = TEXTS_WITH_SECRETS[0].lower()
    trigrams = {lowered[i : i + 3] for i in range(len(lowered) - 2)}
    assert sorted(postings.collect()) == sorted((trigram, 0, 2) for trigram in trigrams)

    actual = sorted(secret_scan.find_secrets(docs, postings=postings).collect())
    assert [{span.kind for span in row.spans} for row in actual] == [
        {"assign", "hex"},
        {"hex"},
    ]
    candidates_df = secret_scan.candidate_bitmaps(
        postings, {"access": trigram_query("AKIA")}
    )
    assert "In(trigram, [aki,kia])" in get_executed_plan(candidates_df)


def test_empty_input_returns_no_secrets(empty):
    assert secret_scan.find_secrets(empty).collect() == []


def test_trigram_query_includes_only_required_trigrams():
    assert trigram_query("AKIA[A-Z0-9]+") == AllOf(frozenset({"aki", "kia"}))
    assert trigrams_in(trigram_query("ab[cd]e.*(xyz)?")) == {"abc", "bce", "abd", "bde"}
    assert [
        rule.kind for rule in RULES if trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]
    for pattern in (
        "abc|.",
        r"abc\p{L}",
        "[a-c&&[^b]]xy",
        "(?iu)secret",
        "(?iu:secret)",
        "éèê",
    ):
        assert trigram_query(pattern) == MATCH_ALL


PATTERNS = st.recursive(
    st.sampled_from(
        ["a", "b", "ab", "aB", "bab", "[ab]", "[^a]", ".", r"\b", "(?!aa)"]
    ),
    lambda inner: st.one_of(
        st.builds("{}{}{}".format, inner, inner, inner),
        st.builds("({}|{})".format, inner, inner),
        st.builds(
            "({}){}".format,
            inner,
            st.sampled_from(["?", "*", "+", "{2}", "{1,2}", "{4}"]),
        ),
    ),
    max_leaves=8,
)


@settings(max_examples=300, deadline=None, database=None)
@given(PATTERNS, st.lists(st.text("abB ", max_size=10), min_size=10, max_size=10))
def test_trigram_query_has_no_false_negatives(pattern, texts):
    query = trigram_query(pattern)
    for match in filter(None, (re.search(pattern, text) for text in texts)):
        assert matches_query(query, match[0])
