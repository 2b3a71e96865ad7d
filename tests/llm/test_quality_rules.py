import re
from collections import Counter

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    generate_text,
    split_words,
)
from tests.llm.plans import get_executed_plan, uses_python_workers, count_shuffles
from tracklake.llm import quality_rules, queries
from tracklake.llm.quality_rules import QualityRule

BASE_COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def expected_base_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(5)
    }
    symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_rule_verdicts_match_reference_counts_and_labels(
    spark, data_dir, corpus, labels
):
    result = queries.rule_verdicts(spark, data_dir)
    rows = result.collect()
    assert sorted(row.doc_id for row in rows) == sorted(corpus)
    for row in rows:
        assert row[1:6] == expected_base_counts(corpus[row.doc_id])
        assert row.base_failed == (
            row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words
        )
        assert not (row.base_failed and row.kept)
    labelled = [row for row in rows if row.doc_id in labels and not row.base_failed]
    assert sum(
        row.kept == labels[row.doc_id]["quality"] for row in labelled
    ) >= 0.99 * len(labelled)
    assert count_shuffles(result) == 0 and not uses_python_workers(result)


def test_each_rule_rejects_only_its_target_defect(spark):
    words = split_words(generate_text(0, 100))
    # Synthetic texts, deliberately corrupted for this test.
    bad_text_by_rule = {
        "n_words": "too few words",
        "mean_word_length": " ".join(word * 9 for word in words[:20]),
        "symbol_ratio": " | ".join(words),
        "stop_word_ratio": " ".join(f"{word}x" for word in words),
        "repeat_word_ratio": " ".join(words * 2),
        "echo_word_ratio": " ".join(f"{word} {word} {word}" for word in words[:12]),
        "dup_line_ratio": "\n".join([" ".join(words), *["please subscribe today"] * 5]),
        "short_line_ratio": "\n".join(words),
    }
    texts = [*bad_text_by_rule.values(), generate_text(0, 100)]
    report = quality_rules.quality_report(make_documents_df(spark, enumerate(texts)))
    assert [row.failed for row in sorted(report.collect())] == [
        *([name] for name in bad_text_by_rule),
        [],
    ]


def test_thresholds_are_inclusive_and_rules_are_configurable(spark):
    repetitive_texts = [
        f"a b c d e {generate_text(0, n_words)} a b c d e" for n_words in (40, 39)
    ]
    docs = make_documents_df(
        spark, enumerate([*repetitive_texts, generate_text(0, 10), generate_text(0, 9)])
    )
    assert sorted(
        row.doc_id for row in quality_rules.filter_by_quality(docs).collect()
    ) == [0, 2]
    assert (
        quality_rules.filter_by_quality(docs, [QualityRule("n_words", high=9)])
        .first()
        .doc_id
        == 3
    )
    assert quality_rules.filter_by_quality(docs, []).count() == 4


def test_edge_case_rows_are_counted_and_filtered(odd, empty):
    report = quality_rules.quality_report(odd).select("doc_id", *BASE_COUNT_COLUMNS)
    assert sort_rows(report.collect()) == sort_rows(
        (r[0], *expected_base_counts(r[1])) for r in EDGE_CASE_ROWS
    )
    filtered_df = quality_rules.filter_by_quality(odd)
    assert sort_rows(filtered_df.collect()) == sort_rows(
        r for r in odd.collect() if len(r.text or "") > 99
    )
    assert (
        get_executed_plan(filtered_df)
        .split("FileScan")[0]
        .count("regexp_extract_all(coalesce")
        == 2
    )
    assert quality_rules.quality_report(empty).collect() == []
