"""Quality rules: a table of thresholds, compiled into one expression of built-in functions.

Words are runs of anything but ASCII white space. Lines are split at line feeds, and count only if
they hold a word. Each row is judged alone and on its whole text, with no shuffle.

- A null text is an empty one: all its counts and ratios are 0, so it fails the length rule.
- A measure that equals its threshold passes.
- Repeated rows get the same verdict, and an empty table gives an empty result.
- Only `text` is read, so nulls in other columns, and their names, do not matter.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    concat_ws,
    get,
    greatest,
    inline_outer,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tracklake.llm.columns import NON_WHITESPACE, bind_once, total, sanitize_text
from tracklake.llm.stop_words import STOP_WORDS

SYMBOL_PATTERN = "[#*$%&|<>]"
WINDOW_WORDS = 5
SHORT_LINE_CHARS = 15

# Each ratio as a count and the count that divides it.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "echo_word_ratio": ("n_echo_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "short_line_ratio": ("n_short_lines", "n_lines"),
}


@dataclass(frozen=True)
class QualityRule:
    """A count or ratio must lie from `low` to `high`, in texts of `from_words` words or more."""

    measure: str
    low: float = 0
    high: float = float("inf")
    from_words: int = 0


# A short text can lack stop words, or be mostly short lines, by chance.
RULES = (
    QualityRule("n_words", low=10),
    QualityRule("mean_word_length", low=2, high=15),
    QualityRule("symbol_ratio", high=0.2),
    QualityRule("stop_word_ratio", low=0.03, from_words=50),
    QualityRule("repeat_word_ratio", high=0.2),
    QualityRule("echo_word_ratio", high=0.4),
    QualityRule("dup_line_ratio", high=0.5),
    QualityRule("short_line_ratio", high=0.8, from_words=50),
)


def assess_quality(
    text: Column,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> Column:
    """A struct of a text's counts and ratios, those that it `failed`, and whether it is `kept`."""

    def add_ratios(counts: Column) -> Column:
        measures = counts
        for name, (part, whole) in RATIOS.items():
            measures = measures.withField(
                name, counts[part] / greatest(counts[whole], lit(1))
            )
        return measures

    def add_verdict(measures: Column) -> Column:
        verdicts = [
            when(_violates_rule(measures, rule), rule.measure) for rule in rules
        ]
        failed = array_compact(array(*verdicts).cast("array<string>"))
        return measures.withField("failed", failed).withField("kept", size(failed) == 0)

    words = regexp_extract_all(text, lit(f"{NON_WHITESPACE}+"), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(NON_WHITESPACE))
    parts = struct(words.alias("words"), lines.alias("lines"))
    counts = bind_once(
        parts, lambda part: _text_counts(text, part["words"], part["lines"], stop_words)
    )
    return bind_once(bind_once(counts, add_ratios), add_verdict)


def quality_report(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """For every row, its `doc_id` and the fields of `assess`."""
    return docs.select(
        "doc_id",
        inline_outer(array(assess_quality(sanitize_text(), rules, stop_words))),
    )


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """The rows that break no rule, unchanged."""
    return docs.where(assess_quality(sanitize_text(), rules, stop_words)["kept"])


def _violates_rule(measures: Column, rule: QualityRule) -> Column:
    applies = measures["n_words"] >= rule.from_words
    return applies & ~measures[rule.measure].between(rule.low, rule.high)


def _text_counts(
    text: Column, words: Column, lines: Column, stop_words: Sequence[str]
) -> Column:
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": bind_once(_word_ngrams(words), _count_repeated_ngram_words),
        "n_echo_words": size(
            F.filter(words, lambda word, at: word == get(words, at - 1))
        ),
        "n_stop_words": size(
            F.filter(words, lambda word: lower(word).isin(*stop_words))
        ),
        "n_lines": size(lines),
        "n_short_lines": size(
            F.filter(lines, lambda line: length(line) < SHORT_LINE_CHARS)
        ),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _word_ngrams(words: Column) -> Column:
    firsts = F.slice(words, 1, greatest(size(words) - WINDOW_WORDS + 1, lit(0)))
    return transform(
        firsts,
        lambda _, at: concat_ws(" ", *(words[at + n] for n in range(WINDOW_WORDS))),
    )


def _count_repeated_ngram_words(windows: Column) -> Column:
    """How many words lie in a window that occurs twice or more. Sorting makes those neighbours."""

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(entry: Column, at: Column) -> Column:
            before, after = (get(ordered, at + step)["window"] for step in (-1, 1))
            return (entry["window"] == before) | (entry["window"] == after)

        return sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        def own_words(start: Column, at: Column) -> Column:
            return least(get(starts, at + 1) - start, lit(WINDOW_WORDS))

        return total(transform(starts, own_words))

    def placed(window: Column, at: Column) -> Column:
        return struct(window.alias("window"), at.alias("start"))

    counted = bind_once(
        bind_once(sort_array(transform(windows, placed)), repeated_starts), covered
    )
    return when(size(array_distinct(windows)) < size(windows), counted).otherwise(0)
