"""Document-level statistics that distinguish prose from lists, markup, all caps and repetition."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tracklake.llm.kernels.arrays import run_bounds, split_batches
from tracklake.llm.kernels.words import TokenizedTexts

STATISTICS = (
    "log_words",
    "log_word_length",
    "log_line_words",
    "symbol_share",
    "upper_share",
    "digit_share",
    "sentence_end_share",
    "stop_word_share",
    "distinct_word_share",
    "top_word_share",
    "echo_word_share",
    "repeat_trigram_share",
    "repeat_line_share",
)


def describe(
    stop_words: Sequence[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace `text` with the `STATISTICS` columns, which are all 0 for a text with no words."""
    for batch in split_batches(batches):
        statistics = _compute_statistics(
            batch["text"], pa.array(stop_words, pa.string())
        )
        yield pa.record_batch(
            [batch["doc_id"], *statistics], names=["doc_id", *STATISTICS]
        )


def _compute_statistics(texts: pa.Array, stop_words: pa.Array) -> list[np.ndarray]:
    words = TokenizedTexts(texts)

    def sum_per_text(rows: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(rows, values, len(texts))

    def sum_over_words(vocab_values: pa.Array) -> np.ndarray:
        return sum_per_text(
            words.rows, vocab_values.to_numpy(zero_copy_only=False)[words.codes]
        )

    def compute_char_ratio(pattern: str) -> np.ndarray:
        return _safe_ratio(
            sum_over_words(pc.count_substring_regex(words.vocabulary, pattern)),
            char_counts,
        )

    char_counts = sum_over_words(pc.utf8_length(words.vocabulary))
    word_rows, word_freqs = _count_codes_per_row(words.rows, words.codes)
    max_word_freq = np.zeros(len(texts), np.int64)
    np.maximum.at(max_word_freq, word_rows, word_freqs)
    repeats_previous = (np.diff(words.codes) == 0) & (np.diff(words.rows) == 0)

    trigrams = words.ngram_hashes(3)
    trigram_rows, trigram_freqs = _count_codes_per_row(
        trigrams.owners(), trigrams.values.astype(np.uint32)
    )
    lines = pc.split_pattern(texts, "\n")
    is_nonblank = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.flatten())).to_numpy() > 0
    )
    line_codes = (
        lines.flatten().filter(is_nonblank).dictionary_encode().indices.to_numpy()
    )
    line_rows, line_freqs = _count_codes_per_row(
        pc.list_parent_indices(lines).to_numpy()[is_nonblank], line_codes
    )
    line_counts = sum_per_text(line_rows, line_freqs)
    return [
        np.log1p(words.counts),
        np.log1p(_safe_ratio(char_counts, words.counts)),
        np.log1p(_safe_ratio(words.counts, line_counts)),
        compute_char_ratio(r"[^\pL\pN.,]"),
        compute_char_ratio(r"\p{Lu}"),
        compute_char_ratio(r"\pN"),
        _safe_ratio(
            sum_over_words(pc.match_substring_regex(words.vocabulary, r"[.!?]$")),
            words.counts,
        ),
        _safe_ratio(
            sum_over_words(pc.is_in(pc.utf8_lower(words.vocabulary), stop_words)),
            words.counts,
        ),
        _safe_ratio(sum_per_text(word_rows), words.counts),
        _safe_ratio(max_word_freq, words.counts),
        _safe_ratio(sum_per_text(words.rows[1:][repeats_previous]), words.counts),
        _safe_ratio(sum_per_text(trigram_rows, trigram_freqs - 1), trigrams.lengths),
        _safe_ratio(sum_per_text(line_rows, line_freqs - 1), line_counts),
    ]


def _count_codes_per_row(
    rows: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Group by (row, 32-bit code) and return each group's row index and count."""
    keys = np.sort(rows << 32 | codes)
    bounds = run_bounds(keys)
    return keys[bounds[:-1]] >> 32, np.diff(bounds)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
