"""Substring deduplication: sample suffixes at minimisers, match them and remove duplicate spans."""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tracklake.llm.kernels.arrays import Ragged, ranges, run_bounds, split_batches
from tracklake.llm.kernels.words import TokenizedTexts

# Composite key that uniquely identifies documents and defines their order.
KEY_COLUMNS = ["rank", "variant"]

UNIQUE, REPEATED, REMOVED = 0, 1, 2

_LOW_32_MASK = np.uint64(2**32 - 1)
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64(), "removed": pa.bool_()})
_DEDUP_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "repeated_words": pa.int64(),
        "removed_words": pa.int64(),
        "spans": pa.list_(_SPAN_TYPE),
        "text": pa.string(),
    }
)


class Minimisers(NamedTuple):
    """Each selected anchor's row, hash and word position, and the word range its windows cover."""

    rows: np.ndarray
    hashes: np.ndarray
    positions: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def find_minimisers(
    words: TokenizedTexts, min_words: int, anchor_words: int
) -> Minimisers:
    """Select the leftmost anchor with the lowest hash in each window of `min_words` words.

    Selection depends only on the window's content, so identical windows select the same offset.
    """
    anchors = words.ngram_hashes(anchor_words)
    minima = (anchors.values & ~_LOW_32_MASK) | np.arange(
        len(anchors.values), dtype=np.uint64
    )
    covered, width = 1, min_words - anchor_words + 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    windows = ranges(anchors.offsets[:-1], np.maximum(words.counts - min_words + 1, 0))
    selected = (minima[windows] & _LOW_32_MASK).astype(np.int64)
    bounds = run_bounds(selected)
    indices = selected[bounds[:-1]]
    first_windows = windows[bounds[:-1]]
    last_windows = windows[bounds[1:] - 1]
    rows = np.searchsorted(anchors.offsets, indices, side="right") - 1
    base = anchors.offsets[rows]
    hashes = anchors.values[indices].view(np.int64)
    return Minimisers(
        rows,
        hashes,
        indices - base,
        first_windows - base,
        last_windows - base + min_words,
    )


def list_anchors(
    min_words: int, anchor_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's key and its minimiser hashes as `anchors`."""
    for batch in split_batches(batches):
        minimisers = find_minimisers(
            TokenizedTexts(batch["text"]), min_words, anchor_words
        )
        anchors = Ragged(
            minimisers.hashes, np.bincount(minimisers.rows, minlength=batch.num_rows)
        )
        yield batch.select(KEY_COLUMNS).append_column("anchors", anchors.to_arrow())


def list_suffixes(
    min_words: int, anchor_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract the `suffix` and left context (`before`) at each of a document's `shared` anchors.

    Both are limited to the windows that selected the anchor. Every word in a suffix is followed by
    a space, so suffixes with the same leading words sort together. Identical suffixes within a
    document, which are common in periodic text, collapse into one row with multiple `positions`.
    """
    for batch in split_batches(batches):
        shared = batch["shared"].flatten()
        parts_by_anchor = dict(
            zip(shared.field("anchor").to_pylist(), shared.field("parts").to_pylist())
        )
        words = TokenizedTexts(batch["text"])
        minimisers = find_minimisers(words, min_words, anchor_words)
        is_shared = np.isin(minimisers.hashes, list(parts_by_anchor))
        word_strings = words.strings()[words.codes].tolist()
        offsets = words.offsets.tolist()
        positions_by_suffix = defaultdict(list)
        for row, anchor, position, start, end in zip(
            *(field[is_shared].tolist() for field in minimisers)
        ):
            base = offsets[row]
            before = " ".join(word_strings[base + start : base + position])
            suffix = " ".join(word_strings[base + position : base + end]) + " "
            positions_by_suffix[
                row, anchor, parts_by_anchor[anchor], before, suffix
            ].append(position)
        if positions_by_suffix:
            rows, *columns = map(pa.array, zip(*positions_by_suffix))
            yield pa.record_batch(
                [
                    *batch.select(KEY_COLUMNS).take(rows).columns,
                    *columns,
                    pa.array(positions_by_suffix.values()),
                ],
                names=[
                    *KEY_COLUMNS,
                    "anchor",
                    "parts",
                    "before",
                    "suffix",
                    "positions",
                ],
            )


def match_neighbours(
    min_words: int, anchor_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find duplicate word ranges among sorted suffixes and yield each with its `state`.

    An anchor's suffixes may span multiple batches. For such anchors, every window not removed in
    this batch is emitted as its own row with its `passage`, so it can be compared across batches.
    """
    for batch in split_batches(batches):
        before = TokenizedTexts(batch["before"])
        after = TokenizedTexts(batch["suffix"])
        states, has_window = _window_states(
            batch, before, after, min_words, anchor_words
        )
        rows, min_shifts, max_shifts, run_states = _find_duplicate_runs(states)
        passages = pa.nulls(len(rows), pa.string())
        yield _to_absolute_ranges(
            batch, rows, -max_shifts, min_words - min_shifts, run_states, passages
        )

        anchors = batch["anchor"].to_numpy()
        may_span_batches = (batch["parts"].to_numpy() > 1) | np.isin(
            anchors, anchors[[0, -1]]
        )
        rows, shifts = np.nonzero(
            has_window & may_span_batches[:, None] & (states != REMOVED)
        )
        passages = _reconstruct_windows(before, after, rows, shifts, min_words)
        yield _to_absolute_ranges(
            batch, rows, -shifts, min_words - shifts, states[rows, shifts], passages
        )


def cut_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each document's word `ranges` into character spans and delete the `REMOVED` text."""
    for batch in split_batches(batches):
        flat_ranges = batch["ranges"].flatten()
        triples = np.column_stack(
            [flat_ranges.field(name) for name in ("state", "start", "end")]
        )
        word_ranges = Ragged(
            triples, batch["ranges"].value_lengths().fill_null(0).to_numpy()
        )
        results = pa.array(
            map(_remove_duplicate_spans, batch["text"].to_pylist(), word_ranges),
            _DEDUP_RESULT_TYPE,
        )
        yield pa.RecordBatch.from_struct_array(results).add_column(
            0, "doc_id", batch["doc_id"]
        )


def _window_states(
    batch: pa.RecordBatch,
    before: TokenizedTexts,
    after: TokenizedTexts,
    min_words: int,
    anchor_words: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window state for each suffix and left shift, and a mask of which windows exist.

    The longest common prefix (LCP) of adjacent suffixes gives the match length to the right.
    Matches are then extended left one word at a time, each step requiring one fewer word to match
    on the right.
    """
    num_rows = batch.num_rows
    num_shifts = min_words - anchor_words + 1
    right = np.full((num_rows, min_words + 1), -1)
    right[after.rows, np.arange(len(after.codes)) - after.offsets[after.rows]] = (
        after.codes
    )
    left = np.zeros((num_rows, num_shifts), np.int64)
    left[
        before.rows, before.offsets[before.rows + 1] - np.arange(len(before.codes))
    ] = before.codes
    lcp = np.concatenate(
        [[0], ((right[1:] != right[:-1]) | (right[1:] < 0)).argmax(axis=1)]
    )
    keys = np.column_stack([batch[name].to_numpy() for name in KEY_COLUMNS])
    doc_ranks = np.unique(keys, axis=0, return_inverse=True)[1].ravel()

    shifts = np.arange(num_shifts)
    has_window = (before.counts[:, None] >= shifts) & (
        after.counts[:, None] >= min_words - shifts
    )
    states = np.full((num_rows, num_shifts), UNIQUE)
    left_groups = np.zeros(num_rows, np.int64)
    for shift in shifts:
        left_groups = np.unique(
            left[:, shift] * num_rows + left_groups, return_inverse=True
        )[1]
        right_groups = np.cumsum(lcp < min_words - shift)
        rows = np.flatnonzero(has_window[:, shift])
        groups = np.unique(
            right_groups[rows] * num_rows + left_groups[rows], return_inverse=True
        )[1]
        min_rank = np.full(len(rows), num_rows)
        max_rank = np.zeros(len(rows), np.int64)
        np.minimum.at(min_rank, groups, doc_ranks[rows])
        np.maximum.at(max_rank, groups, doc_ranks[rows])
        states[rows[min_rank[groups] < max_rank[groups]], shift] = REPEATED
        states[rows[min_rank[groups] < doc_ranks[rows]], shift] = REMOVED
    return states, has_window


def _find_duplicate_runs(states: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the row, first column, last column and state of each run of a non-`UNIQUE` state."""
    width = states.shape[1] + 1
    flat = np.pad(states, ((0, 0), (0, 1)), constant_values=UNIQUE).ravel()
    bounds = run_bounds(flat)
    is_duplicate = flat[bounds[:-1]] != UNIQUE
    first_idx = bounds[:-1][is_duplicate]
    last_idx = bounds[1:][is_duplicate] - 1
    return first_idx // width, first_idx % width, last_idx % width, flat[first_idx]


def _reconstruct_windows(
    before: TokenizedTexts,
    after: TokenizedTexts,
    rows: np.ndarray,
    shifts: np.ndarray,
    min_words: int,
) -> pa.Array:
    left = before.strings()[before.codes]
    right = after.strings()[after.codes]
    window_offsets = zip(before.offsets[rows + 1], after.offsets[rows], shifts)
    windows = (
        " ".join([*left[end - shift : end], *right[start : start + min_words - shift]])
        for end, start, shift in window_offsets
    )
    return pa.array(windows, pa.string())


def _to_absolute_ranges(
    batch: pa.RecordBatch,
    rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    states: np.ndarray,
    passages: pa.Array,
) -> pa.RecordBatch:
    """Convert anchor-relative ranges to document word offsets, with one row per anchor position."""
    positions = Ragged.from_arrow(batch["positions"]).take(rows)
    range_idx = positions.owners()
    columns = [
        positions.values + starts[range_idx],
        positions.values + ends[range_idx],
        states[range_idx],
    ]
    return pa.record_batch(
        [
            *batch.select(KEY_COLUMNS).take(rows[range_idx]).columns,
            *columns,
            passages.take(range_idx),
        ],
        names=[*KEY_COLUMNS, "start", "end", "state", "passage"],
    )


def _remove_duplicate_spans(text: str, word_ranges: np.ndarray) -> tuple:
    code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
    is_whitespace = (code_points == 0x20) | (
        (code_points >= 0x09) & (code_points <= 0x0D)
    )
    starts, ends = (
        np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]).reshape(-1, 2).T
    )
    if not len(word_ranges):
        return len(starts), 0, 0, [], text
    states = np.full(len(starts), UNIQUE)
    for state, first, stop in sorted(word_ranges.tolist()):
        states[first:stop] = state
    bounds = run_bounds(states)
    spans, output_parts, cursor = [], [], 0
    for first, stop, state in zip(bounds, bounds[1:], states[bounds[:-1]]):
        if state != UNIQUE:
            spans.append((starts[first], ends[stop - 1], state == REMOVED))
        if state == REMOVED:
            output_parts.append(text[cursor : starts[first]])
            cursor = starts[stop] if stop < len(starts) else len(text)
    counts = np.count_nonzero(states != UNIQUE), np.count_nonzero(states == REMOVED)
    return len(starts), *counts, spans, "".join(output_parts) + text[cursor:]
