"""Ragged arrays: variable-length lists stored in one flat array."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Bytes of text to process per batch. Intermediate arrays are roughly 20 times this size.
SLICE_BYTES = 2**21


class Ragged:
    """A ragged array whose rows have the given `lengths` and are stored contiguously in `values`."""

    def __init__(self, values: np.ndarray, lengths: np.ndarray):
        self.values = values
        self.lengths = lengths
        self.offsets = lengths_to_offsets(lengths)

    @classmethod
    def from_arrow(cls, lists: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build from an Arrow column of numeric lists. Null lists become empty rows."""
        if isinstance(lists, pa.ChunkedArray):
            lists = lists.combine_chunks()
        return cls(
            lists.flatten().to_numpy(), lists.value_lengths().fill_null(0).to_numpy()
        )

    def __len__(self) -> int:
        return len(self.lengths)

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select the rows at `indices`, in the given order."""
        lengths = self.lengths[indices]
        return Ragged(self.values[ranges(self.offsets[indices], lengths)], lengths)

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array."""
        return to_list_array(pa.array(self.values), self.lengths)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, then the end offset of the last."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]]))


def to_list_array(values: pa.Array, lengths: Iterable[int]) -> pa.ListArray:
    """Group consecutive values into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches until each is at most `SLICE_BYTES` or contains a single row."""
    for batch in batches:
        if batch.num_rows > 1 and batch.nbytes > SLICE_BYTES:
            midpoint = batch.num_rows // 2
            yield from split_batches([batch.slice(0, midpoint), batch.slice(midpoint)])
        elif batch.num_rows:
            yield batch
