"""Vector bin packing of the examples in one partition."""

from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tracklake.llm.kernels.arrays import (
    Ragged,
    to_list_array,
    lengths_to_offsets,
    split_batches,
)
from tracklake.llm.kernels.tokens import TOKEN_ID_DTYPE, Encoder

_SEQUENCES_PER_BATCH = 256


class Chunk(NamedTuple):
    """A contiguous slice of an example's token ids and loss mask."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray
    loss: np.ndarray

    def demand(self) -> tuple[int, int, int]:
        """Return the capacity this chunk uses as (tokens, segments, loss tokens)."""
        return len(self.ids), 1, int(np.count_nonzero(self.loss))


def examples(
    encoder: Encoder, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[Chunk]:
    """Tokenize each row's `turns` into one chunk and append an end token.

    The end token inherits the loss flag of the last turn.
    """
    for batch in split_batches(batches):
        turns = batch["turns"].flatten()
        tokens = encoder.encode(turns.field("text"))
        turn_mask = turns.field("bears_loss").to_numpy(zero_copy_only=False)
        turn_offsets = lengths_to_offsets(batch["turns"].value_lengths().to_numpy())
        doc_offsets = tokens.offsets[turn_offsets]
        lengths = np.diff(doc_offsets) + 1
        ids = Ragged(np.insert(tokens.values, doc_offsets[1:], end_id), lengths)
        end_token_mask = turn_mask[turn_offsets[1:] - 1]
        token_mask = np.repeat(turn_mask, tokens.lengths)
        loss_masks = Ragged(
            np.insert(token_mask, doc_offsets[1:], end_token_mask), lengths
        )
        for doc_id, token_ids, loss_mask in zip(
            batch["doc_id"].to_pylist(), ids, loss_masks
        ):
            yield Chunk(doc_id, 0, len(token_ids), token_ids, loss_mask)


def split_example(
    example: Chunk, max_tokens: int, max_loss_tokens: int
) -> Iterator[Chunk]:
    """Split an example into the fewest chunks that each fit in a sequence."""
    start = 0
    while start < example.doc_tokens:
        loss_mask = example.loss[start : start + max_tokens]
        if np.count_nonzero(loss_mask) > max_loss_tokens:
            loss_mask = loss_mask[: np.flatnonzero(loss_mask)[max_loss_tokens]]
        ids = example.ids[start : start + len(loss_mask)]
        yield example._replace(
            start=start, ids=ids.astype(TOKEN_ID_DTYPE), loss=loss_mask.copy()
        )
        start += len(loss_mask)


def pack_by_dot_product(
    demands: np.ndarray, capacity: np.ndarray
) -> Iterator[list[int]]:
    """Yield the row indices of `demands` assigned to each bin.

    Each bin is filled greedily: among the items that fit, pick the one whose demand has the largest
    dot product with the remaining capacity, both normalised by total capacity (Panigrahy et al.,
    "Heuristics for Vector Bin Packing", 2011). Ties go to the earlier item.
    """
    pending = np.array(demands.T, float, order="C")
    scaled = pending / capacity[:, None] ** 2
    num_pending = len(demands)
    while num_pending:
        free_capacity = capacity.astype(float)
        indices = []
        while (fits := (pending <= free_capacity[:, None]).all(axis=0)).any():
            best = int(np.argmax((free_capacity @ scaled) * fits))
            indices.append(best)
            free_capacity -= demands[best]
            pending[:, best] = np.inf
        num_pending -= len(indices)
        yield indices


def pack_chunks(
    chunks: Iterator[Chunk], capacity: np.ndarray, buffer_size: int
) -> Iterator[list[Chunk]]:
    """Pack chunks one buffer at a time, carrying each buffer's last bin over to be repacked."""
    buffer: list[Chunk] = []
    while new_chunks := list(islice(chunks, buffer_size)):
        buffer += new_chunks
        bins = pack_by_dot_product(
            np.array([chunk.demand() for chunk in buffer]), capacity
        )
        *full_bins, buffer = [[buffer[index] for index in indices] for indices in bins]
        yield from full_bins
    if buffer:
        yield buffer


def to_batches(
    sequences: Iterator[list[Chunk]], first_id: int
) -> Iterator[pa.RecordBatch]:
    """Yield record batches with one row per sequence, numbered from `first_id`."""
    while group := list(islice(sequences, _SEQUENCES_PER_BATCH)):
        chunks = [chunk for sequence in group for chunk in sequence]
        counts = [len(sequence) for sequence in group]
        lengths, _, loss_counts = np.array([chunk.demand() for chunk in chunks]).T
        sequence_starts = lengths_to_offsets(counts)[:-1]
        offsets = lengths_to_offsets(lengths)[:-1]
        segments = {
            "doc_id": pa.array([chunk.doc_id for chunk in chunks], pa.int64()),
            "start": [chunk.start for chunk in chunks],
            "length": lengths,
            "doc_tokens": [chunk.doc_tokens for chunk in chunks],
            "offset": offsets - np.repeat(offsets[sequence_starts], counts),
            "loss_tokens": loss_counts,
        }
        yield pa.record_batch(
            {
                "sequence_id": first_id + np.arange(len(group)),
                "n_tokens": np.add.reduceat(lengths, sequence_starts),
                "n_loss_tokens": np.add.reduceat(loss_counts, sequence_starts),
                "segments": to_list_array(
                    pa.record_batch(segments).to_struct_array(), counts
                ),
                "ids": [
                    b"".join(chunk.ids for chunk in sequence) for sequence in group
                ],
                "loss_mask": [
                    b"".join(chunk.loss for chunk in sequence) for sequence in group
                ],
            }
        )
        first_id += len(group)
