"""N-gram sets, MinHash LSH banding, and exact Jaccard verification of a tile's candidate pairs."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tracklake.llm.kernels.arrays import Ragged, run_bounds, split_batches
from tracklake.llm.kernels.words import TokenizedTexts, combine_hashes

_NGRAMS_PER_BATCH = 4096


def ngram_sets(texts: pa.Array, n: int) -> Ragged:
    """Return the sorted, deduplicated hashes of each text's lowercased word n-grams."""
    hashes = TokenizedTexts(pc.utf8_lower(texts)).ngram_hashes(n)
    for row in hashes:
        row.sort()
    is_boundary = np.zeros(len(hashes.values) + 1, bool)
    is_boundary[run_bounds(hashes.values)] = is_boundary[hashes.offsets] = True
    bounds = np.flatnonzero(is_boundary)
    return Ragged(
        hashes.values[bounds[:-1]], np.diff(np.searchsorted(bounds, hashes.offsets))
    )


def band_hashes(sets: Ragged, multipliers: np.ndarray) -> Ragged:
    """Compute one hash per LSH band for each non-empty set. `multipliers` has shape (bands, rows).

    Set elements are already hashed, so an odd multiplier is sufficient as a permutation.
    """
    elements = sets.values.astype(np.uint32)
    starts = sets.offsets[:-1][sets.lengths > 0]
    bands = [
        combine_hashes(
            [np.full(len(starts), band_idx, np.uint64)]
            + [
                np.minimum.reduceat(elements * multiplier, starts)
                for multiplier in band
            ]
        )
        for band_idx, band in enumerate(multipliers)
    ]
    return Ragged(
        np.column_stack(bands).ravel().view(np.int64), (sets.lengths > 0) * len(bands)
    )


def sign(
    n: int, multipliers: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace `text` with the `set_digest`, `set_size` and `bands` of its n-gram set."""
    for batch in split_batches(batches):
        sets = ngram_sets(batch["text"], n)
        yield (
            batch.drop_columns("text")
            .append_column(
                "set_digest", pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary())
            )
            .append_column("set_size", pa.array(sets.lengths))
            .append_column("bands", band_hashes(sets, multipliers).to_arrow())
        )


def with_sets(n: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace `text` with `ngrams`, its full set of n-gram hashes."""
    for batch in split_batches(batches):
        sets = ngram_sets(batch["text"], n)
        int64_sets = Ragged(sets.values.view(np.int64), sets.lengths)
        yield batch.drop_columns("text").append_column("ngrams", int64_sets.to_arrow())


def tile_pairs(threshold: float, tile: pa.Table) -> pa.Table:
    """Return a tile's near-duplicate pairs (`left_id < right_id`) and `jaccard` similarities."""
    left, right, similarity = _verify_candidates(threshold, tile)
    ids = np.sort(tile["doc_id"].to_numpy()[np.stack([left, right])], axis=0)
    return pa.table({"left_id": ids[0], "right_id": ids[1], "jaccard": similarity})


def tile_links(threshold: float, tile: pa.Table) -> pa.Table:
    """Find the connected components of a tile, returning one row per set that has a match.

    `links` counts the matching documents and `lowest` is the minimum id in the set's component.
    """
    left, right, _ = _verify_candidates(threshold, tile)
    src = np.concatenate([left, right])
    dst = np.concatenate([right, left])
    ids = tile["doc_id"].to_numpy()
    degrees = np.zeros(len(ids), np.int64)
    np.add.at(degrees, src, tile["copies"].to_numpy()[dst])
    component_ids = ids.copy()
    while (component_ids[left] != component_ids[right]).any():
        np.minimum.at(component_ids, src, component_ids[dst])
    return pa.table({"doc_id": ids, "links": degrees, "lowest": component_ids}).filter(
        degrees > 0
    )


def _verify_candidates(
    threshold: float, tile: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices and Jaccard similarity of candidate pairs that meet the threshold."""
    left, right = _find_candidate_pairs(tile)
    if not len(left):
        return left, right, np.zeros(0)
    candidate_rows, inverse = np.unique(
        np.concatenate([left, right]), return_inverse=True
    )
    sets = Ragged.from_arrow(tile["ngrams"])
    intersection = _intersection_sizes(sets.take(candidate_rows))[
        tuple(inverse.reshape(2, -1))
    ]
    similarity = intersection / (
        sets.lengths[left] + sets.lengths[right] - intersection
    )
    is_match = similarity >= threshold
    return left[is_match], right[is_match], similarity[is_match]


def _find_candidate_pairs(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs whose first shared LSH bucket is in this tile, so each is counted once."""
    bands = Ragged.from_arrow(tile["bands"]).values.reshape(tile.num_rows, -1)
    tile_bands = Ragged.from_arrow(tile["led_bands"])
    is_tile_band = np.zeros(bands.shape, bool)
    is_tile_band[tile_bands.owners(), tile_bands.values] = True
    low = tile["low_block"][0].as_py()
    high = tile["high_block"][0].as_py()
    rows, columns = (
        np.flatnonzero(tile["block"].to_numpy() == block) for block in (low, high)
    )
    collisions = bands[rows, None, :] == bands[None, columns, :]
    is_candidate = (
        collisions.any(axis=2) & is_tile_band[rows[:, None], collisions.argmax(axis=2)]
    )
    left, right = np.nonzero(np.triu(is_candidate, 1) if low == high else is_candidate)
    return rows[left], columns[right]


def _intersection_sizes(sets: Ragged) -> np.ndarray:
    """Compute intersection sizes between different sets by multiplying incidence matrices."""
    order = np.argsort(sets.values)
    postings = Ragged(sets.owners()[order], np.diff(run_bounds(sets.values[order])))
    shared_ngrams = np.flatnonzero(postings.lengths > 1)
    sizes = np.zeros((len(sets), len(sets)))
    for start in range(0, len(shared_ngrams), _NGRAMS_PER_BATCH):
        chunk = postings.take(shared_ngrams[start : start + _NGRAMS_PER_BATCH])
        incidence = np.zeros((len(sets), len(chunk)), np.float32)
        incidence[chunk.values, chunk.owners()] = 1
        sizes += incidence @ incidence.T
    return sizes
