"""Per-task kernels for histogram-based regression tree training.

The moments of a set of rows are the row count, label sum and sum of squared labels. A histogram is
an array indexed by moment, node, feature and bin.

Accumulating rows into bins is the expensive step, so features are bundled: each row is added to one
cell of the bundle's joint histogram, and the per-feature sums are recovered as its marginals.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tracklake.kernels.bootstrap import Substreams, draws_by_seed
from tracklake.kernels.vectors import row_slices, blocked_transpose

# A tree is an array of nodes in level order. Rows go to `child`, or to `child` + 1 if their bin for
# `feature` is greater than `cut`. A node with no `gain` is a leaf. If a node has a `slot`, its rows
# are aggregated at that index in the next histogram.
NODE = np.dtype(
    [(name, "i4") for name in ("feature", "cut", "child", "slot")]
    + [("gain", "f8"), ("moments", "f8", 3)]
)
NO_SLOT = -1

# Maps each feature in a bundle to its bin count.
FeatureBundle = dict[int, int]

_ROWS_PER_BLOCK = 131_072

# If packed moments would overflow an int64, batches with more rows than this are split in half.
_MIN_ROWS_TO_HALVE = 16_384

# For integer labels up to this magnitude, a block's moments are exact as both integers and doubles.
_MAX_INTEGER_LABEL = 2**15


def compute_bin_edges(
    values: np.ndarray, expected_size: float, num_bins: int
) -> np.ndarray:
    """Return midpoints that split a sample into approximately equal-frequency bins.

    The number of zeros is inferred as `expected_size` minus the number of nonzero values.
    """
    distinct, counts = np.unique(values[values != 0], return_counts=True)
    if (num_zeros := expected_size - counts.sum()) > np.finfo(
        float
    ).eps * counts.sum() * 100:
        idx = np.searchsorted(distinct, 0)
        distinct = np.insert(distinct, idx, 0)
        counts = np.insert(1.0 * counts, idx, num_zeros)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) < num_bins:
        return midpoints
    edges = []
    target = expected_size / num_bins
    cumulative = np.cumsum(counts).tolist()
    for midpoint, current_count, next_count in zip(
        midpoints, cumulative, cumulative[1:]
    ):
        if abs(current_count - target) < abs(next_count - target):
            edges.append(midpoint)
            target += expected_size / num_bins
    return np.array(edges)


def max_bin_count(edges: Sequence[np.ndarray]) -> int:
    """Return the maximum bin count across all features."""
    return max(map(len, edges)) + 1


def plan_bundles(
    edges: Sequence[np.ndarray], rows: int, slots: int
) -> list[FeatureBundle]:
    """Bundle features for partitions of `rows` rows, capping cells to limit marginalization cost.

    About a quarter of a block's rows reach a slot, and a cell costs half as much as a row.
    """
    max_cells = min(rows, _ROWS_PER_BLOCK) // (2 * slots)
    bundles = []
    for feature, feature_edges in enumerate(edges):
        if (
            not bundles
            or math.prod(bundles[-1].values()) * (len(feature_edges) + 1) >= max_cells
        ):
            bundles.append({})
        bundles[-1][feature] = len(feature_edges) + 1
    return bundles


def pack(
    edges: Sequence[np.ndarray],
    trees: int,
    substreams: Substreams,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pack rows of features, `label` and `seed` into blocks, with one seed per source partition.

    Each block has the binary columns `labels`, `bins` (by feature) and bootstrap `draws` (by tree).
    """
    bin_dtype = np.min_scalar_type(max_bin_count(edges))
    buffers = {}
    for batch in batches:
        bins = np.array([*map(np.searchsorted, edges, batch.columns)], bin_dtype)
        labels, seeds = batch["label"].to_numpy(), batch["seed"].to_numpy()
        for seed in np.unique(seeds).tolist():
            mask = seeds == seed
            buffers.setdefault(seed, []).append(
                (labels[mask], bins.compress(mask, axis=1))
            )
    counts = {
        seed: trees * sum(len(labels) for labels, _ in buffers[seed])
        for seed in buffers
    }
    for seed, draws in zip(counts, draws_by_seed(counts, substreams)):
        labels, bins = map(np.hstack, zip(*buffers.pop(seed)))
        for chunk in row_slices(len(labels), _ROWS_PER_BLOCK):
            draws_by_tree = blocked_transpose(draws.reshape(-1, trees)[chunk])
            block = {
                "labels": labels[chunk],
                "bins": bins[:, chunk],
                "draws": draws_by_tree,
            }
            yield pa.record_batch(
                {name: [values.tobytes()] for name, values in block.items()}
            )


def partition_histograms(
    trees: Mapping[int, np.ndarray],
    depth: int,
    num_bins: int,
    blocks: Iterable[Sequence[bytes]],
    bundles: Sequence[FeatureBundle] = (),
) -> Iterable[tuple[int, np.ndarray]]:
    """Compute each tree's histogram over a partition of blocks, with `num_bins` bins per feature.

    `bundles` is used only for integer labels, since only their sums are order-independent.
    """
    totals = {}
    for block in blocks:
        labels, bins, draws = map(
            np.frombuffer, block, (float, np.min_scalar_type(num_bins), "u1")
        )
        bins, draws = bins.reshape(-1, len(labels)), draws.reshape(-1, len(labels))
        split_masks = np.stack(
            [np.packbits(bins > cut, axis=1) for cut in range(num_bins)], axis=1
        )
        unbundled = [{feature: num_bins} for feature in range(len(bins))]
        if (
            labels == labels.round().clip(-_MAX_INTEGER_LABEL, _MAX_INTEGER_LABEL)
        ).all():
            aggregate = _integer_moments
            cells = _Cells.of(bins, num_bins, bundles or unbundled)
            labels = labels.astype(np.int32)
        else:
            aggregate = _moments
            cells = _Cells.of(bins, num_bins, unbundled)
        for tree_id, nodes in trees.items():
            rows, slots = _assign_rows_to_slots(
                nodes, depth, split_masks, draws[tree_id]
            )
            sample = (
                rows,
                slots,
                _take_rows(draws[tree_id], rows),
                _take_rows(labels, rows),
            )
            histogram = aggregate(cells, int(nodes["slot"].max()) + 1, *sample)
            totals[tree_id] = np.add(
                histogram, totals.get(tree_id, 0), out=totals.get(tree_id)
            )
    return totals.items()


class _Cells(NamedTuple):
    """The joint histogram cell index of each row in a block, per feature bundle."""

    bundles: Sequence[FeatureBundle]
    codes: Sequence[np.ndarray]
    width: int

    @classmethod
    def of(
        cls, bins: np.ndarray, num_bins: int, bundles: Sequence[FeatureBundle]
    ) -> "_Cells":
        """Encode each row's bins as flat cell indices, with the first feature most significant."""
        codes = []
        for bundle in bundles:
            cell_indices = np.ravel_multi_index(bins[[*bundle]], [*bundle.values()])
            codes.append(
                cell_indices.astype(np.min_scalar_type(math.prod(bundle.values())))
            )
        return cls(bundles, codes, num_bins)

    def sums(
        self, size: int, rows: np.ndarray, slots: np.ndarray, *terms: np.ndarray
    ) -> np.ndarray:
        """Sum `terms` over `rows` into `size` slots, indexed by term, slot, feature and bin."""
        dtype = terms[0].dtype
        num_features = sum(map(len, self.bundles))
        sums = np.zeros((len(terms), size, num_features, self.width), dtype)
        for bundle, codes in zip(self.bundles, self.codes):
            num_cells = math.prod(bundle.values())
            indices = slots.astype(np.min_scalar_type(size * num_cells)) * num_cells
            indices += _take_rows(codes, rows)
            joint = _sum_by_index(indices.astype(np.intp), size * num_cells, terms)
            *leading, (last_feature, last_count) = bundle.items()
            for feature, count in leading:
                joint = joint.reshape(len(terms), size, count, -1)
                sums[:, :, feature, :count] = np.einsum("tsab->tsa", joint)
                joint = np.einsum("tsab->tsb", joint)
            sums[:, :, last_feature, :last_count] = joint.reshape(
                len(terms), size, last_count
            )
        return sums


def _sum_by_index(
    indices: np.ndarray, size: int, terms: Sequence[np.ndarray]
) -> np.ndarray:
    """Sum each term by index. `bincount` is faster than `add.at` but only accumulates doubles."""
    if terms[0].dtype == float:
        return np.array([np.bincount(indices, term, size) for term in terms])
    sums = np.zeros((len(terms), size), terms[0].dtype)
    for term_sums, term in zip(sums, terms):
        np.add.at(term_sums, indices, term)
    return sums


def _assign_rows_to_slots(
    nodes: np.ndarray, depth: int, split_masks: np.ndarray, draws: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and slots of the sampled rows that reach a node with a slot.

    Row sets are bitmaps, so a split routes many rows at once. For each feature and cut,
    `split_masks` marks the rows whose bin is above that cut.
    """
    node_records = nodes[["feature", "cut", "child", "slot", "gain"]].tolist()
    bit_planes = np.zeros(
        ((int(nodes["slot"].max()) + 1).bit_length(), split_masks.shape[2]), np.uint8
    )
    indexed_planes = [*enumerate(bit_planes)]
    stack = [(0, depth, np.packbits(draws > 0))]
    while stack:
        node, depth_left, row_mask = stack.pop()
        feature, cut, child, slot, gain = node_records[node]
        if depth_left and gain > 0:
            right_mask = row_mask & split_masks[feature, cut]
            row_mask ^= right_mask
            stack += (child, depth_left - 1, row_mask), (
                child + 1,
                depth_left - 1,
                right_mask,
            )
        elif slot != NO_SLOT:
            for bit, plane in indexed_planes:
                if slot + 1 & 1 << bit:
                    plane |= row_mask
    slot_codes = np.zeros(len(draws), np.min_scalar_type(2 ** len(bit_planes) - 1))
    for plane in bit_planes[::-1]:
        slot_codes += slot_codes
        slot_codes += np.unpackbits(plane, count=len(slot_codes))
    rows = np.flatnonzero(slot_codes > 0)
    return rows, _take_rows(slot_codes, rows) - 1


def _take_rows(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Select `rows`, which must be in range. NumPy's wrap mode is faster than bounds checking."""
    return values.take(rows, mode="wrap")


def _moments(
    cells: _Cells,
    size: int,
    rows: np.ndarray,
    slots: np.ndarray,
    weights: np.ndarray,
    labels: np.ndarray,
) -> np.ndarray:
    """Compute the histogram of weighted rows across `size` slots."""
    weights = weights.astype(float)
    return cells.sums(
        size, rows, slots, weights, weights * labels, weights * labels * labels
    )


def _integer_moments(cells: _Cells, size: int, *sample: np.ndarray) -> np.ndarray:
    """Compute `_moments` for integer labels in one exact sum, if all three pack into an int64."""
    rows, slots, weights, labels = sample
    counts, deviations = weights.astype(np.int64), labels.astype(np.int64)
    deviations -= (center := int(deviations.sum()) // max(len(rows), 1))
    totals = counts * deviations
    squares = totals * deviations
    count_bits, square_bits, total_bits = (
        int(x.sum()).bit_length() for x in (counts, squares, abs(totals))
    )
    if count_bits + square_bits + total_bits > 63:
        if len(rows) <= _MIN_ROWS_TO_HALVE:
            return _moments(cells, size, *sample)
        halves = zip(*(np.array_split(values, 2) for values in sample))
        return sum(_integer_moments(cells, size, *half) for half in halves)
    [packed] = cells.sums(
        size, rows, slots, (totals << square_bits | squares) << count_bits | counts
    )
    counts, packed = packed & (2**count_bits - 1), packed >> count_bits
    squares, totals = packed & (2**square_bits - 1), packed >> square_bits
    uncentered = totals + center * counts
    return np.array(
        [counts, uncentered, squares + center * (totals + uncentered)], float
    )


def grow(
    nodes: np.ndarray, parent_histogram: np.ndarray | None, slot_histogram: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split the deepest level's nodes to maximize variance reduction. Ties go to the first split.

    Returns the tree and the histogram of the nodes that were split. Only the smaller child of each
    gets a slot, since its sibling's histogram is derived by subtraction from the parent's.
    """
    nodes, histogram = nodes.copy(), slot_histogram
    if parent_histogram is not None:
        histogram = np.repeat(parent_histogram - slot_histogram, 2, axis=1)
        histogram[:, nodes["slot"][-histogram.shape[1] :] != NO_SLOT] = slot_histogram
    level = nodes[-histogram.shape[1] :]
    left = histogram.cumsum(axis=3).reshape(*histogram.shape[:2], -1)
    total = left[:, :, -1:]
    right = total - left
    gains = variance(total) - left[0] / total[0].clip(1) * variance(left)
    gains -= right[0] / total[0].clip(1) * variance(right)
    gains[
        (left[0] == 0) | (right[0] == 0) | (variance(total) < np.finfo(float).eps)
    ] = 0

    best = gains.argmax(axis=1)
    level["feature"], level["cut"] = np.divmod(best, histogram.shape[3])
    level["gain"], level["moments"], level["slot"] = (
        gains.max(axis=1),
        total[:, :, 0].T,
        NO_SLOT,
    )
    split = np.flatnonzero(level["gain"] > 0)
    pair_ids = np.arange(len(split))
    children = np.zeros((len(split), 2), NODE)
    level["child"][split] = len(nodes) + 2 * pair_ids
    children["moments"] = np.stack(
        [side[:, split, best[split]].T for side in (left, right)], 1
    )
    children["slot"] = NO_SLOT
    children["slot"][pair_ids, children["moments"][:, :, 0].argmin(axis=1)] = pair_ids
    return np.append(nodes, children), histogram[:, split]


def variance(moments: np.ndarray) -> np.ndarray:
    """Compute the label variance from moments, or 0 if the count is 0."""
    count, total, sum_squares = moments
    return (sum_squares - total * total / count.clip(1)) / count.clip(1)
