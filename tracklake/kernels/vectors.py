"""Matrix conversion and linear algebra helpers for vector columns."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_ROWS_PER_BATCH = 4096
_TRANSPOSE_BLOCK_ROWS = 256


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one vector per row."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def row_slices(num_rows: int, batch_size: int = _ROWS_PER_BATCH) -> Iterator[slice]:
    """Yield slices covering `num_rows` rows, small enough that copies fit in the CPU cache."""
    return (
        slice(start, start + batch_size) for start in range(0, num_rows, batch_size)
    )


def blocked_transpose(matrix: np.ndarray) -> np.ndarray:
    """Return a transposed copy, built in blocks that fit in the CPU cache."""
    result = np.empty(matrix.shape[::-1], matrix.dtype)
    for block in row_slices(len(matrix), _TRANSPOSE_BLOCK_ROWS):
        result[:, block] = matrix[block].T
    return result


def squared_norms(points: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return (points * points).sum(axis=1)


def left_factor(points: np.ndarray) -> np.ndarray:
    """Augment points so that `left_factor(a) @ right_factor(b).T` gives pairwise squared distances.

    Matrix multiplication is much faster than pairwise subtraction, but its rounding error scales
    with the squared norms.
    """
    return np.column_stack([points, np.ones(len(points)), squared_norms(points)])


def right_factor(points: np.ndarray) -> np.ndarray:
    """Build the right operand of the squared-distance product. See `left_factor`."""
    return np.column_stack([-2 * points, squared_norms(points), np.ones(len(points))])
