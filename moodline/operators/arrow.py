"""Convert list columns between Arrow and NumPy within a task, without creating a Python object per value."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def as_matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Convert numeric lists of length ``width`` to a matrix with one row per list."""
    return lists.flatten().to_numpy().reshape(len(lists), width)


def as_ragged_lists(lengths: np.ndarray, values: pa.Array) -> pa.Array:
    """Split the values into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def as_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    return as_ragged_lists(
        np.full(len(matrix), matrix.shape[1]), pa.array(matrix.ravel())
    )


def slice_by_bytes(values: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Yield all values in order as zero-copy slices. Only a single-value slice may exceed ``max_bytes``."""
    if len(values) < 2 or values.nbytes <= max_bytes:
        yield values
    else:
        middle = len(values) // 2
        yield from slice_by_bytes(values[:middle], max_bytes)
        yield from slice_by_bytes(values[middle:], max_bytes)
