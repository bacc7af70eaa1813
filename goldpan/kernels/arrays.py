"""Conversion and indexing helpers for Arrow list arrays and NumPy arrays."""

from collections.abc import Iterator
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def flatten(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list column into parallel arrays of row indices and elements."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return (
        np.repeat(np.arange(len(lengths)), lengths),
        pc.list_flatten(lists).to_numpy(),
    )


def spans(starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand the given spans into parallel arrays of span indices and the positions they cover."""
    span_idx = np.repeat(np.arange(len(starts)), lengths)
    return (
        span_idx,
        np.arange(len(span_idx)) + (starts + lengths - np.cumsum(lengths))[span_idx],
    )


def runs(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Split ``costs`` into consecutive slices that each sum to less than ``budget``, excluding their last element."""
    starts = np.flatnonzero(np.diff((np.cumsum(costs) - costs) // budget, prepend=-1))
    return starmap(slice, pairwise([*starts.tolist(), len(costs)]))


def find(sorted_values: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``keys`` found in the ascending ``sorted_values``, and their positions in it."""
    positions = np.minimum(np.searchsorted(sorted_values, keys), len(sorted_values) - 1)
    matches = np.flatnonzero(sorted_values[positions] == keys)
    return matches, positions[matches]


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )
