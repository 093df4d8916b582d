"""NumPy helpers for ragged arrays: many short lists stored contiguously in one flat array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to unsigned 64-bit values with the bijective SplitMix64 mixer."""
    mixed = values.astype(np.uint64, copy=False) + GOLDEN_RATIO_64
    mixed ^= mixed >> 30
    mixed *= _FIRST
    mixed ^= mixed >> 27
    mixed *= _SECOND
    mixed ^= mixed >> 31
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the end offset of the last list."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list, given the list sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `[start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_runs(
    first_column: np.ndarray, *other_columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of runs of consecutive rows that are equal in all given columns."""
    is_boundary = np.ones(len(first_column) + 1, bool)
    np.not_equal(first_column[1:], first_column[:-1], out=is_boundary[1:-1])
    for column in other_columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    bounds = is_boundary.nonzero()[0]
    return bounds[:-1], bounds[1:] - bounds[:-1]


def reduce_lists(
    operation: np.ufunc, values: np.ndarray, offsets: np.ndarray, empty: float
) -> np.ndarray:
    """Reduce each list with `operation`, using `empty` as the result for empty lists."""
    is_nonempty = offsets[1:] > offsets[:-1]
    result = np.full(len(is_nonempty), empty, values.dtype)
    result[is_nonempty] = operation.reduceat(values, offsets[:-1][is_nonempty])
    return result


def chunk_ranges(offsets: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive `(start, stop)` list ranges of at most `max_size` elements. A longer list is its own chunk."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield start, stop
        start = stop


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def from_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array. Null lists are treated as empty."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = column.value_lengths().fill_null(0).to_numpy()
    return column.flatten().to_numpy(zero_copy_only=False), sizes_to_offsets(sizes)
