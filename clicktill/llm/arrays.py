"""NumPy and Arrow helpers for ragged arrays, shared by executor-side code."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges into parallel arrays of range indices and values."""
    range_ids = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_ids,
        np.arange(len(range_ids))
        + (starts - lengths_to_offsets(lengths)[:-1])[range_ids],
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def chunk_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split items into slices of about ``target_size``. An oversized item gets its own slice."""
    is_chunk_start = run_start_mask(lengths_to_offsets(sizes)[:-1] // target_size) | (
        sizes > target_size
    )
    return [
        slice(*bounds)
        for bounds in pairwise([*np.flatnonzero(is_chunk_start).tolist(), len(sizes)])
    ]


def lists_by_row(row_indices: np.ndarray, values: pa.Array, row_count: int) -> pa.Array:
    """Group values into one list per row. ``row_indices`` must be sorted in ascending order."""
    offsets = np.searchsorted(row_indices, np.arange(row_count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
