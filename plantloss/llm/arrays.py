"""NumPy views of Arrow columns, and helpers for ragged arrays stored as flat values with offsets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each flat value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment, returning 0 for empty segments. Unsigned sums wrap on overflow."""
    nonempty = np.flatnonzero(np.diff(offsets))
    nonempty_sums = np.add.reduceat(values, offsets[nonempty])
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), nonempty_sums.dtype)
    sums[nonempty] = nonempty_sums
    return sums


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit integers with full avalanche."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def unpack(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype | type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Convert a string or binary column to flat ``dtype`` values and offsets. Nulls become empty segments."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if len(column) == 0:
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column with one segment's bytes per row. This is the inverse of ``unpack``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
