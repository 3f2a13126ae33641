"""Index arithmetic for ragged arrays: variable-length runs stored contiguously in one flat array."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last run."""
    return np.concatenate([np.zeros(1, np.int64), np.cumsum(lengths, dtype=np.int64)])


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the run that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask that marks the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted union of half-open spans. Adjacent spans are merged unless a boundary separates them."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_span = run_start_mask(np.searchsorted(boundaries, starts, "right"))
    is_new_span[1:] |= starts[1:] > max_ends[:-1]
    return starts[is_new_span], max_ends[np.roll(is_new_span, -1)]


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per run."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack each run into one Arrow binary value, which Spark can transfer without per-element processing."""
    raw_bytes = values.tobytes()
    offsets = lengths_to_offsets(lengths) * (len(raw_bytes) // max(len(values), 1))
    binary_array = pa.Array.from_buffers(
        pa.large_binary(),
        len(lengths),
        [None, pa.py_buffer(offsets), pa.py_buffer(raw_bytes)],
    )
    return binary_array.cast(pa.binary())


def from_binary_array(
    binary_array: pa.Array | pa.ChunkedArray, dtype: np.dtype | type
) -> np.ndarray:
    """Unpack the runs packed by :func:`to_binary_array` into one flat array."""
    return np.frombuffer(b"".join(binary_array.to_pylist()), dtype)
