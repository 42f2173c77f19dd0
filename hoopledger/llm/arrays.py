"""Vectorized NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST_MULTIPLIER, _SECOND_MULTIPLIER = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64)
    mixed += _GOLDEN
    mixed ^= mixed >> 30
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(prefix_hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Combine the hash of each sequence prefix with the hash of its next element."""
    return mix64(prefix_hashes) ^ next_hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the run lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run, given the run lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs in which every column is constant."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def run_sums(
    values: np.ndarray, lengths: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum each run along the first axis. Empty runs sum to zero."""
    sums = np.zeros((len(lengths), *values.shape[1:]), dtype or values.dtype)
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][non_empty], dtype=sums.dtype
    )
    return sums


def lookup_sorted(
    sorted_keys: np.ndarray, query_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``query_keys`` that are present, and their indices in ``sorted_keys``."""
    indices = np.searchsorted(sorted_keys, query_keys)
    present = indices < len(sorted_keys)
    present[present] = sorted_keys[indices[present]] == query_keys[present]
    return present, indices[present]


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack each run into one binary value. Spark copies binary as raw bytes but handles arrays element by element."""
    byte_offsets = (np.asarray(offsets) * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(byte_offsets) - 1, buffers)


def unpack(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string column without nulls into a flat array and per-row element counts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty(0, dtype), np.empty(0, np.int64)
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data[offsets[0] : offsets[-1]], dtype),
        np.diff(offsets) // np.dtype(dtype).itemsize,
    )


def text_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Return consecutive slices of about ``max_bytes`` to bound task memory. Individual texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    offsets = run_offsets(lengths_to_offsets(sizes)[:-1] // max_bytes).tolist()
    return map(slice, offsets[:-1], offsets[1:])


def python_strings(texts: pa.Array) -> list[str]:
    """Convert to Python strings, mapping nulls to empty strings and invalid UTF-8 to replacement characters."""
    return [
        raw.decode(errors="replace")
        for raw in texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    ]


def sanitize_utf8(texts: pa.Array) -> pa.Array:
    """Like ``python_strings``, but return an Arrow array. Spark accepts invalid UTF-8; Arrow's functions do not."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        return pa.array(python_strings(texts), pa.string())
    return texts.fill_null("")


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.int32)
