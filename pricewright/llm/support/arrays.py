"""NumPy helpers for ragged arrays: variable-length sequences stored as a flat array plus offsets."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def chain_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise into order-sensitive hashes."""
    return mix64(left) + right


def fold_windows(
    values: np.ndarray, length: int, combine: Callable, covered: int = 1
) -> np.ndarray:
    """Reduce each sliding window of ``length`` items to one value. Each input value covers ``covered`` items.

    Windows are combined pairwise and may overlap, so this takes about ``log2(length)`` passes.
    """
    while covered < length:
        step = min(covered, length - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert sequence lengths to start offsets, followed by the end offset of the last sequence."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent sequence index for each element of a flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each sequence of integers or booleans. Empty sequences sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of rows that differ from the previous row. The first row is always True."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def run_offsets(is_start: np.ndarray) -> np.ndarray:
    """Convert a mask of run starts to run offsets."""
    return np.append(np.flatnonzero(is_start), len(is_start))


def is_in_multirow_run(is_start: np.ndarray) -> np.ndarray:
    """Return a mask of rows that belong to a run of two or more rows."""
    return ~(is_start & np.roll(is_start, -1))


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of a string or binary column. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a flat array and its offsets, without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from a flat array and its offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sliding_uint64(data: np.ndarray, padding: int = 0) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, including ``padding`` trailing zero bytes."""
    padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(data) + padding, "<u8", padded, strides=(1,))


def build_byte_lookup(byte_values: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table for membership in ``byte_values``."""
    return np.isin(np.arange(256), list(byte_values))
