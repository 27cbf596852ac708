"""Suffix array construction for a single block of bytes using two-stage sorting (Itoh and Tanaka, 1999).

Suffixes are sorted by their first ``depth`` bytes, which is sufficient to find repeats of that length.
"""

from __future__ import annotations

import numpy as np

from pricewright.llm.support import arrays


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix start positions, sorted by the first ``depth`` bytes of each suffix. ``data`` must not be empty."""
    run_offsets = arrays.run_offsets(arrays.is_run_start(data))
    run_bytes = data[run_offsets[:-1]]
    is_s_type = np.repeat(
        np.append(run_bytes[:-1] < run_bytes[1:], False), np.diff(run_offsets)
    )
    return _induced_sort(
        data, is_s_type, _sort_by_prefix(data, np.flatnonzero(is_s_type), depth)
    )


def build_lcp_array(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix and the previous entry, capped at ``depth`` bytes."""
    uint64_windows = arrays.sliding_uint64(data, padding=depth).copy()
    lcp = np.zeros(len(suffixes), np.int64)
    matching_indices = np.arange(1, len(suffixes))
    for offset in range(0, depth, 8):
        diff_bits = (
            uint64_windows[suffixes[matching_indices] + offset]
            ^ uint64_windows[suffixes[matching_indices - 1] + offset]
        )
        trailing_zero_bits = np.bitwise_count((diff_bits - 1) & ~diff_bits)
        lcp[matching_indices] += trailing_zero_bits >> 3
        matching_indices = matching_indices[diff_bits == 0]
    min_suffix_lengths = len(data) - np.maximum(suffixes, np.roll(suffixes, 1))
    return np.minimum(lcp, np.minimum(min_suffix_lengths, depth))


def _sort_by_prefix(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by their leading bytes, then repeatedly break ties with as many more bytes as fit in a sort key."""
    uint64_windows = arrays.sliding_uint64(data, padding=depth).copy().byteswap()
    tied_indices = np.arange(len(suffixes))
    group_ids = np.zeros(len(suffixes), np.uint64)
    offset = 0
    while len(tied_indices) and offset < depth:
        n_bytes = (64 - int(group_ids[-1]).bit_length()) // 8
        tied_suffixes = suffixes[tied_indices]
        keys = (
            group_ids << 8 * n_bytes
            | uint64_windows[tied_suffixes + offset] >> 64 - 8 * n_bytes
        )
        order = np.argsort(keys)
        suffixes[tied_indices] = tied_suffixes[order]
        is_start = arrays.is_run_start(keys[order])
        still_tied = arrays.is_in_multirow_run(is_start)
        tied_indices = tied_indices[still_tied]
        group_ids = np.cumsum(is_start[still_tied], dtype=np.uint64)
        offset += n_bytes
    return suffixes


def _induced_sort(
    data: np.ndarray, is_s_type: np.ndarray, sorted_s_suffixes: np.ndarray
) -> np.ndarray:
    """Induce the order of L-type suffixes from the sorted S-type suffixes by scanning buckets left to right.

    A suffix is S-type if it is smaller than its successor in the text, and L-type if it is larger. L-type suffixes
    fill the front of the bucket for their first byte, ordered by their successors, which the scan always visits first.
    """
    bucket_offsets = arrays.lengths_to_offsets(np.bincount(data, minlength=256))
    cumulative_l_counts = np.cumsum(np.bincount(data[~is_s_type], minlength=256))
    suffixes = np.empty(len(data), np.int64)
    suffixes[
        np.arange(len(sorted_s_suffixes)) + cumulative_l_counts[data[sorted_s_suffixes]]
    ] = sorted_s_suffixes
    bucket_heads = bucket_offsets[:-1].copy()

    def place_predecessors(successors: np.ndarray) -> None:
        l_suffixes = successors[(successors > 0) & ~is_s_type[successors - 1]] - 1
        counts = np.bincount(data[l_suffixes], minlength=256)
        suffixes[arrays.concat_ranges(bucket_heads, counts)] = l_suffixes[
            np.argsort(data[l_suffixes], kind="stable")
        ]
        bucket_heads[:] += counts

    place_predecessors(np.array([len(data)]))
    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        scan_start = bucket_offsets[byte]
        while scan_start < bucket_offsets[byte + 1]:
            scan_end = (
                bucket_heads[byte]
                if scan_start < bucket_heads[byte]
                else bucket_offsets[byte + 1]
            )
            place_predecessors(suffixes[scan_start:scan_end])
            scan_start = scan_end
    return suffixes
