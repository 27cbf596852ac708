"""Exact substring deduplication using suffix arrays over a corpus partitioned by content.

The *anchor* (minimizer) of a window is the minimum hash of its shorter substrings, so identical windows have
the same anchor. Adjacent windows usually share an anchor and form a *segment*. All segments with the same anchor
go to the same block, whose suffix array then identifies each window's first occurrence in the whole corpus.
Segments whose anchor occurs only once are never shuffled. Hashes are used only for partitioning; duplicates
are confirmed by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, struct, xxhash64

from pricewright.llm.suffix_array import build_lcp_array, build_suffix_array
from pricewright.llm.support import arrays
from pricewright.llm.support import occurrences as occ
from pricewright.llm.support.rows import (
    KeyedRows,
    materialize_with_cleanup,
    slice_batches,
    with_computed_columns,
)
from pricewright.sources.scratch import stage

# Approximate number of bytes covered by one suffix array.
BLOCK_BYTES = 1 << 18

_SEGMENTS = "anchor long, segment binary, key long, start long"
_MAX_SEGMENT_WINDOWS = 255
_WINDOWS_PER_CHUNK = 1 << 15


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 100,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_anchor_bytes: int = 2 << 20,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` UTF-8 bytes that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or at a lower offset in the same document. Substrings may
    overlap, never cross documents, and are matched against the original input. An anchor with more than
    ``max_anchor_bytes`` of distinct segments is split using longer anchors, which bounds task memory without
    changing the result.

    Each row is returned with ``removed_spans`` (maximal byte ranges), ``kept_bytes``, ``n_bytes``, ``n_removed``
    and the remaining ``text``, from which partially removed characters are also dropped. Null text stays null
    and counts as zero bytes; long texts are never truncated. Rows with duplicate or null ids are treated as
    separate documents, as in ``KeyedRows``.
    Empty input gives empty output. Other columns pass through, unless an output column of the same name replaces them.
    """
    if min_bytes < 1:
        raise ValueError("A repeat needs at least one byte")
    keyed = KeyedRows(docs, id_column)
    find_spans = partial(
        _find_duplicate_spans,
        keyed.select(text=text_column),
        min_bytes,
        max_anchor_bytes,
    )
    with_spans = keyed.attach(
        materialize_with_cleanup(docs.sparkSession, "byte-spans", find_spans),
        removed_spans=occ.empty_span_list(),
    )
    schema = f"`{text_column}` string, kept_bytes binary, n_bytes long, n_removed long"
    return with_computed_columns(
        with_spans, [text_column, "removed_spans"], _remove_byte_spans, schema
    )


def _find_duplicate_spans(
    texts: DataFrame, window: int, max_anchor_bytes: int
) -> DataFrame:
    """Return the spans to remove: windows with a repeated anchor, minus the first occurrences found by suffix arrays."""
    min_length, *longer_lengths = sorted(
        {max(1, window // 3), max(1, 2 * window // 3), window}
    )

    def extract_anchors(keys, batch):
        text_idx, start, width, anchor, recurs = _find_anchor_runs(
            *arrays.flat_bytes(batch), window, min_length
        )
        return occ.make_occurrences(
            name=anchor, key=keys[text_idx], start=start, width=width, passed=recurs
        )

    estimated_runs = 2 * occ.total_bytes(texts, "text") / (window - min_length + 2)
    dup_filter = occ.DuplicateFilter(
        occ.choose_group_count(texts, estimated_runs), keep_first=True
    )
    candidates = stage(
        dup_filter.from_texts(texts, extract_anchors), "repeated-anchors"
    )

    runs = occ.repartition_and_group(candidates, dup_filter.n_groups).applyInArrow(
        _group_runs_by_document, "key long, runs binary"
    )
    segments = _deduplicate_segments(
        texts.join(runs, "key").mapInArrow(
            partial(_extract_segments, window=window), _SEGMENTS
        )
    )
    segments = _split_skewed_anchors(segments, window, longer_lengths, max_anchor_bytes)

    n_blocks = occ.choose_group_count(
        texts, occ.total_bytes(segments, "segment"), BLOCK_BYTES
    )
    blocks = occ.repartition_and_group(
        segments.withColumn("group", pmod(xxhash64("anchor"), lit(n_blocks))),
        n_blocks,
        32,
    )
    first_occurrences = blocks.applyInArrow(
        lambda block: _find_first_occurrences(block, window, dup_filter.n_groups),
        occ.PACKED_SCHEMA,
    )
    return occ.repartition_and_group(
        candidates.union(first_occurrences), dup_filter.n_groups
    ).applyInArrow(
        lambda rows: _find_duplicate_windows(rows, window),
        f"key long, removed_spans {occ.SPAN_LIST_TYPE}",
    )


class _AnchorRuns(NamedTuple):
    """Runs of ``width`` windows sharing an anchor. ``recurs`` is set if the anchor substring repeats within the run."""

    text: np.ndarray
    start: np.ndarray
    width: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    prefix_length = min(length, 8)
    prefixes = (
        arrays.sliding_uint64(data)[: len(data) - prefix_length + 1]
        & (1 << 8 * prefix_length) - 1
    )
    return arrays.mix64(
        arrays.fold_windows(
            prefixes, length, arrays.chain_hashes, covered=prefix_length
        )
    )


def _find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window: int, length: int
) -> _AnchorRuns:
    """Group all windows of the texts into runs that share the minimum hash of their ``length``-byte substrings."""
    is_text_start, is_anchor_repeat = np.zeros((2, len(data) + 1), bool)
    is_text_start[offsets] = True
    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    prev_anchor = None
    for chunk_start in range(0, len(data) - window + 1, _WINDOWS_PER_CHUNK):
        hashes = _hash_substrings(
            data[chunk_start : chunk_start + _WINDOWS_PER_CHUNK + window - 1], length
        )
        min_hashes = arrays.fold_windows(hashes, window - length + 1, np.minimum)
        is_start = arrays.is_run_start(min_hashes)
        is_start[0], prev_anchor = min_hashes[0] != prev_anchor, min_hashes[-1]
        is_start |= is_text_start[chunk_start : chunk_start + len(min_hashes)]
        is_anchor_repeat[chunk_start : chunk_start + len(min_hashes)] = (
            hashes[window - length :] == min_hashes
        ) & ~is_start
        starts.append(chunk_start + np.flatnonzero(is_start))
        anchors.append(min_hashes[is_start])
    starts = np.concatenate(starts)
    anchors = np.concatenate(anchors)
    recurs = np.logical_or.reduceat(is_anchor_repeat, starts)
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(
        np.append(starts[1:], len(data)), offsets[text_idx + 1] - window + 1
    )

    n_parts = -(-np.maximum(ends - starts, 0) // _MAX_SEGMENT_WINDOWS)
    run_idx = np.repeat(np.arange(len(starts)), n_parts)
    starts = starts[run_idx] + _MAX_SEGMENT_WINDOWS * arrays.concat_ranges(0, n_parts)
    widths = np.minimum(ends[run_idx] - starts, _MAX_SEGMENT_WINDOWS)
    return _AnchorRuns(
        text_idx[run_idx],
        starts - offsets[text_idx[run_idx]],
        widths,
        anchors[run_idx],
        recurs[run_idx],
    )


def _group_runs_by_document(rows):
    records = occ.unpack(rows)
    records = records.take(np.argsort(records["key"]))
    offsets = arrays.run_offsets(arrays.is_run_start(records["key"]))
    runs = arrays.to_binary_array(records.view(np.uint8), offsets * records.itemsize)
    return pa.table(
        {"key": records["key"][offsets[:-1]], "runs": runs.cast(pa.binary())}
    )


def _build_segment_batch(
    data: np.ndarray, byte_starts: np.ndarray, sizes: np.ndarray, anchor, key, start
) -> pa.RecordBatch:
    content = data.tobytes()
    segments = pa.array(
        [
            content[pos : pos + size]
            for pos, size in zip(byte_starts.tolist(), sizes.tolist())
        ],
        pa.binary(),
    )
    anchor, key, start = (column.astype(np.int64) for column in (anchor, key, start))
    return pa.record_batch(
        {"anchor": anchor, "segment": segments, "key": key, "start": start}
    )


def _extract_segments(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        data, offsets = arrays.flat_bytes(batch["text"])
        run_bytes, run_offsets = arrays.flat_bytes(batch["runs"])
        runs = run_bytes.view(occ.OCCURRENCE_DTYPE)
        byte_starts = (
            offsets[arrays.parent_indices(run_offsets // runs.itemsize)] + runs["start"]
        )
        sizes = runs["width"].astype(np.int64) + window - 1
        yield _build_segment_batch(
            data, byte_starts, sizes, runs["name"], runs["key"], runs["start"]
        )


def _reanchor_segments(
    batches: Iterator[pa.RecordBatch], window: int, length: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "segment", 1 << 18):
        data, offsets = arrays.flat_bytes(batch["segment"])
        row_idx, start, width, anchor, _ = _find_anchor_runs(
            data, offsets, window, length
        )
        key = batch["key"].to_numpy()[row_idx]
        segment_start = batch["start"].to_numpy()[row_idx]
        yield _build_segment_batch(
            data,
            offsets[row_idx] + start,
            width + window - 1,
            anchor,
            key,
            segment_start + start,
        )


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Keep the earliest copy of each segment. A later copy cannot contain the first occurrence of any window."""
    earliest = segments.groupBy("anchor", "segment").agg(
        F.min(struct("key", "start")).alias("place")
    )
    return stage(earliest.select("anchor", "segment", "place.*"), "segments")


def _split_skewed_anchors(
    segments: DataFrame, window: int, anchor_lengths: list[int], max_anchor_bytes: int
) -> DataFrame:
    """Reassign the segments of skewed anchors to longer anchors. A window-length anchor has only one segment."""
    non_skewed_parts = []
    for length in anchor_lengths:
        sizes = segments.groupBy("anchor").agg(
            F.sum(octet_length("segment")).alias("size")
        )
        skewed_anchors = stage(
            sizes.where(col("size") > max_anchor_bytes).select("anchor"),
            "crowded-anchors",
        )
        if skewed_anchors.isEmpty():
            break
        non_skewed_parts.append(segments.join(skewed_anchors, "anchor", "left_anti"))
        reanchor = partial(_reanchor_segments, window=window, length=length)
        segments = _deduplicate_segments(
            segments.join(skewed_anchors, "anchor", "left_semi").mapInArrow(
                reanchor, _SEGMENTS
            )
        )
    return reduce(DataFrame.unionByName, non_skewed_parts, segments)


def _find_first_occurrences(block: pa.Table, window: int, n_groups: int) -> pa.Table:
    """Return the runs of windows in a block of segments that are the first occurrence of their content."""
    block = block.sort_by([("key", "ascending"), ("start", "ascending")])
    data, offsets = arrays.flat_bytes(block["segment"].combine_chunks())
    widths = np.diff(offsets) - window + 1
    starts = offsets[:-1] + np.arange(len(block))
    # Terminate each segment with a byte that UTF-8 never uses, so runs of identical bytes cannot span segments.
    data = np.insert(data, offsets[1:], 0xFF)
    is_window_start = np.zeros(len(data), bool)
    is_window_start[arrays.concat_ranges(starts, widths)] = True

    suffixes = build_suffix_array(data, window)
    group_starts = np.flatnonzero(build_lcp_array(data, suffixes, window) < window)
    is_first = np.zeros(len(data) + 1, bool)
    is_first[
        np.minimum.reduceat(
            np.where(is_window_start[suffixes], suffixes, len(data)), group_starts
        )
    ] = True

    boundaries = np.flatnonzero(np.diff(is_first[:-1], prepend=False, append=False))
    run_starts = boundaries[::2]
    run_ends = boundaries[1::2]
    row_idx = np.searchsorted(starts, run_starts, "right") - 1
    key = block["key"].to_numpy()[row_idx]
    start = block["start"].to_numpy()[row_idx] + run_starts - starts[row_idx]
    return occ.pack(
        occ.make_occurrences(key=key, start=start, width=run_ends - run_starts),
        key,
        n_groups,
    )


def _find_duplicate_windows(rows: pa.Table, window: int) -> pa.Table:
    """Return the spans of windows that appear in ``rows`` as candidates but not also as first occurrences."""
    runs = occ.unpack(rows)
    keys, positions = occ.encode_positions(runs)
    boundaries, counts = np.unique(
        np.concatenate([positions, positions + runs["width"]]), return_counts=True
    )
    boundaries = boundaries[counts % 2 == 1]
    return occ.build_span_lists(keys, boundaries[::2], boundaries[1::2] + window - 1)


def _remove_byte_spans(texts: pa.Array, span_lists: pa.Array) -> Iterator[tuple]:
    def remove_spans(content: bytes | None, spans: list[dict]) -> tuple:
        if content is None:
            return None, b"", 0, 0
        bounds = [
            0,
            *[span[field] for span in spans for field in ("start", "end")],
            None,
        ]
        parts = [content[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
        kept_bytes = b"".join(parts)
        return (
            "".join(part.decode(errors="ignore") for part in parts),
            kept_bytes,
            len(content),
            len(content) - len(kept_bytes),
        )

    return zip(
        *map(
            remove_spans,
            texts.cast(pa.large_binary()).to_pylist(),
            span_lists.to_pylist(),
        )
    )
