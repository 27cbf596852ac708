"""Word-level substring deduplication using prefix doubling.

A window can repeat only if both of its halves do. Short windows are therefore filtered first, and only adjacent
repeated windows are merged into a window of twice the length, identified by combining their hashes (Karp, Miller
and Rosenberg, 1972). Only the first level reads the text; later levels process the remaining candidates.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from pricewright.llm.support import arrays
from pricewright.llm.support import occurrences as occ
from pricewright.llm.support.rows import (
    KeyedRows,
    materialize_with_cleanup,
    with_computed_columns,
)
from pricewright.llm.support.words import Words
from pricewright.sources.scratch import RollingStage, stage

# Used to size the first shuffle, before word counts are available.
_AVG_BYTES_PER_WORD = 6


def remove_repeated_words(
    docs: DataFrame,
    min_words: int = 20,
    seed_words: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every word covered by a window of ``min_words`` words that also occurs earlier in the corpus.

    Occurrences are ordered by document id, then by start position, and are matched against the original input.
    The window length starts at no more than ``seed_words`` and doubles until no candidates remain or it reaches
    ``min_words``, since longer repeats cover no additional words. Words are compared by 64-bit seed window hashes.

    Returns each row with the deduplicated ``text``, ``removed_spans`` (ranges of word positions), ``n_words`` and
    ``n_removed``. Whitespace between retained words is unchanged. Null texts stay null and have no words; long
    texts are not truncated. Rows with duplicate or null ids are treated as separate documents, as in ``KeyedRows``.
    Empty input returns no rows. Other columns are preserved unless an output column of the same name overwrites them.
    """
    if min(min_words, seed_words) < 1:
        raise ValueError("A window needs at least one word")
    lengths = [min_words]
    while lengths[0] > seed_words:
        lengths.insert(0, (lengths[0] + 1) // 2)
    keyed_docs = KeyedRows(docs, id_column)

    def merge_windows_into_spans(table):
        keys, positions = occ.encode_positions(occ.unpack(table))
        positions.sort()
        return occ.build_span_lists(keys, positions, positions + min_words)

    def find_spans() -> DataFrame:
        *_, (_, grouped_repeats) = _iter_repeats_by_length(
            keyed_docs.select(text=text_column), lengths, later_only_at=min_words
        )
        return grouped_repeats.applyInArrow(
            merge_windows_into_spans, f"key long, removed_spans {occ.SPAN_LIST_TYPE}"
        )

    annotated_df = keyed_docs.attach(
        materialize_with_cleanup(docs.sparkSession, "word-spans", find_spans),
        removed_spans=occ.empty_span_list(),
    )
    schema = f"`{text_column}` string, n_words long, n_removed long"
    return with_computed_columns(
        annotated_df, [text_column, "removed_spans"], _remove_word_spans, schema
    )


def find_longest_repeats(
    docs: DataFrame,
    seed_words: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``repeat_words``, the length of each document's longest window that also occurs elsewhere.

    The window length starts at ``seed_words`` and doubles until no candidates remain. Use the result to see which
    documents a given ``min_words`` would affect. The value is 0 for texts with no repeated seed window, including
    null or empty texts.
    """
    keyed_docs = KeyedRows(docs, id_column)

    def get_distinct_keys(table):
        return pa.table({"key": np.unique(occ.unpack(table)["key"])})

    def find_lengths() -> DataFrame:
        levels = _iter_repeats_by_length(
            keyed_docs.select(text=text_column),
            (seed_words << level for level in count()),
        )
        level_dfs = [
            stage(
                grouped_repeats.applyInArrow(get_distinct_keys, "key long"),
                "repeating-documents",
            ).withColumn("words", lit(length))
            for length, grouped_repeats in levels
        ]
        return (
            reduce(DataFrame.union, level_dfs)
            .groupBy("key")
            .agg(F.max("words").alias("repeat_words"))
        )

    return keyed_docs.attach(
        materialize_with_cleanup(docs.sparkSession, "repeat-lengths", find_lengths),
        repeat_words=lit(0),
    )


def _iter_repeats_by_length(
    texts: DataFrame, lengths: Iterable[int], later_only_at: int | None = None
) -> Iterator[tuple[int, GroupedData]]:
    """Yield each length with its repeated windows, grouped by document. Stop after the first length with no repeats.

    Each level is only valid until the iterator advances.
    """
    n_candidates = occ.total_bytes(texts, "text") / _AVG_BYTES_PER_WORD
    rolling_stage = RollingStage("repeats")
    grouped_repeats = None
    prev_length = 0
    for length in lengths:
        duplicate_filter = occ.DuplicateFilter(
            occ.choose_group_count(texts, n_candidates),
            keep_first=length != later_only_at,
        )
        if grouped_repeats is None:
            repeats_df = duplicate_filter.from_texts(
                texts, partial(_build_seed_windows, length=length)
            )
        else:
            repeats_df = duplicate_filter.from_records(
                grouped_repeats, partial(_extend_windows, step=length - prev_length)
            )
        repeats_df = rolling_stage.advance(repeats_df)
        grouped_repeats = occ.repartition_and_group(
            repeats_df, duplicate_filter.n_groups
        )
        prev_length = length
        yield length, grouped_repeats
        n_candidates = occ.count_records(repeats_df)
        if not n_candidates:
            return


def _build_seed_windows(keys: np.ndarray, texts: pa.Array, length: int) -> np.ndarray:
    row_indices, starts, hashes = Words.of(texts).windows(length)
    return occ.make_occurrences(name=hashes, key=keys[row_indices], start=starts)


def _extend_windows(windows: np.ndarray, step: int) -> np.ndarray:
    """Merge each window with the candidate that starts ``step`` words later, dropping windows that have none."""
    _, positions = occ.encode_positions(windows)
    order = np.argsort(positions)
    positions = positions[order]
    right_indices = np.minimum(
        np.searchsorted(positions, positions + step), len(positions) - 1
    )
    has_match = positions[right_indices] == positions + step
    left_windows = windows.take(order[has_match])
    right_hashes = windows["name"][order[right_indices[has_match]]]
    hashes = arrays.chain_hashes(arrays.mix64(left_windows["name"]), right_hashes)
    return occ.make_occurrences(
        name=hashes,
        check=left_windows["name"] >> 32,
        key=left_windows["key"],
        start=left_windows["start"],
    )


def _remove_word_spans(
    texts: pa.Array, span_lists: pa.Array
) -> tuple[list, np.ndarray, list[int]]:
    words = Words.of(texts)
    output_texts = texts.cast(pa.large_binary()).to_pylist()
    n_removed = [0] * len(texts)
    for row, spans in enumerate(span_lists.to_pylist()):
        if not spans:
            continue
        word_slice = slice(*words.offsets[row : row + 2])
        byte_offset = words.byte_offsets[row]
        # Remove each word with its leading whitespace, so the separator after a removed span is preserved.
        word_boundaries = np.concatenate([[0], words.ends[word_slice] - byte_offset])
        bounds = [
            0,
            *[
                word_boundaries[span[field]]
                for span in spans
                for field in ("start", "end")
            ],
            None,
        ]
        remaining = b"".join(
            output_texts[row][start:end]
            for start, end in zip(bounds[::2], bounds[1::2])
        )
        output_texts[row] = remaining if spans[0]["start"] else remaining.lstrip()
        n_removed[row] = sum(span["end"] - span["start"] for span in spans)
    return output_texts, words.counts, n_removed
