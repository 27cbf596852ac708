"""Pack tokenised documents into fixed-length sequences using sum-of-squares bin packing (Csirik et al., 2006).

Open sequences are counted by remaining capacity (gap). Each piece is placed to minimise the sum of the squared
counts, which keeps gap sizes varied so that later pieces are more likely to fill a sequence exactly.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from pricewright.llm.bpe import BroadcastEncoder
from pricewright.llm.support import arrays
from pricewright.llm.support.rows import (
    to_positional_columns,
    get_positional_name,
    slice_batches,
    configure_arrow_batch_size,
)


class OpenSequences:
    """Tracks the sequences in one shard that have remaining capacity."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.n_sequences = 0
        self.counts = np.zeros(capacity, np.int64)
        self._by_gap: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to a sequence and return the sequence index and offset.

        Ties resolve to the smallest gap. A new sequence is opened if no existing one has enough space.
        """
        if not 0 < length <= self.capacity:
            raise ValueError(
                f"A piece of {length} tokens does not fit a sequence of {self.capacity}"
            )
        residual_gaps = np.flatnonzero(self.counts[length:] > 0)
        if len(residual_gaps):
            cost_increase = np.where(
                residual_gaps > 0, 2 * self.counts[residual_gaps] + 1, 0
            )
            cost_decrease = 2 * self.counts[residual_gaps + length] - 1
            gap = length + int(residual_gaps[np.argmin(cost_increase - cost_decrease)])
            sequence_index = self._by_gap[gap].pop()
            self.counts[gap] -= 1
        else:
            gap = self.capacity
            sequence_index = self.n_sequences
            self.n_sequences += 1
        if gap > length:
            self._by_gap[gap - length].append(sequence_index)
            self.counts[gap - length] += 1
        return sequence_index, self.capacity - gap


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4096,
    documents_per_shard: int = 16_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise each document, append ``end_id`` and pack its pieces into sequences of ``capacity`` tokens.

    Only documents longer than ``capacity`` are split. Returns one row per piece: ``doc_id``, ``piece`` (zero-based),
    ``start`` (position in the document), ``length``, ``token_ids`` (little-endian uint32), ``sequence_id`` and
    ``offset``. Shards are packed independently, longest pieces first, so each can end with a partly filled sequence.

    A null or empty text produces one piece containing only ``end_id``. Rows with duplicate or null ids are still packed.
    Empty input returns no rows. Other input columns are dropped.
    """
    texts_df = to_positional_columns(docs).select(
        col(get_positional_name(docs.columns, id_column)).alias("doc_id"),
        col(get_positional_name(docs.columns, text_column)).alias("text"),
    )
    configure_arrow_batch_size(docs.sparkSession)
    n_shards = max(1, math.ceil(texts_df.count() / documents_per_shard))
    return _place(
        _pieces(texts_df, tokenizer_path, end_id, capacity), capacity, n_shards
    )


def _pieces(
    texts_df: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    broadcast_encoder = BroadcastEncoder(texts_df.sparkSession, tokenizer_path)
    schema = StructType.fromDDL("piece int, start long, length long, token_ids binary")

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            ids, offsets = broadcast_encoder.local().encode(batch["text"])
            ids = np.insert(ids.astype("<u4"), offsets[1:], end_id)
            doc_lengths = np.diff(offsets) + 1
            n_pieces = -(-doc_lengths // capacity)
            row_indices = np.repeat(np.arange(len(doc_lengths)), n_pieces)
            piece_indices = arrays.concat_ranges(0, n_pieces)
            piece_lengths = np.minimum(
                doc_lengths[row_indices] - piece_indices * capacity, capacity
            )
            token_ids = arrays.to_binary_array(
                ids, arrays.lengths_to_offsets(piece_lengths)
            ).cast(pa.binary())
            columns = [
                batch["doc_id"].take(row_indices),
                piece_indices.astype(np.int32),
                piece_indices * capacity,
                piece_lengths,
                token_ids,
            ]
            yield pa.record_batch(columns, names=["doc_id", *schema.names])

    return texts_df.mapInArrow(
        tokenize_and_split, StructType([texts_df.schema["doc_id"], *schema])
    )


def _place(pieces_df: DataFrame, capacity: int, n_shards: int) -> DataFrame:
    """Assign pieces to sequences, streaming each sorted shard so that its tokens are never accumulated in memory."""
    shard = pmod(xxhash64("doc_id", "piece", "token_ids"), lit(n_shards))
    # Use more partitions than shards so that few tasks process multiple shards.
    sharded_df = pieces_df.withColumn("shard", shard).repartition(4 * n_shards, "shard")
    sorted_df = sharded_df.sortWithinPartitions(
        "shard", desc("length"), "doc_id", "piece", "token_ids"
    )

    def assign_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard_id, sequences = None, None
        for batch in slice_batches(batches, "token_ids"):
            sequence_ids, offsets = [], []
            for shard_id, length in zip(
                batch["shard"].to_pylist(), batch["length"].to_pylist()
            ):
                if shard_id != current_shard_id:
                    current_shard_id = shard_id
                    sequences = OpenSequences(capacity)
                sequence_index, offset = sequences.place(length)
                sequence_ids.append(sequence_index * n_shards + shard_id)
                offsets.append(offset)
            output_batch = batch.drop_columns("shard").append_column(
                "sequence_id", pa.array(sequence_ids, pa.int64())
            )
            yield output_batch.append_column("offset", pa.array(offsets, pa.int64()))

    return sorted_df.mapInArrow(
        assign_sequences,
        StructType(
            [*pieces_df.schema, *StructType.fromDDL("sequence_id long, offset long")]
        ),
    )
