"""Find duplicate windows in a corpus without shuffling its text.

An occurrence is a small fixed-size record. Records for the same task are packed into one binary value and
transposed into byte planes, so that shuffle compression reduces them to little more than their hashes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import array, octet_length

from pricewright.llm.support import arrays
from pricewright.llm.support.rows import slice_batches

# ``name`` and ``check`` identify the content shared by ``width`` windows at offset ``start`` of document ``key``.
OCCURRENCE_DTYPE = np.dtype(
    [
        ("name", "<u8"),
        ("check", "<u4"),
        ("key", "<i8"),
        ("start", "<u4"),
        ("width", "u1"),
        ("passed", "?"),
    ]
)
PACKED_SCHEMA = "group long, records binary"
SPAN_LIST_TYPE = "array<struct<start: bigint, end: bigint>>"

# Approximate group size. A task holds one group in memory at a time.
RECORDS_PER_GROUP = 300_000


def make_occurrences(**fields: np.ndarray | int) -> np.ndarray:
    """Build occurrence records from the given fields. Omitted fields default to zero."""
    records = np.zeros(len(fields["key"]), OCCURRENCE_DTYPE)
    for name, values in fields.items():
        records[name] = values
    return records


def pack(records: np.ndarray, partition_keys: np.ndarray, n_groups: int) -> pa.Table:
    """Hash-partition records by ``partition_keys`` and serialize each group into one row."""
    groups = (arrays.mix64(partition_keys) % n_groups).astype(
        np.min_scalar_type(n_groups)
    )
    order = np.argsort(groups, kind="stable")
    record_bytes = (
        records.view(np.uint8)
        .reshape(-1, OCCURRENCE_DTYPE.itemsize)
        .take(order, axis=0)
    )
    groups = groups[order]
    offsets = arrays.run_offsets(arrays.is_run_start(groups))
    byte_planes = pa.array(
        [
            record_bytes[start:end].T.tobytes()
            for start, end in pairwise(offsets.tolist())
        ],
        pa.binary(),
    )
    return pa.table(
        {"group": groups[offsets[:-1]].astype(np.int64), "records": byte_planes}
    )


def unpack(packed: pa.Table) -> np.ndarray:
    """Deserialize packed rows into a single array of occurrence records."""
    chunks = list(map(arrays.flat_bytes, packed["records"].chunks))
    record_size = OCCURRENCE_DTYPE.itemsize
    chunk_offsets = arrays.lengths_to_offsets(
        [len(data) for data, _ in chunks]
    ).tolist()
    record_bytes = np.empty(chunk_offsets[-1], np.uint8)
    for base, (data, offsets) in zip(chunk_offsets, chunks):
        for start, end in pairwise(offsets.tolist()):
            record_bytes[base + start : base + end].reshape(-1, record_size)[:] = (
                data[start:end].reshape(record_size, -1).T
            )
    return record_bytes.view(OCCURRENCE_DTYPE)


def total_bytes(df: DataFrame, column: str) -> int:
    """Return the total size in bytes of a string or binary column."""
    return df.agg(F.sum(octet_length(column))).first()[0] or 0


def count_records(packed: DataFrame) -> int:
    return total_bytes(packed, "records") // OCCURRENCE_DTYPE.itemsize


def choose_group_count(
    df: DataFrame, total_size: float, group_size: int = RECORDS_PER_GROUP
) -> int:
    """Return a group count large enough to keep each group within ``group_size`` and use every core."""
    return max(
        math.ceil(total_size / group_size),
        df.sparkSession.sparkContext.defaultParallelism,
    )


def repartition_and_group(
    df: DataFrame, n_groups: int, groups_per_task: int = 3
) -> GroupedData:
    """Repartition and group by ``group``, scaling the partition count with the number of groups."""
    return df.repartition(
        choose_group_count(df, n_groups, groups_per_task), "group"
    ).groupBy("group")


@dataclass(frozen=True)
class DuplicateFilter:
    """Selects occurrences whose content also appears earlier or, with ``keep_first``, anywhere else.

    Duplicates within a batch are flagged map-side and partitioned by document. This limits skew: however
    frequent a window is, the task that checks it receives only one record of it per batch.
    """

    n_groups: int
    keep_first: bool

    def from_texts(
        self, texts: DataFrame, extract: Callable[[np.ndarray, pa.Array], np.ndarray]
    ) -> DataFrame:
        """Filter the occurrences that ``extract`` builds from ``key`` and ``text``. The result is grouped by document."""

        def emit_occurrences(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches, "text", 2 << 20):
                yield from self._send(
                    extract(batch["key"].to_numpy(), batch["text"])
                ).to_batches()

        # A record's partition depends on its batch, so sort to ensure a retried task forms the same batches.
        return self._judge(
            texts.sortWithinPartitions("key").mapInArrow(
                emit_occurrences, PACKED_SCHEMA
            )
        )

    def from_records(
        self, packed: GroupedData, extract: Callable[[np.ndarray], np.ndarray]
    ) -> DataFrame:
        """Filter the occurrences that ``extract`` builds from each group of records. The result is grouped by document."""
        return self._judge(
            packed.applyInArrow(
                lambda group: self._send(extract(unpack(group))), PACKED_SCHEMA
            )
        )

    def _send(self, records: np.ndarray) -> pa.Table:
        is_duplicate = self._mark(records)
        return pack(
            records,
            np.where(is_duplicate, records["key"].astype(np.uint64), records["name"]),
            self.n_groups,
        )

    def _judge(self, packed: DataFrame) -> DataFrame:
        def filter_group(group):
            records = unpack(group)
            self._mark(records)
            selected = records[records["passed"]]
            return pack(selected, selected["key"], self.n_groups)

        return repartition_and_group(packed, self.n_groups).applyInArrow(
            filter_group, PACKED_SCHEMA
        )

    def _mark(self, records: np.ndarray) -> np.ndarray:
        """Set ``passed`` in place based on these records alone, and return a mask of duplicates of earlier records."""
        order = np.argsort(records["name"])
        order = order[
            arrays.is_in_multirow_run(arrays.is_run_start(records["name"][order]))
        ]
        hashes = records["name"][order]
        checksums = records["check"][order]
        if not np.array_equal(
            arrays.is_run_start(hashes), arrays.is_run_start(hashes, checksums)
        ):
            order = order[np.lexsort((checksums, hashes))]
        candidates = records.take(order)
        is_start = arrays.is_run_start(candidates["name"], candidates["check"])
        run_starts = np.flatnonzero(is_start)
        run_idx = np.cumsum(is_start) - 1
        in_first_document = (
            candidates["key"]
            == np.minimum.reduceat(candidates["key"], run_starts)[run_idx]
        )
        starts = np.where(
            in_first_document, candidates["start"], np.iinfo(np.uint32).max
        )
        is_duplicate = np.zeros(len(records), bool)
        is_duplicate[order] = starts != np.minimum.reduceat(starts, run_starts)[run_idx]
        records["passed"][
            (
                order[arrays.is_in_multirow_run(is_start)]
                if self.keep_first
                else is_duplicate
            )
        ] = True
        return is_duplicate


def encode_positions(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct document keys and each record's position, encoded as ``doc_idx << 32 | start``."""
    keys, doc_idx = np.unique(records["key"], return_inverse=True)
    return keys, doc_idx.astype(np.int64) << 32 | records["start"]


def build_span_lists(
    keys: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Table:
    """Merge ranges of encoded positions into maximal ``removed_spans``, with one row per document.

    Both ``starts`` and ``ends`` must be sorted in ascending order.
    """
    is_start = np.ones(len(starts), bool)
    is_start[1:] = starts[1:] > ends[:-1]
    starts = starts[is_start]
    ends = ends[np.roll(is_start, -1)]
    offsets = arrays.run_offsets(arrays.is_run_start(starts >> 32))
    spans = pa.StructArray.from_arrays(
        [starts & 0xFFFFFFFF, ends & 0xFFFFFFFF], ["start", "end"]
    )
    return pa.table(
        {
            "key": keys[starts[offsets[:-1]] >> 32],
            "removed_spans": arrays.to_list_array(spans, offsets),
        }
    )


def empty_span_list() -> Column:
    return array().cast(SPAN_LIST_TYPE)
