"""Result tables stored as folders of versioned Parquet writes.

A write is staged under ``_history``, which Parquet readers skip, and is committed once Spark adds its ``_SUCCESS``
marker. It then replaces the writes it supersedes. As a result, ``StoredTable`` sees either the old or the new table,
even after a crash, and external readers never see duplicate rows. Only one job may write to a table at a time.

A superseded write is deleted if this application created it. Writes from earlier runs are archived under
``_history``, with ``superseded`` in their names, and must be expired by their owner.
"""

from __future__ import annotations

import json
import math
import re
import uuid
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricewright.functions.reshaping import first_per_group
from pricewright.sources.filesystem import Location

# Compaction threshold: this many upserts, or similarly sized appends, are merged into one write to keep reads cheap.
MAX_PENDING_WRITES = 16

_WRITE_NAME_PATTERN = re.compile(
    r"write=(\d{10})-(full|append|upsert)-from(\d+)(?:-batch(\d+))?"
)

# Writes created by this application, as (table URI, write name) pairs.
_own_writes: set[tuple[str, str]] = set()


class _Write(NamedTuple):
    """A write that covers versions ``first`` through ``number``, inclusive."""

    number: int
    kind: str
    first: int
    batch_id: int | None

    @property
    def name(self) -> str:
        batch_suffix = "" if self.batch_id is None else f"-batch{self.batch_id}"
        return f"write={self.number:010d}-{self.kind}-from{self.first}{batch_suffix}"

    @property
    def tier(self) -> int:
        return int(math.log(self.number - self.first + 1.5, MAX_PENDING_WRITES))


class StoredTable:
    """A table at ``path`` that supports overwrite, append and, given ``keys``, upsert.

    Writes with a streaming ``batch_id`` are idempotent: an already committed batch is skipped. ``part`` is an integer
    partition expression that must never change for a key. It lets ``read`` prune partitions, and rows are sorted by
    ``order`` within each one. External readers get an extra ``write`` column and see upserts only after compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        part: Column | None = None,
        order: Sequence[str] = (),
    ):
        self.spark = spark
        self.location = Location(spark, path)
        self.keys = list(keys)
        self._history = self.location / "_history"
        self._part = part
        self._order = order

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._current())

    def version(self) -> int:
        """Return the table version, which increases with every change."""
        return next(iter(self._current()), _Write(0, "full", 0, None)).number

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this micro-batch is already committed, as happens when it is replayed after a restart."""
        return any(write.batch_id == batch_id for write in self._current())

    def parts_of(self, rows: DataFrame) -> Column:
        """Build a filter for ``read`` that selects the partitions ``rows`` belong to."""
        return col("part").isin(
            [part for (part,) in rows.select(self._part).distinct().collect()]
        )

    def read(self, part_filter: Column | None = None) -> DataFrame:
        """Return the current snapshot, optionally filtered on ``part``. Consume it before it is superseded."""
        writes = self._complete_writes()

        def read_writes(kinds: Sequence[str]) -> list[DataFrame]:
            folders = {
                write: folder for write, folder in writes.items() if write.kind in kinds
            }
            return [
                self._rows(loc, part_filter).withColumn("_number", lit(w.number))
                for w, loc in folders.items()
            ]

        rows = reduce(DataFrame.unionByName, read_writes(["full", "append"]))
        upserts = read_writes(["upsert"])
        if upserts:
            changes = reduce(DataFrame.unionByName, upserts)
            unchanged = rows.join(changes.select(self.keys), self.keys, "left_anti")
            latest = (
                first_per_group(changes, self.keys, desc("_number"))
                if len(upserts) > 1
                else changes
            )
            rows = latest.unionByName(unchanged)
        return rows.drop("_number")

    def latest_folder(self) -> Location:
        """Return the folder of the latest committed write."""
        return next(iter(self._complete_writes().values()))

    def replace(
        self,
        rows: DataFrame,
        batch_id: int | None = None,
        attachments: Mapping[str, DataFrame] | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and read them back. Attached tables are part of the same commit."""
        return self._rows(self._add(rows, "full", batch_id, attachments))

    def attachment(self, name: str) -> DataFrame | None:
        """Read the named table attached to the latest write, or return ``None`` if there is none."""
        folder = self.latest_folder() / f"_attached/{name}"
        return self.spark.read.parquet(folder.pattern) if folder.is_complete() else None

    def append(self, rows: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Append ``rows`` and read them back. Their keys must not already exist in the table.

        Earlier appends are compacted in tiers, so each row is rewritten only a logarithmic number of times.
        """
        appended_folder = self._add(rows, "append", batch_id)
        while True:
            candidates = dict(list(self._current().items())[1 : MAX_PENDING_WRITES + 1])
            if (
                len(candidates) < MAX_PENDING_WRITES
                or len({(write.kind, write.tier) for write in candidates}) > 1
            ):
                return self._rows(appended_folder)
            merged = reduce(DataFrame.unionByName, map(self._rows, candidates.values()))
            self._commit(
                merged.hint("rebalance"),
                max(candidates)._replace(first=min(candidates).first),
            )

    def upsert(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Insert or update by the table's non-null keys, writing only the given rows."""
        self._add(rows, "upsert" if self.exists() else "full", batch_id)
        if len(self._current()) > MAX_PENDING_WRITES:
            self.compact()

    def compact(self) -> DataFrame:
        """Merge any pending upserts, making them visible to external readers, and return the table."""
        writes = self._complete_writes()
        if any(write.kind == "upsert" for write in writes):
            self._commit(self.read(), max(writes)._replace(kind="full", first=0))
        return self.read()

    def _rows(self, folder: Location, part_filter: Column | None = None) -> DataFrame:
        if self._part is None:
            return self.spark.read.parquet(folder.pattern)
        schema = StructType.fromJson(json.loads((folder / "_schema").read_text())).add(
            "part", "integer"
        )
        rows = self.spark.read.schema(schema).parquet(folder.pattern)
        return (rows if part_filter is None else rows.where(part_filter)).drop("part")

    def _add(
        self,
        rows: DataFrame,
        kind: str,
        batch_id: int | None,
        attachments: Mapping[str, DataFrame] | None = None,
    ) -> Location:
        batch_writes = [
            write
            for write in self._current()
            if batch_id is not None and write.batch_id == batch_id
        ]
        if batch_writes:
            return self._tidy()[batch_writes[0]]
        version = max((write.number for write in self._listed()), default=0) + 1
        return self._commit(
            rows,
            _Write(version, kind, 0 if kind == "full" else version, batch_id),
            attachments,
        )

    def _commit(
        self,
        rows: DataFrame,
        write: _Write,
        attachments: Mapping[str, DataFrame] | None = None,
    ) -> Location:
        folder = self._history / write.name
        if folder.exists():
            self._tidy()
        _own_writes.add((self.location.uri, write.name))
        for name, attachment in (attachments or {}).items():
            write_with_success_marker(attachment, f"{folder.uri}/_attached/{name}")
        if self._part is None:
            write_with_success_marker(rows, folder.uri)
        else:
            (folder / "_schema").write_text(rows.schema.json())
            partitioned = rows.withColumn("part", self._part).hint("rebalance", "part")
            write_with_success_marker(
                partitioned.sortWithinPartitions("part", *self._order),
                folder.uri,
                "part",
            )
        return self._tidy()[write]

    def _tidy(self) -> dict[_Write, Location]:
        """Delete or archive superseded and incomplete writes before publishing the active non-upsert writes."""
        active = self._current()
        for write, folder in self._listed().items():
            if write not in active and (self.location.uri, write.name) in _own_writes:
                folder.remove()
            elif write not in active:
                folder.move_to(
                    self._history
                    / f"superseded-{write.number:010d}-{uuid.uuid4().hex[:8]}"
                )
        for write, folder in active.items():
            if write.kind != "upsert":
                active[write] = folder.move_to(self.location / write.name)
        return active

    def _listed(self) -> dict[_Write, Location]:
        writes = {}
        for parent in (self.location, self._history):
            for match in filter(
                None, map(_WRITE_NAME_PATTERN.fullmatch, parent.names())
            ):
                version, kind, first, batch_id = match.groups()
                writes[
                    _Write(int(version), kind, int(first), batch_id and int(batch_id))
                ] = (parent / match.string)
        return writes

    def _current(self) -> dict[_Write, Location]:
        """Return the committed writes that have not been superseded, newest first."""
        all_writes = self._listed()
        active = {}
        min_covered_version = math.inf
        for write in sorted(all_writes, key=lambda write: (-write.number, write.first)):
            if write.number < min_covered_version and all_writes[write].is_complete():
                active[write], min_covered_version = all_writes[write], write.first
        return active

    def _complete_writes(self) -> dict[_Write, Location]:
        if active := self._current():
            return active
        raise FileNotFoundError(f"No complete table at {self.location.uri}")


def write_with_success_marker(
    rows: DataFrame, folder: str, *partition_columns: str
) -> None:
    """Write Parquet files and then the ``_SUCCESS`` marker, even on a cluster that disables the marker."""
    writer = rows.write.mode("append").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
    )
    writer.parquet(folder, partitionBy=partition_columns or None)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows. It has known size statistics and needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
