"""Skew-resistant running aggregates over ordered groups.

A standard window sends a whole group to one task, and adaptive query execution cannot split it. This module
range-partitions oversized groups into consecutive slices. Each slice evaluates its own window and merges the
result with the prefix aggregate of the preceding slices. Split points come from a bounded sample and affect
only the distribution of work, never the result. They can fall between any two rows, so even a single
timestamp, or one line repeated a billion times, can be split.
"""

from __future__ import annotations

import itertools
import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    from_json,
    get,
    greatest,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

# Slices are sized to give each core several, within these bounds. The minimum is a session config.
# The maximum keeps each task's sort in memory, even when few cores are available.
MIN_SLICE_ROWS_SETTING = "spark.pricewright.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 50_000
PREFERRED_MAX_SLICE_ROWS = 250_000
SLICES_PER_CORE = 4

# The shuffle partition count is derived from the row count instead of the session's fixed setting.
SLICES_PER_PARTITION = 2
MIN_PARTITION_ROWS = 10_000

# These bound the collected sample, the split points and the broadcast prefix aggregates at any data size.
MAX_SLICES = 16_384
SAMPLES_PER_SLICE = 32


@dataclass(frozen=True)
class Measure:
    """A value column, its aggregate function, and a function that merges two partial aggregates."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def sum_measure(value: Column) -> Measure:
    """Return a sum measure that evaluates to 0 on empty input."""
    return Measure(
        value,
        F.sum,
        lambda left, right: coalesce(left, lit(0)) + coalesce(right, lit(0)),
    )


def highest(value: Column) -> Measure:
    """Return a max measure that evaluates to null if there are no non-null values."""
    return Measure(value, F.max, greatest)


def lowest(value: Column) -> Measure:
    """Return a min measure that evaluates to null if there are no non-null values."""
    return Measure(value, F.min, least)


@dataclass(frozen=True)
class OrderedGroups:
    """A window specification that groups by ``keys`` and sorts by the non-null ``order`` columns.

    ``split_hot_keys`` sets ``cuts`` (the split points) and the number of ``partitions`` for a given table. With
    ``by_instant``, the first order column must be an integer, and rows with the same value are peers that neither
    precede nor follow each other.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: Sequence[Row] = ()
    partitions: int | None = None
    by_instant: bool = False

    def position(self) -> Column:
        """Return a global sort key across all groups. Hash collisions only cause groups to share split points."""
        group_hash = xxhash64(*self.keys) if self.keys else lit(0).cast("long")
        return struct(group_hash.alias("_group"), *self.order)

    def is_split(self) -> Column:
        """Return whether a row's group has split points."""
        return self.position()["_group"].isin(sorted({cut[0] for cut in self.cuts}))

    def with_slice(self, df: DataFrame) -> DataFrame:
        """Add ``_slice``, the number of split points at or before the row, using an unrolled binary search."""
        df = df.withColumns({"_position": self.position(), "_slice": lit(0)})
        pivots_schema = ArrayType(df.schema["_position"].dataType)
        for height in reversed(range(len(self.cuts).bit_length())):
            pivots = [
                cut.asDict(recursive=True)
                for cut in self.cuts[2**height - 1 :: 2 ** (height + 1)]
            ]
            pivot_array = from_json(
                lit(json.dumps(pivots, default=lambda ts: ts.isoformat())),
                pivots_schema,
            )
            branch_bit = when(
                col("_position") >= get(pivot_array, col("_slice")), 1
            ).otherwise(0)
            df = df.withColumn("_slice", col("_slice") * 2 + branch_bit)
        # The explode blocks predicate pushdown, which would double the filter expression's size at each step.
        return df.drop("_position").withColumn("_slice", explode(array("_slice")))

    def partitioned(self, df: DataFrame) -> DataFrame:
        """Repartition by group, assigning consecutive slices of a split group to consecutive partitions."""
        if not self.cuts:
            return (
                df.repartition(self.partitions, *self.keys)
                if self.partitions and self.keys
                else df
            )
        n_partitions = (
            self.partitions if self.partitions and self.keys else len(self.cuts) + 1
        )
        first_partition = pmod(self.position()["_group"], lit(n_partitions)).cast("int")
        sliced = self.with_slice(df).withColumn(
            "_partition", first_partition + col("_slice")
        )
        return sliced.repartitionById(n_partitions, "_partition")

    def preceding(
        self,
        df: DataFrame,
        measures: Mapping[str, Measure],
        source: DataFrame | None = None,
    ) -> DataFrame:
        """Add a column for each measure, aggregated over the preceding rows in the group.

        ``source`` is an optional cheaper plan for the same rows, used to compute the prefix aggregates.
        """
        return self._running(df, measures, df if source is None else source, asc)

    def following(
        self,
        df: DataFrame,
        measures: Mapping[str, Measure],
        source: DataFrame | None = None,
    ) -> DataFrame:
        """Add a column for each measure, aggregated over the following rows in the group."""
        return self._running(df, measures, df if source is None else source, desc)

    def _running(
        self,
        df: DataFrame,
        measures: Mapping[str, Measure],
        source: DataFrame,
        direction: Callable[[str], Column],
    ) -> DataFrame:
        def build_preceding_window(keys: Sequence[str], order: Sequence[str]) -> Window:
            if self.by_instant:
                range_window = Window.partitionBy(*keys).orderBy(direction(order[0]))
                return range_window.rangeBetween(Window.unboundedPreceding, -1)
            row_window = Window.partitionBy(*keys).orderBy(*map(direction, order))
            return row_window.rowsBetween(Window.unboundedPreceding, -1)

        if not self.cuts:
            window = build_preceding_window(self.keys, self.order)
            return self.partitioned(df).withColumns(
                {
                    name: m.merge(m.aggregate(m.value).over(window), lit(None))
                    for name, m in measures.items()
                }
            )

        slice_keys = [*self.keys, "_slice"]
        slice_start = F.min(self.order[0]) if self.by_instant else col("_slice")
        prefix_window = build_preceding_window(self.keys, ["_start"])
        prefix_columns = [
            m.aggregate(col(name)).over(prefix_window).alias(name)
            for name, m in measures.items()
        ]
        prefix_aggregates = (
            self.with_slice(source.where(self.is_split()))
            .groupBy(*slice_keys)
            .agg(
                slice_start.alias("_start"),
                *[m.aggregate(m.value).alias(name) for name, m in measures.items()],
            )
            .select(
                struct(*slice_keys).alias("_piece"),
                struct(*prefix_columns).alias("_carried"),
            )
        )
        window = build_preceding_window([*slice_keys, "_partition"], self.order)
        merged_columns = {
            name: m.merge(m.aggregate(m.value).over(window), col("_carried")[name])
            for name, m in measures.items()
        }
        return (
            self.partitioned(df)
            .join(
                broadcast(prefix_aggregates),
                struct(*slice_keys) == col("_piece"),
                "left",
            )
            .withColumns(merged_columns)
            .drop("_slice", "_partition", "_piece", "_carried")
        )


def split_hot_keys(
    df: DataFrame, *groupings: OrderedGroups, n_rows: int | None = None
) -> list[OrderedGroups]:
    """Return the groupings with split points for each group in ``df`` that exceeds the slice size.

    Eagerly samples ``df``, and counts it unless ``n_rows`` is given, so it should be cheap to scan.
    """
    spark = df.sparkSession
    n_rows = df.count() if n_rows is None else n_rows
    cores = spark.sparkContext.defaultParallelism
    min_rows = int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)))
    slice_rows = max(
        min(n_rows / (SLICES_PER_CORE * cores), PREFERRED_MAX_SLICE_ROWS),
        min_rows,
        n_rows / MAX_SLICES,
    )
    partition_rows = SLICES_PER_PARTITION * min(slice_rows, PREFERRED_MAX_SLICE_ROWS)
    n_partitions = max(
        1, min(cores, n_rows // MIN_PARTITION_ROWS), int(n_rows / partition_rows)
    )
    if n_rows <= slice_rows:
        return [replace(grouping, partitions=n_partitions) for grouping in groupings]

    stride = int(min(SAMPLES_PER_SLICE, slice_rows))
    sample = (
        df.sample(stride / slice_rows, seed=0)
        .select([grouping.position() for grouping in groupings])
        .collect()
    )
    split_groupings = []
    for index, grouping in enumerate(groupings):
        # ``stride`` sampled rows represent one slice, so only groups with more samples than that are split.
        groups = itertools.groupby(
            sorted(row[index] for row in sample), key=lambda position: position[0]
        )
        cuts = [
            cut
            for _, positions in groups
            for cut in itertools.islice(positions, stride, None, stride)
        ]
        split_groupings.append(
            replace(
                grouping,
                cuts=_align_cuts_to_timestamps(cuts) if grouping.by_instant else cuts,
                partitions=n_partitions,
            )
        )
    return split_groupings


def _align_cuts_to_timestamps(cuts: Sequence[Row]) -> list[Row]:
    """Align split points so each slice holds all rows of its timestamps, or part of a single oversized timestamp."""
    aligned_cuts = []
    for (group_hash, timestamp), timestamp_cuts in itertools.groupby(
        cuts, key=lambda cut: cut[:2]
    ):
        timestamp_cuts = list(timestamp_cuts)
        # Nulls sort first, so these boundaries precede every row with the same timestamp.
        make_cut = Row(*timestamp_cuts[0].asDict())
        nulls = [None] * (len(timestamp_cuts[0]) - 2)
        start = make_cut(group_hash, timestamp, *nulls)
        end = make_cut(group_hash, timestamp + 1, *nulls)
        aligned_cuts += (
            [start, *timestamp_cuts, end] if len(timestamp_cuts) > 1 else [start]
        )
    return aligned_cuts


def add_row_numbers(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add consecutive zero-based row numbers within each group.

    With no keys, the whole table is one group and the output partitions are ordered by row number.
    """
    (grouping,) = split_hot_keys(df, OrderedGroups(keys, order))
    return grouping.preceding(df, {name: sum_measure(lit(1))})
