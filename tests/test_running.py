"""Check running aggregates and quantiles over groups split across partitions against Python reference results."""

from __future__ import annotations

import random
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    greatest,
    lit,
    spark_partition_id,
    when,
)

from pricewright.operators.quantiles import exact_quantiles
from pricewright.operators.running import (
    MAX_SLICES,
    OrderedGroups,
    highest,
    lowest,
    add_row_numbers,
    split_hot_keys,
    sum_measure,
)
from pricewright.sources.tables import create_small_dataframe

ROW = st.tuples(
    st.sampled_from(["a", "b", None]), st.integers(0, 3), st.none() | st.integers(-9, 9)
)
ROWS = st.lists(ROW, min_size=1, max_size=30)


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(drawn=ROWS, rng=st.randoms(use_true_random=True))
def test_running_aggregates_are_independent_of_split_points(spark, drawn, rng):
    rows = [
        (key, timestamp, row_id, value)
        for row_id, (key, timestamp, value) in enumerate(drawn)
    ]
    df = create_small_dataframe(
        spark, rows, "key string, moment int, id int, value int"
    )
    positions = sorted(
        row[0]
        for row in df.select(
            OrderedGroups(["key"], ["moment", "id"]).position()
        ).collect()
    )
    groups = OrderedGroups(
        ["key"],
        ["moment", "id"],
        [position for position in positions if rng.random() < 0.4],
    )
    value = col("value")
    result_df = groups.preceding(df, {"sum": sum_measure(value), "max": highest(value)})
    result_df = groups.following(result_df, {"min": lowest(value)}, source=df)

    def compute_expected_row(row: tuple) -> tuple:
        group_rows = [
            other for other in rows if other[0] == row[0] and other[3] is not None
        ]
        preceding = [other[3] for other in group_rows if other[1:3] < row[1:3]]
        following = [other[3] for other in group_rows if other[1:3] > row[1:3]]
        return (
            *row,
            sum(preceding),
            max(preceding, default=None),
            min(following, default=None),
        )

    assert sorted(map(tuple, result_df.collect()), key=lambda row: row[2]) == list(
        map(compute_expected_row, rows)
    )


def test_splits_only_hot_key_and_balances_partitions_despite_tied_timestamps(spark):
    df = spark.range(60_000).select(
        "id", greatest("id", lit(20_000)).alias("key"), lit(0).alias("moment")
    )
    (groups,) = split_hot_keys(df, OrderedGroups(["key"], ["moment", "id"]))
    assert len({split_point[0] for split_point in groups.cuts}) == 1

    # The hot key must be split even when the input is already partitioned by key.
    counts_df = groups.preceding(df.repartition(8, "key"), {"n": sum_measure(lit(1))})
    partition_stats = (
        counts_df.groupBy(spark_partition_id())
        .agg(count("*").alias("rows"), F.max("n").alias("n"))
        .collect()
    )
    assert max(stats.n for stats in partition_stats) == 20_000
    assert (
        max(stats.rows for stats in partition_stats) < 1.6 * 60_000 / groups.partitions
    )


def test_rows_are_assigned_correctly_at_max_slices(spark):
    df = spark.range(2 * MAX_SLICES).selectExpr("id", "id div 1000 AS key")
    unsplit_groups = OrderedGroups(["key"], ["id"])
    split_points = sorted(
        row[0] for row in df.select(unsplit_groups.position()).collect()
    )[2::2]
    groups = replace(unsplit_groups, cuts=split_points, partitions=8)
    assert groups.with_slice(df).where("_slice = 12345").count() == 2
    result_df = groups.following(
        groups.preceding(df, {"before": sum_measure(lit(1))}),
        {"last": highest(col("id"))},
    )
    assert (
        result_df.where(
            f"before != id % 1000 OR last != least(1000 * key + 999, {2 * MAX_SLICES - 1})"
        ).count()
        == 0
    )


def test_global_row_numbers_are_consecutive(spark):
    numbered_df = add_row_numbers(
        spark.range(5_000).withColumn("reverse", -col("id")), [], ["reverse"], "row_no"
    )
    assert sorted((row.row_no, row.id) for row in numbered_df.collect()) == list(
        enumerate(reversed(range(5_000)))
    )


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(5)
    uniform_values = [rng.random() for _ in range(2_000)]
    groups = {
        "spread": uniform_values,
        "tied": [1.0] * 99 + [7.0],
        "two": [500.0, 601.0],
        None: [3.0],
    }
    probabilities = {"least": 0.0, "median": 0.5, "p99": 0.99, "most": 1.0}
    df = create_small_dataframe(
        spark,
        [(key, value) for key in groups for value in groups[key]],
        "key string, value double",
    )
    result = {
        row.key: row[1:]
        for row in exact_quantiles(df, ["key"], "value", probabilities).collect()
    }
    assert result == {
        key: pytest.approx(np.quantile(groups[key], list(probabilities.values())))
        for key in groups
    }


@pytest.mark.parametrize("n_rows", [40_000_000, 240_000_000])
def test_partition_count_scales_with_row_count(spark, n_rows):
    (groups,) = split_hot_keys(
        spark.range(10), OrderedGroups([], ["id"]), n_rows=n_rows
    )
    assert n_rows / groups.partitions <= 500_000


def test_running_aggregates_exclude_tied_timestamps_across_slices(spark):
    timestamp = when(col("id").between(1_000, 3_999), 150).otherwise(
        floor(col("id") / 7)
    )
    df = spark.range(6_000).select(
        "id", (col("id") % 2).alias("key"), timestamp.alias("instant")
    )
    (groups,) = split_hot_keys(
        df, OrderedGroups(["key"], ["instant", "id"], by_instant=True)
    )
    assert (
        groups.with_slice(df)
        .groupBy("key", "_slice")
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 1_200
    )

    counts_df = groups.following(
        groups.preceding(df, {"before": sum_measure(lit(1))}),
        {"after": sum_measure(lit(1))},
        df,
    )
    for _, group_pdf in counts_df.toArrow().to_pandas().groupby("key"):
        assert list(group_pdf.before) == list(group_pdf.instant.rank(method="min") - 1)
        assert list(group_pdf.after) == list(
            3_000 - group_pdf.instant.rank(method="max")
        )
