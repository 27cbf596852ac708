"""Exact quantiles for groups of any size. Spark's built-in exact percentiles hold each group in one task's memory."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, when

from pricewright.operators.running import OrderedGroups, split_hot_keys, sum_measure
from pricewright.sources.scratch import stage


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return one row per group and one column per quantile, linearly interpolated between non-null values."""
    return histogram_quantiles(
        stage(df.groupBy(*keys, value_col).count(), "histogram"),
        keys,
        value_col,
        quantiles,
    )


def histogram_quantiles(
    histogram_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute exact quantiles from a materialized histogram with one ``count`` per group and distinct value."""
    (window,) = split_hot_keys(histogram_df, OrderedGroups(keys, [value_col]))
    n_below, n_equal = col("_below"), col("count")
    ranked_df = window.preceding(histogram_df, {"_below": sum_measure(n_equal)})
    ranked_df = window.following(
        ranked_df, {"_above": sum_measure(n_equal)}, source=histogram_df
    )
    last_rank = n_below + n_equal + col("_above") - 1

    def get_value_at(rank: Column) -> Column:
        return F.max(
            when((n_below <= rank) & (rank < n_below + n_equal), col(value_col))
        )

    def compute_quantile(q: float) -> Column:
        rank = last_rank * q
        lower = get_value_at(floor(rank))
        upper = get_value_at(ceil(rank))
        return lower + (upper - lower) * F.max(rank - floor(rank))

    return ranked_df.groupBy(*keys).agg(
        *[compute_quantile(q).alias(name) for name, q in quantiles.items()]
    )
