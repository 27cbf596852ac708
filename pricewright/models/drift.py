"""Feature drift of the model inputs relative to the training data."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    log,
    when,
    zip_with,
)

from pricewright.operators.running import OrderedGroups, split_hot_keys, sum_measure
from pricewright.rules import MODEL_INPUTS, PAIR_KEYS, TEST_YEAR
from pricewright.sources.scratch import stage

# Exclude the month feature, since any single month differs from the baseline by definition.
MONITORED_INPUTS = [name for name in MODEL_INPUTS if name not in (*PAIR_KEYS, "month")]
BINS = 10

# The tolerance absorbs rounding error at boundaries. The minimum share keeps the PSI finite when a bin is empty.
TOLERANCE = 1e-8
MIN_SHARE = 0.0001


def compute_input_drift(
    features_df: DataFrame, first_year: int = TEST_YEAR
) -> DataFrame:
    """Compute the population stability index (PSI) per input and month from ``first_year`` on, against all earlier rows.

    Bin edges are the exact deciles of that baseline. ``n_outside`` counts the values outside the baseline range.
    """
    values_df = features_df.select(
        "year", "month", *[col(name).cast("double") for name in MONITORED_INPUTS]
    )
    values_df = stage(values_df, "monitored-inputs").unpivot(
        ["year", "month"], MONITORED_INPUTS, "feature", "value"
    )
    value = col("value")
    is_baseline = col("year") < first_year
    bin_index = reduce(
        operator.add,
        [(value - col("cuts")[k] > TOLERANCE).cast("int") for k in range(BINS - 1)],
    )
    is_out_of_range = (value - col("highest") > TOLERANCE) | (
        col("lowest") - value > TOLERANCE
    )
    distributions_df = stage(
        values_df.join(
            broadcast(_compute_deciles(values_df.where(is_baseline))), "feature"
        )
        .withColumn("bin", bin_index)
        .groupBy(
            "feature",
            *[when(~is_baseline, col(name)).alias(name) for name in ("year", "month")],
        )
        .agg(
            count("*").alias("n_rows"),
            array(
                [_clipped_fraction(col("bin") == index) for index in range(BINS)]
            ).alias("shares"),
            count_if(is_out_of_range).alias("n_outside"),
        ),
        "input-shares",
    )
    baseline_df = distributions_df.where(isnull("year")).select(
        "feature", col("shares").alias("base_shares")
    )
    psi_terms = zip_with(
        "shares",
        "base_shares",
        lambda actual, expected: (actual - expected) * log(actual / expected),
    )
    psi = F.reduce(psi_terms, lit(0.0), lambda acc, term: acc + term).alias("psi")
    monitored_df = distributions_df.dropna(subset="year").join(baseline_df, "feature")
    return monitored_df.select("feature", "year", "month", "n_rows", psi, "n_outside")


def _clipped_fraction(condition: Column) -> Column:
    return greatest(count_if(condition) / count("*"), lit(MIN_SHARE))


def _compute_deciles(values_df: DataFrame) -> DataFrame:
    """Return one row per feature with its range and ``cuts``, the smallest values whose cumulative counts reach each decile."""
    histogram_df = stage(
        values_df.groupBy("feature", "value").count(), "input-histogram"
    )
    n_rows = (histogram_df.agg(F.sum("count")).first()[0] or 0) // len(MONITORED_INPUTS)
    (groups,) = split_hot_keys(histogram_df, OrderedGroups(["feature"], ["value"]))
    cumulative_count = col("below") + col("count")
    deciles = array(
        [
            F.min(when(cumulative_count * BINS >= k * n_rows, col("value")))
            for k in range(1, BINS)
        ]
    )
    by_feature = groups.preceding(
        histogram_df, {"below": sum_measure(col("count"))}
    ).groupBy("feature")
    return by_feature.agg(
        deciles.alias("cuts"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
    )
