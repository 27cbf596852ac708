"""Approximate aggregates from mergeable sketches, for ledgers where exact results would need a full shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from pricewright.functions.calendar import month_start
from pricewright.operators.ranking import is_merchandise
from pricewright.rules import LARGE_ORDER_UNITS, PAIR_KEYS

MEDIAN_ACCURACY = 1_000  # The relative rank error is at most 1 / MEDIAN_ACCURACY.
DISTINCT_LOG_BUCKETS = (
    15  # A relative standard error of about 0.6%, at roughly 16 kB per sketch.
)


def estimate_large_order_medians(
    labelled: DataFrame, large_order_units: float = LARGE_ORDER_UNITS
) -> DataFrame:
    """Estimate the median large-order quantity per product and overall."""
    large_orders = labelled.where(col("quantity") >= large_order_units)
    median = percentile_approx("quantity", 0.5, MEDIAN_ACCURACY)
    return (
        large_orders.where(col("stockcode").isNotNull())
        .groupBy("stockcode")
        .agg(count("*").alias("n_large"), median.alias("large_median"))
        .withColumn("global_large_median", large_orders.agg(median).scalar())
    )


def estimate_search_space(clean: DataFrame) -> DataFrame:
    """Estimate cumulative distinct counts of customers, products and traded pairs by month, excluding postage."""
    # Customer ids contain no spaces, so a space separator keeps the concatenated pair key unique.
    key_columns = {
        "customers": col("customer_id"),
        "products": col("stockcode"),
        "pairs": concat_ws(" ", *PAIR_KEYS),
    }
    monthly_sketches = (
        clean.where(is_merchandise())
        .groupBy(month_start(col("invoicedate")).alias("trade_month"))
        .agg(
            count("*").alias("n_lines"),
            *[
                hll_sketch_agg(column, DISTINCT_LOG_BUCKETS).alias(name)
                for name, column in key_columns.items()
            ],
        )
    )
    # An unpartitioned window is safe here: there is one row per month, regardless of ledger size.
    window = Window.orderBy("trade_month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return monthly_sketches.select(
        "trade_month",
        "n_lines",
        hll_sketch_estimate("pairs").alias("month_pairs"),
        *[
            hll_sketch_estimate(hll_union_agg(name).over(window)).alias(
                f"{name}_to_date"
            )
            for name in key_columns
        ],
    )
