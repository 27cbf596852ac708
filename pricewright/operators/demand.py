"""Price sensitivity and order size statistics, computed directly from the feature rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    covar_pop,
    floor,
    greatest,
    least,
    lit,
    log,
    try_divide,
    var_pop,
    when,
)

from pricewright.functions.aggregates import line_value
from pricewright.operators.quantiles import exact_quantiles
from pricewright.rules import LARGE_ORDER_UNITS

# Each band spans 10% of the historical mean price; the outermost bands are open-ended.
BANDS_PER_UNIT = 10
LOWEST_BAND = -5
HIGHEST_BAND = 10

ORDER_SIZE_QUANTILES = {
    "median_quantity": 0.5,
    "p90_quantity": 0.9,
    "p99_quantity": 0.99,
}


def aggregate_by_price_band(
    features_df: DataFrame, large_order_units: float = LARGE_ORDER_UNITS
) -> DataFrame:
    """Aggregate rejection rate, large-order rate and mean regular quantity by price deviation band."""
    scaled_deviation = BANDS_PER_UNIT * col("price_deviation") + 0.5
    band = floor(
        least(greatest(scaled_deviation, lit(LOWEST_BAND)), lit(HIGHEST_BAND))
    ).cast("int")
    sold_quantity = when(col("is_success") == 1, col("quantity"))
    return (
        features_df.where(col("product_trade_count") > 0)
        .groupBy(band.alias("band"))
        .agg(
            count("*").alias("n_lines"),
            avg(1 - col("is_success")).alias("rejection_rate"),
            count(sold_quantity).alias("n_sales"),
            avg((sold_quantity >= large_order_units).cast("int")).alias(
                "large_order_rate"
            ),
            avg(when(sold_quantity < large_order_units, sold_quantity)).alias(
                "mean_regular_quantity"
            ),
        )
    )


def estimate_elasticities(
    labelled_df: DataFrame, large_order_units: float = LARGE_ORDER_UNITS
) -> DataFrame:
    """Fit a least-squares regression of ln(quantity) on ln(price) to each product's regular sales."""
    regular_sales_df = labelled_df.where(
        (col("is_success") == 1) & (col("quantity") < large_order_units)
    )
    log_quantity = log("quantity")
    log_price = log("price")
    slope = try_divide(covar_pop(log_quantity, log_price), var_pop(log_price))
    n_prices = count_distinct("price")
    return (
        regular_sales_df.where(col("stockcode").isNotNull() & (col("price") > 0))
        .groupBy("stockcode")
        .agg(
            count("*").alias("n_sales"),
            n_prices.alias("n_prices"),
            when(n_prices > 1, slope).alias("elasticity"),
            when(n_prices > 1, avg(log_quantity) - slope * avg(log_price)).alias(
                "intercept"
            ),
        )
    )


def order_sizes(
    labelled_df: DataFrame, large_order_units: float = LARGE_ORDER_UNITS
) -> DataFrame:
    """Compute yearly totals and exact quantity quantiles for regular and large orders."""
    keys = ["year", "size_class"]
    size_class = when(col("quantity") >= large_order_units, "large").otherwise(
        "regular"
    )
    sales_df = labelled_df.where(col("is_success") == 1).withColumn(
        "size_class", size_class
    )
    totals_df = sales_df.groupBy(keys).agg(
        count("*").alias("n_sales"),
        F.sum("quantity").alias("total_quantity"),
        F.sum(line_value()).alias("revenue"),
    )
    share = col("total_quantity") / F.sum("total_quantity").over(
        Window.partitionBy("year")
    )
    quantiles_df = exact_quantiles(
        sales_df, keys, "quantity", {**ORDER_SIZE_QUANTILES, "max_quantity": 1.0}
    )
    return totals_df.withColumn("quantity_share", share).join(quantiles_df, keys)
