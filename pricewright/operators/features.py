"""Build the feature table: curated lines with their label, calendar features and history features."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide, when

from pricewright.functions.calendar import calendar_parts
from pricewright.functions.formulas import price_deviation
from pricewright.operators.returns import is_sale
from pricewright.operators.running import OrderedGroups, split_hot_keys, sum_measure
from pricewright.rules import PAIR_KEYS, TIME_ORDER

ENTITY_WINDOWS = tuple(OrderedGroups([key], TIME_ORDER) for key in PAIR_KEYS)

# The columns that this module adds to curated lines, with their types.
LABEL_COLUMNS = {
    "is_success": "int",
    "year": "int",
    "month": "int",
    "weekday": "int",
    "hour": "int",
}
HISTORY_COLUMNS = {
    "customer_trade_count": "bigint",
    "customer_success_rate": "double",
    "customer_cancellation_rate": "double",
    "product_trade_count": "bigint",
    "product_success_rate": "double",
    "product_rejection_rate": "double",
    "price_deviation": "double",
}


def label_lines(curated_df: DataFrame) -> DataFrame:
    """Add ``is_success`` and the calendar columns, and make ``quantity`` absolute."""
    return curated_df.withColumns(
        {
            "quantity": F.abs("quantity"),
            "is_success": is_sale().cast("int"),
            **calendar_parts(col("invoicedate")),
        }
    )


def build_history_columns(
    customer_lines: Column,
    customer_sales: Column,
    product_lines: Column,
    product_sales: Column,
    price_sum: Column,
) -> dict[str, Column]:
    """Build the history feature expressions from customer and product totals.

    Without history every feature is 0, including both the success rate and its complement. A line with a null
    stockcode has no product history.
    """
    product_lines = when(col("stockcode").isNotNull(), product_lines).otherwise(0)
    customer_rate = try_divide(customer_sales, customer_lines)
    product_rate = try_divide(product_sales, product_lines)
    columns = {
        "customer_trade_count": customer_lines,
        "customer_success_rate": customer_rate,
        "customer_cancellation_rate": 1 - customer_rate,
        "product_trade_count": product_lines,
        "product_success_rate": product_rate,
        "product_rejection_rate": 1 - product_rate,
        "price_deviation": price_deviation(
            col("price"), try_divide(price_sum, product_lines)
        ),
    }
    return {name: coalesce(value, lit(0)) for name, value in columns.items()}


def accumulate_history(
    rows: DataFrame,
    timelines: Sequence[OrderedGroups],
    lines: Column,
    sales: Column,
    prices: Sequence[Column],
) -> DataFrame:
    """Add history features from running totals over the customer and product windows in ``timelines``.

    Each row contributes ``lines``, ``sales`` and its price components to the totals of later rows. A row can
    therefore represent one line, an aggregate of many, a retraction, or a lookup that contributes nothing.
    """
    customer_window, product_window = timelines
    price_totals = {
        f"_prices_{index}": sum_measure(part) for index, part in enumerate(prices)
    }
    customer_totals = {
        "_customer_lines": sum_measure(lines),
        "_customer_sales": sum_measure(sales),
    }
    product_totals = {
        "_product_lines": sum_measure(lines),
        "_product_sales": sum_measure(sales),
    }
    totals_df = customer_window.preceding(rows, customer_totals)
    totals_df = product_window.preceding(
        totals_df, product_totals | price_totals, source=rows
    )
    price_sum = reduce(operator.add, map(col, price_totals))
    columns = build_history_columns(
        *map(col, customer_totals | product_totals), price_sum
    )
    return totals_df.withColumns(columns).drop(
        *customer_totals, *product_totals, *price_totals
    )


def add_history_features(
    labelled_df: DataFrame, timelines: Sequence[OrderedGroups] | None = None
) -> DataFrame:
    """Add counts, rates and price deviation based on the preceding lines, ordered by time and then by id.

    Pass ``timelines`` to reuse ``ENTITY_WINDOWS`` with hot keys already split for these lines.
    """
    timelines = timelines or split_hot_keys(labelled_df, *ENTITY_WINDOWS)
    features_df = accumulate_history(
        labelled_df, timelines, lit(1), col("is_success"), [col("price")]
    )
    # Recomputing the calendar columns lets Spark prune them from both shuffles.
    return features_df.withColumns(calendar_parts(col("invoicedate")))


def entity_totals(labelled_df: DataFrame, key: str) -> DataFrame:
    """Count ``lines`` and ``sales`` and sum ``prices`` per customer or product."""
    return labelled_df.groupBy(key).agg(
        count("*").alias("lines"),
        F.sum("is_success").alias("sales"),
        F.sum("price").alias("prices"),
    )
