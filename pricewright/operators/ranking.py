"""Top-N rankings of customers, products and recommendations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    posexplode,
    sort_array,
    struct,
)

from pricewright.rules import (
    TOP_N_CUSTOMERS,
    TOP_N_PRODUCTS,
    PAIR_KEYS,
    POSTAGE_CODE,
    TOP_N_RECOMMENDATIONS,
)

# Scores are rounded to this many decimals so that floating-point summation order cannot affect the ranking.
RANKING_DECIMALS = 6


def is_merchandise() -> Column:
    """Return whether a row's product is eligible for pricing: any stockcode except postage."""
    return col("stockcode") != POSTAGE_CODE


def get_top_n_rows(
    df: DataFrame, n: int, score_col: str, tie_breakers: Sequence[str]
) -> DataFrame:
    """Return the ``n`` highest-scoring rows with a 1-based ``position``. Ties sort by ``tie_breakers`` ascending."""
    sort_cols = [
        (-F.round(score_col, RANKING_DECIMALS)).alias("_rank"),
        *map(col, tie_breakers),
    ]
    sorted_rows = sort_array(
        collect_list(struct(*sort_cols, struct(*df.columns).alias("row")))
    )
    return (
        df.orderBy(*sort_cols)
        .limit(n)
        .agg(sorted_rows["row"].alias("rows"))
        .select(posexplode("rows"))
        .select((col("pos") + 1).alias("position"), "col.*")
    )


def _rank_by_price_sum(lines_df: DataFrame, key: str, n: int) -> DataFrame:
    totals_df = lines_df.groupBy(key).agg(F.sum("price").alias("price_sum"))
    return get_top_n_rows(totals_df, n, "price_sum", [key]).select(
        key, "position", "price_sum"
    )


def get_top_customers(lines_df: DataFrame, n: int = TOP_N_CUSTOMERS) -> DataFrame:
    """Return the top ``n`` customers by the sum of unit prices over their curated lines."""
    return _rank_by_price_sum(lines_df, "customer_id", n)


def get_top_products(lines_df: DataFrame, n: int = TOP_N_PRODUCTS) -> DataFrame:
    """Return the top ``n`` products by the sum of unit prices over their curated lines, excluding postage."""
    return _rank_by_price_sum(lines_df.where(is_merchandise()), "stockcode", n)


def get_top_recommendations(
    recommendations_df: DataFrame, n: int = TOP_N_RECOMMENDATIONS
) -> DataFrame:
    """Return the top ``n`` recommendations by expected revenue, each with a ``pair_label`` for charts."""
    top_df = get_top_n_rows(recommendations_df, n, "max_expected_revenue", PAIR_KEYS)
    return top_df.select(
        "position",
        concat_ws("-", *PAIR_KEYS).alias("pair_label"),
        *recommendations_df.columns,
    )
