"""Look up the price search context for customer-product pairs: product statistics and the latest model inputs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from pricewright.concurrency import run_concurrently
from pricewright.functions.aggregates import sum_if
from pricewright.functions.reshaping import first_per_group, explode_by_entity
from pricewright.operators.features import add_history_features
from pricewright.operators.quantiles import histogram_quantiles
from pricewright.operators.ranking import (
    is_merchandise,
    get_top_customers,
    get_top_products,
)
from pricewright.operators.running import OrderedGroups
from pricewright.rules import (
    LARGE_ORDER_UNITS,
    TOP_N_CUSTOMERS,
    TOP_N_PRODUCTS,
    PAIR_KEYS,
    PRODUCT_STAT_COLUMNS,
    TIME_ORDER,
)
from pricewright.sources.scratch import stage
from pricewright.sources.tables import create_small_dataframe

# For a pair with no transactions, these columns fall back to the customer's and the product's latest line.
CUSTOMER_CONTEXT = (
    "month",
    "weekday",
    "hour",
    "customer_trade_count",
    "customer_cancellation_rate",
)
PRODUCT_CONTEXT = ("product_trade_count", "product_rejection_rate")
CONTEXT = (*CUSTOMER_CONTEXT, *PRODUCT_CONTEXT)

UNKNOWN_PRODUCT_PRICE = 1.0
PAIRS_PER_TASK = 10_000


def compute_product_stats(
    labelled: DataFrame, large_order_units: float = LARGE_ORDER_UNITS
) -> DataFrame:
    """Compute each product's mean price and median large-order quantity, including price rejections.

    ``large_quantity`` falls back from the product's median to the global median, then to the threshold.
    """
    is_large = col("quantity") >= large_order_units
    # Count each large order under its product and under a null key, which represents all products.
    group_keys = when(
        is_large, array_distinct(array("stockcode", lit(None)))
    ).otherwise(array("stockcode"))
    sizes_df = stage(
        labelled.withColumn("stockcode", explode(group_keys))
        .groupBy("stockcode", when(is_large, col("quantity")).alias("bulk"))
        .agg(count("*").alias("count"), F.sum("price").alias("price_sum")),
        "order-sizes",
    )
    medians_df = histogram_quantiles(
        sizes_df.where(isnotnull("bulk")), ["stockcode"], "bulk", {"large_median": 0.5}
    )
    global_median = (
        medians_df.where(isnull("stockcode")).agg(F.max("large_median")).scalar()
    )
    return (
        sizes_df.where(isnotnull("stockcode"))
        .groupBy("stockcode")
        .agg(
            F.sum("count").alias("n_lines"),
            (F.sum("price_sum") / F.sum("count")).alias("historical_avg_price"),
            sum_if(isnotnull("bulk"), col("count")).alias("n_large"),
        )
        .join(medians_df, "stockcode", "left")
        .withColumn(
            "large_quantity",
            coalesce("large_median", global_median, lit(float(large_order_units))),
        )
    )


def product_terms(
    labelled: DataFrame, large_order_units: float = LARGE_ORDER_UNITS
) -> DataFrame:
    """Materialize the two product statistics used by the price search, for joining to skewed data."""
    return stage(
        compute_product_stats(labelled, large_order_units).select(
            "stockcode", *PRODUCT_STAT_COLUMNS
        ),
        "product-terms",
    )


def get_latest_rows(features_df: DataFrame, *keys: str) -> DataFrame:
    """Return the latest feature row for each group."""
    return first_per_group(features_df, keys, *map(desc, TIME_ORDER))


def get_latest_snapshots(features_df: DataFrame) -> DataFrame:
    """Return the latest feature row per ``entity`` (customer, product, pair), derived from the latest row per pair."""
    columns = ["line_id", *PAIR_KEYS, "invoicedate", "price", *CONTEXT]
    candidates_df = explode_by_entity(
        get_latest_rows(features_df.select(columns), *PAIR_KEYS), with_pairs=True
    )
    return get_latest_rows(candidates_df, "entity_id", "entity").select(
        "entity", *columns
    )


def _materialize_with_product_stats(
    df: DataFrame, labelled: DataFrame, large_order_units: float
) -> list[DataFrame]:
    """Materialize ``df`` and the product statistics concurrently."""
    stage_stats = partial(product_terms, labelled, large_order_units)
    return run_concurrently(
        df.sparkSession, partial(stage, df, "snapshots"), stage_stats
    )


def traded_contexts(
    features_df: DataFrame,
    labelled: DataFrame | None = None,
    large_order_units: float = LARGE_ORDER_UNITS,
) -> DataFrame:
    """Build the search context for every pair with transactions, excluding postage.

    Product statistics need no history columns, so pass ``labelled`` to compute them from a cheaper plan.
    """
    latest_df = get_latest_rows(features_df.where(is_merchandise()), *PAIR_KEYS).select(
        *PAIR_KEYS, *CONTEXT
    )
    latest_df, stats_df = _materialize_with_product_stats(
        latest_df, features_df if labelled is None else labelled, large_order_units
    )
    return latest_df.join(stats_df, "stockcode", "left")


class ContextLookup:
    """Looks up the search context of any customer-product pair in materialized snapshots and product statistics."""

    def __init__(self, snapshots_df: DataFrame, product_stats_df: DataFrame):
        self.snapshots = snapshots_df
        self.terms = product_stats_df

    @classmethod
    def build(
        cls,
        features_df: DataFrame,
        labelled: DataFrame | None = None,
        large_order_units: float = LARGE_ORDER_UNITS,
    ) -> ContextLookup:
        """Build the lookup. ``labelled`` is an optional cheaper input for product statistics, which need no history."""
        snapshots_df = get_latest_snapshots(features_df).select(
            "entity", *PAIR_KEYS, *CONTEXT
        )
        return cls(
            *_materialize_with_product_stats(
                snapshots_df,
                features_df if labelled is None else labelled,
                large_order_units,
            )
        )

    def attach(self, pairs_df: DataFrame) -> DataFrame:
        """Add context, product statistics, ``pair_seen`` and ``is_known`` (customer and product both have history)."""
        joined_df = pairs_df.join(self.terms, "stockcode", "left")
        for entity, keys in (
            ("pair", PAIR_KEYS),
            ("customer", ["customer_id"]),
            ("product", ["stockcode"]),
        ):
            latest_df = self.snapshots.where(col("entity") == entity)
            joined_df = joined_df.join(
                latest_df.select(*keys, struct(*CONTEXT).alias(f"_{entity}")),
                keys,
                "left",
            )
        pair = col("_pair")
        customer = col("_customer")
        product = col("_product")
        return joined_df.select(
            *pairs_df.columns,
            pair.isNotNull().alias("pair_seen"),
            (customer.isNotNull() & product.isNotNull()).alias("is_known"),
            *[
                coalesce(pair[name], customer[name]).alias(name)
                for name in CUSTOMER_CONTEXT
            ],
            *[
                coalesce(pair[name], product[name]).alias(name)
                for name in PRODUCT_CONTEXT
            ],
            coalesce("historical_avg_price", lit(UNKNOWN_PRODUCT_PRICE)).alias(
                "historical_avg_price"
            ),
            "large_quantity",
        )


def build_top_pair_contexts(
    lines_df: DataFrame,
    n_customers: int = TOP_N_CUSTOMERS,
    n_products: int = TOP_N_PRODUCTS,
    large_order_units: float = LARGE_ORDER_UNITS,
    timelines: Sequence[OrderedGroups] | None = None,
) -> DataFrame:
    """Build the search context for the cross product of top customers and top products, including unseen pairs.

    ``lines_df`` is the feature table or the labelled lines. In the latter case, history is computed only for the
    top customers and products, using ``timelines`` if given. Only the two top-N lists are collected to the driver.
    """
    spark = lines_df.sparkSession
    customers, products = run_concurrently(
        spark,
        lambda: [
            row.customer_id
            for row in get_top_customers(lines_df, n_customers).collect()
        ],
        lambda: [
            row.stockcode for row in get_top_products(lines_df, n_products).collect()
        ],
    )
    top_filters = {
        "customer_id": col("customer_id").isin(customers),
        "stockcode": col("stockcode").isin(products),
    }
    features_df = lines_df.where(top_filters["customer_id"] | top_filters["stockcode"])
    if not set(CONTEXT) <= set(lines_df.columns):
        features_df = add_history_features(features_df, timelines)

    # Null out ids outside the top N so that only top customers and products get snapshots.
    features_df = features_df.withColumns(
        {key: when(is_top, col(key)) for key, is_top in top_filters.items()}
    )
    lookup = ContextLookup.build(features_df, lines_df, large_order_units)
    customer_products_df = create_small_dataframe(
        spark,
        [(customer_id, products) for customer_id in customers],
        "customer_id string, products array<string>",
    )
    pairs_df = customer_products_df.select(
        "customer_id", explode("products").alias("stockcode")
    )
    return lookup.attach(
        pairs_df.coalesce(1 + len(customers) * len(products) // PAIRS_PER_TASK)
    )
