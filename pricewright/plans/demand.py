"""Demand analysis jobs: top customers and products, order sizes, and price sensitivity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricewright.operators import demand, lookups, ranking, sketches
from pricewright.operators.cleaning import clean_lines
from pricewright.plans.common import load_feature_source, report
from pricewright.sources import inputs
from pricewright.sources.inputs import DataDir


@report
def product_price_stats(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute each product's mean price and typical large-order quantity."""
    return lookups.compute_product_stats(load_feature_source(spark, data_dir).labelled)


@report
def top_customers(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the top customers, ranked by sum of unit prices."""
    return ranking.get_top_customers(load_feature_source(spark, data_dir).curated)


@report
def top_products(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the top products, ranked by sum of unit prices."""
    return ranking.get_top_products(load_feature_source(spark, data_dir).curated)


@report
def price_response_by_band(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Aggregate rejections and order sizes by price band, relative to each product's typical price."""
    return demand.aggregate_by_price_band(load_feature_source(spark, data_dir).features)


@report
def price_elasticity(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate each product's price elasticity from its regular orders."""
    return demand.estimate_elasticities(load_feature_source(spark, data_dir).labelled)


@report
def order_size_distribution(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare regular and large order sizes by year."""
    return demand.order_sizes(load_feature_source(spark, data_dir).labelled)


@report
def approx_large_order_medians(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate the median large-order quantity per product and overall using sketches."""
    return sketches.estimate_large_order_medians(
        load_feature_source(spark, data_dir).labelled
    )


@report
def approx_search_size(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate cumulative distinct counts of customers, products and traded pairs by month."""
    return sketches.estimate_search_space(
        clean_lines(inputs.invoice_lines(spark, data_dir))
    )
