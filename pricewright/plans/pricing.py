"""Pricing jobs that use supplied or previously trained response models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pricewright.models.bundle import TreeModels
from pricewright.operators import lookups, pricing_reports, quotes, search
from pricewright.operators.price_history import compute_price_entry_outcomes
from pricewright.operators.ranking import get_top_recommendations
from pricewright.operators.refinement import refine_prices
from pricewright.operators.search import RECOMMENDATION_COLUMNS, find_best_prices
from pricewright.plans.common import (
    load_feature_source,
    report,
    result_folder,
    result_table,
    load_pretrained_models,
)
from pricewright.rules import (
    LARGE_ORDER_UNITS,
    TOP_N_CUSTOMERS,
    TOP_N_PRODUCTS,
    PAIR_KEYS,
    TEST_YEAR,
)
from pricewright.sources import inputs
from pricewright.sources.inputs import DataDir
from pricewright.sources.scratch import scratch_scope


def _load_top_pair_contexts(
    spark: SparkSession,
    data_dir: DataDir,
    *top_n_limits: int,
    large_order_units: float = LARGE_ORDER_UNITS,
) -> DataFrame:
    ledger = load_feature_source(spark, data_dir)
    return lookups.build_top_pair_contexts(
        ledger.labelled,
        *top_n_limits,
        large_order_units=large_order_units,
        timelines=ledger.entity_timelines,
    )


def _load_top_pairs_and_models(
    spark: SparkSession, data_dir: DataDir
) -> tuple[DataFrame, TreeModels]:
    """Load pricing contexts for the top customer-product pairs, along with the pretrained models."""
    models = load_pretrained_models(spark, data_dir)
    return (
        _load_top_pair_contexts(
            spark, data_dir, large_order_units=models.large_order_units
        ),
        models,
    )


def _load_traded_pairs_and_models(
    spark: SparkSession, data_dir: DataDir
) -> tuple[DataFrame, TreeModels]:
    """Load pricing contexts for all pairs with transaction history, along with the pretrained models."""
    ledger = load_feature_source(spark, data_dir)
    models = load_pretrained_models(spark, data_dir)
    return (
        lookups.traded_contexts(
            ledger.features, ledger.labelled, models.large_order_units
        ),
        models,
    )


def build_context_lookup(
    spark: SparkSession, data_dir: DataDir, large_order_units: float = LARGE_ORDER_UNITS
) -> lookups.ContextLookup:
    """Build a pricing context lookup for arbitrary customer-product pairs from all feature rows."""
    ledger = load_feature_source(spark, data_dir)
    return lookups.ContextLookup.build(
        ledger.features, ledger.labelled, large_order_units
    )


def load_lookup_and_models(
    spark: SparkSession, data_dir: DataDir
) -> tuple[lookups.ContextLookup, TreeModels]:
    """Load the context lookup and models needed to price any pair on demand."""
    models = load_pretrained_models(spark, data_dir)
    return build_context_lookup(spark, data_dir, models.large_order_units), models


@report
def pair_context(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return model inputs for every combination of top customer and top product, including unseen pairs."""
    return _load_top_pair_contexts(spark, data_dir).select(
        *PAIR_KEYS, "pair_seen", *lookups.CONTEXT
    )


@report
def revenue_curves(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Predict acceptance, demand and expected revenue at each candidate price for the top pairs."""
    return search.build_revenue_curves(*_load_top_pairs_and_models(spark, data_dir))


def recommend_prices(
    spark: SparkSession,
    data_dir: DataDir,
    output: str | None = None,
    models: TreeModels | None = None,
    n_customers: int = TOP_N_CUSTOMERS,
    n_products: int = TOP_N_PRODUCTS,
    large_order_units: float | None = None,
) -> DataFrame:
    """Write the price that maximises expected revenue for each top pair, using the pretrained models by default."""
    table = result_table(spark, output, "recommendations")
    with scratch_scope():
        models = models or load_pretrained_models(spark, data_dir)
        threshold = (
            models.large_order_units if large_order_units is None else large_order_units
        )
        contexts = _load_top_pair_contexts(
            spark, data_dir, n_customers, n_products, large_order_units=threshold
        )
        best_prices = find_best_prices(contexts, models)
        return table.replace(best_prices.select(*RECOMMENDATION_COLUMNS))


def top_recommendations(
    spark: SparkSession, data_dir: DataDir, output: str | None = None
) -> DataFrame:
    """Rank the top pairs by expected revenue and write the highest-ranked recommendations."""
    table = result_table(spark, output, "top_recommendations")
    with scratch_scope():
        best_prices = find_best_prices(*_load_top_pairs_and_models(spark, data_dir))
        return table.replace(
            get_top_recommendations(best_prices.select(*RECOMMENDATION_COLUMNS))
        )


def recommend_prices_all_pairs(
    spark: SparkSession, data_dir: DataDir, output: str | None = None
) -> DataFrame:
    """Write a price recommendation for every pair with transaction history."""
    table = result_table(spark, output, "catalogue_recommendations")
    with scratch_scope():
        return table.replace(
            find_best_prices(*_load_traded_pairs_and_models(spark, data_dir)).select(
                *RECOMMENDATION_COLUMNS, "grid_index"
            )
        )


@report
def quote_requested_pairs(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Price each quote request, including those for pairs with no transaction history."""
    requests = inputs.read_table(spark, data_dir, "quote_requests")
    responses = quotes.answer_requests(
        requests, *load_lookup_and_models(spark, data_dir)
    )
    return responses.select("request_id", "status", *RECOMMENDATION_COLUMNS)


def publish_price_list(
    spark: SparkSession, data_dir: DataDir, output: str | None = None
) -> DataFrame:
    """Merge new recommendations and active manual prices into the stored price list."""
    price_list = quotes.PriceList(spark, f"{result_folder(spark, output)}/price_list")
    entries = inputs.read_table(spark, data_dir, "price_list")
    if not price_list.exists():
        price_list.publish(entries)
    with scratch_scope():
        price_list.publish(
            entries, find_best_prices(*_load_traded_pairs_and_models(spark, data_dir))
        )
    return price_list.read()


@report
def review_price_list(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report the rejection risk and forgone revenue of each active manual price."""
    entries = inputs.read_table(spark, data_dir, "price_list")
    return quotes.review_entries(entries, *load_lookup_and_models(spark, data_dir))


@report
def price_list_outcomes(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Aggregate sales, price rejections and revenue over each manual price's validity period."""
    return compute_price_entry_outcomes(
        inputs.read_table(spark, data_dir, "price_list"),
        load_feature_source(spark, data_dir).labelled,
    )


@report
def refine_price_search(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Refine each traded pair's best grid price to the nearest cent."""
    return refine_prices(*_load_traded_pairs_and_models(spark, data_dir))


@report
def pricing_strategy_by_customer(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Summarise recommended price cuts, price increases and expected revenue by customer."""
    return pricing_reports.strategy_by_customer(
        find_best_prices(*_load_traded_pairs_and_models(spark, data_dir))
    )


@report
def uniform_vs_personal_prices(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare each product's expected revenue under uniform and personalised pricing."""
    return pricing_reports.uniform_against_personal(
        *_load_traded_pairs_and_models(spark, data_dir)
    )


@report
def success_gate_sensitivity(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Measure how raising the acceptance probability threshold reduces pair coverage and expected revenue."""
    return pricing_reports.gate_sensitivity(
        *_load_traded_pairs_and_models(spark, data_dir)
    )


@report
def revenue_uplift_backtest(
    spark: SparkSession, data_dir: DataDir, test_year: int = TEST_YEAR
) -> DataFrame:
    """Compare actual test-year revenue with expected revenue at the charged and optimal prices, by month."""
    ledger = load_feature_source(spark, data_dir)
    models = load_pretrained_models(spark, data_dir)
    train_product_stats = lookups.product_terms(
        ledger.labelled.where(col("year") < test_year), models.large_order_units
    )
    test_features = ledger.features.where(col("year") == test_year)
    return pricing_reports.uplift_by_month(test_features, train_product_stats, models)
