"""End-to-end pipeline from CSV exports to price recommendations and reports."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from pricewright.concurrency import run_concurrently
from pricewright.models import importance, training
from pricewright.models.boosting import BoostingParams
from pricewright.models.bundle import TreeModels
from pricewright.models.tasks import training_sets
from pricewright.operators.ledger import SavedFeatures
from pricewright.operators.lookups import build_top_pair_contexts
from pricewright.operators.ranking import get_top_recommendations
from pricewright.operators.search import RECOMMENDATION_COLUMNS, find_best_prices
from pricewright.plans.common import result_folder, result_table
from pricewright.plans.features import build_features_from_exports
from pricewright.rules import (
    LARGE_ORDER_UNITS,
    TOP_N_CUSTOMERS,
    TOP_N_PRODUCTS,
    PAIR_KEYS,
    TEST_YEAR,
    PriceSearch,
)
from pricewright.sources import inputs
from pricewright.sources.archive import restore_files, restored_file_id
from pricewright.sources.exports import Exports, fingerprint_files
from pricewright.sources.inputs import DataDir
from pricewright.sources.saved_features import load_or_build
from pricewright.sources.scratch import scratch_scope


@dataclass(frozen=True)
class PricingSettings:
    """Configuration for a pricing run. Training and pricing share the same large-order threshold."""

    test_year: int = TEST_YEAR
    large_order_units: float = LARGE_ORDER_UNITS
    n_customers: int = TOP_N_CUSTOMERS
    n_products: int = TOP_N_PRODUCTS
    boosting: BoostingParams = BoostingParams()
    search: PriceSearch = PriceSearch()


def run_pricing(
    spark: SparkSession,
    paths: Sequence[str],
    output: str,
    settings: PricingSettings = PricingSettings(),
    rebuild: bool = False,
    file_id: Column | None = None,
) -> DataFrame:
    """Build features from the exports at ``paths``, evaluate and train the models, and price the top pairs.

    Writes ``features``, ``metrics``, ``models``, ``recommendations``, ``top_recommendations`` and
    ``feature_importance`` under ``output``. A rerun overwrites everything except the features, which are reused
    unless the exports have changed or ``rebuild`` is set. If ``file_id`` is given, the files are restored copies,
    so change detection ignores their modification times. Returns the recommendations with their ``report_position``.
    """

    def write_table(name: str, df: DataFrame) -> DataFrame:
        return result_table(spark, output, name).replace(df)

    def build_features() -> DataFrame:
        return build_features_from_exports(Exports.from_paths(spark, paths, file_id))

    def train_and_save_models() -> TreeModels:
        training.train_final_models(
            datasets, settings.boosting, settings.large_order_units
        ).save(spark, f"{output}/models")
        saved_models = TreeModels.load(spark, f"{output}/models")
        write_table(
            "feature_importance", importance.gain_shares(saved_models.to_table(spark))
        )
        return saved_models

    with scratch_scope():
        fingerprint = fingerprint_files(spark, paths, with_times=file_id is None)
        features, _ = load_or_build(
            spark, f"{output}/features", build_features, rebuild, fingerprint
        )
        features_with_ids = SavedFeatures(features).features
        datasets = training_sets(
            features_with_ids, settings.test_year, settings.large_order_units
        )
        training.require_train_and_test_rows(datasets)
        _, models, contexts = run_concurrently(
            spark,
            lambda: write_table(
                "metrics", training.evaluate_models(datasets, settings.boosting)
            ),
            train_and_save_models,
            lambda: build_top_pair_contexts(
                datasets,
                settings.n_customers,
                settings.n_products,
                settings.large_order_units,
            ),
        )
        best_prices = find_best_prices(contexts, models, settings.search)
        recommendations = write_table(
            "recommendations", best_prices.select(*RECOMMENDATION_COLUMNS)
        )
    report = write_table(
        "top_recommendations", get_top_recommendations(recommendations)
    )
    return recommendations.join(
        report.select(*PAIR_KEYS, col("position").alias("report_position")),
        PAIR_KEYS,
        "left",
    )


def run_pricing_end_to_end(
    spark: SparkSession,
    data_dir: DataDir,
    output: str | None = None,
    settings: PricingSettings = PricingSettings(),
) -> DataFrame:
    """Restore the archived exports to files and run the full pricing pipeline on them."""
    output = result_folder(spark, output)
    with scratch_scope():
        exports_dir = restore_files(inputs.invoice_files(spark, data_dir))
        return run_pricing(
            spark, [exports_dir], output, settings, file_id=restored_file_id()
        )
