"""Jobs that build, persist and audit the feature table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from pricewright.models import audit, drift, encoding, tasks
from pricewright.models.boosting import fit_id_effects
from pricewright.operators import lookups, point_in_time
from pricewright.operators.cleaning import clean_lines
from pricewright.operators.features import HISTORY_COLUMNS, LABEL_COLUMNS
from pricewright.operators.incremental import FeatureTable
from pricewright.operators.ingest import extract_raw_lines, with_record_order
from pricewright.operators.ledger import Ledger
from pricewright.plans.common import (
    CLEAN_COLUMNS,
    load_feature_source,
    load_ledger,
    report,
    restore_exports,
    result_folder,
    result_table,
)
from pricewright.rules import LINE_FIELDS, MODEL_INPUTS
from pricewright.sources import inputs
from pricewright.sources.exports import Exports
from pricewright.sources.inputs import DataDir
from pricewright.sources.saved_features import load_or_build
from pricewright.sources.scratch import scratch_scope

_HISTORY_INPUTS = [name for name in MODEL_INPUTS if name in HISTORY_COLUMNS]


def _build_features_from_lines(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    ledger = load_ledger(spark, data_dir, CLEAN_COLUMNS)
    ledger.report_counts()
    return ledger.features


def build_features_from_exports(exports: Exports) -> DataFrame:
    """Build features from CSV exports combined into one ledger, preserving extra columns."""
    ledger = Ledger.from_raw(with_record_order(extract_raw_lines(exports)))
    ledger.report_counts()
    return ledger.features.drop("line_id")


def build_features(
    spark: SparkSession, data_dir: DataDir, output: str | None = None
) -> DataFrame:
    """Clean raw invoice lines, reconcile returns, add history features and write the feature table."""
    table = result_table(spark, output, "features")
    with scratch_scope():
        return table.replace(_build_features_from_lines(spark, data_dir))


def build_features_from_files(
    spark: SparkSession, data_dir: DataDir, output: str | None = None
) -> DataFrame:
    """Restore the archived exports to files, then build and write the feature table from them."""
    table = result_table(spark, output, "features")
    with scratch_scope():
        features = table.replace(
            build_features_from_exports(restore_exports(spark, data_dir))
        )
    return features.select(
        "file_id",
        "record_no",
        *LINE_FIELDS,
        "transaction_type",
        *LABEL_COLUMNS,
        *HISTORY_COLUMNS,
    )


def load_or_build_features(
    spark: SparkSession, data_dir: DataDir, output: str | None = None
) -> DataFrame:
    """Build and save features if needed, then reload them as a restarted job would and add a ``reused`` flag."""
    path = f"{result_folder(spark, output)}/features"
    build = partial(_build_features_from_lines, spark, data_dir)
    load_or_build(spark, path, build)
    features, reused = load_or_build(spark, path, build)
    return features.withColumn("reused", lit(reused))


def refresh_features_incremental(
    spark: SparkSession,
    data_dir: DataDir,
    output: str | None = None,
    cutoff: str = "2011-12-01 00:00:00",
) -> DataFrame:
    """Write features for lines received before ``cutoff``, merge the rest, and return a before/after comparison."""
    table = FeatureTable(spark, f"{result_folder(spark, output)}/live_features")
    raw = inputs.invoice_lines(spark, data_dir)
    is_before_cutoff = col("received_at") < lit(cutoff).cast("timestamp_ntz")
    table.merge(clean_lines(raw.where(is_before_cutoff)).select(*CLEAN_COLUMNS))
    count_aliases = {
        name: f"old_{name}" for name in ("customer_trade_count", "product_trade_count")
    }
    old_counts = (
        table.read().select("line_id", *count_aliases).withColumnsRenamed(count_aliases)
    )
    table.merge(clean_lines(raw.where(~is_before_cutoff)).select(*CLEAN_COLUMNS))

    status = when(isnull("old_customer_trade_count"), "inserted").when(
        isnull("is_success"), "deleted"
    )
    return old_counts.join(table.read(), "line_id", "full").select(
        "line_id",
        status.otherwise("retained").alias("status"),
        *count_aliases.values(),
        "is_success",
        *_HISTORY_INPUTS,
    )


@report
def latest_snapshots(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the latest feature row for each customer, product and customer-product pair."""
    return lookups.get_latest_snapshots(load_feature_source(spark, data_dir).features)


def encode_categories(
    spark: SparkSession, data_dir: DataDir, output: str | None = None
) -> DataFrame:
    """Write the final models' category dictionary: each customer's and product's code and per-model effect."""
    table = result_table(spark, output, "dictionaries")
    with scratch_scope():
        effects = fit_id_effects(
            tasks.add_target_columns(load_feature_source(spark, data_dir).labelled),
            tasks.RESPONSE_TASKS,
        )
        return table.replace(effects.dictionary()).select(*encoding.CODE_COLUMNS)


def training_sets(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the model inputs, the three labels and the period for each feature row."""
    ledger = load_feature_source(spark, data_dir)
    tasks.require_non_empty(ledger.curated, "The feature table")
    return tasks.training_sets(ledger.features).select(
        "line_id", "period", *MODEL_INPUTS, *tasks.LABELS
    )


@report
def class_weights(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute class counts and the positive-class weight for both classifiers."""
    return tasks.class_weights(
        tasks.add_target_columns(load_feature_source(spark, data_dir).labelled)
    )


@report
def request_features_as_of(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Build point-in-time features for each quote request, using only earlier transactions."""
    requests = inputs.read_table(spark, data_dir, "quote_requests")
    features = point_in_time.build_request_features(
        load_feature_source(spark, data_dir).labelled, requests
    )
    return features.select("request_id", "month", "weekday", "hour", *_HISTORY_INPUTS)


def features_as_known(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Build point-in-time history features for each curated line, unaffected by later returns."""
    return point_in_time.build_point_in_time_features(
        load_ledger(spark, data_dir)
    ).select("line_id", *_HISTORY_INPUTS)


@report
def leakage_audit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Measure how much target leakage from full-history success rates inflates predictive performance."""
    return audit.leakage_report(
        tasks.add_target_columns(load_feature_source(spark, data_dir).features)
    )


@report
def monitor_input_drift(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Measure each model input's monthly drift from the training period, to signal when retraining is needed."""
    return drift.compute_input_drift(load_feature_source(spark, data_dir).features)


@report
def cold_start_coverage(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Summarise test-year transactions for customers, products and pairs unseen in training."""
    return audit.cold_start_coverage(
        tasks.add_target_columns(load_feature_source(spark, data_dir).labelled)
    )
