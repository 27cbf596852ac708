"""Jobs for batch scoring and evaluation of the pretrained response models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricewright.models import audit, importance, metrics
from pricewright.models.bundle import PREDICTION_COLUMNS
from pricewright.models.tasks import training_sets
from pricewright.plans.common import load_feature_source, report, load_pretrained_models
from pricewright.sources import inputs
from pricewright.sources.inputs import DataDir
from pricewright.sources.scratch import scratch_scope


def _load_labelled_inputs(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return training_sets(load_feature_source(spark, data_dir).features)


def score_responses(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Predict acceptance probability, bulk-order probability and regular order quantity for each feature row."""
    features = load_feature_source(spark, data_dir).features
    return (
        load_pretrained_models(spark, data_dir)
        .score(features)
        .select("line_id", *PREDICTION_COLUMNS)
    )


@report
def classifier_auc(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the exact ROC-AUC of both classifiers by year."""
    outcomes = audit.classifier_outcomes(
        _load_labelled_inputs(spark, data_dir),
        load_pretrained_models(spark, data_dir),
        "year",
    )
    return metrics.roc_auc(outcomes, ["model_name", "year"])


@report
def approx_classifier_auc(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Approximate the ROC-AUC of both classifiers by month, to within 0.003."""
    labelled = _load_labelled_inputs(spark, data_dir)
    models = load_pretrained_models(spark, data_dir)
    outcomes = audit.classifier_outcomes(labelled, models, "year", "month")
    return metrics.approx_roc_auc(outcomes, ["model_name", "year", "month"])


@report
def quantity_rmse(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the quantity model's RMSE on regular orders by year."""
    return audit.quantity_errors(
        _load_labelled_inputs(spark, data_dir), load_pretrained_models(spark, data_dir)
    )


def early_stopping_curve(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute each model's test-year metric per boosting round, up to the early stopping point."""
    with scratch_scope():
        return audit.early_stopping_curves(
            _load_labelled_inputs(spark, data_dir),
            load_pretrained_models(spark, data_dir),
        )


@report
def probability_calibration(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare predicted probabilities with the rates observed in the test year."""
    return audit.calibration_report(
        _load_labelled_inputs(spark, data_dir), load_pretrained_models(spark, data_dir)
    )


def supplied_model_importance(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the top features by total gain for each supplied model."""
    return importance.total_gains(inputs.read_table(spark, data_dir, "response_trees"))
