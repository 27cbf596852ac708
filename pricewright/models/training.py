"""Holdout evaluation and final training of the three response models.

Functions expect the output of ``materialize_training_sets``, or of ``training_sets`` on a materialized feature table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expm1, when

from pricewright.models.boosting import (
    BoostingParams,
    FitResult,
    fit_models,
    fit_with_validation_rows,
)
from pricewright.models.bundle import TreeModels
from pricewright.models.metrics import clip_at_zero, rmse
from pricewright.models.tasks import (
    CLASSIFIERS,
    TEST_FILTER,
    TRAIN_FILTER,
    LARGE_ORDER,
    QUANTITY,
    RESPONSE_TASKS,
    SUCCESS,
    Task,
    positive_weights,
    require_non_empty,
    training_sets,
)
from pricewright.rules import LARGE_ORDER_UNITS, TEST_YEAR
from pricewright.sources.scratch import stage
from pricewright.sources.tables import create_small_dataframe

METRIC_SCHEMA = (
    "model_name string, metric string, metric_value double, n_train long, n_test long, positive_weight double, "
    "best_round int"
)


def materialize_training_sets(
    features_df: DataFrame,
    test_year: int = TEST_YEAR,
    large_order_units: float = LARGE_ORDER_UNITS,
) -> DataFrame:
    """Materialize the training sets to avoid recomputing them on every pass."""
    return stage(
        training_sets(features_df, test_year, large_order_units), "training-sets"
    )


def materialize_task_training_sets(
    features_df: DataFrame, task: Task, keep: Sequence[str] = ()
) -> DataFrame:
    """Materialize the training sets with only the columns needed to weight and fit ``task``, plus ``keep``."""
    columns = (
        "line_id",
        "period",
        *task.inputs,
        *[t.label for t in (*CLASSIFIERS, task)],
        *keep,
    )
    return stage(
        training_sets(features_df).select(*dict.fromkeys(columns)), "training-sets"
    )


def require_train_and_test_rows(df: DataFrame) -> None:
    """Raise ``ValueError`` if the train or test split is empty."""
    require_non_empty(
        df.where(TRAIN_FILTER), "The training period, before the test year,"
    )
    require_non_empty(df.where(TEST_FILTER), "The test year")


def _build_holdout_tasks(
    df: DataFrame, tasks: Sequence[Task], boosting: BoostingParams
) -> list[Task]:
    weights = positive_weights(df, boosting.success_weighting)
    return [task.held_out().weighted(weights.get(task.name, 1.0)) for task in tasks]


def fit_with_holdout(
    df: DataFrame, *tasks: Task, boosting: BoostingParams = BoostingParams()
) -> FitResult:
    """Fit on data before the test year with class weights, using the test year for early stopping."""
    return fit_models(df, _build_holdout_tasks(df, tasks, boosting), boosting)


def fit_with_test_rows(
    df: DataFrame,
    *tasks: Task,
    boosting: BoostingParams = BoostingParams(),
    keep: Sequence[str] = (),
) -> tuple[FitResult, DataFrame]:
    """Fit as in ``fit_with_holdout``, and also return the encoded test rows with their labels and ``keep`` columns."""
    return fit_with_validation_rows(
        df, _build_holdout_tasks(df, tasks, boosting), boosting, keep
    )


def get_holdout_rows(df: DataFrame, models: TreeModels, task: Task) -> DataFrame:
    """Return the task's labelled test-year rows, encoded for scoring with ``models``."""
    return models.encode(df.where(TEST_FILTER).where(col(task.label).isNotNull()))


def evaluate_models(
    df: DataFrame, boosting: BoostingParams = BoostingParams()
) -> DataFrame:
    """Return one row per model with its test-year metric: ROC-AUC for classifiers, RMSE in units for quantity.

    The test year is also used for early stopping, so these metrics are optimistic, unlike the rolling backtest.
    """
    require_train_and_test_rows(df)
    (models, task_results), test_df = fit_with_test_rows(
        df, *RESPONSE_TASKS, boosting=boosting, keep=["quantity"]
    )
    regular_quantity = when(col(QUANTITY.label).isNotNull(), col("quantity"))
    counts = [count(task.label).alias(task.name) for task in RESPONSE_TASKS]
    test_stats = (
        test_df.withColumn(
            "predicted", clip_at_zero(expm1(models.raw_score(QUANTITY.name)))
        )
        .agg(rmse(regular_quantity, col("predicted")).alias("rmse"), *counts)
        .first()
    )

    rows = []
    for task, n_train, curve, trees in task_results.values():
        metric = (
            ("roc_auc", curve.best_value)
            if task.is_classifier
            else ("rmse", test_stats.rmse)
        )
        weight = task.positive_weight if task.is_classifier else None
        rows.append(
            (task.name, *metric, n_train, test_stats[task.name], weight, len(trees))
        )
    return create_small_dataframe(df.sparkSession, rows, METRIC_SCHEMA)


def train_final_models(
    df: DataFrame,
    boosting: BoostingParams = BoostingParams(),
    large_order_units: float = LARGE_ORDER_UNITS,
) -> TreeModels:
    """Fit the pricing models on all rows without early stopping. ``df`` must be labelled using ``large_order_units``.

    Large orders are not upweighted here, because the revenue formula treats their probability as calibrated.
    """
    require_non_empty(df, "The feature table")
    success_task = SUCCESS.weighted(
        positive_weights(df, boosting.success_weighting)[SUCCESS.name]
    )
    models = fit_models(df, [success_task, LARGE_ORDER, QUANTITY], boosting).models
    return replace(models, large_order_units=large_order_units)
