"""Model and feature diagnostics that need no training. Inputs are feature DataFrames from ``add_target_columns``."""

from __future__ import annotations

import itertools
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_and,
    col,
    count,
    count_if,
    expm1,
    expr,
    floor,
    inline,
    isnotnull,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from pricewright.concurrency import run_concurrently
from pricewright.functions.aggregates import sum_if
from pricewright.functions.reshaping import explode_by_entity
from pricewright.models.bundle import TreeModels
from pricewright.models.metrics import clip_at_zero, outcome_counts, rmse, roc_auc
from pricewright.models.stopping import PATIENCE, learning_curve
from pricewright.models.tasks import (
    CLASSIFIERS,
    TEST_FILTER,
    TRAIN_FILTER,
    QUANTITY,
    RESPONSE_TASKS,
)
from pricewright.rules import ENTITY_KEYS, PAIR_KEYS
from pricewright.sources.scratch import stage
from pricewright.sources.tables import create_small_dataframe

CALIBRATION_BUCKETS = 20


def classifier_outcomes(df: DataFrame, models: TreeModels, *columns: str) -> DataFrame:
    """Return ``model_name``, ``score`` and the outcome for each classifier and each row labelled for it."""
    prediction_structs = [
        struct(
            lit(task.name).alias("model_name"),
            models.probability(task.name).alias("score"),
            *outcome_counts(col(task.label)),
        )
        for task in CLASSIFIERS
    ]
    scored_df = models.encode(df).select(
        *columns, array(prediction_structs).alias("cases")
    )
    return scored_df.select(*columns, inline("cases")).where(
        col("n_positive").isNotNull()
    )


def calibration_report(
    df: DataFrame, models: TreeModels, n_buckets: int = CALIBRATION_BUCKETS
) -> DataFrame:
    """Compare predicted and observed rates in the test year, using equal-width probability buckets."""
    score = col("score")
    outcome = col("n_positive")
    return (
        classifier_outcomes(df.where(TEST_FILTER), models)
        .groupBy(
            "model_name",
            least(floor(score * n_buckets), lit(n_buckets - 1))
            .cast("int")
            .alias("bucket"),
        )
        .agg(
            count("*").alias("n_rows"),
            avg(score).alias("mean_probability"),
            avg(outcome).alias("observed_rate"),
            avg(F.pow(score - outcome, 2)).alias("brier_score"),
        )
    )


def quantity_errors(df: DataFrame, models: TreeModels) -> DataFrame:
    """Compute the quantity model's error on regular sales, in units, for each year."""
    clipped_prediction = clip_at_zero(col("predicted"))
    return (
        models.encode(df.where(col(QUANTITY.label).isNotNull()))
        .withColumn("predicted", expm1(models.raw_score(QUANTITY.name)))
        .groupBy("year")
        .agg(
            count("*").alias("n_sales"),
            count_if(col("predicted") < 0).alias("n_floored"),
            rmse(col("quantity"), clipped_prediction).alias("rmse"),
            avg("quantity").alias("mean_quantity"),
            avg(clipped_prediction).alias("mean_prediction"),
        )
    )


def early_stopping_curves(
    df: DataFrame, models: TreeModels, patience: int = PATIENCE
) -> DataFrame:
    """Return each model's test-year metric per boosting round until early stopping, flagging the best round."""
    spark = df.sparkSession
    test_df = stage(df.where(TEST_FILTER), "test-year")
    curve_jobs = [
        partial(learning_curve, test_df, models, task.held_out(), patience)
        for task in RESPONSE_TASKS
    ]
    points = [
        (task.name, boost_round, metric_value, boost_round == curve.best_round)
        for task, curve in zip(RESPONSE_TASKS, run_concurrently(spark, *curve_jobs))
        for boost_round, metric_value in curve.values.items()
    ]
    return create_small_dataframe(
        spark,
        points,
        "model_name string, boost_round int, metric_value double, is_best boolean",
    )


def leakage_report(df: DataFrame) -> DataFrame:
    """Measure target leakage by comparing the test-year ROC AUC of point-in-time and whole-history success rates."""
    columns = (
        *PAIR_KEYS,
        "period",
        "is_success",
        "customer_success_rate",
        "product_success_rate",
    )
    lines_df = explode_by_entity(stage(df.select(*columns), "success-rates"))
    success = col("is_success")
    is_test = expr(TEST_FILTER)
    point_in_time_rate = expr(
        "if(entity = 'customer', customer_success_rate, product_success_rate)"
    )
    variants = {
        "point_in_time": lines_df.where(is_test).select(
            "entity", point_in_time_rate.alias("score"), *outcome_counts(success)
        ),
        # All rows of an entity share this score, so aggregate their counts to avoid a join.
        "whole_history": lines_df.groupBy("entity", "entity_id").agg(
            avg(success).alias("score"),
            sum_if(is_test, success).alias("n_positive"),
            sum_if(is_test, 1 - success).alias("n_negative"),
        ),
    }

    # Zero-weight placeholder rows keep every entity and variant in the report even when the test year is empty.
    outcomes_df = create_small_dataframe(
        df.sparkSession,
        [
            (entity, variant, 0.0, 0, 0)
            for entity, variant in itertools.product(ENTITY_KEYS, variants)
        ],
        "entity string, variant string, score double, n_positive long, n_negative long",
    )
    for variant, scored_df in variants.items():
        outcomes_df = outcomes_df.union(
            scored_df.withColumn("variant", lit(variant)).select(outcomes_df.columns)
        )
    n_rows = col("n_positive") + col("n_negative")
    return roc_auc(outcomes_df, ["entity", "variant"]).select(
        "entity", "variant", n_rows.alias("n_rows"), "roc_auc"
    )


def cold_start_coverage(df: DataFrame) -> DataFrame:
    """Count the rows in each test-year month whose customer, product or pair is absent from the training data."""
    is_test = expr(TEST_FILTER)
    monthly_counts = array(
        [count_if(col("test_month") == month) for month in range(1, 13)]
    )
    lines_df = df.where(expr(TRAIN_FILTER) | is_test).select(
        *PAIR_KEYS, when(is_test, col("month")).alias("test_month")
    )
    activity_df = (
        explode_by_entity(lines_df, with_pairs=True)
        .groupBy("entity", "entity_id")
        .agg(
            bool_and(isnotnull("test_month")).alias("is_new"),
            monthly_counts.alias("rows_by_month"),
        )
        .select("entity", "is_new", posexplode("rows_by_month").alias("offset", "n"))
        .where(col("n") > 0)
    )
    entity, n_rows = col("entity"), col("n")
    is_new = {
        name: col("is_new") & (entity == name)
        for name in ("customer", "product", "pair")
    }
    return activity_df.groupBy((col("offset") + 1).alias("month")).agg(
        sum_if(entity == "customer", n_rows).alias("n_rows"),
        sum_if(is_new["customer"], n_rows).alias("n_new_customer_rows"),
        sum_if(is_new["product"], n_rows).alias("n_new_product_rows"),
        sum_if(is_new["pair"], n_rows).alias("n_new_pair_rows"),
        count_if(is_new["customer"]).alias("n_new_customers"),
        count_if(is_new["product"]).alias("n_new_products"),
    )
