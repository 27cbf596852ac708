"""Definitions of the three learning tasks, with their labels, time-based train/test split and class weights."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, expr, greatest, lit, log1p, when

from pricewright.functions.reshaping import record, build_summary_rows
from pricewright.rules import LARGE_ORDER_UNITS, MODEL_INPUTS, TEST_YEAR

LABELS = ("is_success", "is_large_order", "quantity_log")

TRAIN_FILTER = "period = 'train'"
TEST_FILTER = "period = 'test'"

# Class weighting for the acceptance model: upweight sales, leave them as is, or downweight them to match rejections.
WEIGHTINGS = ("majority", "none", "balanced")
DEFAULT_WEIGHTING = "majority"


@dataclass(frozen=True)
class Task:
    """Specification of a model to fit. Rows with a null ``label`` are excluded.

    ``train`` and ``validate`` are SQL predicates. Validation rows are used only for early stopping; without
    them all rounds are kept.
    """

    name: str
    label: str
    loss: Literal["logistic", "absolute", "squared"]
    train: str = "true"
    validate: str | None = None
    positive_weight: float = 1.0
    inputs: Sequence[str] = MODEL_INPUTS

    @property
    def is_classifier(self) -> bool:
        return self.loss == "logistic"

    def training_label(self) -> Column:
        """Return the label for training rows and null for all other rows."""
        return when(expr(self.train), col(self.label).cast("double"))

    def held_out(self) -> Task:
        """Return a copy that trains on data before the test year and uses the test year for early stopping."""
        return replace(self, train=TRAIN_FILTER, validate=TEST_FILTER)

    def weighted(self, positive_weight: float) -> Task:
        """Return a copy with the given positive class weight."""
        return replace(self, positive_weight=positive_weight)


SUCCESS = Task("success", "is_success", "logistic")
LARGE_ORDER = Task("large_order", "is_large_order", "logistic")
QUANTITY = Task("quantity", "quantity_log", "absolute")
CLASSIFIERS = (SUCCESS, LARGE_ORDER)
RESPONSE_TASKS = (*CLASSIFIERS, QUANTITY)


def add_target_columns(
    labelled_df: DataFrame,
    test_year: int = TEST_YEAR,
    large_order_units: float = LARGE_ORDER_UNITS,
) -> DataFrame:
    """Add ``period``, ``is_large_order`` (sales only) and ``quantity_log`` (regular sales only)."""
    year, quantity = col("year"), col("quantity")
    is_large = when(col("is_success") == 1, (quantity >= large_order_units).cast("int"))
    return labelled_df.withColumns(
        {
            "period": when(year < test_year, "train")
            .when(year == test_year, "test")
            .otherwise("later"),
            "is_large_order": is_large,
            "quantity_log": when(is_large == 0, log1p(quantity)),
        }
    )


def training_sets(
    features_df: DataFrame,
    test_year: int = TEST_YEAR,
    large_order_units: float = LARGE_ORDER_UNITS,
) -> DataFrame:
    """Add targets to the feature table and select the columns needed for training, evaluation and pricing."""
    targets_df = add_target_columns(features_df, test_year, large_order_units)
    return targets_df.select(
        "line_id", "period", *MODEL_INPUTS, *LABELS, "invoicedate", "year", "quantity"
    )


def require_non_empty(df: DataFrame, description: str) -> None:
    """Raise ``ValueError`` if the DataFrame is empty."""
    if df.isEmpty():
        raise ValueError(f"{description} is empty")


def weight_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the ratio of two class counts, treating a missing class as one row."""
    return greatest(numerator, lit(1)) / greatest(denominator, lit(1))


def class_weights(targets_df: DataFrame) -> DataFrame:
    """Compute the class counts and positive class weight for both classifiers.

    Large orders are upweighted to balance the training period. Sales are weighted by the ratio of sales to
    rejections over all years, which favours the majority class and makes the acceptance model optimistic.
    """

    def summarize(task: Task, favour_majority: bool) -> Column:
        positives, negatives = (
            count_if(task.training_label() == label) for label in (1, 0)
        )
        weight = (
            weight_ratio(positives, negatives)
            if favour_majority
            else weight_ratio(negatives, positives)
        )
        return record(
            model_name=task.name,
            n_positive=positives,
            n_negative=negatives,
            positive_weight=weight,
        )

    summaries = summarize(SUCCESS, favour_majority=True), summarize(
        LARGE_ORDER.held_out(), favour_majority=False
    )
    return build_summary_rows(targets_df, summaries)


def success_weights(majority_weight: float) -> dict[str, float]:
    """Map each weighting strategy to the weight of a sale, given the majority weight from ``class_weights``."""
    return dict(zip(WEIGHTINGS, (majority_weight, 1.0, 1 / majority_weight)))


def positive_weights(
    targets_df: DataFrame, weighting: str = DEFAULT_WEIGHTING
) -> dict[str, float]:
    """Return positive class weights by model name, applying ``weighting`` to the acceptance model."""
    weights = {
        row.model_name: row.positive_weight
        for row in class_weights(targets_df).collect()
    }
    return weights | {SUCCESS.name: success_weights(weights[SUCCESS.name])[weighting]}
