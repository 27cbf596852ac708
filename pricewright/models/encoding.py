"""Target-encoding dictionaries for customer and product ids. They grow with the ledger, so they are joined as DataFrames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exists,
    get,
    isnull,
    lit,
    pmod,
    substring_index,
    when,
    xxhash64,
)

from pricewright.functions.reshaping import explode_by_entity
from pricewright.models.tasks import Task
from pricewright.operators.running import add_row_numbers
from pricewright.rules import PAIR_KEYS
from pricewright.sources.scratch import stage

FOLDS = 5

# Smoothing halves an id's effect at this many rows or, for a classifier, this many expected minority-class rows.
SMOOTHING_ROWS = 10
SMOOTHING_RARE_OUTCOMES = 2

# A dictionary with more ids is too large to broadcast. Use a shuffle hash join to avoid one sort per id column,
# as long as the number of ids per partition also stays within this limit.
MAX_HASHED_IDS = 200_000

CODE_COLUMNS = ("column_name", "category", "code", "n_rows")

_ID_COLUMNS = ("column_name", "category")
_EFFECT_INFIX = "_effect_on_"


def _group_by_id_and_fold(df: DataFrame) -> GroupedData:
    """Explode each row by customer and product, then group by ``column_name``, ``category`` and ``fold``."""
    column_name = when(col("entity") == "customer", "customer_id").otherwise(
        "stockcode"
    )
    return explode_by_entity(df).groupBy(
        column_name.alias("column_name"), col("entity_id").alias("category"), "fold"
    )


def encoded_name(model_input: str, model_name: str) -> str:
    """Return the name of the feature column that a trained model uses for an input."""
    return (
        f"{model_input}{_EFFECT_INFIX}{model_name}"
        if model_input in PAIR_KEYS
        else model_input
    )


def input_name(feature: Column) -> Column:
    """Return the original input name of a feature. This is the inverse of ``encoded_name``."""
    return substring_index(feature, _EFFECT_INFIX, 1)


def fold() -> Column:
    """Assign a training row to a fold by hashing its ``line_id``."""
    return pmod(xxhash64("line_id"), lit(FOLDS)).cast("int")


@dataclass(frozen=True)
class IdEffects:
    """Target encoding (Micci-Barreca, 2001): each id's deviation from the global label mean, shrunk towards 0.

    MLlib trees cannot split on millions of categories, so each id is encoded as a number. ``table`` has one row
    per id with its ``n_rows`` and an array per model: the out-of-fold effect for each fold, then the effect fitted
    on all training rows. Training rows use the out-of-fold effect to prevent target leakage. Null and
    unseen ids are encoded as 0.
    """

    table: DataFrame

    @classmethod
    def fit(
        cls, df: DataFrame, tasks: Sequence[Task], label_means: Mapping[str, float]
    ) -> IdEffects:
        """Fit the effects for all tasks in one pass, using only each task's own training rows.

        Each row is aggregated into its own fold only. Out-of-fold effects are derived from those partial aggregates.
        """

        def sum_out_of_fold(excluded_fold: int, column: str) -> Column:
            return F.sum(when(col("fold") != excluded_fold, col(column)))

        def compute_effects(task: Task) -> Column:
            mean = label_means[task.name]
            smoothing = (
                SMOOTHING_RARE_OUTCOMES / min(mean, 1 - mean)
                if task.is_classifier
                else SMOOTHING_ROWS
            )
            sum_col = f"sum_{task.name}"
            count_col = f"count_{task.name}"
            return array(
                [
                    sum_out_of_fold(k, sum_col)
                    / (sum_out_of_fold(k, count_col) + smoothing)
                    for k in range(FOLDS + 1)
                ]
            )

        residuals = [
            (task.training_label() - label_means[task.name]).alias(task.name)
            for task in tasks
        ]
        fold_aggs = [F.sum(task.name).alias(f"sum_{task.name}") for task in tasks]
        fold_aggs += [count(task.name).alias(f"count_{task.name}") for task in tasks]
        by_id_and_fold = _group_by_id_and_fold(
            df.select(*PAIR_KEYS, fold().alias("fold"), *residuals)
        )
        by_id = (
            by_id_and_fold.agg(count("*").alias("n_rows"), *fold_aggs)
            .repartition(*_ID_COLUMNS)
            .groupBy(*_ID_COLUMNS)
        )
        effect_aggs = [compute_effects(task).alias(task.name) for task in tasks]
        return cls(
            stage(
                by_id.agg(F.sum("n_rows").alias("n_rows"), *effect_aggs), "id-effects"
            )
        )

    def dictionary(self) -> DataFrame:
        """Return the table used for saving and scoring, with a consecutive ``code`` for each customer and product."""
        indexed_df = add_row_numbers(
            self.table.drop("code"), ["column_name"], ["category"], "code"
        )
        return indexed_df.select(*CODE_COLUMNS, *self._model_names())

    def flag_unseen(self, df: DataFrame, name: str) -> DataFrame:
        """Add a boolean column ``name`` that flags rows whose customer or product is missing from the dictionary."""
        for key in PAIR_KEYS:
            known_ids_df = self.table.where(col("column_name") == key).select(
                "category", "n_rows"
            )
            df = df.join(known_ids_df.toDF(key, f"_{key}_rows"), key, "left")
        count_cols = [f"_{key}_rows" for key in PAIR_KEYS]
        return df.withColumn(name, exists(array(*count_cols), isnull)).drop(*count_cols)

    def _model_names(self) -> list[str]:
        return [name for name in self.table.columns if name not in CODE_COLUMNS]

    @cached_property
    def _is_hashed(self) -> bool:
        n_partitions = int(
            self.table.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return MAX_HASHED_IDS < self.table.count() <= MAX_HASHED_IDS * n_partitions

    def attach(
        self, df: DataFrame, is_training: Mapping[str, Column] | None = None
    ) -> DataFrame:
        """Add every model's encoded id columns. ``is_training`` maps model names to their training-row predicates."""
        model_names = self._model_names()
        fold_indices = {
            name: when(predicate, fold()).otherwise(FOLDS)
            for name, predicate in (is_training or {}).items()
        }
        for key in PAIR_KEYS:
            encoded_cols = {name: encoded_name(key, name) for name in model_names}
            dictionary_df = self.table.where(col("column_name") == key).select(
                "category", *model_names
            )
            dictionary_df = dictionary_df.withColumnsRenamed(
                {"category": key, **encoded_cols}
            )
            df = df.join(
                (
                    dictionary_df.hint("shuffle_hash")
                    if self._is_hashed
                    else dictionary_df
                ),
                key,
                "left",
            )
            effects = {
                column: get(column, fold_indices.get(name, FOLDS))
                for name, column in encoded_cols.items()
            }
            df = df.withColumns(
                {
                    column: coalesce(effect, lit(0.0))
                    for column, effect in effects.items()
                }
            )
        return df
