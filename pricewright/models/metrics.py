"""Model evaluation metrics that scale to groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    greatest,
    lit,
    percentile_approx,
    posexplode_outer,
    sqrt,
    struct,
    try_divide,
    when,
)

from pricewright.operators.running import OrderedGroups, split_hot_keys, sum_measure
from pricewright.sources.scratch import stage

# Each class is summarized by this many quantiles, with a relative rank error of at most 1 / SKETCH_ACCURACY.
# This bounds the ROC-AUC error at 1 / SKETCH_POINTS + 2 / SKETCH_ACCURACY = 0.003.
SKETCH_POINTS = 500
SKETCH_ACCURACY = 2_000


def outcome_counts(label: Column) -> list[Column]:
    """Convert a binary label to the ``n_positive`` and ``n_negative`` columns expected by ``roc_auc``."""
    return [
        label.cast("long").alias("n_positive"),
        (1 - label).cast("long").alias("n_negative"),
    ]


def _class_totals() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("n_positive", "n_negative")]


def _auc_from_histogram(histogram_df: DataFrame, groups: OrderedGroups) -> DataFrame:
    positives = col("n_positive")
    negatives = col("n_negative")
    u_stat = F.sum(positives * (col("_lower") + negatives / 2))
    auc = try_divide(u_stat, F.sum(positives).cast("double") * F.sum(negatives))
    ranked_df = groups.preceding(histogram_df, {"_lower": sum_measure(negatives)})
    return ranked_df.groupBy(*groups.keys).agg(*_class_totals(), auc.alias("roc_auc"))


def roc_auc(outcomes: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the exact ROC-AUC and class counts per group. Ties count as 0.5; single-class groups get a null AUC.

    Each row of ``outcomes`` represents ``n_positive`` and ``n_negative`` samples with the same ``score``.
    """
    histogram_df = stage(
        outcomes.groupBy(*by, "score").agg(*_class_totals()), "score-histogram"
    )
    return _auc_from_histogram(
        histogram_df, *split_hot_keys(histogram_df, OrderedGroups(by, ["score"]))
    )


def approx_roc_auc(outcomes: DataFrame, by: Sequence[str]) -> DataFrame:
    """Estimate ROC-AUC in one pass over unaggregated rows, shuffling only a quantile sketch per group and class.

    The error bound (see ``SKETCH_POINTS``) is rank-based, so it holds for any score distribution. Counts are exact.
    """
    midpoints = lit([(point + 0.5) / SKETCH_POINTS for point in range(SKETCH_POINTS)])

    def sketch(count_col: str) -> Column:
        return percentile_approx(
            when(col(count_col) == 1, col("score")), midpoints, SKETCH_ACCURACY
        )

    sketches_df = outcomes.groupBy(*by).agg(
        struct(*_class_totals()).alias("counts"),
        concat(sketch("n_negative"), sketch("n_positive")).alias("points"),
    )
    keys = [*by, "counts"]
    quantiles_df = sketches_df.select(
        *keys, posexplode_outer("points").alias("point", "score")
    )
    counts_df = quantiles_df.select(
        *keys, "score", *outcome_counts((col("point") >= SKETCH_POINTS).cast("int"))
    )
    auc_df = _auc_from_histogram(
        counts_df.groupBy(*keys, "score").agg(*_class_totals()),
        OrderedGroups(keys, ["score"]),
    )
    return auc_df.select(*by, "counts.*", "roc_auc")


def rmse(actual: Column, predicted: Column) -> Column:
    """Return an aggregate expression for root mean squared error, ignoring rows where either value is null."""
    return sqrt(avg(F.pow(actual - predicted, 2)))


def clip_at_zero(quantity: Column) -> Column:
    """Clip a predicted quantity at 0 for evaluation. Pricing uses the unclipped value."""
    return greatest(quantity, lit(0.0))
