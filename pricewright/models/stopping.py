"""Early stopping based on the validation metric at each boosting round."""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pricewright.models import trees
from pricewright.models.bundle import TreeModels
from pricewright.models.metrics import rmse
from pricewright.models.ranks import ScoredBlock, roc_auc_by_step
from pricewright.models.tasks import Task

PATIENCE = 10
MIN_IMPROVEMENT = 1e-12

# Number of boosting rounds evaluated per pass over the validation set.
BLOCK_ROUNDS = 10


class ValidationCurve(NamedTuple):
    """Validation metric per round up to early stopping, and the best round. Empty if the metric is undefined."""

    values: dict[int, float]
    best_round: int | None

    @property
    def best_value(self) -> float | None:
        return self.values.get(self.best_round)


def stop_early(
    metrics: Iterable[tuple[int, float]],
    higher_is_better: bool,
    patience: int = PATIENCE,
) -> ValidationCurve:
    """Consume (boosting round, metric) pairs until ``patience`` consecutive rounds fail to improve on the best."""
    sign = 1 if higher_is_better else -1
    history = {}
    best_round = None
    rounds_since_best = 0
    for boost_round, metric in metrics:
        history[boost_round] = metric
        improved = (
            best_round is None
            or sign * (metric - history[best_round]) > MIN_IMPROVEMENT
        )
        best_round, rounds_since_best = (
            (boost_round, 0) if improved else (best_round, rounds_since_best + 1)
        )
        if rounds_since_best >= patience:
            break
    return ValidationCurve(history, best_round)


def learning_curve(
    rows: DataFrame,
    models: TreeModels,
    task: Task,
    patience: int = PATIENCE,
    known: Mapping[int, float] | None = None,
) -> ValidationCurve:
    """Compute the task's validation curve: exact ROC-AUC for a classifier, RMSE of the raw score otherwise.

    Rounds are evaluated in batches until early stopping triggers. Metrics in ``known`` are not recomputed.
    """
    if task.validate is None:
        return ValidationCurve({}, None)
    known = known or {}
    pending_rounds = [
        n
        for n in trees.get_boost_rounds(models.ensembles.get(task.name, ()))
        if n not in known
    ]
    validation_df = models.encode(
        rows.where(task.validate).where(col(task.label).isNotNull())
    )

    def iter_metrics() -> Iterator[tuple[int, float]]:
        yield from known.items()
        for start in range(0, len(pending_rounds), BLOCK_ROUNDS):
            metrics = judge_rounds(
                validation_df,
                models,
                task,
                pending_rounds[start : start + BLOCK_ROUNDS],
            )
            if not metrics:
                return
            yield from metrics

    return stop_early(iter_metrics(), task.is_classifier, patience)


def judge_rounds(
    rows: DataFrame, models: TreeModels, task: Task, numbers: Sequence[int]
) -> list[tuple[int, float]]:
    """Evaluate the given rounds on encoded rows. Return (round, metric) pairs, or an empty list if undefined."""
    label = col(task.label)
    ensemble = models.ensembles[task.name]

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = trees.raw_score_by_round(
                ensemble, numbers, trees.read_inputs(batch["inputs"])
            )
            yield pa.record_batch(
                {"block": [pickle.dumps((batch["label"].to_numpy(), scores))]}
            )

    def score_blocks(stride: int) -> RDD[ScoredBlock]:
        inputs_df = rows.select(
            label.alias("label"), models.inputs(task.name).alias("inputs")
        )
        sampled_df = inputs_df.sample(1 / stride, seed=0) if stride > 1 else inputs_df
        return sampled_df.mapInArrow(score_batches, "block binary").rdd.map(
            lambda row: pickle.loads(row.block)
        )

    if task.is_classifier:
        return list(
            zip(numbers, roc_auc_by_step(score_blocks, rows.count(), len(numbers)))
        )
    scores_df = rows.select(
        label, models.raw_score_by_round(task.name, numbers).alias("scores")
    )
    errors = scores_df.agg(
        *[rmse(label, col("scores")[step]) for step in range(len(numbers))]
    ).first()
    return [
        (boost_round, error)
        for boost_round, error in zip(numbers, errors)
        if error is not None
    ]
