"""Gradient-boosted tree training: feature encoding, boosting, early stopping and calibration."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, closing
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice
from operator import or_
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, greatest, lit, when, xxhash64

from pricewright.concurrency import run_concurrently
from pricewright.functions.reshaping import record
from pricewright.models.binning import Bins
from pricewright.models.bundle import TreeModels
from pricewright.models.calibration import calibrate
from pricewright.models.encoding import IdEffects, encoded_name
from pricewright.models.growing import PooledRows, ScoredRows
from pricewright.models.histograms import Learner, build_bit_layout
from pricewright.models.stopping import (
    BLOCK_ROUNDS,
    PATIENCE,
    ValidationCurve,
    learning_curve,
    stop_early,
)
from pricewright.models.tasks import DEFAULT_WEIGHTING, Task
from pricewright.models.trees import Node, Tree
from pricewright.sources.scratch import scratch_scope, stage

# Each tree level is one Spark job over cached rows. Smaller partitions cost more to schedule than to scan,
# and larger ones are hard to cache. Within these bounds, use one partition per core.
MIN_PARTITION_ROWS = 90_000
MAX_PARTITION_ROWS = 10_000_000

# A Spark task that evaluates a block of rounds holds one score per round and row in memory.
MAX_VALIDATION_PARTITION_ROWS = 2_000_000

# Maximum jitter on each row's weight or target, derived from a hash of its id. Without it, rounding error, which
# depends on summation order, would break ties between equal-gain splits and set the sign of zero residuals.
TIE_BREAK = 1e-6


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. The same data and parameters produce the same trees on any cluster."""

    max_rounds: int = 100
    max_depth: int = 4
    learning_rate: float = 0.2
    min_leaf_rows: int = 50
    max_bins: int = 64
    patience: int = PATIENCE
    seed: int = 42
    success_weighting: str = DEFAULT_WEIGHTING


class TaskResult(NamedTuple):
    """Training result for one task: training row count, validation curve and trees up to the best round."""

    task: Task
    n_train: int
    curve: ValidationCurve
    trees: list[Tree]


class FitResult(NamedTuple):
    """The fitted models and the training results, keyed by task name."""

    models: TreeModels
    outcomes: dict[str, TaskResult]


def fit_models(
    rows: DataFrame, tasks: Sequence[Task], boosting: BoostingParams = BoostingParams()
) -> FitResult:
    """Fit all tasks concurrently on a materialised table. A task with constant labels gets a constant model."""
    labels = _summarise_labels(rows, tasks)
    effects = _fit_id_effects(rows, tasks, labels)
    with scratch_scope():
        encoded = _encode_inputs(
            rows, [task for task in tasks if labels[task.name].varies], effects
        )
        return _fit_tasks(rows, encoded, tasks, labels, effects, boosting)


def fit_with_validation_rows(
    rows: DataFrame,
    tasks: Sequence[Task],
    boosting: BoostingParams = BoostingParams(),
    keep: Sequence[str] = (),
) -> tuple[FitResult, DataFrame]:
    """Fit as ``fit_models`` does, and also return the validation rows of all tasks, encoded for scoring.

    The returned rows include ``line_id``, the task labels and the ``keep`` columns. They reuse the encoding from
    training to avoid joining the id dictionaries again. A task's training and validation sets must be disjoint.
    """
    labels = _summarise_labels(rows, tasks)
    if not all(labels[task.name].varies for task in tasks):
        fit_result = fit_models(rows, tasks, boosting)
        return fit_result, fit_result.models.encode(
            rows.where(reduce(or_, map(_is_validation_row, tasks)))
        )
    effects = _fit_id_effects(rows, tasks, labels)
    encoded = _encode_inputs(rows, tasks, effects, keep)
    validation_df = encoded.where(
        reduce(or_, [col(f"judges_{task.name}") for task in tasks])
    )
    return _fit_tasks(rows, encoded, tasks, labels, effects, boosting), validation_df


def _fit_tasks(
    rows: DataFrame,
    encoded: DataFrame | None,
    tasks: Sequence[Task],
    labels: dict[str, Row],
    effects: IdEffects,
    boosting: BoostingParams,
) -> FitResult:
    fit_jobs = [
        partial(_fit_task, rows, encoded, task, labels[task.name], boosting)
        for task in tasks
    ]
    results = {
        result.task.name: result
        for result in run_concurrently(rows.sparkSession, *fit_jobs)
    }
    return FitResult(
        TreeModels({name: result.trees for name, result in results.items()}, effects),
        results,
    )


def fit_id_effects(rows: DataFrame, tasks: Sequence[Task]) -> IdEffects:
    """Fit the id target encodings that ``fit_models`` uses for training and its models use for scoring."""
    return _fit_id_effects(rows, tasks, _summarise_labels(rows, tasks))


def _fit_id_effects(
    rows: DataFrame, tasks: Sequence[Task], labels: dict[str, Row]
) -> IdEffects:
    trainable_tasks = [task for task in tasks if labels[task.name].varies]
    return IdEffects.fit(
        rows,
        trainable_tasks,
        {task.name: labels[task.name].mean for task in trainable_tasks},
    )


def _is_validation_row(task: Task) -> Column:
    return expr(task.validate or "false") & col(task.label).isNotNull()


def _encode_inputs(
    rows: DataFrame, tasks: Sequence[Task], effects: IdEffects, keep: Sequence[str] = ()
) -> DataFrame | None:
    """Stage one table with the labels, encoded features and training/validation flags of all tasks."""
    if not tasks:
        return None
    is_training = {task.name: task.training_label().isNotNull() for task in tasks}
    split_flags = {}
    for task in tasks:
        split_flags[f"trains_{task.name}"] = is_training[task.name]
        split_flags[f"judges_{task.name}"] = _is_validation_row(task)
    columns = {
        encoded_name(name, task.name)
        for task in tasks
        for name in (task.label, *task.inputs)
    }
    encoded = effects.attach(
        rows.withColumns(split_flags).where(greatest(*split_flags)), is_training
    )
    return stage(
        encoded.select("line_id", *sorted({*columns, *keep}), *split_flags),
        "encoded-inputs",
    )


def _fit_task(
    rows: DataFrame,
    encoded: DataFrame | None,
    task: Task,
    labels: Row,
    boosting: BoostingParams,
) -> TaskResult:
    """Train one task with early stopping and keep the trees up to the best round, without refitting."""
    if not labels.varies:
        constant_trees = [
            Tree(1, [Node(leaf_value=_constant_prediction(task, labels))])
        ]
        return TaskResult(
            task,
            labels.n,
            learning_curve(rows, TreeModels({task.name: constant_trees}), task),
            constant_trees,
        )

    features = [encoded_name(name, task.name) for name in task.inputs]
    train_df, validation_df = (
        encoded.where(col(f"{prefix}_{task.name}")) for prefix in ("trains", "judges")
    )
    bins = Bins.fit(train_df, labels.n, features, boosting.max_bins, boosting.seed)
    trees, curve = _boost(train_df, validation_df, bins, task, labels, boosting)
    return TaskResult(task, labels.n, curve, trees)


def next_round_budget(curve: ValidationCurve, boosting: BoostingParams) -> int:
    """Return the round budget: ``max_rounds``, or a limit based on the best round once half the patience is used."""
    if 2 * (max(curve.values) - curve.best_round) < boosting.patience:
        return boosting.max_rounds
    return max(2 * curve.best_round, curve.best_round + boosting.patience)


def _summarise_labels(rows: DataFrame, tasks: Sequence[Task]) -> dict[str, Row]:
    def build_label_stats(task: Task) -> Column:
        label = task.training_label()
        n_validation = count(when(expr(task.validate or "false"), col(task.label)))
        return record(
            n=count(label),
            n_judged=n_validation,
            mean=avg(label),
            varies=F.min(label) < F.max(label),
        )

    return (
        dict(
            zip(
                [task.name for task in tasks],
                rows.agg(*map(build_label_stats, tasks)).first(),
            )
        )
        if tasks
        else {}
    )


def _log_odds(task: Task, labels: Row) -> float:
    """Return the weighted log-odds of the positive class, with a pseudocount of 0.5 per class to keep them finite."""
    n_positive = labels.n * (labels.mean or 0.0)
    return math.log(
        (n_positive * task.positive_weight + 0.5) / (labels.n - n_positive + 0.5)
    )


def _constant_prediction(task: Task, labels: Row) -> float:
    return _log_odds(task, labels) if task.is_classifier else labels.mean or 0.0


def _learner(bins: Bins, task: Task, labels: Row, boosting: BoostingParams) -> Learner:
    step_size = boosting.learning_rate
    if task.is_classifier:
        # The gradient shrinks with p(1 - p) under class imbalance, so increase the step size to compensate.
        step_size = min(1.0, step_size * math.cosh(_log_odds(task, labels) / 2) ** 2)
    bit_layout = build_bit_layout(
        {name: len(thresholds) + 1 for name, thresholds in bins.thresholds.items()}
    )
    return Learner(
        bit_layout,
        task.loss,
        task.positive_weight,
        step_size,
        boosting.max_depth,
        boosting.min_leaf_rows,
    )


def choose_partition_count(
    n_rows: int, n_cores: int, max_rows: int = MAX_PARTITION_ROWS
) -> int:
    """Choose a partition count for caching that needs the fewest full task waves within the partition size limits."""
    n_waves = math.ceil(n_rows / (n_cores * max_rows))
    return min(n_waves * n_cores, math.ceil(n_rows / MIN_PARTITION_ROWS))


def _boost(
    train_df: DataFrame,
    validation_df: DataFrame,
    bins: Bins,
    task: Task,
    labels: Row,
    boosting: BoostingParams,
) -> tuple[list[Tree], ValidationCurve]:
    """Return the final trees up to the best round and the validation curve. Keep all rounds without validation data."""
    learner = _learner(bins, task, labels, boosting)
    n_cores = train_df.sparkSession.sparkContext.defaultParallelism
    columns = *[col(name).cast("double") for name in bins.thresholds], col(
        task.label
    ).cast("double").alias("label")

    def cache_dataset(rows: DataFrame, n_partitions: int, jitter: Column) -> ScoredRows:
        common_args = (
            rows.select(*columns, jitter.alias("nudge")),
            bins.thresholds,
            learner,
        )
        dataset = (
            PooledRows(*common_args)
            if PooledRows.suits(learner)
            else ScoredRows(*common_args, n_partitions)
        )
        return exit_stack.enter_context(closing(dataset))

    with ExitStack() as exit_stack:
        jitter = TIE_BREAK * xxhash64(lit(boosting.seed), "line_id") / 2.0**63
        train_set = cache_dataset(
            train_df, choose_partition_count(labels.n, n_cores), jitter
        )
        trees = train_set.grow(boosting.max_rounds)
        if labels.n_judged:
            validation_set = cache_dataset(
                validation_df,
                choose_partition_count(
                    labels.n_judged, n_cores, MAX_VALIDATION_PARTITION_ROWS
                ),
                lit(0.0),
            )
            fitted_trees, curve = _boost_with_early_stopping(
                trees, validation_set, task, labels, boosting
            )
        else:
            fitted_trees, curve = list(trees), ValidationCurve({}, None)
        # A classifier's margins are half the log-odds.
        ensemble = [
            bins.restore(tree, 2.0 if task.is_classifier else 1.0)
            for tree in fitted_trees[: curve.best_round]
        ]
        if task.is_classifier:
            ensemble = calibrate(
                ensemble,
                train_set.scores_after(len(ensemble)).mapValues(
                    lambda margins: 2.0 * margins
                ),
                task,
            )
        return ensemble, curve


def _boost_with_early_stopping(
    trees: Iterator[Tree],
    validation_set: ScoredRows,
    task: Task,
    labels: Row,
    boosting: BoostingParams,
) -> tuple[list[Tree], ValidationCurve]:
    """Fit trees until early stopping and return them with the validation curve. Run all rounds if there is no metric."""
    fitted_trees = []
    curve = ValidationCurve({}, None)
    round_budget = 3 * boosting.patience
    while block := list(
        islice(trees, min(BLOCK_ROUNDS, round_budget - len(fitted_trees)))
    ):
        fitted_trees += block
        round_metrics = [
            *curve.values.items(),
            *validation_set.judge(block, labels.n_judged),
        ]
        if not round_metrics:
            return [*fitted_trees, *trees], curve
        curve = stop_early(round_metrics, task.is_classifier, boosting.patience)
        if len(fitted_trees) - curve.best_round >= boosting.patience:
            break
        round_budget = next_round_budget(curve, boosting)
    return fitted_trees, curve


def export_trees(
    model: GBTClassificationModel | GBTRegressionModel,
    features: Sequence[str],
    scale: float,
) -> list[Tree]:
    """Convert a fitted MLlib ensemble to ``Tree`` objects. PySpark does not expose the nodes, so read them from the JVM."""

    def add_subtree(java_node, weight: float, nodes: list[Node]) -> int:
        node_index = len(nodes)
        nodes.append(Node(leaf_value=weight * java_node.prediction()))
        if java_node.numDescendants():
            split = java_node.split()
            nodes[node_index] = Node(
                feature=features[split.featureIndex()],
                threshold=split.threshold(),
                left_node=add_subtree(java_node.leftChild(), weight, nodes),
                right_node=add_subtree(java_node.rightChild(), weight, nodes),
                gain=java_node.gain() * java_node.impurityStats().count(),
            )
        return node_index

    ensemble = [
        Tree(boost_round, []) for boost_round in range(1, model.getNumTrees + 1)
    ]
    for tree, java_tree, weight in zip(
        ensemble, model._java_obj.trees(), model.treeWeights
    ):
        add_subtree(java_tree.rootNode(), scale * weight, tree.nodes)
    return ensemble
