"""Exact ROC-AUC for multiple sets of scores on the same rows, such as one per boosting round.

Shuffling one record per row and score would cost far more than computing the scores. Instead, each task sorts its
scores and emits them as arrays, one per score range. Only rows in the same range need to be compared.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
from pyspark import RDD, cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Target rows per score range. Range boundaries come from a bounded sample and only affect load balancing.
RANGE_ROWS = 500_000
MAX_RANGES = 4_096
SAMPLES_PER_RANGE = 32

# Number of blocks a task sorts at a time.
BLOCKS_PER_SORT = 20

# A block's binary labels and its score matrix of shape (n_steps, n_rows).
ScoredBlock = tuple[np.ndarray, np.ndarray]

# Distinct scores in ascending order, and the row count for each.
SortedRun = tuple[np.ndarray, np.ndarray]


def roc_auc_by_step(
    score_blocks: Callable[[int], RDD[ScoredBlock]], n_rows: int, n_steps: int
) -> list[float]:
    """Return the ROC-AUC at each step, counting ties as 0.5, or an empty list if either class is missing.

    ``score_blocks(n)`` must score about one in every ``n`` rows, and ``score_blocks(1)`` must score all rows.
    """
    n_ranges, cuts = min(math.ceil(n_rows / RANGE_ROWS), MAX_RANGES), np.empty(
        (n_steps, 0)
    )
    if n_ranges > 1:
        sample = (
            score_blocks(max(1, n_rows // (n_ranges * SAMPLES_PER_RANGE)))
            .values()
            .collect()
        )
        cuts = np.sort(np.hstack([cuts, *sample]))[
            :, SAMPLES_PER_RANGE::SAMPLES_PER_RANGE
        ]
    runs = score_blocks(1).mapPartitions(
        lambda blocks: _build_sorted_runs(blocks, cuts)
    )
    range_stats = runs.groupByKey(max(1, n_ranges)).mapValues(_compute_range_stats)
    totals = np.zeros((n_steps, 3))
    for (step, _), (n_neg, n_pos, u_stat) in sorted(range_stats.collect()):
        totals[step] += n_neg, n_pos, u_stat + n_pos * totals[step, 0]
    range_stats.cleanShuffleDependencies()
    return [
        u_stat / (n_neg * n_pos)
        for n_neg, n_pos, u_stat in totals.tolist()
        if n_neg and n_pos
    ]


def _build_sorted_runs(
    blocks: Iterable[ScoredBlock], cuts: np.ndarray
) -> Iterator[tuple[tuple[int, int], tuple[int, SortedRun]]]:
    """Yield sorted runs by step, range and class, deduplicating scores to reduce shuffle size."""
    blocks = iter(blocks)
    while chunk := list(islice(blocks, BLOCKS_PER_SORT)):
        labels = np.concatenate([block_labels for block_labels, _ in chunk])
        for step, boundaries in enumerate(cuts):
            scores = np.concatenate([block_scores[step] for _, block_scores in chunk])
            for label in (0, 1):
                values, counts = np.unique(scores[labels == label], return_counts=True)
                offsets = np.searchsorted(values, boundaries)
                counts = counts.astype(np.min_scalar_type(counts.max(initial=0)))
                for range_idx, run in enumerate(
                    zip(np.split(values, offsets), np.split(counts, offsets))
                ):
                    if len(run[0]):
                        yield (step, range_idx), (label, run)


def _compute_range_stats(
    runs: Iterable[tuple[int, SortedRun]],
) -> tuple[int, int, float]:
    """Return a range's negative count, positive count and Mann-Whitney U statistic for the positive class."""
    runs_by_class = [], []
    for label, run in runs:
        runs_by_class[label].append(run)
    n_neg, n_pos = (
        sum(int(counts.sum()) for _, counts in class_runs)
        for class_runs in runs_by_class
    )
    if not n_neg or not n_pos:
        return n_neg, n_pos, 0.0
    if n_neg <= n_pos:
        return n_neg, n_pos, _mann_whitney_u(runs_by_class[1], runs_by_class[0])
    return (
        n_neg,
        n_pos,
        n_neg * n_pos - _mann_whitney_u(runs_by_class[0], runs_by_class[1]),
    )


def _mann_whitney_u(runs: list[SortedRun], other_runs: list[SortedRun]) -> float:
    """Return the U statistic of ``runs``. Only ``other_runs`` are merged, so they should be the minority class."""
    scores, counts = map(np.concatenate, zip(*other_runs))
    order = np.argsort(scores)
    scores, n_below = scores[order], np.concatenate([[0.0], np.cumsum(counts[order])])
    n_pairs = (
        (n * n_below[np.searchsorted(scores, x, side)]).sum()
        for x, n in runs
        for side in ("left", "right")
    )
    return float(sum(n_pairs)) / 2
