"""Platt scaling (Platt, 1999) of a classifier's scores.

Boosted trees rank rare outcomes well long before their scores converge to the true log-odds, but the revenue formula
needs calibrated probabilities. An increasing linear transform of the leaves calibrates them and preserves the ranking.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark import RDD

from pricewright.models.tasks import Task
from pricewright.models.trees import Node, Tree

# Bin width of the score histogram. Leaf values bound the scores, which limits the bins collected to the driver.
SCORE_BIN_WIDTH = 0.002

# Prior weight, in rows, that regularises the fit towards the identity transform when data is sparse.
PRIOR_ROWS = 1.0
MIN_SLOPE = 0.01
NEWTON_STEPS = 100


def calibrate(
    ensemble: Sequence[Tree], scored_rdd: RDD[tuple[np.ndarray, np.ndarray]], task: Task
) -> list[Tree]:
    """Rescale the trees to fit the task's weighted labels. ``scored_rdd`` holds blocks of training labels and scores."""
    _, score_sums, positives, counts = _bin_scores(scored_rdd)
    mean_scores = score_sums / counts
    # Normalise the smaller class weight to 1 so the prior has the same strength under any weighting.
    min_weight = min(task.positive_weight, 1.0)
    slope, intercept = _fit_logistic_regression(
        mean_scores,
        positives * task.positive_weight / min_weight,
        (counts - positives) / min_weight,
    )

    def rescale_tree(tree: Tree, offset: float) -> Tree:
        def rescale_leaf(node: Node) -> Node:
            return Node(leaf_value=slope * node.leaf_value + offset)

        return Tree(
            tree.boost_round,
            [node if node.feature else rescale_leaf(node) for node in tree.nodes],
        )

    return [
        rescale_tree(tree, 0.0 if index else intercept)
        for index, tree in enumerate(ensemble)
    ]


def _bin_scores(scored_rdd: RDD[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Return the non-empty bins in ascending order, with each bin's score sum, positive count and row count."""

    def sum_by_bin(bins: np.ndarray, *weight_arrays: np.ndarray | None) -> np.ndarray:
        unique_bins, bin_indices = np.unique(bins, return_inverse=True)
        return np.stack(
            [
                unique_bins,
                *[np.bincount(bin_indices, weights) for weights in weight_arrays],
            ]
        )

    histograms_rdd = scored_rdd.map(
        lambda block: sum_by_bin(
            np.floor(block[1] / SCORE_BIN_WIDTH), block[1], block[0], None
        )
    )
    return histograms_rdd.treeReduce(
        lambda left, right: sum_by_bin(*np.hstack([left, right]))
    )


def _fit_logistic_regression(
    scores: np.ndarray, positives: np.ndarray, negatives: np.ndarray
) -> tuple[float, float]:
    """Fit a univariate logistic regression by Newton's method, limiting each step's change in any log-odds to 1."""
    design_matrix = np.column_stack([scores, np.ones_like(scores)])
    prior_coefs = np.array([1.0, 0.0])
    coefs = prior_coefs.copy()
    weights = positives + negatives
    for _ in range(NEWTON_STEPS):
        probs = (1 + np.tanh(design_matrix @ coefs / 2)) / 2
        gradient = design_matrix.T @ (weights * probs - positives) + PRIOR_ROWS * (
            coefs - prior_coefs
        )
        hessian = (
            design_matrix.T * (weights * probs * (1 - probs))
        ) @ design_matrix + PRIOR_ROWS * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefs -= step / max(1.0, np.abs(design_matrix @ step).max())
    return max(float(coefs[0]), MIN_SLOPE), float(coefs[1])
