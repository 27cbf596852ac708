"""Vectorized decision tree inference on Arrow batches.

Written as ``CASE`` expressions, even ninety small trees make one generated method too long for the JVM to
compile, and the plan grows with the model. On Arrow batches the plan stays small, and the splits that
do not depend on price are evaluated once per row rather than once per candidate price.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from pricewright.functions.formulas import (
    expected_quantity,
    expected_revenue,
    price_deviation,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Lookups dominate scoring cost, so small trees share one table of leaf sums up to about this size.
_LOOKUP_ENTRIES = 4096

# Maximum number of split masks cached per batch. Trees trained on binned features often repeat splits.
_MAX_CACHED_SPLITS = 512


class Node(NamedTuple):
    """A leaf holding only a value, or a split that routes values in ``categories`` or <= ``threshold`` left."""

    feature: str | None = None
    threshold: float | None = None
    categories: Sequence[str] | None = None
    left_node: int | None = None
    right_node: int | None = None
    gain: float | None = None
    leaf_value: float | None = None


class Tree(NamedTuple):
    """The nodes of a tree, root first, and the boosting round that added it."""

    boost_round: int
    nodes: Sequence[Node]


class Categories(NamedTuple):
    """A dictionary-encoded string column: one code per row and the value-to-code mapping."""

    codes: np.ndarray
    code_of: Mapping[str | None, int]


Inputs = Mapping[str, np.ndarray | Categories]
Ensembles = Mapping[str, Sequence[Tree]]


def read_inputs(batch: pa.StructArray) -> Inputs:
    """Convert a batch to model inputs keyed by field name. Numeric nulls become NaN, which is always routed right."""

    def convert(column: pa.Array) -> np.ndarray | Categories:
        if not (
            pa.types.is_string(column.type) or pa.types.is_large_string(column.type)
        ):
            return column.to_numpy(zero_copy_only=False).astype(np.float64)
        encoded = column.dictionary_encode(null_encoding="encode")
        values = encoded.dictionary.to_numpy(zero_copy_only=False)
        return Categories(
            encoded.indices.to_numpy().astype(np.intp),
            dict(zip(values, range(len(values)))),
        )

    return {
        field.name: convert(column)
        for field, column in zip(batch.type, batch.flatten())
    }


def _goes_left(node: Node, values: np.ndarray | Categories) -> np.ndarray:
    if isinstance(values, np.ndarray):
        return values <= node.threshold
    mask = np.zeros(len(values.code_of), dtype=bool)
    mask[
        [
            values.code_of[name]
            for name in node.categories
            if name is not None and name in values.code_of
        ]
    ] = True
    return mask.take(values.codes)


def _make_split_evaluator(inputs: Inputs) -> Callable[[Node], np.ndarray]:
    """Return a function that evaluates a split to 1 for rows routed left and 0 otherwise."""
    cache: dict[tuple[str, float], np.ndarray] = {}

    def goes_left(node: Node) -> np.ndarray:
        mask = cache.get((node.feature, node.threshold))
        if mask is None:
            values = inputs[node.feature]
            mask = _goes_left(node, values).view(np.int8)
            if isinstance(values, np.ndarray) and len(cache) < _MAX_CACHED_SPLITS:
                cache[node.feature, node.threshold] = mask
        return mask

    return goes_left


def _find_leaf_indices(
    nodes: Sequence[Node], goes_left: Callable[[Node], np.ndarray], index: int = 0
) -> np.ndarray:
    node = nodes[index]
    if node.feature is None:
        return np.min_scalar_type(-len(nodes)).type(index)
    left = _find_leaf_indices(nodes, goes_left, node.left_node)
    right = _find_leaf_indices(nodes, goes_left, node.right_node)
    return right + goes_left(node) * (left - right)


def predict_leaf_values(nodes: Sequence[Node], inputs: Inputs) -> np.ndarray:
    """Return each row's leaf value for a single tree."""
    leaf_indices = _find_leaf_indices(nodes, _make_split_evaluator(inputs))
    return np.array([node.leaf_value or 0.0 for node in nodes]).take(
        leaf_indices, mode="wrap"
    )


def raw_score(trees: Iterable[Tree], inputs: Inputs) -> np.ndarray:
    """Sum the leaf values across trees. The result has the shape of ``inputs["price"]``."""
    score = np.zeros(inputs["price"].shape)
    leaf_sums = np.zeros(1)
    lookup_index = np.int16(0)
    goes_left = _make_split_evaluator(inputs)
    for _, nodes in trees:
        if len(leaf_sums) * len(nodes) > _LOOKUP_ENTRIES:
            score += leaf_sums.take(lookup_index, mode="wrap")
            leaf_sums = np.zeros(1)
        leaf_indices = _find_leaf_indices(nodes, goes_left)
        lookup_index = (
            lookup_index * np.int16(len(nodes)) + leaf_indices
            if len(leaf_sums) > 1
            else leaf_indices
        )
        leaf_sums = np.add.outer(
            leaf_sums, [node.leaf_value or 0.0 for node in nodes]
        ).ravel()
    return score + leaf_sums.take(lookup_index, mode="wrap")


def get_boost_rounds(trees: Iterable[Tree]) -> list[int]:
    """Return the distinct boosting rounds in ascending order."""
    return sorted({tree.boost_round for tree in trees})


def raw_score_by_round(
    trees: Sequence[Tree], boost_rounds: Sequence[int], inputs: Inputs
) -> np.ndarray:
    """Return one row of cumulative raw scores for each of ``boost_rounds``, which must be ascending."""
    round_ranges = zip([-np.inf, *boost_rounds], boost_rounds)
    tree_groups = [
        [tree for tree in trees if lower < tree.boost_round <= upper]
        for lower, upper in round_ranges
    ]
    return np.cumsum([raw_score(group, inputs) for group in tree_groups], axis=0)


def predict_responses(ensembles: Ensembles, inputs: Inputs) -> dict[str, np.ndarray]:
    """Predict the success and large-order probabilities and the regular quantity. An empty model has raw score 0."""
    with np.errstate(over="ignore"):
        return {
            "prob_success": 1
            / (1 + np.exp(-raw_score(ensembles.get("success", ()), inputs))),
            "prob_large_order": 1
            / (1 + np.exp(-raw_score(ensembles.get("large_order", ()), inputs))),
            "pred_regular_qty": np.expm1(
                raw_score(ensembles.get("quantity", ()), inputs)
            ),
        }


def predict_at_prices(
    ensembles: Ensembles, contexts: Inputs, prices: np.ndarray
) -> dict[str, np.ndarray]:
    """Predict responses, expected quantity and expected revenue at ``prices``, shaped (candidates, contexts)."""
    deviations = price_deviation(prices, contexts["historical_avg_price"])
    preds = predict_responses(
        ensembles, {**contexts, "price": prices, "price_deviation": deviations}
    )
    quantity = expected_quantity(
        preds["prob_large_order"], preds["pred_regular_qty"], contexts["large_quantity"]
    )
    revenue = expected_revenue(prices, preds["prob_success"], quantity)
    return {
        "price": prices,
        **preds,
        "expected_quantity": quantity,
        "expected_revenue": revenue,
    }


def to_column(values: np.ndarray) -> pa.Array:
    """Convert a 1-D array to a flat Arrow array, or a 2-D array to a list array with one list per input column."""
    if values.ndim == 1:
        return pa.array(values)
    list_size, n_rows = values.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * list_size, values.T.ravel()
    )


def to_struct(fields: Mapping[str, np.ndarray]) -> pa.StructArray:
    """Convert named arrays to the fields of an Arrow struct array."""
    return pa.StructArray.from_arrays(
        [to_column(values) for values in fields.values()], list(fields)
    )
