"""Decision lists learned by sequential covering with reduced-error pruning (Fürnkranz and Widmer, 1994)."""

from __future__ import annotations

import operator
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when


@dataclass(frozen=True)
class Condition:
    """A threshold predicate on one feature. Works on both NumPy arrays and Spark columns."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Mapping):
        values = features[self.feature]
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions, with total and positive counts of the labeled rows it was the first to cover."""

    conditions: tuple[Condition, ...]
    n_covered: int = 0
    n_positive: int = 0

    def holds(self, features: Mapping):
        return reduce(
            operator.and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules for the positive class. Rows that match no rule are classified as negative."""

    rules: tuple[Rule, ...] = ()

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """Build a ``CASE`` expression that returns the description of the first matching rule, or null."""
        if not self.rules:
            return lit(None).cast("string")
        first_rule, *remaining_rules = self.rules
        case_expr = when(first_rule.holds(features), str(first_rule))
        return reduce(
            lambda acc, rule: acc.when(rule.holds(features), str(rule)),
            remaining_rules,
            case_expr,
        )


def learn_decision_list(
    features: Mapping[str, np.ndarray],
    is_positive: np.ndarray,
    min_precision: float = 0.75,
    min_support: float = 0.001,
    max_conditions: int = 4,
) -> DecisionList:
    """Learn rules sequentially, each on the rows not covered by earlier rules.

    A rule is grown on two thirds of those rows and pruned on the rest. Learning stops at the first rule that
    covers less than ``min_support`` of all rows, or whose Laplace-corrected precision is below ``min_precision``.
    """
    rules = []
    min_covered = min_support * len(is_positive)
    while is_positive.any() and not is_positive.all():
        is_held_out = (
            np.where(is_positive, np.cumsum(is_positive), np.cumsum(~is_positive)) % 3
            == 0
        )
        conditions = _grow_rule(
            _rows(features, ~is_held_out), is_positive[~is_held_out], max_conditions
        )
        if not conditions:
            break
        rule = _prune_rule(
            conditions, _rows(features, is_held_out), is_positive[is_held_out]
        )
        is_covered = rule.holds(features)
        n_covered = int(is_covered.sum())
        n_positive = int(is_positive[is_covered].sum())
        if (
            n_covered < min_covered
            or (n_positive + 1) / (n_covered + 2) < min_precision
        ):
            break
        rules.append(Rule(rule.conditions, n_covered, n_positive))
        features = _rows(features, ~is_covered)
        is_positive = is_positive[~is_covered]
    return DecisionList(tuple(rules))


def _rows(
    features: Mapping[str, np.ndarray], mask: np.ndarray
) -> dict[str, np.ndarray]:
    return {name: values[mask] for name, values in features.items()}


def _grow_rule(
    features: Mapping[str, np.ndarray], is_positive: np.ndarray, max_conditions: int
) -> list[Condition]:
    """Greedily add the highest-gain condition, breaking ties by widest margin, until no negative row is covered."""
    conditions = []
    while len(conditions) < max_conditions and not is_positive.all():
        splits = [
            split
            for name, values in features.items()
            for split in _find_best_splits(name, values, is_positive)
        ]
        gain, _, condition = max(
            splits, key=lambda split: split[:2], default=(0, 0, None)
        )
        if gain <= 0:
            break
        conditions.append(condition)
        is_covered = condition.holds(features)
        features, is_positive = _rows(features, is_covered), is_positive[is_covered]
    return conditions


def _find_best_splits(
    name: str, values: np.ndarray, is_positive: np.ndarray
) -> Iterator[tuple[float, float, Condition]]:
    """Yield the FOIL information gain, margin and condition for the best lower and upper bound on one feature."""
    order = np.argsort(values)
    values = values[order]
    split_idx = np.flatnonzero(values[1:] > values[:-1])
    if not len(split_idx):
        return
    n_pos_below = np.cumsum(is_positive[order])[split_idx]
    n_below = split_idx + 1
    for above, n_pos, n in (
        (True, is_positive.sum() - n_pos_below, len(values) - n_below),
        (False, n_pos_below, n_below),
    ):
        gains = n_pos * np.log2(np.maximum(n_pos, 1) / n / is_positive.mean())
        low, high = values[split_idx[gains.argmax()] :][:2]
        yield gains.max(), (high - low) / values.std(), Condition(
            name, above, float(low + high) / 2
        )


def _prune_rule(
    conditions: list[Condition],
    features: Mapping[str, np.ndarray],
    is_positive: np.ndarray,
) -> Rule:
    """Return the shortest rule prefix with the best held-out score, or the full rule if no score is positive."""
    prefixes = [
        Rule(tuple(conditions[: index + 1])) for index in range(len(conditions))
    ]
    scores = [
        np.where(is_positive, 1, -1)[rule.holds(features)].sum() for rule in prefixes
    ]
    return prefixes[int(np.argmax(scores))] if max(scores) > 0 else prefixes[-1]
