"""Candidate split thresholds that depend only on the training data, regardless of its partitioning."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, least, lit, pmod, xxhash64

from pricewright.models.trees import Node, Tree

# Approximate sample size for computing quantile thresholds. Rows are sampled by a hash of their id.
SAMPLE_ROWS = 50_000

# Minimum fraction of rows per bin, so that a bin index fits in one byte.
MIN_BIN_SHARE = 1 / 256

# Differences beyond this many decimals may be floating-point noise from summation order.
_DECIMALS = 9
_MAX_FEATURE_VALUE = 1e300


def _clip_to_finite(feature: str) -> Column:
    """Clip infinity and NaN from extreme prices so thresholds stay finite. NaN maps to the maximum and still splits right."""
    return greatest(
        least(col(feature).cast("double"), lit(_MAX_FEATURE_VALUE)),
        lit(-_MAX_FEATURE_VALUE),
    )


@dataclass(frozen=True)
class Bins:
    """Ascending bin thresholds for each feature. Bin 0 holds the values up to the first threshold."""

    thresholds: Mapping[str, Sequence[float]]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        n_rows: int,
        features: Sequence[str],
        max_bins: int,
        seed: int,
    ) -> Bins:
        """Fit approximately equal-frequency bins on a deterministic sample."""
        is_sampled = pmod(xxhash64("line_id", lit(seed)), lit(n_rows)) < SAMPLE_ROWS
        sample = (
            df.where(is_sampled)
            .select([_clip_to_finite(name).alias(name) for name in features])
            .toArrow()
        )
        return cls(
            {
                name: _compute_thresholds(sample[name].to_numpy(), max_bins)
                for name in features
            }
        )

    def restore(self, tree: Tree, scale: float) -> Tree:
        """Convert a tree's split thresholds from bin indices to feature values, and scale its leaves."""

        def restore_node(node: Node) -> Node:
            if node.feature is None:
                return Node(leaf_value=scale * node.leaf_value)
            return node._replace(
                threshold=self.thresholds[node.feature][node.threshold]
            )

        return Tree(tree.boost_round, list(map(restore_node, tree.nodes)))


def _compute_thresholds(sample: np.ndarray, max_bins: int) -> list[float]:
    """Place a threshold between distinct values when the current bin is full or the next value would fill a bin alone."""
    fractional_parts, integer_parts = np.modf(sample)
    values, counts = np.unique(
        integer_parts + fractional_parts.round(_DECIMALS), return_counts=True
    )
    target_bin_size = len(sample) / max_bins
    min_bin_size = len(sample) * MIN_BIN_SHARE
    thresholds, n_binned = [], 0
    for index, cumulative_count in enumerate(np.cumsum(counts[:-1]).tolist()):
        should_split = (
            max(cumulative_count - n_binned, counts[index + 1]) >= target_bin_size
        )
        if (
            should_split
            and min(cumulative_count - n_binned, len(sample) - cumulative_count)
            >= min_bin_size
        ):
            thresholds.append(float(values[index] + values[index + 1]) / 2)
            n_binned = cumulative_count
    return thresholds
