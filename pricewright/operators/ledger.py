"""The data preparation pipeline, from clean invoice lines to the feature table."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, monotonically_increasing_id, struct

from pricewright.operators import returns
from pricewright.operators.cleaning import clean_lines
from pricewright.operators.features import (
    ENTITY_WINDOWS,
    add_history_features,
    label_lines,
)
from pricewright.operators.running import OrderedGroups, split_hot_keys
from pricewright.rules import ReturnRule
from pricewright.sources.scratch import stage

log = logging.getLogger(__name__)

# Columns required by return matching, history features and pricing.
LEDGER_COLUMNS = (
    "line_id",
    "customer_id",
    "stockcode",
    "invoicedate",
    "quantity",
    "price",
    "transaction_type",
)

# Approximate line count at which the set of dropped ids becomes too large to broadcast.
STORE_SETTLED_FROM = 50_000_000

# Maximum number of dropped ids to broadcast directly.
MAX_BROADCAST_IDS = 250_000


class SavedFeatures:
    """Adapts a saved feature table to the ``Ledger`` interface from ``curated`` onward. Quantities are absolute."""

    entity_timelines = None

    def __init__(self, features: DataFrame):
        if "line_id" not in features.columns:
            line_id = (
                struct("file_id", "record_no")
                if "record_no" in features.columns
                else col("unique_id")
            )
            features = features.withColumn("line_id", line_id)
        self.curated = self.labelled = self.features = features


class Ledger:
    """Clean invoice lines and the DataFrames derived from them, each built lazily on first access.

    The clean lines are scanned several times, so they should be materialized.
    """

    def __init__(self, clean_df: DataFrame, rule: ReturnRule = ReturnRule()):
        self.spark = clean_df.sparkSession
        self.clean = clean_df
        self.rule = rule

    @classmethod
    def from_raw(
        cls,
        raw_df: DataFrame,
        columns: Sequence[str] = ("*",),
        rule: ReturnRule = ReturnRule(),
    ) -> Ledger:
        """Clean raw lines, parsing them once and keeping the given columns.

        If ``line_id`` is missing, unique ids are generated in read order; staging the lines keeps them stable.
        """
        if "line_id" not in raw_df.columns:
            raw_df = raw_df.withColumn("line_id", monotonically_increasing_id())
        return cls(stage(clean_lines(raw_df).select(*columns), "clean-lines"), rule)

    @cached_property
    def n_clean(self) -> int:
        """The number of clean lines."""
        return self.clean.count()

    @cached_property
    def _timelines(self) -> list[OrderedGroups]:
        return split_hot_keys(
            self.clean, returns.PAIR_WINDOW, *ENTITY_WINDOWS, n_rows=self.n_clean
        )

    @property
    def pair_timelines(self) -> OrderedGroups:
        """The time-ordered window per customer-product pair, with hot keys split."""
        return self._timelines[0]

    @property
    def entity_timelines(self) -> list[OrderedGroups]:
        """The time-ordered customer and product windows, with hot keys split."""
        return self._timelines[1:]

    @cached_property
    def matches(self) -> DataFrame:
        """Each matched return with its sale."""
        return returns.match_returns(self.clean, self.pair_timelines)

    @cached_property
    def dropped_ids(self) -> DataFrame:
        """The ids of the lines removed by return reconciliation."""
        return stage(
            returns.get_dropped_line_ids(self.matches, self.rule), "dropped-lines"
        )

    @cached_property
    def n_dropped(self) -> int:
        """The number of lines removed by return reconciliation."""
        return self.dropped_ids.count()

    @cached_property
    def curated(self) -> DataFrame:
        """The sales and price rejections that remain after return reconciliation, unmodified."""
        if self.n_dropped > MAX_BROADCAST_IDS or self.n_clean >= STORE_SETTLED_FROM:
            return returns.curate_with_bloom_filter(
                self.clean, self.dropped_ids, self.n_dropped
            )
        return returns.curate(self.clean, broadcast(self.dropped_ids))

    @cached_property
    def labelled(self) -> DataFrame:
        """The feature rows without the history columns, avoiding the two shuffles those require."""
        return label_lines(self.curated)

    @cached_property
    def features(self) -> DataFrame:
        """The feature table."""
        return add_history_features(self.labelled, self.entity_timelines)

    def for_reuse(self, joined_df: DataFrame) -> DataFrame:
        """Materialize a join of the lines to dropped ids if it is large enough that every scan would reshuffle."""
        return (
            stage(joined_df, "settled-lines")
            if self.n_clean >= STORE_SETTLED_FROM
            else joined_df
        )

    def report_counts(self) -> None:
        """Log how many lines are left after cleaning and after settling returns."""
        log.info("%d lines after cleaning", self.n_clean)
        log.info("%d lines after settling returns", self.n_clean - self.n_dropped)
