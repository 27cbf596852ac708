"""Variants of the history features: as of request time, point-in-time correct, and over the full history."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from pricewright.functions.calendar import calendar_parts, epoch_micros
from pricewright.functions.parsing import valid_price_or_null
from pricewright.functions.reshaping import record
from pricewright.operators.features import (
    accumulate_history,
    entity_totals,
    build_history_columns,
    label_lines,
)
from pricewright.operators.ledger import Ledger
from pricewright.operators.returns import removes_sale
from pricewright.operators.running import OrderedGroups, split_hot_keys
from pricewright.rules import PAIR_KEYS
from pricewright.sources.scratch import stage

_EVENT_COLUMNS = [*PAIR_KEYS, "invoicedate", "line_id", "price", "is_success"]

# An event either adds a line to the history (change = 1) or is a read-only lookup (change = 0).
# Lookups sort first within a timestamp, so they see only strictly earlier transactions.
_EVENT_WINDOWS = tuple(
    OrderedGroups([key], ["invoicedate", "is_change", "line_id"]) for key in PAIR_KEYS
)

# Lines with the same timestamp are excluded from each other's history, so one row can both read and update it.
_TIMESTAMP_WINDOWS = tuple(
    OrderedGroups([key], ["instant", "line_id"], by_instant=True) for key in PAIR_KEYS
)

# Powers of two that split a price into components that can be added and retracted without floating-point error.
_PRICE_PART_UNITS = (2.0**28, 1.0, 2.0**-24)


def _compute_as_of_history(events_df: DataFrame) -> DataFrame:
    """Return the lookup events (``change == 0``) with their history features."""
    change = col("change")
    events_df = events_df.withColumn("is_change", change != 0)
    price_deltas = [when(col("is_change"), change * col("price"))]
    windows = split_hot_keys(events_df, *_EVENT_WINDOWS)
    return accumulate_history(
        events_df, windows, change, change * col("is_success"), price_deltas
    ).where(change == 0)


def build_request_features(labelled_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Build the model inputs for each timestamped request from strictly earlier curated lines."""
    request_events_df = (
        requests_df.where(col("requested_at").isNotNull())
        .select(
            *PAIR_KEYS,
            col("requested_at").alias("invoicedate"),
            col("request_id").alias("line_id"),
            valid_price_or_null(col("offered_price")).alias("price"),
            lit(0).alias("is_success"),
            lit(0).alias("change"),
        )
        .distinct()
    )
    line_events_df = labelled_df.select(*_EVENT_COLUMNS, lit(1).alias("change"))
    return _compute_as_of_history(
        line_events_df.unionByName(stage(request_events_df, "requests"))
    ).withColumns(
        {
            "request_id": col("line_id"),
            "price_deviation": when(col("price").isNotNull(), col("price_deviation")),
            **calendar_parts(col("invoicedate")),
        }
    )


def build_point_in_time_features(ledger: Ledger) -> DataFrame:
    """Build history features for each curated line using only what was known before its timestamp.

    The feature table excludes a removed sale retroactively. Here the sale counts until its first late or
    partial return, and is retracted at that time.
    """
    retractions_df = stage(
        ledger.matches.where(removes_sale(*ledger.rule))
        .select(
            explode(array("neg_id", "pos_id")).alias("line_id"), "returned_at", "neg_id"
        )
        .groupBy("line_id")
        .agg(
            F.min("returned_at").alias("withdrawn_at"),
            min_by("neg_id", "returned_at").alias("withdrawn_by"),
        ),
        "withdrawals",
    )

    # A curated line emits an insertion. A removed sale emits an insertion and a retraction; its return emits nothing.
    insertion = record(invoicedate=col("invoicedate"), line_id=col("line_id"), change=1)
    retraction = record(
        invoicedate=col("withdrawn_at"), line_id=col("withdrawn_by"), change=-1
    )
    is_curated = isnull("withdrawn_at")
    is_sale = col("is_success") == 1
    changes = when(is_curated, array(insertion)).when(
        is_sale, array(insertion, retraction)
    )
    lines_df = label_lines(
        ledger.for_reuse(ledger.clean.join(retractions_df, "line_id", "left"))
    )
    events_df = lines_df.select(
        *PAIR_KEYS,
        "price",
        "is_success",
        is_curated.alias("is_curated"),
        inline(changes),
    )

    # Every event has the sort key of a clean line, so the split boundaries can be computed without the join.
    timestamp_cols = {"instant": epoch_micros(col("invoicedate"))}
    windows = split_hot_keys(
        ledger.clean.withColumns(timestamp_cols),
        *_TIMESTAMP_WINDOWS,
        n_rows=ledger.n_clean,
    )
    price, change = col("price"), col("change")
    remainders = [price, *[price % unit for unit in _PRICE_PART_UNITS], lit(0.0)]
    price_deltas = [change * (coarse - fine) for coarse, fine in pairwise(remainders)]
    history_df = accumulate_history(
        events_df.withColumns(timestamp_cols),
        windows,
        change,
        change * col("is_success"),
        price_deltas,
    )
    return history_df.where("is_curated").drop("instant", "is_curated", "change")


def build_full_history_features(labelled_df: DataFrame) -> DataFrame:
    """Build history features over all lines of each customer and product, including later ones.

    These leak future data into every row. Use them only to measure that leakage, never for pricing.
    """
    joined_df = labelled_df
    for key in PAIR_KEYS:
        totals_df = entity_totals(labelled_df, key).select(
            key, struct("lines", "sales", "prices").alias(f"_{key}")
        )
        joined_df = joined_df.join(stage(totals_df, "entity-totals"), key, "left")
    fields = (
        "_customer_id.lines",
        "_customer_id.sales",
        "_stockcode.lines",
        "_stockcode.sales",
        "_stockcode.prices",
    )
    columns = build_history_columns(*map(col, fields))
    return joined_df.withColumns(columns).drop(*[f"_{key}" for key in PAIR_KEYS])
