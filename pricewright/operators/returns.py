"""Match returns to sales, classify return reasons, and curate the ledger.

The input is clean lines with a unique, orderable ``line_id``.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lead,
    least,
    lit,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)

from pricewright.functions.calendar import hours_between
from pricewright.operators.running import (
    Measure,
    OrderedGroups,
    highest,
    lowest,
    split_hot_keys,
    sum_measure,
)
from pricewright.rules import PAIR_KEYS, ReturnRule
from pricewright.sources.scratch import stage

# 'negative' sorts before 'positive', so a return never matches a sale with the same timestamp.
PAIR_WINDOW = OrderedGroups(PAIR_KEYS, ["invoicedate", "transaction_type", "line_id"])
_QUANTITY_WINDOW = OrderedGroups(
    [*PAIR_KEYS, "sale_time"], ["units", "transaction_type", "line_id"]
)

SIDES = ("smaller", "larger")

# The Bloom filter uses one 64-bit word per few dropped ids, capped at a size that is safe to broadcast.
# Hitting the cap only raises the false positive rate, which sends more lines to the exact join.
IDS_PER_BLOOM_WORD = 6
MAX_FILTER_WORDS = 1_000_000
_BITS_PER_ID = 3


def is_sale() -> Column:
    """Return whether a clean line is a sale."""
    return col("transaction_type") == "positive"


def find_nearest_sales(
    clean: DataFrame, timelines: OrderedGroups | None = None
) -> DataFrame:
    """Summarise the candidate sales for each return with earlier sales of the same customer and product.

    Two window passes avoid joining returns to all their candidates. The first counts the candidates
    (``n_candidates``) and finds their earliest and latest timestamps (``first_sale_time``, ``sale_time``). The second
    sorts the ``n_latest`` sales at the latest timestamp and their returns by units, and finds the closest sale on
    each side. ``smaller`` and ``larger`` are null or a struct of that sale's ``qty_diff``, ``pos_id`` and units
    ``sold``; ``n_smaller`` and ``n_larger`` count the sales with exactly that quantity.

    Pass ``timelines`` to reuse a ``PAIR_WINDOW`` whose hot keys have already been split for these lines.
    """
    lines = clean.where(col("stockcode").isNotNull()).select(
        *PAIR_KEYS, *PAIR_WINDOW.order, "quantity"
    )
    timelines = timelines or split_hot_keys(lines, PAIR_WINDOW)[0]
    nearest_sales = _find_nearest_sales_unskewed(
        lines.where(~timelines.is_split()), replace(timelines, cuts=())
    )
    if timelines.cuts:
        return nearest_sales.unionByName(
            _find_nearest_sales_skewed(lines.where(timelines.is_split()), timelines)
        )
    return nearest_sales


def _find_nearest_sales_unskewed(
    lines: DataFrame, timelines: OrderedGroups
) -> DataFrame:
    """Run both passes with a single shuffle.

    Most pairs have no returns, so a hash semi join within each partition filters them out before the sort.
    A sale can only match if the next row is a return or a sale with the same timestamp, so all other sales
    skip the second pass.
    """
    return_keys = timelines.partitioned(lines.where(~is_sale()).select(PAIR_KEYS)).hint(
        "shuffle_hash"
    )
    window = Window.partitionBy(*PAIR_KEYS).orderBy(*timelines.order)
    next_type, next_time = (
        lead(name).over(window) for name in ("transaction_type", "invoicedate")
    )
    is_matchable = (
        ~is_sale()
        | (next_type != col("transaction_type"))
        | (next_time == col("invoicedate"))
    )
    flagged = (
        timelines.partitioned(lines)
        .join(return_keys, PAIR_KEYS, "left_semi")
        .withColumn("_matters", is_matchable)
    )
    anchored = _with_sale_time(flagged, timelines).where("_matters").drop("_matters")
    duplicate_count = count("*").over(
        Window.partitionBy(*_QUANTITY_WINDOW.keys, "units", "transaction_type")
    )
    return _with_closest_sales(
        anchored.withColumns({"copies": duplicate_count, "stands_for": lit(1)}),
        _QUANTITY_WINDOW,
    )


def _find_nearest_sales_skewed(lines: DataFrame, timelines: OrderedGroups) -> DataFrame:
    """Run both passes on skewed pairs, splitting hot keys separately for each pass.

    The second pass reads only sales at timestamps referenced by a return, deduplicated by quantity.
    """
    return_lines = stage(
        _with_sale_time(lines, timelines).where(~is_sale()), "anchored-returns"
    )
    sale_time_keys = stage(
        return_lines.select(_QUANTITY_WINDOW.keys).distinct(), "returned-instants"
    )
    sales = (
        lines.where(is_sale())
        .withColumnsRenamed({"invoicedate": "sale_time", "quantity": "units"})
        .join(sale_time_keys, _QUANTITY_WINDOW.keys, "left_semi")
        .groupBy(
            struct(*_QUANTITY_WINDOW.keys, "units", "transaction_type").alias("sale")
        )
        .agg(F.min("line_id").alias("line_id"), count("*").alias("copies"))
        .select("sale.*", "line_id", "copies", col("copies").alias("stands_for"))
    )
    anchored = stage(
        return_lines.unionByName(sales, allowMissingColumns=True), "anchored-lines"
    )
    return _with_closest_sales(anchored, *split_hot_keys(anchored, _QUANTITY_WINDOW))


def _with_sale_time(lines: DataFrame, timelines: OrderedGroups) -> DataFrame:
    """Add the candidate sale count and timestamps (first pass).

    For a sale, ``sale_time`` is its own timestamp. ``units`` is the quantity of an exactly matching sale.
    """
    is_sale_line = is_sale()
    sold_at = when(is_sale_line, col("invoicedate"))
    candidate_measures = {
        "sale_time": highest(sold_at),
        "first_sale_time": lowest(sold_at),
        "n_candidates": sum_measure(is_sale_line.cast("int")),
    }
    match_columns = {
        "sale_time": coalesce(sold_at, "sale_time"),
        "units": when(is_sale_line, col("quantity")).otherwise(-col("quantity")),
    }
    return (
        timelines.preceding(lines, candidate_measures)
        .withColumns(match_columns)
        .where(col("sale_time").isNotNull())
    )


def _with_closest_sales(anchored: DataFrame, by_units: OrderedGroups) -> DataFrame:
    """Add the closest sale by quantity on each side and keep only the returns (second pass).

    ``copies`` is a sale's duplicate count. ``stands_for`` is its row weight: 1, or ``copies`` if deduplicated.
    """
    is_sale_line, units = is_sale(), col("units")

    def build_measures(side: str, distance: Column) -> dict[str, Measure]:
        return {
            side: lowest(
                when(is_sale_line, struct(distance, "line_id", units.alias("sold")))
            ),
            f"n_{side}": lowest(when(is_sale_line, struct(distance, "copies"))),
            f"all_{side}": sum_measure(when(is_sale_line, col("stands_for"))),
        }

    summary_columns = {"n_latest": col("all_smaller") + col("all_larger")}
    for side in SIDES:
        sold = col(f"{side}.sold")
        candidate = struct(
            F.abs(sold - units).alias("qty_diff"),
            col(f"{side}.line_id").alias("pos_id"),
            sold,
        )
        summary_columns |= {
            side: when(sold.isNotNull(), candidate),
            f"n_{side}": col(f"n_{side}.copies"),
        }
    with_neighbours = by_units.preceding(anchored, build_measures("smaller", -units))
    with_neighbours = by_units.following(
        with_neighbours, build_measures("larger", units), source=anchored
    )
    return (
        with_neighbours.where(~is_sale_line)
        .withColumns(summary_columns)
        .drop("copies", "stands_for", "all_smaller", "all_larger")
    )


def match_returns(
    clean: DataFrame, timelines: OrderedGroups | None = None
) -> DataFrame:
    """Match each return (``neg_id``) to the sale (``pos_id``) that it most likely reverses.

    Selects the latest earlier sale, breaking ties by closest quantity and then lowest id. A sale can match
    multiple returns. Unmatched returns are omitted.
    """
    best_match = least(*SIDES)
    return find_nearest_sales(clean, timelines).select(
        col("line_id").alias("neg_id"),
        best_match["pos_id"].alias("pos_id"),
        hours_between(col("sale_time"), col("invoicedate")).alias("delta_hours"),
        (F.abs("quantity") / best_match["sold"]).alias("return_ratio"),
        col("invoicedate").alias("returned_at"),
        F.abs("quantity").alias("returned_quantity"),
        best_match["sold"].alias("sold_quantity"),
    )


def return_reason(quick_hours: Column | float, full_ratio: Column | float) -> Column:
    """Derive a return's business reason from its match columns."""
    is_quick = col("delta_hours") < quick_hours
    is_full = col("return_ratio") >= full_ratio
    return (
        when(isnull("pos_id"), "unmatched")
        .when(is_quick & is_full, "price_rejection")
        .when(is_full, "quality_issue")
        .when(is_quick, "operational_error")
        .otherwise("demand_miscalculation")
    )


def return_event_type(
    quick_hours: Column | float, full_ratio: Column | float
) -> Column:
    """Derive the coarser label used by the models. Unmatched returns count as price rejections."""
    return (
        when(~removes_sale(quick_hours, full_ratio), "price_rejection")
        .when(col("return_ratio") >= full_ratio, "quality_return")
        .otherwise("other_return")
    )


def removes_sale(quick_hours: Column | float, full_ratio: Column | float) -> Column:
    """Check whether a return is late or partial. Such a return has no price signal and is dropped with its sale."""
    return coalesce(
        (col("delta_hours") >= quick_hours) | (col("return_ratio") < full_ratio),
        lit(False),
    )


def add_return_reasons(
    clean: DataFrame, matches: DataFrame, rule: ReturnRule = ReturnRule()
) -> DataFrame:
    """Left join the return lines to their matches and add ``return_reason``."""
    returns = clean.where(~is_sale()).join(
        matches.withColumnRenamed("neg_id", "line_id"), "line_id", "left"
    )
    return returns.withColumn("return_reason", return_reason(*rule))


def classify_events(
    clean: DataFrame, matches: DataFrame, rule: ReturnRule = ReturnRule()
) -> DataFrame:
    """Label each line with its ``event_type`` and the id of the sale it removes, if any. Sales need no join."""
    returns = add_return_reasons(clean, matches, rule).select(
        "line_id",
        return_event_type(*rule).alias("event_type"),
        when(removes_sale(*rule), col("pos_id")).alias("paired_pos_id_to_remove"),
    )
    sales = clean.where(is_sale()).select(
        "line_id", lit("positive").alias("event_type")
    )
    return returns.unionByName(sales, allowMissingColumns=True)


def get_dropped_line_ids(
    matches: DataFrame, rule: ReturnRule = ReturnRule()
) -> DataFrame:
    """Return the distinct ``line_id`` values of late or partial returns and their matched sales."""
    return (
        matches.where(removes_sale(*rule))
        .select(explode(array("neg_id", "pos_id")).alias("line_id"))
        .distinct()
    )


def curate(clean: DataFrame, dropped_ids: DataFrame) -> DataFrame:
    """Filter out ``dropped_ids``, keeping the lines with a price signal: retained sales and price rejections."""
    return clean.join(dropped_ids, "line_id", "left_anti")


def curate_with_bloom_filter(
    clean: DataFrame, dropped_ids: DataFrame, n_dropped: int
) -> DataFrame:
    """Apply ``curate`` when ``dropped_ids`` is too large to broadcast. Only Bloom filter hits are shuffled."""
    id_hash = xxhash64("line_id")
    n_words = min(1 + n_dropped // IDS_PER_BLOOM_WORD, MAX_FILTER_WORDS)
    bit_offsets = [
        shiftright(id_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_ID)
    ]
    bit_masks = [
        call_function("shiftleft", lit(1).cast("long"), offset)
        for offset in bit_offsets
    ]
    mask = reduce(lambda left, right: left.bitwiseOR(right), bit_masks)
    word_index = pmod(shiftright(id_hash, 6 * _BITS_PER_ID), lit(n_words))
    bloom_filter = stage(
        dropped_ids.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits")),
        "dropped-filter",
    )
    may_be_dropped = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    hits, misses = (
        clean.join(broadcast(bloom_filter), may_be_dropped, how)
        for how in ("left_semi", "left_anti")
    )
    return stage(curate(hits, dropped_ids.hint("merge")), "settled-lines").unionByName(
        misses
    )


def mark_dropped(lines: DataFrame, dropped_ids: DataFrame, name: str) -> DataFrame:
    """Add a boolean column ``name`` that flags the lines ``curate`` would drop."""
    flagged = lines.join(dropped_ids.withColumn(name, lit(True)), "line_id", "left")
    return flagged.withColumn(name, col(name).isNotNull())
