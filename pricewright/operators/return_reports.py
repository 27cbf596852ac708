"""Reports on return matching and the lines dropped during curation."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    least,
    lit,
    try_divide,
    when,
)

from pricewright.functions.aggregates import line_value, sum_if
from pricewright.functions.calendar import hours_between, month_start
from pricewright.functions.reshaping import record
from pricewright.operators import returns
from pricewright.operators.cleaning import is_valid, parse_lines, transaction_type
from pricewright.operators.ledger import LEDGER_COLUMNS, Ledger
from pricewright.rules import ReturnRule
from pricewright.sources.scratch import stage

RETURN_REASONS = (
    "price_rejection",
    "quality_issue",
    "demand_miscalculation",
    "operational_error",
    "unmatched",
)

# Floating-point tolerance for comparing a sum of fractional quantities with the sold quantity.
QUANTITY_TOLERANCE = 1e-9


def count_match_candidates(ledger: Ledger) -> DataFrame:
    """Count each return's candidate sales: in total, at the latest timestamp, and tied for the best match."""
    min_diff = least(*returns.SIDES)["qty_diff"]
    n_tied_smaller, n_tied_larger = (
        when(col(side)["qty_diff"] == min_diff, col(f"n_{side}")).otherwise(0)
        for side in returns.SIDES
    )
    return_ids = ledger.clean.where(~returns.is_sale()).select("line_id")
    return return_ids.join(
        returns.find_nearest_sales(ledger.clean, ledger.pair_timelines),
        "line_id",
        "left",
    ).select(
        col("line_id").alias("neg_id"),
        *[coalesce(name, lit(0)).alias(name) for name in ("n_candidates", "n_latest")],
        (n_tied_smaller + n_tied_larger).alias("n_tied"),
        min_diff.alias("min_qty_diff"),
        hours_between(col("sale_time"), col("invoicedate")).alias("min_delta_hours"),
        hours_between(col("first_sale_time"), col("invoicedate")).alias(
            "max_delta_hours"
        ),
    )


def summarise_returned_sales(
    matches: DataFrame, rule: ReturnRule = ReturnRule()
) -> DataFrame:
    """Aggregate returns per matched sale and compute the demand lost if the entire sale is removed."""
    net_quantity = col("sold_quantity") - col("returned_quantity")
    return (
        matches.groupBy("pos_id", "sold_quantity")
        .agg(
            count("*").alias("n_returns"),
            F.sum("returned_quantity").alias("returned_quantity"),
            (
                F.sum("returned_quantity") - col("sold_quantity") > QUANTITY_TOLERANCE
            ).alias("over_returned"),
            bool_or(returns.removes_sale(*rule)).alias("removed"),
        )
        .withColumn(
            "lost_quantity",
            when(col("removed") & (net_quantity > 0), net_quantity).otherwise(0.0),
        )
    )


def count_return_reasons_by_product(ledger: Ledger) -> DataFrame:
    """Count each product's returns by reason, along with its sales totals."""
    is_sale = returns.is_sale()
    labelled_returns = returns.add_return_reasons(
        ledger.clean, ledger.matches, ledger.rule
    )
    return (
        labelled_returns.unionByName(
            ledger.clean.where(is_sale), allowMissingColumns=True
        )
        .where(col("stockcode").isNotNull())
        .groupBy("stockcode")
        .agg(
            count_if(is_sale).alias("n_sales"),
            sum_if(is_sale, line_value()).alias("sold_value"),
            *[
                count_if(col("return_reason") == reason).alias(f"n_{reason}")
                for reason in RETURN_REASONS
            ],
            sum_if(~is_sale, line_value()).alias("returned_value"),
        )
        .withColumn("returned_share", try_divide("returned_value", "sold_value"))
    )


def compute_rule_sensitivity(
    ledger: Ledger,
    hours_limits: Sequence[int] = (6, 12, 24, 48, 72),
    ratio_percents: Sequence[int] = (50, 80, 95, 100),
) -> DataFrame:
    """Count return labels and curated lines for each threshold combination. Returns are matched only once."""
    matches = stage(
        ledger.matches.select("pos_id", "delta_hours", "return_ratio"), "matches"
    )
    # A sale is removed if its latest return is late or its smallest one is partial.
    sales = matches.groupBy("pos_id").agg(
        F.max("delta_hours").alias("delta_hours"),
        F.min("return_ratio").alias("return_ratio"),
    )
    totals = ledger.clean.agg(
        count("*").alias("n_lines"), count_if(~returns.is_sale()).alias("n_returns")
    )
    threshold_grid = [
        record(hours_limit=hours, ratio_percent=percent)
        for hours, percent in itertools.product(hours_limits, ratio_percents)
    ]

    rule = (col("hours_limit"), col("ratio_percent") / 100)
    is_sale = col("is_sale")
    n_quality = count_if(
        ~is_sale & (returns.return_event_type(*rule) == "quality_return")
    )
    n_other = count_if(~is_sale & (returns.return_event_type(*rule) == "other_return"))
    n_removed = count_if(is_sale & returns.removes_sale(*rule))
    return (
        matches.withColumn("is_sale", lit(False))
        .unionByName(sales.withColumn("is_sale", lit(True)))
        .unionByName(totals, allowMissingColumns=True)
        .select("*", inline(array(threshold_grid)))
        .groupBy("hours_limit", "ratio_percent")
        .agg(
            (F.sum("n_returns") - n_quality - n_other).alias("n_price_rejection"),
            n_quality.alias("n_quality_return"),
            n_other.alias("n_other_return"),
            n_removed.alias("n_removed_sales"),
            (F.sum("n_lines") - n_quality - n_other - n_removed).alias("n_curated"),
        )
    )


def build_preparation_funnel(
    raw: DataFrame, rule: ReturnRule = ReturnRule()
) -> DataFrame:
    """Count raw, clean, dropped and curated lines by the month they were received."""
    parsed = parse_lines(raw).withColumn(
        "transaction_type", when(is_valid(), transaction_type())
    )
    lines = stage(
        parsed.select(
            *LEDGER_COLUMNS, month_start(col("received_at")).alias("received_month")
        ),
        "parsed",
    )
    is_clean = isnotnull("transaction_type")
    is_sale = returns.is_sale()
    is_dropped = col("dropped")
    return (
        returns.mark_dropped(
            lines, Ledger(lines.where(is_clean), rule).dropped_ids, "dropped"
        )
        .groupBy("received_month")
        .agg(
            count("*").alias("n_raw"),
            count_if(is_clean).alias("n_clean"),
            count_if(is_dropped & ~is_sale).alias("n_dropped_returns"),
            count_if(is_dropped & is_sale).alias("n_dropped_sales"),
            count_if(is_clean & ~is_dropped).alias("n_curated"),
            count_if(~is_sale & ~is_dropped).alias("n_rejections"),
        )
    )
