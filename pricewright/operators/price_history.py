"""Sales outcomes for each version of a manually set price."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
)

from pricewright.functions.aggregates import line_value, sum_if
from pricewright.functions.parsing import valid_price_or_null
from pricewright.functions.reshaping import first_per_group
from pricewright.operators.running import OrderedGroups, highest, split_hot_keys
from pricewright.rules import PAIR_KEYS
from pricewright.sources.scratch import stage


def compute_price_entry_outcomes(
    entries_df: DataFrame, labelled_df: DataFrame
) -> DataFrame:
    """Return each timestamped price entry with its validity period and its pair's sales and rejections in that period.

    Entries are deduplicated by pair and timestamp, keeping the highest id. The as-of join unions entries and lines
    and finds each row's latest preceding entry with a window, so no line is joined to all entries of its pair.
    """
    dated_df = entries_df.dropna(subset=[*PAIR_KEYS, "updated_at"]).withColumnRenamed(
        "updated_at", "valid_from"
    )
    versions_df = stage(
        first_per_group(dated_df, [*PAIR_KEYS, "valid_from"], desc("entry_id")),
        "price-versions",
    )
    changes_df = versions_df.select(
        *PAIR_KEYS,
        col("valid_from").alias("moment"),
        lit(False).alias("is_line"),
        "entry_id",
    )
    lines_df = labelled_df.select(
        *PAIR_KEYS,
        col("invoicedate").alias("moment"),
        "line_id",
        "is_success",
        "quantity",
        "price",
    )
    lines_df = lines_df.join(versions_df, PAIR_KEYS, "left_semi").withColumn(
        "is_line", lit(True)
    )
    events_df = changes_df.unionByName(lines_df, allowMissingColumns=True).withColumn(
        "tie", xxhash64("line_id")
    )
    events_df = stage(events_df.drop("line_id"), "price-timeline")

    (window,) = split_hot_keys(
        events_df, OrderedGroups(PAIR_KEYS, ["moment", "is_line", "tie"])
    )
    is_line = col("is_line")
    is_sale = col("is_success") == 1
    as_of_df = window.preceding(
        events_df, {"in_force": highest(when(~is_line, struct("moment", "entry_id")))}
    )
    totals_df = as_of_df.groupBy(col("in_force.entry_id").alias("entry_id")).agg(
        F.max(when(~is_line, col("moment"))).alias("valid_to"),
        count_if(is_sale).alias("n_sales"),
        count_if(~is_sale).alias("n_rejections"),
        sum_if(is_sale, col("quantity")).alias("sold_quantity"),
        sum_if(is_sale, line_value()).alias("revenue"),
    )
    return versions_df.join(totals_df, "entry_id", "left").select(
        "entry_id",
        *PAIR_KEYS,
        valid_price_or_null(col("list_price")).alias("list_price"),
        "valid_from",
        "valid_to",
        *[coalesce(name, lit(0)).alias(name) for name in totals_df.columns[2:]],
        try_divide("n_rejections", col("n_sales") + col("n_rejections")).alias(
            "rejection_rate"
        ),
        try_divide("revenue", "sold_quantity").alias("charged_price"),
    )
