"""Streaming aggregates of invoice lines. Returns are counted, not matched to sales, and late data is never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    make_dt_interval,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from pricewright.functions.aggregates import line_value, sum_if
from pricewright.functions.calendar import month_number
from pricewright.functions.reshaping import explode_by_entity
from pricewright.operators.cleaning import clean_lines
from pricewright.operators.returns import is_sale
from pricewright.plans.common import result_folder
from pricewright.rules import TIME_ORDER
from pricewright.sources import arrivals
from pricewright.sources.inputs import DataDir
from pricewright.sources.scratch import stage
from pricewright.sources.tables import StoredTable
from pricewright.streaming.batches import start_batches

LATE_AFTER_HOURS = 24


def trade_profiles(cleaned: DataFrame) -> DataFrame:
    """Compute line count, return rate, mean price and latest line per customer and per product (batch or streaming)."""
    n_lines = count("*")
    n_returns = count_if(~is_sale())
    latest = F.max(struct(*TIME_ORDER, "price"))
    return (
        explode_by_entity(cleaned)
        .groupBy("entity", "entity_id")
        .agg(
            n_lines.alias("n_lines"),
            n_returns.alias("n_returns"),
            (n_returns / n_lines).alias("return_rate"),
            avg("price").alias("avg_price"),
            latest["invoicedate"].alias("last_invoicedate"),
            latest["price"].alias("last_price"),
        )
    )


def profile_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the table maintained by ``start_trade_profiles``."""
    return StoredTable(spark, f"{output}/trade_profiles", ["entity", "entity_id"])


def start_trade_profiles(
    raw_lines: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain one state row per customer and per product, and upsert the profiles updated by each micro-batch."""

    def write_batch(updates: DataFrame, _: int) -> None:
        # A replayed batch must be fully consumed for the state to advance. Upserting the same totals is idempotent.
        profile_table(updates.sparkSession, output).upsert(updates)

    return start_batches(
        trade_profiles(clean_lines(raw_lines)),
        write_batch,
        output,
        interval,
        output_mode="update",
    )


def stream_trade_profiles(
    spark: SparkSession, data_dir: DataDir, output: str | None = None
) -> DataFrame:
    """Replay the raw invoice lines and return the final profile of every customer and product."""
    output = result_folder(spark, output)
    start_trade_profiles(
        arrivals.replay_lines(spark, data_dir, output), output
    ).awaitTermination()
    return profile_table(spark, output).compact()


def daily_totals(
    cleaned: DataFrame, late_after_hours: int = LATE_AFTER_HOURS
) -> DataFrame:
    """Aggregate sales, returns and late lines per product and trade date. Totals are additive across batches."""
    sale_condition = is_sale()
    is_late = col("received_at") - col("invoicedate") > make_dt_interval(
        hours=lit(late_after_hours)
    )
    return (
        cleaned.where(col("stockcode").isNotNull())
        .groupBy("stockcode", col("invoicedate").cast("date").alias("trade_date"))
        .agg(
            count_if(sale_condition).alias("n_sales"),
            count_if(~sale_condition).alias("n_returns"),
            sum_if(sale_condition, line_value()).alias("sold_value"),
            sum_if(~sale_condition, line_value()).alias("returned_value"),
            count_if(is_late).alias("n_late"),
        )
    )


def daily_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the table maintained by ``start_daily_cancellations``, partitioned by month for partition pruning."""
    return StoredTable(
        spark,
        f"{output}/daily_cancellations",
        ["stockcode", "trade_date"],
        month_number("trade_date"),
    )


def start_daily_cancellations(
    raw_lines: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Add each micro-batch to the stored daily totals. Holding them as streaming state would make it unbounded."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table = daily_table(batch.sparkSession, output)
        totals = daily_totals(batch)
        if table.exists():
            totals = stage(totals, "daily-totals")
            combined = (
                table.read(table.parts_of(totals))
                .join(totals, table.keys, "left_semi")
                .unionByName(totals)
            )
            sum_exprs = [
                F.sum(name).alias(name)
                for name in combined.columns
                if name not in table.keys
            ]
            totals = combined.groupBy(table.keys).agg(*sum_exprs)
        table.upsert(totals, batch_id)

    required_columns = (
        "stockcode",
        "invoicedate",
        "quantity",
        "price",
        "transaction_type",
        "received_at",
    )
    return start_batches(
        clean_lines(raw_lines).select(*required_columns), write_batch, output, interval
    )


def stream_daily_cancellations(
    spark: SparkSession, data_dir: DataDir, output: str | None = None
) -> DataFrame:
    """Replay the raw invoice lines and return each product's final daily totals."""
    output = result_folder(spark, output)
    start_daily_cancellations(
        arrivals.replay_lines(spark, data_dir, output), output
    ).awaitTermination()
    return daily_table(spark, output).compact()
