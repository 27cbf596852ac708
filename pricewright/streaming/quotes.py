"""Streaming job that responds to price quote requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pricewright.concurrency import run_concurrently
from pricewright.models.bundle import TreeModels
from pricewright.operators.incremental import unseen
from pricewright.operators.lookups import ContextLookup
from pricewright.operators.quotes import ANSWER_COLUMNS, answer_requests
from pricewright.plans.common import result_folder
from pricewright.plans.pricing import load_lookup_and_models
from pricewright.rules import PriceSearch
from pricewright.sources import arrivals, inputs
from pricewright.sources.inputs import DataDir
from pricewright.sources.scratch import scratch_scope
from pricewright.sources.tables import StoredTable
from pricewright.streaming.batches import start_batches


def quote_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the table maintained by ``start_price_quotes``."""
    return StoredTable(spark, f"{output}/quotes")


def start_price_quotes(
    requests: DataFrame,
    lookup: ContextLookup,
    models: TreeModels,
    output: str,
    search: PriceSearch = PriceSearch(),
    interval: str | None = None,
) -> StreamingQuery:
    """Answer each request exactly once. Redeliveries, however late, are deduplicated against the stored responses."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table = quote_table(batch.sparkSession, output)
        new_requests = (
            unseen(batch, table.read(), "request_id") if table.exists() else batch
        )
        table.append(answer_requests(new_requests, lookup, models, search), batch_id)

    return start_batches(requests, write_batch, output, interval)


def stream_price_quotes(
    spark: SparkSession, data_dir: DataDir, output: str | None = None
) -> DataFrame:
    """Replay the quote requests against the ledger and the supplied models, and return the stored responses."""
    output = result_folder(spark, output)
    raw_requests = inputs.read_table(spark, data_dir, "quote_requests")
    with scratch_scope():
        requests, (lookup, models) = run_concurrently(
            spark,
            lambda: arrivals.replay(
                raw_requests,
                arrivals.REQUEST_SCHEMA,
                output,
                "requested_at",
                "request_id",
            ),
            lambda: load_lookup_and_models(spark, data_dir),
        )
        start_price_quotes(requests, lookup, models, output).awaitTermination()
    return (
        quote_table(spark, output)
        .read()
        .select("request_id", "status", *ANSWER_COLUMNS)
    )
