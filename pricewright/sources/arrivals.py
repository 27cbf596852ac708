"""Streaming file sources for reading landing folders and replaying stored tables."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace

from pricewright.sources import inputs
from pricewright.sources.filesystem import Location, escape_glob
from pricewright.sources.inputs import DataDir
from pricewright.sources.tables import StoredTable

LINE_SCHEMA = (
    "line_id bigint, invoice string, stockcode string, description string, quantity string, invoicedate string, "
    "price string, customer_id string, country string, received_at timestamp_ntz"
)
REQUEST_SCHEMA = "request_id bigint, customer_id string, stockcode string, offered_price double, requested_at timestamp_ntz"
FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

REPLAY_BATCHES = 3
MAX_FILES_PER_BATCH = 1_000

_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


def watch_folder(
    spark: SparkSession,
    folder: str,
    schema: str,
    files_per_batch: int = MAX_FILES_PER_BATCH,
    file_format: str = "parquet",
) -> DataFrame:
    """Stream files as they arrive in a folder, oldest first.

    By default Spark lists a micro-batch with one task per file, and the task results sent to the driver are far
    larger than the paths. Listing parallelism is set to one task per core unless the session already configures it.
    """
    if spark.conf.get(_LISTING_PARALLELISM_SETTING, None) is None:
        spark.conf.set(
            _LISTING_PARALLELISM_SETTING, spark.sparkContext.defaultParallelism
        )
    return spark.readStream.load(
        folder, file_format, schema, maxFilesPerTrigger=files_per_batch
    )


def replay_folder(
    spark: SparkSession,
    folder: str,
    schema: str,
    n_batches: int = REPLAY_BATCHES,
    file_format: str = "parquet",
) -> DataFrame:
    """Stream a folder's existing files in ``n_batches`` equal micro-batches, or more if they would exceed the file limit."""
    files_per_batch = math.ceil(Location(spark, folder).count_visible() / n_batches)
    return watch_folder(
        spark,
        folder,
        schema,
        min(max(1, files_per_batch), MAX_FILES_PER_BATCH),
        file_format,
    )


def replay(
    df: DataFrame,
    schema: str,
    output: str,
    *arrival_order: str,
    n_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay a stored table as a stream in approximate arrival order.

    Landing files are written under ``output`` only once, so a resumed stream can skip those it has already processed.
    """
    spark = df.sparkSession
    landing = StoredTable(spark, f"{output}/landing")
    if not landing.exists():
        files_per_batch = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(df.rdd.getNumPartitions() / n_batches),
        )
        landing.replace(
            df.repartitionByRange(
                n_batches * min(files_per_batch, MAX_FILES_PER_BATCH), *arrival_order
            )
        )
        landing.latest_folder().date_files_in_name_order()
    return replay_folder(spark, landing.latest_folder().uri, schema, n_batches)


def replay_lines(spark: SparkSession, data_dir: DataDir, output: str) -> DataFrame:
    """Replay the raw invoice lines as a stream."""
    return replay(
        inputs.read_table(spark, data_dir, "invoice_lines"),
        LINE_SCHEMA,
        output,
        "received_at",
        "line_id",
    )


def list_batch_files(spark: SparkSession, checkpoint: str, batch_id: int) -> DataFrame:
    """Return the ``file_path`` of every file in a micro-batch, read from the checkpoint's file source log.

    Unlike the batch itself, the log includes zero-byte files.
    """
    log_pattern = f"{escape_glob(checkpoint)}/sources/0/{batch_id}{{,.compact}}"
    entries = (
        spark.read.schema("path string, batchId long")
        .json(log_pattern)
        .where(col("batchId") == batch_id)
    )
    return entries.select(
        regexp_replace("path", r"\A(\w+):///", "$1:/").alias("file_path")
    )
