"""Streaming ingestion of CSV exports from a landing folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, xxhash64
from pyspark.sql.streaming import StreamingQuery

from pricewright.concurrency import run_concurrently
from pricewright.operators.cleaning import clean_lines
from pricewright.plans.common import result_folder
from pricewright.rules import LINE_FIELDS
from pricewright.sources import arrivals, inputs
from pricewright.sources.archive import restore_files, restored_file_id
from pricewright.sources.exports import Exports, missing_columns
from pricewright.sources.filesystem import escape_glob
from pricewright.sources.inputs import DataDir
from pricewright.sources.tables import StoredTable
from pricewright.streaming.batches import start_batches


def line_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the table of cleaned lines written by ``start_ingest``."""
    return StoredTable(spark, f"{output}/clean_lines")


def rejected_files_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the table of files rejected by ``start_ingest``, with their missing columns."""
    return StoredTable(spark, f"{output}/refused_files")


def start_ingest(
    files: DataFrame,
    output: str,
    file_id: Column | None = None,
    extra_columns: Sequence[str] = (),
    interval: str | None = None,
) -> StreamingQuery:
    """Append each new file's cleaned lines, or reject the file if its header is missing a required column.

    ``files`` is a ``binaryFile`` stream from ``arrivals.watch_folder``, which limits the files per micro-batch. Only
    their paths are collected; the batch reader then splits large files across tasks. ``file_id`` derives a file's ID
    from its ``file_path`` and defaults to a hash of the path. An empty file is rejected as missing every column.
    """
    id_expr = xxhash64("file_path") if file_id is None else file_id

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        exports = Exports.from_paths(
            spark, [escape_glob(row.path) for row in batch.collect()], id_expr
        )
        new_ids = arrivals.list_batch_files(
            spark, f"{output}/checkpoint", batch_id
        ).select(id_expr.alias("file_id"))
        headers = new_ids.join(exports.headers, "file_id", "left").withColumn(
            "header", coalesce("header", array())
        )
        rejected = headers.withColumn("missing_columns", missing_columns()).where(
            "missing_columns != ''"
        )
        cleaned = clean_lines(
            exports.complete_only().text_fields([*LINE_FIELDS, *extra_columns])
        )
        run_concurrently(
            spark,
            lambda: rejected_files_table(spark, output).append(rejected, batch_id),
            lambda: line_table(spark, output).append(cleaned, batch_id),
        )

    return start_batches(files.select("path"), write_batch, output, interval)


def stream_ingest_files(
    spark: SparkSession, data_dir: DataDir, output: str | None = None
) -> DataFrame:
    """Restore the archived exports to a landing folder, ingest them in micro-batches, and return the cleaned lines."""
    archive = inputs.invoice_files(spark, data_dir)
    output = result_folder(spark, output)
    landing_dir = restore_files(archive, f"{output}/landing")
    files = arrivals.replay_folder(
        spark, landing_dir, arrivals.FILE_SCHEMA, file_format="binaryFile"
    )
    start_ingest(files, output, restored_file_id()).awaitTermination()
    table = line_table(spark, output)
    return (
        table.read()
        if table.exists()
        else clean_lines(Exports.from_contents(archive.limit(0)).text_fields())
    )
