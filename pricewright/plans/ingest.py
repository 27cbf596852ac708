"""Jobs that read, validate and clean invoice lines and CSV exports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from pricewright.operators import cleaning
from pricewright.operators.ingest import audit_exports, extract_raw_lines
from pricewright.plans.common import CLEAN_COLUMNS, restore_exports, result_table
from pricewright.rules import LINE_FIELDS
from pricewright.sources import inputs
from pricewright.sources.exports import Exports
from pricewright.sources.inputs import DataDir
from pricewright.sources.scratch import scratch_scope
from pricewright.sources.tables import StoredTable

log = logging.getLogger(__name__)


def parse_invoice_lines(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Parse raw invoice lines into typed columns, with nulls for unparseable values."""
    return cleaning.parse_lines(inputs.invoice_lines(spark, data_dir)).select(
        "line_id", *LINE_FIELDS
    )


def clean_invoice_lines(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the complete, valid invoice lines, each tagged as a sale or a return."""
    return cleaning.clean_lines(inputs.invoice_lines(spark, data_dir)).select(
        *CLEAN_COLUMNS
    )


def rejected_lines(
    spark: SparkSession, data_dir: DataDir, output: str | None = None
) -> DataFrame:
    """Quarantine lines that fail validation and return each with its rejection reason and offending raw value."""
    rejected = cleaning.get_rejected_lines(inputs.invoice_lines(spark, data_dir))
    quarantined = result_table(spark, output, "quarantine").replace(rejected)
    return quarantined.select("line_id", "reason", "raw_value", "received_at")


def read_invoice_files(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Read the records of all archived exports as strings, aligned by column name."""
    return Exports.from_contents(inputs.invoice_files(spark, data_dir)).text_fields()


def audit_invoice_files(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report each archived export's encoding, header and usable records as a pre-ingestion check."""
    return audit_exports(Exports.from_contents(inputs.invoice_files(spark, data_dir)))


def ingest_exports(exports: Exports, table: StoredTable) -> DataFrame:
    """Validate and clean CSV exports, write their lines with all extra columns, and return the persisted rows."""
    lines = cleaning.clean_lines(extract_raw_lines(exports))
    # The write materialises the non-deterministic IDs, so they are stable downstream.
    clean = table.replace(lines.withColumn("unique_id", monotonically_increasing_id()))
    log.info("%d lines after cleaning", clean.count())
    return clean


def ingest_invoice_files(
    spark: SparkSession, data_dir: DataDir, output: str | None = None
) -> DataFrame:
    """Restore the archived exports to files and ingest them into one table of cleaned lines."""
    table = result_table(spark, output, "clean_lines")
    with scratch_scope():
        clean = ingest_exports(restore_exports(spark, data_dir), table)
    return clean.select("file_id", "record_no", "unique_id", *LINE_FIELDS)
