"""Ingest invoice lines from CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, coalesce, count, count_if, lit, struct

from pricewright.operators.cleaning import is_valid, parse_lines
from pricewright.operators.features import HISTORY_COLUMNS, LABEL_COLUMNS
from pricewright.rules import REQUIRED_COLUMNS
from pricewright.sources.exports import Exports, missing_columns

# Columns added during preparation. Source columns with the same names must not collide with them.
DERIVED_COLUMNS = {
    "file_id",
    "record_no",
    "line_id",
    "unique_id",
    "transaction_type",
    *LABEL_COLUMNS,
    *HISTORY_COLUMNS,
}


def extract_raw_lines(exports: Exports) -> DataFrame:
    """Read all records with every column as a string. Raises ``ValueError`` if no file has a required column.

    An extra column whose name is reserved or starts with an underscore is prefixed with ``source_``.
    """
    headers = exports.validated_columns()
    column_mapping: dict[str, str] = {}
    for header in headers:
        name = header
        while (
            name in DERIVED_COLUMNS
            or name.startswith("_")
            or (name != header and name in headers)
        ):
            name = f"source_{name}"
        column_mapping[header] = name
    return exports.text_fields(headers).toDF(
        "file_id", "record_no", *column_mapping.values()
    )


def with_record_order(lines_df: DataFrame) -> DataFrame:
    """Derive ``line_id``, used for ordering and tie-breaking, from the file id and record number."""
    return lines_df.withColumn("line_id", struct("file_id", "record_no"))


def audit_exports(exports: Exports) -> DataFrame:
    """Return one row per file with its encoding, header, missing columns and total, ragged and valid record counts."""
    counts_df = (
        parse_lines(exports.text_fields(REQUIRED_COLUMNS, flag_ragged=True))
        .groupBy("file_id")
        .agg(
            count("*").alias("n_records"),
            count_if("is_ragged").alias("n_ragged"),
            count_if(is_valid()).alias("n_clean"),
        )
    )
    return exports.headers.join(counts_df, "file_id", "left").select(
        "file_id",
        "encoding",
        array_join("header", ",").alias("header"),
        missing_columns().alias("missing_columns"),
        *[coalesce(name, lit(0)).alias(name) for name in counts_df.columns[1:]],
    )
