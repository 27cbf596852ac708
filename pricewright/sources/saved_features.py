"""Load a feature table saved by an earlier run or by another tool."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, exists, isnull, min_by, size

from pricewright.functions.parsing import parse_timestamp
from pricewright.operators.cleaning import require_columns
from pricewright.operators.features import HISTORY_COLUMNS, LABEL_COLUMNS
from pricewright.sources.exports import Exports
from pricewright.sources.filesystem import Location
from pricewright.sources.scratch import scratch_scope
from pricewright.sources.tables import StoredTable, create_small_dataframe

log = logging.getLogger(__name__)

# Data types of a feature table's numeric columns. Other CSV columns, notably the remaining IDs, stay strings.
_NUMERIC_COLUMNS = {
    **dict.fromkeys(("line_id", "unique_id", "file_id", "record_no"), "bigint"),
    **dict.fromkeys(("quantity", "price"), "double"),
    **LABEL_COLUMNS,
    **HISTORY_COLUMNS,
}


def read_csv_features(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a feature table from a CSV file or folder, restoring column types and keeping strings verbatim.

    Return ``None`` if the write was truncated: a record is ragged or lacks a derived value, or the final newline
    is missing.
    """
    location = Location(spark, path)
    derived_columns = [*LABEL_COLUMNS, *HISTORY_COLUMNS]
    if (
        location.uri.lower().endswith(".csv")
        and location.is_file()
        and location.last_byte() != b"\n"
    ):
        return None
    exports = Exports.from_paths(spark, [location.pattern])
    names = exports.validated_columns()
    require_columns(names, derived_columns)
    is_truncated = col("is_ragged") | exists(array(*derived_columns), isnull)
    if (
        not exports.text_fields(derived_columns, flag_ragged=True)
        .where(is_truncated)
        .isEmpty()
    ):
        return None

    def cast_field(position: int, name: str):
        text = col(f"field_{position}")
        dtype = _NUMERIC_COLUMNS.get(name)
        if name == "invoicedate":
            return coalesce(text.try_cast("timestamp_ntz"), parse_timestamp(text))
        # Integers may have been written as floats.
        return (
            text
            if dtype is None
            else coalesce(text.try_cast(dtype), text.try_cast("double").try_cast(dtype))
        )

    fields = exports.text_fields(names).toDF(
        "file", "record", *[f"field_{position}" for position in range(len(names))]
    )
    columns = {
        name: cast_field(position, name).alias(name)
        for position, name in enumerate(names)
    }
    first_header = (
        exports.headers.where(size("header") > 0)
        .agg(min_by("header", "file_id"))
        .first()[0]
    )
    return fields.select(
        [columns[name] for name in dict.fromkeys([*first_header, *names]) if name]
    )


def load_features(spark: SparkSession, path: str) -> DataFrame | None:
    """Load the feature table at ``path``, or return ``None`` if it is missing or partially written.

    ``path`` may hold a table saved by this library, a folder of Parquet or CSV files that Spark finished
    writing, or a single Parquet or CSV file.
    """
    table = StoredTable(spark, path)
    location = Location(spark, path)
    if table.exists():
        return table.read()
    if not (location.is_file() or location.is_complete()):
        return None
    if any(name.endswith(".parquet") for name in location.names() or [location.uri]):
        return spark.read.parquet(location.pattern)
    return read_csv_features(spark, location.uri)


def load_or_build(
    spark: SparkSession,
    path: str,
    build: Callable[[], DataFrame],
    rebuild: bool = False,
    source: str | None = None,
) -> tuple[DataFrame, bool]:
    """Return the feature table at ``path`` and whether it was reused. If not reused, call ``build`` and save it.

    ``source`` is a fingerprint of the table's inputs. It is saved with the table, and a mismatch triggers a rebuild.
    """
    table = StoredTable(spark, path)
    saved_source = table.attachment("source") if source and table.exists() else None
    is_stale = saved_source is not None and saved_source.first().source != source
    saved_features = None if rebuild or is_stale else load_features(spark, path)
    if saved_features is not None:
        log.info("Reusing the feature table at %s", path)
        return saved_features, True
    attachments = (
        {"source": create_small_dataframe(spark, [(source,)], "source string")}
        if source
        else {}
    )
    with scratch_scope():
        return table.replace(build(), attachments=attachments), False
