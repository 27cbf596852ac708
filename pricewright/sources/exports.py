"""Read CSV invoice exports whose encoding, header spelling and column order vary by file."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    col,
    concat,
    concat_ws,
    count,
    decode,
    encode,
    explode_outer,
    get,
    length,
    lit,
    min_by,
    posexplode,
    size,
    when,
    xxhash64,
)

from pricewright.functions import csv_text
from pricewright.operators.cleaning import require_columns
from pricewright.operators.running import add_row_numbers
from pricewright.rules import LINE_FIELDS, REQUIRED_COLUMNS
from pricewright.sources.pieces import (
    BYTE_PRESERVING_ENCODING,
    split_on_record_boundaries,
)
from pricewright.sources.scratch import stage

# Files up to this size are parsed by a single task. Larger files are first split on record boundaries.
LARGE_FILE_BYTES = 8 << 20

# Sanity limit on distinct header names; more than this is not a plausible schema for one table.
MAX_COLUMNS = 10_000

# Spark's 4 MB file open cost packs very few small files into each task, which also fragments the output tables.
# Coalesce them into partitions of about this many bytes instead, keeping at least a few tasks per core.
TASK_BYTES = 8 << 20
TASKS_PER_CORE = 4

_PIECES_PER_LARGE_FILE = 8
_COMPRESSED_SUFFIX_PATTERN = r"\.(gz|bz2)\z"


@dataclass(frozen=True)
class Exports:
    """A set of CSV files parsed into headers and records.

    ``headers`` has one row per file: ``file_id``, ``encoding`` and ``header``, an array of normalised
    column names. ``records`` has one row per data record: ``file_id``, a 1-based ``record_no``, ``header`` and
    the raw ``record`` text.
    """

    headers: DataFrame
    records: DataFrame

    @classmethod
    def from_contents(
        cls, files: DataFrame, large_file_bytes: int = LARGE_FILE_BYTES
    ) -> Exports:
        """Parse files from a DataFrame with ``file_id`` and binary ``content`` columns."""
        is_large = length("content") > large_file_bytes
        small_exports = _parse_whole_files(files.where(~is_large))
        large_files = files.where(is_large)
        if large_files.isEmpty():
            return small_exports
        chunks = large_files.select(
            col("file_id").cast("long"), lit(0).cast("long").alias("block"), "content"
        )
        return small_exports._union(
            _parse_file_splits(
                split_on_record_boundaries(
                    chunks, large_file_bytes // _PIECES_PER_LARGE_FILE
                )
            )
        )

    @classmethod
    def from_paths(
        cls,
        spark: SparkSession,
        paths: Sequence[str],
        file_id: Column | None = None,
        large_file_bytes: int = LARGE_FILE_BYTES,
    ) -> Exports:
        """Read exports from files, folders or glob patterns. Files may be of any size and may be compressed.

        ``file_id`` is an expression that derives a file's ID from ``file_path``. By default IDs follow path order.
        Spark skips zero-byte files, so they get neither an ID nor a header.
        """
        file_path = col("_metadata.file_path").alias("file_path")
        paths = [str(path) for path in paths]
        files = spark.read.format("binaryFile").load(paths).select("*", file_path)
        if file_id is None:
            listing = stage(files.select("file_path"), "file-list")
            file_ids = stage(
                add_row_numbers(listing, [], ["file_path"], "file_id"), "file-numbers"
            )

        def add_file_id(df: DataFrame) -> DataFrame:
            return (
                df.join(file_ids, "file_path")
                if file_id is None
                else df.withColumn("file_id", file_id)
            )

        # Spark pushes metadata filters down to the file listing, so each reader opens only its own files.
        is_large = (col("_metadata.file_size") > large_file_bytes) | col(
            "_metadata.file_name"
        ).rlike(_COMPRESSED_SUFFIX_PATTERN)
        small_exports = _parse_whole_files(
            add_file_id(_coalesce_by_size(files.where(~is_large)))
        )
        if files.where(is_large).isEmpty():
            return small_exports

        line_bytes = concat(col("value").cast("binary"), lit(b"\n")).alias("content")
        lines = spark.read.text(paths, lineSep="\n").where(is_large)
        chunks = lines.select(
            file_path, col("_metadata.file_block_start").alias("block"), line_bytes
        )
        splits = split_on_record_boundaries(
            chunks, large_file_bytes // _PIECES_PER_LARGE_FILE
        )
        return small_exports._union(_parse_file_splits(add_file_id(splits)))

    def _union(self, other: Exports) -> Exports:
        return Exports(
            self.headers.unionByName(other.headers),
            self.records.unionByName(other.records),
        )

    def text_fields(
        self, columns: Sequence[str] = LINE_FIELDS, flag_ragged: bool = False
    ) -> DataFrame:
        """Return one row per record with ``columns`` as raw strings; null if empty or missing from the record or file.

        ``flag_ragged`` adds ``is_ragged``, which is true when a record's field count differs from its header's.
        """
        tokenised = self.records.withColumn(
            "fields", csv_text.split_fields(col("record"))
        )
        positions = [array_position("header", name).cast("int") - 1 for name in columns]
        aligned = tokenised.withColumns(
            {
                f"field_{index}": get("fields", pos)
                for index, pos in enumerate(positions)
            }
        )
        values = [
            csv_text.parse_field(col(f"field_{index}")).alias(name)
            for index, name in enumerate(columns)
        ]
        flags = (
            [(size("fields") != size("header")).alias("is_ragged")]
            if flag_ragged
            else []
        )
        return aligned.select("file_id", "record_no", *values, *flags)

    def validated_columns(self) -> list[str]:
        """Return the standard columns, then any extra ones. Raise ``ValueError`` if a required column is in no file."""
        names = self.headers.select(explode_outer("header").alias("name")).distinct()
        present_columns = {row.name for row in names.limit(MAX_COLUMNS + 1).collect()}
        if len(present_columns) > MAX_COLUMNS:
            raise ValueError(
                f"The files name over {MAX_COLUMNS} columns; do they start with a header?"
            )
        require_columns(present_columns)
        return [*LINE_FIELDS, *sorted(present_columns - {*LINE_FIELDS, "", None})]

    def complete_only(self) -> Exports:
        """Filter to files whose header contains every required column."""
        has_required_columns = missing_columns() == ""
        return Exports(
            self.headers.where(has_required_columns),
            self.records.where(has_required_columns),
        )


def fingerprint_files(
    spark: SparkSession, paths: Sequence[str], with_times: bool = True
) -> str | None:
    """Fingerprint files by name, size and optionally modification time. Return ``None`` if a path is missing."""
    try:
        files = spark.read.format("binaryFile").load([str(path) for path in paths])
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    metadata_hash = xxhash64(
        "_metadata.file_name", "length", *(["modificationTime"] if with_times else [])
    )
    return "{} files, checksum {}".format(
        *_aggregate_file_metadata(
            files, count("*"), F.sum(metadata_hash.cast("decimal(20)"))
        )
    )


def missing_columns() -> Column:
    """Return the required columns missing from ``header`` as a comma-separated string column."""
    return concat_ws(
        ",", *[when(~array_contains("header", name), name) for name in REQUIRED_COLUMNS]
    )


def _min_partitions(files: DataFrame) -> int:
    return TASKS_PER_CORE * files.sparkSession.sparkContext.defaultParallelism


def _aggregate_file_metadata(files: DataFrame, *agg_exprs: Column) -> Row:
    """Aggregate file metadata. No files are opened, so a few partitions are enough."""
    return files.coalesce(_min_partitions(files)).agg(*agg_exprs).first()


def _coalesce_by_size(files: DataFrame) -> DataFrame:
    (n_bytes,) = _aggregate_file_metadata(files, F.sum("length"))
    return files.coalesce(max(_min_partitions(files), (n_bytes or 0) // TASK_BYTES))


def _decode_content() -> Column:
    return csv_text.decode(col("content"), col("utf8"))


def _extract_headers(files: DataFrame) -> DataFrame:
    return files.select(
        "file_id", csv_text.get_encoding_name(col("utf8")).alias("encoding"), "header"
    )


def _extract_records(decoded: DataFrame, record_offset: Column) -> DataFrame:
    exploded = decoded.select(
        "*", posexplode(csv_text.split_records(col("text"))).alias("place", "record")
    )
    record_no = (record_offset + col("place")).cast("long").alias("record_no")
    return exploded.select("file_id", "header", record_no, "record").where(
        col("record_no") > 0
    )


def _parse_whole_files(files: DataFrame) -> Exports:
    decoded = (
        files.withColumn("utf8", csv_text.is_utf8(col("content")))
        .select("file_id", "utf8", _decode_content().alias("text"))
        .withColumn("text", csv_text.strip_byte_order_mark(col("text")))
        .withColumn(
            "header", csv_text.parse_header(csv_text.extract_first_record(col("text")))
        )
    )
    return Exports(_extract_headers(decoded), _extract_records(decoded, lit(0)))


def _parse_file_splits(splits: DataFrame) -> Exports:
    """Parse splits independently, resolving encoding, header and record offsets from one small summary row per split."""
    summaries = splits.withColumn(
        "text", decode("content", BYTE_PRESERVING_ENCODING)
    ).select(
        "file_id",
        "piece",
        csv_text.is_utf8(col("content")).alias("utf8"),
        size(csv_text.split_records(col("text"))).alias("n_records"),
        encode(
            csv_text.extract_first_record(col("text")), BYTE_PRESERVING_ENCODING
        ).alias("content"),
    )
    file_window = Window.partitionBy("file_id")
    first_record = min_by("content", when(col("n_records") > 0, col("piece"))).over(
        file_window
    )
    split_metadata = stage(
        summaries.withColumn(
            "records_before",
            F.sum("n_records").over(file_window.orderBy("piece")) - col("n_records"),
        )
        .withColumns({"utf8": F.min("utf8").over(file_window), "content": first_record})
        .select(
            "file_id",
            "piece",
            "utf8",
            "records_before",
            csv_text.parse_header(_decode_content()).alias("header"),
        ),
        "piece-layout",
    )
    decoded = splits.join(split_metadata, ["file_id", "piece"]).withColumn(
        "text", _decode_content()
    )
    return Exports(
        _extract_headers(split_metadata.where("piece = 1")),
        _extract_records(decoded, col("records_before")),
    )
