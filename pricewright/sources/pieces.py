"""Split large CSV files on record boundaries so that tasks can parse the pieces independently."""

from __future__ import annotations

from codecs import BOM_UTF8
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    decode,
    format_string,
    isnull,
    last,
    length,
    lit,
    nullifzero,
    raise_error,
    reduce,
    row_number,
    sort_array,
    struct,
    substr,
    substring,
    when,
)
from pyspark.sql.types import StructType

from pricewright.functions import csv_text
from pricewright.sources.scratch import stage

# Maps each byte to one character, so quotes and line endings can be located in either supported encoding.
BYTE_PRESERVING_ENCODING = "ISO-8859-1"

# A longer record raises an error: it is assumed to be an unbalanced quote closed by an unrelated, much later one.
MAX_RECORD_BYTES = 64 << 20

# Spark reads thousands of rows per batch, but a batch never spans row groups, so large rows need small row groups.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}


def split_on_record_boundaries(chunks: DataFrame, piece_bytes: int) -> DataFrame:
    """Split each file into numbered ``piece``s whose ``content`` ends on a record boundary, stripping any BOM.

    ``chunks`` holds a file identifier column, the ``block`` within the file, and that block's complete lines, in
    order, as ``content``. Only the few lines of a record that overflow into the next piece are regrouped.
    """
    file_col = chunks.columns[0]
    join_keys = [file_col, "block", "part"]
    pieces = stage(
        _split_on_line_boundaries(chunks, piece_bytes),
        "file-pieces",
        _SMALL_ROW_GROUP_OPTIONS,
    )
    text = col("text")
    summaries = pieces.withColumn(
        "text", decode("content", BYTE_PRESERVING_ENCODING)
    ).select(
        *join_keys,
        csv_text.ends_inside_quotes(text).alias("opens"),
        csv_text.ends_inside_quotes(concat(lit('"'), text)).alias("stays_open"),
        csv_text.closes_quotes(text).alias("can_close"),
        nullifzero(length(csv_text.rest_of_record(text))).alias("rest_of_record"),
        length("content").alias("size"),
    )
    plan = stage(_find_record_overflows(summaries, file_col), "piece-plan")

    overflow = struct("piece", substring("content", 1, col("overrun")).alias("content"))
    sorted_overflows = sort_array(collect_list(overflow))["content"]
    tail = reduce(sorted_overflows, lit(b""), lambda acc, x: concat(acc, x)).alias(
        "tail"
    )
    tails = stage(
        pieces.join(plan.where("overrun > 0"), join_keys)
        .groupBy(file_col, "owner")
        .agg(tail),
        "piece-tails",
    )
    remaining_content = substr("content", col("overrun") + 1)
    return (
        pieces.join(plan, join_keys)
        .join(tails.withColumnRenamed("owner", "piece"), [file_col, "piece"], "left")
        .select(
            file_col,
            "piece",
            concat(remaining_content, coalesce("tail", lit(b""))).alias("content"),
        )
    )


def _split_on_line_boundaries(chunks: DataFrame, piece_bytes: int) -> DataFrame:
    """Stream each block's chunks into parts that end at the first newline at or after ``piece_bytes``."""
    schema = StructType([*chunks.schema, *StructType.fromDDL("part long")])
    column_names = schema.names

    def iter_parts(contents):
        buffer = bytearray()
        for content in contents:
            buffer += content
            while end := buffer.find(b"\n", piece_bytes) + 1:
                yield bytes(buffer[:end])
                del buffer[:end]
        if buffer:
            yield bytes(buffer.removesuffix(b"\n")) + b"\n"

    def rechunk_batches(batches):
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for (file, block), block_rows in groupby(rows, key=lambda row: row[:2]):
            for part_index, part in enumerate(
                iter_parts(content for _, _, content in block_rows)
            ):
                content = part if block or part_index else part.removeprefix(BOM_UTF8)
                yield pa.record_batch(
                    [[file], [block], [content], [part_index]], names=column_names
                )

    return chunks.mapInArrow(rechunk_batches, schema)


def _find_record_overflows(summaries: DataFrame, file_col: str) -> DataFrame:
    """Count the leading bytes of each piece that belong to the last record of an earlier piece, its ``owner``.

    A piece either ends in a fixed quote state regardless of how it starts, or preserves or toggles the incoming state.
    """
    file_window = Window.partitionBy(file_col).orderBy("block", "part")
    preceding = file_window.rowsBetween(Window.unboundedPreceding, -1)
    opens = col("opens")
    stays_open = col("stays_open")
    piece = col("piece")
    baseline = last(
        when(opens == stays_open, opens.cast("int") + col("flips")), ignorenulls=True
    ).over(preceding)
    last_closing_piece = F.max(when(col("can_close"), piece)).over(
        Window.partitionBy(file_col)
    )
    starts_in_quotes = ((coalesce(baseline, lit(0)) + col("flips")) % 2 == 1) & (
        piece <= last_closing_piece
    )
    is_all_overflow = (col("overrun") > 0) & isnull("rest_of_record")
    is_too_long = (
        F.sum("overrun").over(Window.partitionBy(file_col, "owner")) > MAX_RECORD_BYTES
    )
    error_msg = format_string(
        f"A quoted field in file %s runs for over {MAX_RECORD_BYTES} bytes",
        col(file_col),
    )
    return (
        summaries.withColumn("piece", row_number().over(file_window))
        .withColumn("flips", count_if(opens & ~stays_open).over(preceding))
        .withColumn(
            "overrun",
            when(starts_in_quotes, coalesce("rest_of_record", "size")).otherwise(0),
        )
        .withColumn("owner", F.max(when(~is_all_overflow, piece)).over(preceding))
        .withColumn(
            "overrun",
            when(is_too_long, raise_error(error_msg)).otherwise(col("overrun")),
        )
        .select(file_col, "block", "part", "piece", "overrun", "owner")
    )
