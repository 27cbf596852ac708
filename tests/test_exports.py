"""Tests for reading CSV exports, using Python's csv module as the reference. The files are synthetic."""

from __future__ import annotations

import csv
import gzip
import io
import logging
import random

import pytest
from pyspark.sql.functions import (
    count,
    count_distinct,
    regexp_extract,
    url_decode,
    xxhash64,
)

from pricewright.operators.ingest import extract_raw_lines
from pricewright.plans.features import build_features_from_exports
from pricewright.plans.ingest import ingest_exports, ingest_invoice_files
from pricewright.rules import LINE_FIELDS
from pricewright.sources.exports import LARGE_FILE_BYTES, Exports
from pricewright.sources.tables import StoredTable, create_small_dataframe
from tests.awkward import HEADER, generate_edge_case_files, to_csv_bytes
from tests.comparing import assert_same_rows, run_reference_sql

RECORD = ["1001", "A", "MUG", "6", "2010-12-06", "2.5", "501", "Nowhere"]
CONTENTS = [
    *generate_edge_case_files(random.Random(3)),
    to_csv_bytes([HEADER, ["1", "A", 'long, "quoted"\r\n\n' * 5_000, "6"], RECORD]),
    to_csv_bytes([HEADER, *[["1", "Ã©"]] * 2_000, ["1", "é"]], "latin-1"),
]


def read_with_python(file_id: int, content: bytes) -> list[tuple]:
    try:
        text = content.decode("utf-8-sig")
    except UnicodeDecodeError:
        text = content.decode("latin-1")
    header, *records = [
        record for record in csv.reader(io.StringIO(text, newline="")) if record
    ] or [[]]
    column_names = [name.strip().lower().replace(" ", "_") for name in header]
    rows = [dict(reversed(list(zip(column_names, record)))) for record in records]
    return [
        (file_id, n, *[row.get(name) or None for name in LINE_FIELDS])
        for n, row in enumerate(rows, 1)
    ]


EXPECTED = [
    record
    for indexed_file in enumerate(CONTENTS)
    for record in read_with_python(*indexed_file)
]


def collect_records(exports: Exports) -> list[tuple]:
    return sorted(map(tuple, exports.text_fields().collect()))


def make_exports(spark, directory, *contents: bytes, **options) -> Exports:
    for index, content in enumerate(contents):
        (directory / f"export [{index:02}] 100%.csv").write_bytes(content)
    return Exports.from_paths(spark, [directory], **options)


@pytest.fixture
def tiny_blocks(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("large_file_bytes", [LARGE_FILE_BYTES, 10_000])
def test_reads_csv_from_binary_column(spark, large_file_bytes):
    files_df = create_small_dataframe(
        spark, enumerate(CONTENTS), "file_id long, content binary"
    )
    assert (
        collect_records(Exports.from_contents(files_df, large_file_bytes)) == EXPECTED
    )


@pytest.mark.parametrize("large_file_bytes", [LARGE_FILE_BYTES, 10_000, 0])
def test_reads_csv_from_paths_with_and_without_splitting(
    spark, tmp_path, tiny_blocks, large_file_bytes
):
    file_id_col = regexp_extract(url_decode("file_path"), r"\[(\d+)\] 100%", 1).cast(
        "long"
    )
    exports = make_exports(
        spark,
        tmp_path,
        *CONTENTS,
        file_id=file_id_col,
        large_file_bytes=large_file_bytes,
    )
    assert collect_records(exports) == EXPECTED


def test_records_are_independent_of_path_order_and_compression(spark, tmp_path):
    gzip_path = tmp_path / "a.csv.gz"
    csv_path = tmp_path / "b.csv"
    gzip_path.write_bytes(gzip.compress(CONTENTS[0]))
    csv_path.write_bytes(CONTENTS[8])
    expected = read_with_python(0, CONTENTS[0]) + read_with_python(1, CONTENTS[8])
    assert collect_records(Exports.from_paths(spark, [csv_path, gzip_path])) == expected


def generate_stray_quote_files() -> list[bytes]:
    """Generate CSV files with a bare quote, an unclosed quote, a quote closed by a later bare quote, and random tokens."""
    header = b"Invoice,StockCode,Description\n"
    plain = b"1,A,MUG\n" * 600
    rng = random.Random(5)
    bare = b'2,B,12" RULER\n'
    unclosed = b'3,C,"NO END\n'
    quoted = b'4,D,"two\nlines, ""quoted"""\r\n'
    tokens = [
        b'"',
        b'""',
        b',"',
        b",",
        b"\n",
        b"\r\n",
        b"\r",
        b"x",
        b"\xc3\xa9",
        b"word\n" * 9,
    ]
    fuzzed_bodies = [
        b"".join(rng.choices(tokens, k=rng.choice([20, 1_500]))) for _ in range(12)
    ]
    bodies = [bare + plain + quoted * 200 + bare, quoted + unclosed + plain + b'5,"",x']
    return [
        header + body
        for body in [*bodies, unclosed + plain + bare + plain, *fuzzed_bodies]
    ]


@pytest.mark.parametrize("way", ["in blocks", "compressed", "from a table"])
def test_stray_quotes_parse_consistently_across_read_modes(
    spark, tmp_path, tiny_blocks, way
):
    files_df = create_small_dataframe(
        spark, enumerate(generate_stray_quote_files()), "file_id long, content binary"
    )
    baseline = collect_records(Exports.from_contents(files_df))
    assert [record for record in baseline if record[0] == 0] == read_with_python(
        0, generate_stray_quote_files()[0]
    )
    assert [record[4] for record in baseline if record[0] == 1] == [
        'two\nlines, "quoted"',
        '"NO END',
        *["MUG"] * 600,
        "x",
    ]
    for index, content in enumerate(generate_stray_quote_files()):
        filename = f"{index:02}.csv.gz" if way == "compressed" else f"{index:02}.csv"
        (tmp_path / filename).write_bytes(
            gzip.compress(content) if way == "compressed" else content
        )
    chunked = (
        Exports.from_contents(files_df, 99)
        if way == "from a table"
        else Exports.from_paths(spark, [tmp_path], None, 99)
    )
    assert collect_records(chunked) == baseline


def test_quoted_field_exceeding_max_record_size_raises(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("pricewright.sources.pieces.MAX_RECORD_BYTES", 2_000)
    with pytest.raises(Exception, match="runs for over 2000 bytes"):
        make_exports(
            spark, tmp_path, generate_stray_quote_files()[2], large_file_bytes=1_000
        )


def test_required_column_missing_from_all_files_raises_before_write(spark, tmp_path):
    exports = make_exports(
        spark,
        tmp_path,
        to_csv_bytes([[name.replace(" ID", "ID") for name in HEADER], RECORD]),
    )
    with pytest.raises(ValueError, match="missing: customer_id$"):
        ingest_exports(exports, StoredTable(spark, tmp_path / "clean"))
    assert not (tmp_path / "clean").exists()


def test_extra_columns_pass_through_to_feature_table(spark, tmp_path):
    extra_fields = {"Till No": "4", "Year": "MMX", "v.1 `x`": "odd", "_slice": "s"}
    wide_csv = to_csv_bytes(
        [[*HEADER, *extra_fields], [*RECORD, *extra_fields.values()]]
    )
    exports = make_exports(spark, tmp_path, wide_csv, to_csv_bytes([HEADER, RECORD]))
    extra_columns = ["source__slice", "till_no", "v.1_`x`", "source_year"]
    assert extract_raw_lines(exports).columns[-4:] == extra_columns
    rows = sorted(
        build_features_from_exports(exports).collect(), key=lambda row: row.file_id
    )
    assert [[row[name] for name in extra_columns] for row in rows] == [
        ["s", "4", "odd", "MMX"],
        [None] * 4,
    ]
    assert [row.year for row in rows] == [2010, 2010]


def test_ingest_writes_clean_lines_with_unique_ids(
    spark, awkward_data, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "pricewright"):
        lines = ingest_invoice_files(spark, awkward_data, tmp_path).toArrow()
    expected = run_reference_sql("clean_file_lines", awkward_data).drop_columns(
        "transaction_type"
    )
    assert_same_rows(lines.drop_columns("unique_id"), expected)
    assert len(set(lines["unique_id"].to_pylist()) - {None}) == len(expected)
    assert f"{len(expected)} lines after cleaning" in caplog.text
    assert "till_no" in StoredTable(spark, tmp_path / "clean_lines").read().columns


def test_small_files_are_packed_into_few_partitions(spark, tmp_path):
    records_df = make_exports(
        spark,
        tmp_path,
        *[to_csv_bytes([HEADER, RECORD])] * 600,
        file_id=xxhash64("file_path"),
    ).records
    assert (
        records_df.rdd.getNumPartitions() <= 4 * spark.sparkContext.defaultParallelism
    )
    assert tuple(records_df.agg(count("*"), count_distinct("file_id")).first()) == (
        600,
        600,
    )
