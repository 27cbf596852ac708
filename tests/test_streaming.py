"""Tests for streaming jobs with out-of-order input and a restart right after a batch is written."""

from __future__ import annotations

import random
from functools import partial

import pyarrow.parquet as pq
import pytest

from pricewright.plans.common import load_pretrained_models
from pricewright.plans.pricing import build_context_lookup
from pricewright.sources import arrivals
from pricewright.sources.archive import restored_file_id
from pricewright.streaming import ingest, monitors, quotes
from tests.building import make_arrow_table, make_line
from tests.comparing import assert_same_rows, run_reference_sql


def run_with_restart(start_query, deliveries, output_dir) -> None:
    """Run the query after each of two deliveries, deleting the last commit in between to simulate a post-write crash."""
    deliver_first, deliver_second = deliveries
    deliver_first()
    start_query().awaitTermination()
    commits_dir = output_dir / "checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
    deliver_second()
    start_query().awaitTermination()


def make_shuffled_deliveries(data_dir: str, table_name: str, landing_dir):
    landing_dir.mkdir()
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    indices = random.Random(6).sample(range(len(table)), len(table))
    return [
        partial(
            pq.write_table,
            table.take(indices[half::2]),
            landing_dir / f"{half}.parquet",
        )
        for half in (0, 1)
    ]


def assert_matches_reference_sql(table, query_name: str, data_dir: str) -> None:
    expected = run_reference_sql(query_name, data_dir)
    assert_same_rows(table.read().select(expected.column_names), expected)


@pytest.mark.parametrize(
    ("name", "start", "table"),
    [
        (
            "stream_trade_profiles",
            monitors.start_trade_profiles,
            monitors.profile_table,
        ),
        (
            "stream_daily_cancellations",
            monitors.start_daily_cancellations,
            monitors.daily_table,
        ),
    ],
)
def test_invoice_lines_are_processed_exactly_once(
    spark, awkward_data, tmp_path, name, start, table
):
    deliveries = make_shuffled_deliveries(
        awkward_data, "invoice_lines", tmp_path / "landing"
    )
    lines = arrivals.watch_folder(
        spark, str(tmp_path / "landing"), arrivals.LINE_SCHEMA
    )
    run_with_restart(lambda: start(lines, tmp_path), deliveries, tmp_path)
    assert_matches_reference_sql(table(spark, tmp_path), name, awkward_data)


def test_quote_requests_are_processed_exactly_once(spark, awkward_data, tmp_path):
    deliveries = make_shuffled_deliveries(
        awkward_data, "quote_requests", tmp_path / "landing"
    )
    requests = arrivals.watch_folder(
        spark, str(tmp_path / "landing"), arrivals.REQUEST_SCHEMA
    )
    lookup = build_context_lookup(spark, awkward_data)
    models = load_pretrained_models(spark, awkward_data)
    run_with_restart(
        lambda: quotes.start_price_quotes(requests, lookup, models, tmp_path),
        deliveries,
        tmp_path,
    )
    assert_matches_reference_sql(
        quotes.quote_table(spark, tmp_path), "stream_price_quotes", awkward_data
    )


def test_files_are_ingested_or_rejected_exactly_once(spark, awkward_data, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    archive = pq.read_table(f"{awkward_data}/invoice_files.parquet").to_pylist()

    def make_delivery(half: int):
        return lambda: [
            (landing_dir / f"{row['file_id']}.csv").write_bytes(row["content"])
            for row in archive[half::2]
        ]

    files = arrivals.watch_folder(
        spark, str(landing_dir), arrivals.FILE_SCHEMA, 4, "binaryFile"
    )
    run_with_restart(
        lambda: ingest.start_ingest(files, tmp_path, restored_file_id()),
        map(make_delivery, (0, 1)),
        tmp_path,
    )
    assert_matches_reference_sql(
        ingest.line_table(spark, tmp_path), "stream_ingest_files", awkward_data
    )

    assert b"" in [row["content"] for row in archive]
    rejected_files_sql = (
        "SELECT file_id, missing_columns FROM result WHERE missing_columns <> ''"
    )
    assert_same_rows(
        ingest.rejected_files_table(spark, tmp_path)
        .read()
        .select("file_id", "missing_columns"),
        run_reference_sql("audit_invoice_files", awkward_data, rejected_files_sql),
    )


@pytest.mark.parametrize(
    ("start", "name", "rewritten"),
    [
        (
            monitors.start_daily_cancellations,
            "daily_cancellations",
            "daily_cancellations",
        ),
    ],
)
def test_small_batch_skips_unrelated_files_and_upserts_one_row(
    spark, tmp_path, start, name, rewritten
):
    def process_batch(batch_id: int, lines: list[dict]) -> None:
        pq.write_table(
            make_arrow_table("invoice_lines", lines),
            tmp_path / "landing" / f"{batch_id}.parquet",
        )
        start(
            arrivals.watch_folder(spark, f"{tmp_path}/landing", arrivals.LINE_SCHEMA),
            tmp_path,
        ).awaitTermination()

    (tmp_path / "landing").mkdir()
    other_lines = [
        make_line(10 + n, 5, 1_000 * n, customer_id=str(600 + n), stockcode="B")
        for n in range(1, 9)
    ]
    process_batch(0, [make_line(1, 10, 0), make_line(2, -1, 1), *other_lines])
    unrelated_files = [
        file
        for file in (tmp_path / name).rglob("*.parquet")
        if "A" not in pq.read_table(file)["stockcode"].to_pylist()
    ]
    assert len(unrelated_files) > 3
    for file in unrelated_files:
        # Corrupt the file so that any attempt to read it fails the test.
        file.write_bytes(b"not Parquet")
    process_batch(1, [make_line(3, -10, 2)])
    (upsert_dir,) = (tmp_path / rewritten).glob("_history/*upsert*")
    assert pq.read_table(upsert_dir).num_rows == 1


@pytest.mark.parametrize(
    "job", [monitors.stream_daily_cancellations, ingest.stream_ingest_files]
)
def test_replay_job_resumes_from_existing_output(spark, awkward_data, tmp_path, job):
    job(spark, awkward_data, tmp_path)
    assert_same_rows(
        job(spark, awkward_data, tmp_path),
        run_reference_sql(job.__name__, awkward_data),
    )


def test_ingest_uses_far_fewer_tasks_than_input_files(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    for i in range(120):
        # Synthetic single-row export.
        text = f"Invoice,StockCode,Quantity,InvoiceDate,Price,Customer ID\n{i},A,1,2011-01-03,2,7\n"
        (tmp_path / "landing" / f"{i}.csv").write_text(text)
    files = arrivals.watch_folder(
        spark.newSession(),
        f"{tmp_path}/landing",
        arrivals.FILE_SCHEMA,
        120,
        "binaryFile",
    )
    query = ingest.start_ingest(files, tmp_path)
    tracker = spark.sparkContext.statusTracker()
    query.awaitTermination()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(query.runId)
        for stage in tracker.getJobInfo(job).stageIds
    }
    assert (
        0
        < sum(info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info)
        < 60
    )
    assert ingest.line_table(spark, tmp_path).read().count() == 120
