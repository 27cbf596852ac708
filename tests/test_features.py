"""Tests for history features: hand-computed values, point-in-time correctness and incremental refresh."""

from __future__ import annotations

import logging
import random
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from pricewright.operators import point_in_time
from pricewright.operators.cleaning import clean_lines
from pricewright.operators.features import HISTORY_COLUMNS, add_history_features
from pricewright.operators.ledger import Ledger
from pricewright.operators.point_in_time import (
    build_point_in_time_features,
    build_full_history_features,
)
from pricewright.plans import features
from pricewright.plans.common import load_ledger
from tests.building import make_dataframe, make_line, write_tables
from tests.comparing import assert_same_rows, run_reference_sql

LINES = [
    make_line(1, 5, 0, customer_id="1", price="10"),
    make_line(2, -5, 1, customer_id="1", price="10"),
    make_line(3, 5, 2, customer_id="2", price="13"),
    make_line(4, 5, 3, customer_id="1", price="0", stockcode="B"),
    make_line(5, 5, 3, customer_id="1", price="2", stockcode="B"),
    make_line(6, 5, 4, customer_id="3", stockcode=None),
    make_line(7, 5, 5, customer_id="3", stockcode=None),
]


def collect_approx_history(df) -> list:
    return [
        pytest.approx(row[1:], rel=1e-5)
        for row in sorted(df.select("line_id", *HISTORY_COLUMNS).collect())
    ]


def test_history_features_aggregate_only_preceding_lines(spark):
    assert collect_approx_history(
        Ledger.from_raw(make_dataframe(spark, LINES)).features
    ) == [
        (0, 0, 0, 0, 0, 0, 0),
        (1, 1, 0, 1, 1, 0, 0),
        (0, 0, 0, 2, 0.5, 0.5, 0.3),
        (2, 0.5, 0.5, 0, 0, 0, 0),
        (3, 2 / 3, 1 / 3, 1, 1, 0, 2_000_000),
        (0, 0, 0, 0, 0, 0, 0),
        (1, 1, 0, 0, 0, 0, 0),
    ]


def test_full_history_features_aggregate_all_lines(spark):
    assert collect_approx_history(
        build_full_history_features(
            Ledger.from_raw(make_dataframe(spark, LINES)).labelled
        )
    ) == [
        (4, 0.75, 0.25, 3, 2 / 3, 1 / 3, -1 / 11),
        (4, 0.75, 0.25, 3, 2 / 3, 1 / 3, -1 / 11),
        (1, 1, 0, 3, 2 / 3, 1 / 3, 2 / 11),
        (4, 0.75, 0.25, 2, 1, 0, -1),
        (4, 0.75, 0.25, 2, 1, 0, 1),
        (2, 1, 0, 0, 0, 0, 0),
        (2, 1, 0, 0, 0, 0, 0),
    ]


def test_features_do_not_leak_future_data(spark, awkward_data):
    ledger = load_ledger(spark, awkward_data)
    is_early = col("year") < 2011
    assert_same_rows(
        add_history_features(ledger.labelled.where(is_early).repartition(3)),
        ledger.features.where(is_early),
    )


def test_point_in_time_features_count_sale_only_until_its_return(spark):
    sales = [
        make_line(1, 1, 0, price="0"),
        make_line(2, 2, 0, price="965.29"),
        make_line(3, 3, 0, price="1.1e15"),
    ]
    later_lines = [
        make_line(4, -2, 30),
        make_line(5, -3, 30),
        make_line(6, 1, 30, price="0"),
        make_line(7, 1, 31, price="0"),
    ]
    features_df = build_point_in_time_features(
        Ledger.from_raw(make_dataframe(spark, sales + later_lines))
    )
    rows = sorted(
        features_df.select(
            "line_id", "product_trade_count", "price_deviation"
        ).collect()
    )
    assert rows == [
        (1, 0, 0),
        (6, 3, pytest.approx(-1)),
        (7, 2, pytest.approx(0, abs=1e-12)),
    ]


def test_point_in_time_features_shuffle_one_row_per_line(spark, monkeypatch):
    row_counts = []
    original_accumulate = point_in_time.accumulate_history
    monkeypatch.setattr(
        point_in_time,
        "accumulate_history",
        lambda *args: row_counts.append(args[0].count()) or original_accumulate(*args),
    )
    assert build_point_in_time_features(
        Ledger.from_raw(make_dataframe(spark, LINES))
    ).count() == len(LINES)
    assert row_counts == [len(LINES)]


def test_build_features_logs_row_counts(spark, tmp_path, caplog):
    data_dir = write_tables(
        tmp_path,
        invoice_lines=[
            *LINES,
            make_line(8, -1, 99, customer_id="2"),
            make_line(9, price=None),
        ],
    )
    with caplog.at_level(logging.INFO, "pricewright"):
        assert features.build_features(spark, data_dir).count() == 6
    assert caplog.messages == [
        "8 lines after cleaning",
        "6 lines after settling returns",
    ]


def test_training_sets_raises_on_empty_feature_table(spark, tmp_path):
    with pytest.raises(ValueError, match="feature table is empty"):
        features.training_sets(
            spark, write_tables(tmp_path, invoice_lines=[make_line(1, price=None)])
        )


def test_no_input_files_raises_missing_columns_error(spark, tmp_path):
    with pytest.raises(ValueError, match="missing: customer_id, invoice, "):
        features.build_features_from_files(spark, write_tables(tmp_path))


def test_line_ids_are_generated_when_missing(spark):
    with_ids, without_ids = (
        Ledger.from_raw(make_dataframe(spark, LINES).drop(*columns))
        for columns in ([], ["line_id"])
    )
    assert_same_rows(
        without_ids.features.drop("line_id"), with_ids.features.drop("line_id")
    )


def test_incremental_refresh_reports_row_level_changes(spark, awkward_data, tmp_path):
    lines = pq.read_table(f"{awkward_data}/invoice_lines.parquet").to_pylist()
    initial_dir = write_tables(
        tmp_path,
        invoice_lines=[
            row for row in lines if row["received_at"] < datetime(2011, 12, 1)
        ],
    )
    old_features = {
        row["line_id"]: row
        for row in run_reference_sql("build_features", initial_dir).to_pylist()
    }
    new_features = {
        row["line_id"]: row
        for row in run_reference_sql("build_features", awkward_data).to_pylist()
    }
    rows = features.refresh_features_incremental(spark, awkward_data).collect()
    assert sorted(row.line_id for row in rows) == sorted(old_features | new_features)
    assert {row.status for row in rows} == {"inserted", "deleted", "retained"}
    for row in rows:
        before, after = old_features.get(row.line_id, {}), new_features.get(
            row.line_id, {}
        )
        assert row.status == (
            "retained" if before and after else "inserted" if after else "deleted"
        )
        assert row[2:4] == (
            before.get("customer_trade_count"),
            before.get("product_trade_count"),
        )
        assert row[4:] == pytest.approx(
            [after.get(name) for name in row.__fields__[4:]], abs=1e-9
        )
