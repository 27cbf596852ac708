"""Tests for matching and reconciling returns with sales, using hand-computed cases."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from pricewright.operators.ledger import Ledger
from pricewright.operators.returns import classify_events
from pricewright.plans.returns import export_chronological
from pricewright.rules import ReturnRule
from tests.building import make_dataframe, make_line

# "10@0" means 10 units at hour 0. Each case is (input lines in ID order, expected return labels, expected retained lines).
CASES = {
    "quick full return": ("10@0 -10@2", "price_rejection", "10@0 -10@2"),
    "exactly a day is late": ("10@0 -10@24", "quality_return", ""),
    "exactly 95 percent is full": ("20@0 -19@1", "price_rejection", "20@0 -19@1"),
    "quick partial return": ("10@0 -5@1", "other_return", ""),
    "late partial return": ("10@0 -5@72", "other_return", ""),
    "no sale": ("-4@0", "price_rejection", "-4@0"),
    "same instant does not match": ("10@0 -5@0", "price_rejection", "10@0 -5@0"),
    "recency beats fit": ("10@0 100@5 -10@6", "other_return", "10@0"),
    "fit breaks a time tie": ("4@0 10@0 -10@30", "quality_return", "4@0"),
    "shared sale": ("10@0 -10@1 -2@48", "price_rejection other_return", "-10@1"),
    "over-return": ("5@0 -50@1", "price_rejection", "5@0 -50@1"),
    "full tie, smaller sale first": (
        "8@0 12@0 -10@1",
        "price_rejection",
        "8@0 12@0 -10@1",
    ),
    "full tie, larger sale first": ("12@0 8@0 -10@1", "other_return", "8@0"),
    "one of two copies": ("10@0 10.0@0 -10@30", "quality_return", "10.0@0"),
    "return arrives first": ("-10@30 10@0", "quality_return", ""),
}


@pytest.fixture(scope="module")
def ledger(spark):
    specs = [
        (case, spec) for case, (lines, _, _) in CASES.items() for spec in lines.split()
    ]
    lines = [
        make_line(
            line_id, *map(float, spec.split("@")), stockcode=case, description=spec
        )
        for line_id, (case, spec) in enumerate(specs)
    ]
    return Ledger.from_raw(make_dataframe(spark, lines))


@pytest.fixture(scope="module")
def outcome(ledger):
    events_df = classify_events(ledger.clean, ledger.matches).join(
        ledger.clean, "line_id"
    )
    return sorted(events_df.where("event_type != 'positive'").collect()), sorted(
        ledger.curated.collect()
    )


@pytest.mark.parametrize("case", CASES)
def test_return_labels_and_retained_lines(outcome, case):
    events, curated = outcome
    _, expected_labels, expected_lines = CASES[case]
    assert [
        row.event_type for row in events if row.stockcode == case
    ] == expected_labels.split()
    assert [
        row.description for row in curated if row.stockcode == case
    ] == expected_lines.split()


def test_no_lines_are_dropped_when_rule_classifies_all_returns_as_quick_and_full(
    ledger,
):
    assert (
        Ledger(ledger.clean, ReturnRule(quick_hours=100, full_ratio=0)).curated.count()
        == ledger.clean.count()
    )


def test_export_preserves_row_order_across_sorted_files(spark, small_data, tmp_path):
    n_rows = export_chronological(spark, small_data, tmp_path).count()
    files = sorted(tmp_path.glob("*/*/*.parquet"))
    assert len(files) > 1
    assert [
        row_no for file in files for row_no in pq.read_table(file)["row_no"].to_pylist()
    ] == list(range(n_rows))
