"""Tests for parsing and validating invoice lines. The malformed values are synthetic."""

from __future__ import annotations

from datetime import datetime

import pytest

from pricewright.functions.parsing import MISSING_MARKERS
from pricewright.operators.cleaning import clean_lines, parse_lines, get_rejected_lines
from pricewright.plans import ingest
from pricewright.rules import REQUIRED_COLUMNS
from pricewright.sources.tables import StoredTable
from tests.building import make_dataframe, make_line, write_tables

VALID_NUMBERS = {
    ".5": 0.5,
    "5.": 5.0,
    "1E3": 1000.0,
    " +2.5 ": 2.5,
    "-4": -4.0,
    "1e-999": 0.0,
}
INVALID_NUMBERS = [
    "1,5",
    "12d",
    "4f",
    "inf",
    "Infinity",
    "NaN",
    "1e999",
    "0x10",
    ".",
    "1e",
    "\t4",
    "4\n",
    "٤",
    "1_0",
    " ",
]
VALID_TIMESTAMPS = {
    "2011-03-04 05:06:07": datetime(2011, 3, 4, 5, 6, 7),
    " 2011-03-04 ": datetime(2011, 3, 4),
    "3/4/2011 5:06": datetime(2011, 3, 4, 5, 6),
    "03/04/2011 05:06:07": datetime(2011, 3, 4, 5, 6, 7),
    "2012-02-29": datetime(2012, 2, 29),
    "2010-03-14 02:30:00": datetime(2010, 3, 14, 2, 30),
    "1582-10-10": datetime(1582, 10, 10),
    "1/1/0001 0:00": datetime(1, 1, 1),
}
INVALID_TIMESTAMPS = [
    "2011-02-29",
    "0000-01-01",
    "1/1/0000 0:00",
    "2011-03",
    "2011-3-4",
    "2011-03-04T05:06:07",
    "2011-03-04 05:06",
    "2011-03-04 24:00:00",
    "2011-03-04 23:59:60",
    "2011-03-04\n",
    "3/4/2011",
    "3/4/11 5:06",
    "13/4/2011 5:06",
    "3/4/2011 5:6",
]
PARSE_CASES = {
    "quantity": VALID_NUMBERS | dict.fromkeys([*INVALID_NUMBERS, "9" * 50_000 + "x"]),
    "price": VALID_NUMBERS | dict.fromkeys(INVALID_NUMBERS),
    "customer_id": {
        "071.9": "71",
        "7.1E1": "71",
        "-0.5": "0",
        "-3.9": "-3",
        str(2**53 - 1): str(2**53 - 1),
    }
    | dict.fromkeys([*INVALID_NUMBERS, str(2**53), "-1e30"]),
    "invoicedate": VALID_TIMESTAMPS | dict.fromkeys(INVALID_TIMESTAMPS),
    "stockcode": {text: text for text in ("007", " NA", "na", "dot ", " ")},
}


@pytest.mark.parametrize("field", PARSE_CASES)
def test_parses_valid_values_and_nulls_invalid_values(spark, field):
    expected = PARSE_CASES[field] | dict.fromkeys([None, *MISSING_MARKERS])
    raw_df = make_dataframe(
        spark,
        [make_line(line_id, **{field: text}) for line_id, text in enumerate(expected)],
    )
    parsed_by_id = dict(parse_lines(raw_df).select("line_id", field).collect())
    assert {
        text: parsed_by_id[line_id] for line_id, text in enumerate(expected)
    } == expected


def test_each_line_is_accepted_or_rejected_with_first_failed_rule(spark):
    cases = [
        ({}, "positive"),
        ({}, "positive"),
        ({"invoice": None, "stockcode": "", "price": "0"}, "positive"),
        ({"invoice": " C1"}, "positive"),
        ({"invoice": "C1", "quantity": "-6"}, "negative"),
        ({"invoice": "C1", "quantity": "0"}, "negative"),
        ({"invoice": "C1", "quantity": "2"}, "negative"),
        (
            {"invoice": "c1", "quantity": "-6", "price": "-1"},
            ("nonpositive_sale", "-6"),
        ),
        ({"invoicedate": "soon", "customer_id": None}, ("no_date", "soon")),
        ({"customer_id": "NA", "quantity": "six"}, ("no_customer", "NA")),
        ({"quantity": None, "price": None}, ("no_quantity", None)),
        ({"quantity": "0", "price": ""}, ("no_price", "")),
        ({"price": "-0.004 "}, ("negative_price", "-0.004 ")),
    ]
    raw_df = make_dataframe(
        spark,
        [make_line(line_id, **fields) for line_id, (fields, _) in enumerate(cases)],
    )
    valid = [
        (row.line_id, row.transaction_type) for row in clean_lines(raw_df).collect()
    ]
    rejected = [
        (row.line_id, (row.reason, row.raw_value))
        for row in get_rejected_lines(raw_df).collect()
    ]
    assert sorted(valid + rejected) == [
        (line_id, outcome) for line_id, (_, outcome) in enumerate(cases)
    ]


@pytest.mark.parametrize("column", REQUIRED_COLUMNS)
def test_missing_required_column_raises_with_column_name(spark, column):
    with pytest.raises(ValueError, match=f"missing: {column}$"):
        clean_lines(make_dataframe(spark, [make_line(1)]).drop(column))


def test_missing_optional_columns_default_to_null(spark):
    (row,) = clean_lines(
        make_dataframe(spark, [make_line(1)]).drop("description", "country")
    ).collect()
    assert (row.description, row.country) == (None, None)


def test_quarantine_table_preserves_all_raw_fields(spark, tmp_path):
    invalid_line = make_line(2, price="tbc", description="NA")
    ingest.rejected_lines(
        spark,
        write_tables(tmp_path / "data", invoice_lines=[make_line(1), invalid_line]),
        tmp_path,
    )
    (quarantined_row,) = StoredTable(spark, tmp_path / "quarantine").read().collect()
    assert quarantined_row.asDict() == invalid_line | {
        "reason": "no_price",
        "raw_value": "tbc",
    }
