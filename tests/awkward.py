"""Generators for a small synthetic test dataset with skew, ties and malformed text."""

from __future__ import annotations

import csv
import io
import random
from datetime import datetime, timedelta
from pathlib import Path

from pricewright.rules import LINE_FIELDS
from tests.building import write_tables

HEADER = [
    "Invoice",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "Price",
    "Customer ID",
    "Country",
]
CUSTOMERS = [
    str(number) for number in (-3, 0, 7, 9, 10, 11, 12, 13, 14, 15, 16, 100, 2**53 - 1)
]
PRODUCTS = [
    "DOT",
    "dot",
    " DOT",
    "M",
    "007",
    "7",
    "FREE",
    "TINY",
    "ｚ",
    "😀",
    *[f"P{number}" for number in range(14)],
]
NOTES = [
    "CRÈME, BRÛLÉE",
    'A "B"',
    "two\nlines",
    "dos\r\nline\n\nend",
    "back\\slash\\",
    " padded ",
    "NA",
    "",
    '"',
]
DIRTY_VALUES = {
    "invoice": [None, "", "c77", " C77", "NULL"],
    "stockcode": [None, "", "N/A"],
    "quantity": [
        None,
        "0",
        "-0",
        "12d",
        "1,5",
        " 4 ",
        "1E1",
        ".5",
        "5.",
        "1e999",
        "\t4",
        "٤",
    ],
    "invoicedate": [
        None,
        "2011-02-30 10:15:00",
        "2011-03",
        "1/2/2011 24:00",
        "0001-01-01",
        "9999-12-31 23:59:59",
    ],
    "price": [None, "0", "-0.0", "-1", "NaN", "inf", "0.004", "+2.5", "4f"],
    "customer_id": [None, "walk-in", "9007199254740992", " 0009.9", "1E1", "-0.5"],
}
THRESHOLDS = {
    "price": (0.00713, 2.6137, 5.1137),
    "month": (3.0, 6.5),
    "weekday": (2.0,),
    "hour": (9.0,),
    "customer_trade_count": (0.0, 40.5),
    "customer_cancellation_rate": (0.05137,),
    "product_trade_count": (25.0,),
    "product_rejection_rate": (0.10137,),
    "price_deviation": (-0.2137, 0.0137, 0.3137),
}


def _generate_timestamps(rng: random.Random) -> list[datetime]:
    """Generate a small set of timestamps, some exactly a day apart and some in a DST gap or overlap."""
    days = [
        datetime(2010, 3, 14, 2, 30),
        datetime(2011, 11, 6, 1, 30),
        datetime(2010, 12, 31),
        datetime(2012, 1, 1),
    ]
    days += [
        datetime(2010, 1, 1, 9) + timedelta(days=rng.randrange(730)) for _ in range(14)
    ]
    return [
        day + timedelta(hours=hours) for day in days for hours in (0, 1, 12, 24, 49)
    ]


def generate_edge_case_lines(rng: random.Random, count: int) -> list[dict]:
    """Generate skewed invoice lines, including some duplicates.

    About a third share one hot customer-product key, mostly as sales at a single timestamp and subsequent returns.
    """
    timestamps, lines = _generate_timestamps(rng), []
    for line_id in rng.sample(range(-50, 10 * count), count):
        is_hot_key = rng.random() < 0.36
        is_return = rng.random() < 0.2
        product = "P0" if is_hot_key else rng.choice(PRODUCTS)
        is_hot_timestamp = is_hot_key and rng.random() < 0.8
        ts = (
            timestamps[rng.choice((1, 3)) if is_return else 0]
            if is_hot_timestamp
            else rng.choice(timestamps)
        )
        units = (
            rng.randrange(1, 200)
            if is_hot_key
            else rng.choice((1, 2.5, 8, 10, 10, 12, 19, 20, 20, 499, 500, 640))
        )
        timestamp_strings = (
            ts.isoformat(" "),
            f"{ts.month}/{ts.day}/{ts.year} {ts.hour}:{ts:%M} ",
        )
        row = {
            "line_id": line_id,
            "invoice": "C77" if is_return else "77",
            "stockcode": product,
            "description": rng.choice(NOTES),
            "quantity": str(-units if is_return and rng.random() < 0.9 else units),
            "invoicedate": rng.choice(timestamp_strings),
            "price": {"FREE": "0", "TINY": "0.004"}.get(
                product, f"{rng.uniform(1, 9):.2f}"
            ),
            "customer_id": ("7" if is_hot_key else rng.choice(CUSTOMERS))
            + rng.choice(("", ".0")),
            "country": rng.choice(("Nowhere", None, "None")),
            "received_at": ts + timedelta(hours=rng.choice((0, 24, 25, 9000))),
        }
        if lines and rng.random() < 0.15:
            row = rng.choice(lines) | {"line_id": line_id}
        lines.append(
            row
            | {
                field: rng.choice(values)
                for field, values in DIRTY_VALUES.items()
                if rng.random() < 0.025
            }
        )
    return lines


def to_csv_bytes(
    records: list[list], encoding: str = "utf-8", line_end: str = "\n"
) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows(records)
    return buffer.getvalue().encode(encoding, errors="replace")


def generate_edge_case_files(rng: random.Random) -> list[bytes]:
    records = [
        [row[field] for field in LINE_FIELDS]
        for row in generate_edge_case_lines(rng, 900)
    ]
    ragged = [
        rng.choice((row, row[:7], row[:2], [*row, "x", "y"], [], [" "], [""]))
        for row in records[:80]
    ]
    standard_csv = to_csv_bytes([HEADER, *records[80:400]])
    return [
        standard_csv,
        standard_csv,
        b"",
        b"\n\r\n",
        b"\xef\xbb\xbf",
        to_csv_bytes([HEADER]).rstrip(),
        b"\r\n\n" + to_csv_bytes([HEADER, *ragged], line_end="\r\n"),
        to_csv_bytes(
            [[f" {name.upper()}\t" for name in HEADER], *records[400:500]],
            "utf-8-sig",
            "\r\n",
        ).rstrip(),
        to_csv_bytes(
            [record[::-1] for record in [HEADER, *records[500:700]]], "latin-1"
        ),
        to_csv_bytes(
            [
                [*HEADER, "price", "Till No", "", "a,b"],
                *[[*record, "99", "4"] for record in records[700:800]],
            ]
        ),
        to_csv_bytes(
            [
                [name.replace("Customer ID", "CustomerID") for name in HEADER],
                *records[800:850],
            ]
        ),
        to_csv_bytes([record[2:] for record in [HEADER, *records[850:]]]),
    ]


def _generate_nodes(
    rng: random.Random, max_depth: int, min_leaf_value: float, max_leaf_value: float
) -> list[dict]:
    nodes: list[dict] = []

    def build_subtree(depth: int) -> int:
        node_index = len(nodes)
        nodes.append(
            {"leaf_value": round(rng.uniform(min_leaf_value, max_leaf_value) * 64) / 64}
        )
        if depth and rng.random() < 0.9:
            feature = rng.choice(
                [*THRESHOLDS, "price_deviation", "stockcode", "customer_id"]
            )
            ids = rng.sample(
                PRODUCTS if feature == "stockcode" else CUSTOMERS, rng.randrange(6)
            )
            split = (
                {"threshold": rng.choice(THRESHOLDS[feature])}
                if feature in THRESHOLDS
                else {"categories": ids}
            )
            children = {
                "right_node": build_subtree(depth - 1),
                "left_node": build_subtree(depth - 1),
            }
            nodes[node_index] = {
                "feature": feature,
                "gain": rng.choice((0.0, 0.5, 1.0)),
                **split,
                **children,
            }
        return node_index

    build_subtree(max_depth)
    return nodes


def generate_edge_case_trees(rng: random.Random) -> list[dict]:
    """Generate trees with duplicate and missing boosting round numbers.

    Many prices fail the acceptance threshold under these trees, and predicted quantities can be negative.
    """
    leaf_ranges = {
        "success": (-1.0, 0.9),
        "large_order": (-0.8, 0.1),
        "quantity": (-0.4, 0.5),
    }
    model_names = [name for name in leaf_ranges for _ in range(18)]
    return [
        {
            "tree_id": tree_id,
            "model_name": name,
            "boost_round": rng.randrange(1, 50),
            "nodes": _generate_nodes(rng, 3, *leaf_ranges[name]),
        }
        for tree_id, name in enumerate(rng.sample(model_names, len(model_names)))
    ]


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    lines = generate_edge_case_lines(rng, 1800)
    timestamps = [
        None,
        datetime(2001, 1, 1),
        *[row["received_at"] for row in lines[:12]],
    ]
    prices = [None, float("nan"), float("inf"), -1.0, 0.0, 2.5, 4.75, 7.0, 30.0]

    def sample_keys() -> dict:
        return {
            "customer_id": rng.choice([*CUSTOMERS, None, "7.0", "404"]),
            "stockcode": rng.choice([*PRODUCTS, None, "p0", "UNKNOWN"]),
        }

    requests = [
        {
            "request_id": i,
            **sample_keys(),
            "offered_price": rng.choice(prices),
            "requested_at": rng.choice(timestamps),
        }
        for i in range(300)
    ]
    price_entries = [
        {
            "entry_id": i,
            **sample_keys(),
            "list_price": rng.choice(prices),
            "updated_at": rng.choice(timestamps[:4]),
        }
        for i in range(500)
    ]
    files = [
        {
            "file_id": 40 - 7 * i,
            "file_name": "export.csv",
            "received_at": timestamps[2],
            "content": content,
        }
        for i, content in enumerate(generate_edge_case_files(rng))
    ]
    return write_tables(
        folder,
        invoice_lines=lines,
        invoice_files=files,
        quote_requests=[*requests, *requests[:20], *[requests[0]] * 150],
        price_list=price_entries,
        response_trees=generate_edge_case_trees(rng),
    )
