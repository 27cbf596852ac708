"""Builders for small test inputs. All customers, products and invoices are synthetic."""

from __future__ import annotations

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from pricewright.models.trees import Node, Tree
from pricewright.rules import LINE_FIELDS

START = datetime(2010, 12, 6, 8)

_TIMESTAMP_TYPE = pa.timestamp("us")
_NODE_TYPE = pa.struct(
    {
        "feature": pa.string(),
        "threshold": pa.float64(),
        "categories": pa.list_(pa.string()),
        "left_node": pa.int32(),
        "right_node": pa.int32(),
        "gain": pa.float64(),
        "leaf_value": pa.float64(),
    }
)
_PAIR_FIELDS = {"customer_id": pa.string(), "stockcode": pa.string()}
SCHEMAS = {
    "invoice_lines": {
        "line_id": pa.int64(),
        **dict.fromkeys(LINE_FIELDS, pa.string()),
        "received_at": _TIMESTAMP_TYPE,
    },
    "invoice_files": {
        "file_id": pa.int64(),
        "file_name": pa.string(),
        "received_at": _TIMESTAMP_TYPE,
        "content": pa.binary(),
    },
    "quote_requests": {
        "request_id": pa.int64(),
        **_PAIR_FIELDS,
        "offered_price": pa.float64(),
        "requested_at": _TIMESTAMP_TYPE,
    },
    "price_list": {
        "entry_id": pa.int64(),
        **_PAIR_FIELDS,
        "list_price": pa.float64(),
        "updated_at": _TIMESTAMP_TYPE,
    },
    "response_trees": {
        "tree_id": pa.int64(),
        "model_name": pa.string(),
        "boost_round": pa.int32(),
        "nodes": pa.list_(_NODE_TYPE),
    },
}


def make_line(line_id: int, units: float = 6, hour: float = 0, **fields) -> dict:
    """Build a valid raw invoice line dated ``hour`` hours after ``START``. Negative units make it a return."""
    timestamp = START + timedelta(hours=hour)
    defaults = {
        "line_id": line_id,
        "invoice": "C1001" if units < 0 else "1001",
        "stockcode": "A",
        "description": "TEST ARTICLE",
        "quantity": str(units),
        "invoicedate": timestamp.isoformat(" "),
        "price": "2.50",
        "customer_id": "501.0",
        "country": "Nowhere",
        "received_at": timestamp,
    }
    return defaults | fields


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table_name]))


def make_dataframe(
    spark: SparkSession, rows: list[dict], table_name: str = "invoice_lines"
) -> DataFrame:
    table = make_arrow_table(table_name, rows)
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``data_dir`` as Parquet and return its path. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_leaf(value: float, boost_round: int = 1) -> Tree:
    return Tree(boost_round, [Node(leaf_value=value)])


def make_stump(
    feature: str,
    split_on: float | list[str],
    left: float,
    right: float,
    boost_round: int = 1,
) -> Tree:
    """Build a tree with a single split on a threshold or a list of categories."""
    split = (
        {"categories": split_on}
        if isinstance(split_on, list)
        else {"threshold": split_on}
    )
    root = Node(feature, left_node=1, right_node=2, gain=1.0, **split)
    return Tree(boost_round, [root, Node(leaf_value=left), Node(leaf_value=right)])
