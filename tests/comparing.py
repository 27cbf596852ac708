"""Helpers for comparing tables regardless of row order and running the reference SQL."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pricewright import definitions

INPUT_TABLES = (
    "invoice_lines",
    "invoice_files",
    "quote_requests",
    "price_list",
    "response_trees",
)


def run_reference_sql(
    name: str, data_dir: str | Path, query: str = "SELECT * FROM result"
) -> pa.Table:
    """Materialise the named SQL definition over ``data_dir`` as the DuckDB table ``result``, then run ``query``."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                connection.read_parquet(str(path)).create_view(table)
        connection.execute(f"CREATE TABLE result AS {definitions.build_query(name)}")
        return pa.table(connection.sql(query))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert len(actual) == len(expected)
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name, _ in sort_keys:
        if name in float_columns:
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                1e-9,
                1e-9,
                err_msg=name,
            )
        else:
            pairs = zip(actual[name].to_pylist(), expected[name].to_pylist())
            differences = [
                (value, expected_value)
                for value, expected_value in pairs
                if value != expected_value
            ]
            assert (
                not differences
            ), f"{name}: {len(differences)} values differ, such as {differences[:3]}"


def pairwise_auc(labels, scores) -> float | None:
    """Compute ROC-AUC by comparing every positive example with every negative example."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    outcomes = np.sign(scores[labels == 1][:, None] - scores[labels == 0])
    return float(outcomes.mean() + 1) / 2 if outcomes.size else None
