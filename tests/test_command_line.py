"""Tests for the CLI, including the end-to-end pipeline from CSV exports to price recommendations."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from pricewright.__main__ import main
from pricewright.catalog import jobs
from pricewright.operators.lookups import build_top_pair_contexts
from pricewright.operators.search import build_revenue_curves
from pricewright.plans.end_to_end import run_pricing_end_to_end
from pricewright.sources.tables import StoredTable
from tests.comparing import assert_same_rows, run_reference_sql


def test_jobs_command_lists_all_jobs(capsys):
    main(["jobs"])
    assert [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(jobs())


def test_job_command_writes_output_table(spark, small_data, tmp_path):
    main(["job", "top_customers", "--data", small_data, "--output", str(tmp_path)])
    assert_same_rows(
        StoredTable(spark, tmp_path / "top_customers").read(),
        run_reference_sql("top_customers", small_data),
    )


def test_rerun_reuses_features_and_overwrites_other_outputs(
    spark, small_data, tmp_path
):
    exports_dir = tmp_path / "exports"
    output_dir = tmp_path / "output"
    exports_dir.mkdir()
    for file in pq.read_table(f"{small_data}/invoice_files.parquet").to_pylist():
        (exports_dir / f"{file['file_id']}.csv").write_bytes(file["content"])
    options = ["--output", str(output_dir), "--trees", "2"]
    main(["price", str(exports_dir), *options])
    main(
        [
            "price",
            str(tmp_path / "no such folder"),
            *options,
            "--customers",
            "4",
            "--products",
            "5",
        ]
    )
    expected_counts = {"metrics": 3, "recommendations": 20, "top_recommendations": 15}
    assert {
        name: spark.read.parquet(f"{output_dir}/{name}").count()
        for name in expected_counts
    } == expected_counts
    assert StoredTable(spark, output_dir / "features").version() == 1
