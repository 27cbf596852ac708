"""Tests for stored tables, saved feature tables and scratch folders."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pricewright.concurrency import run_concurrently
from pricewright.plans.demand import top_customers
from pricewright.plans.features import build_features
from pricewright.sources import tables
from pricewright.sources.exports import fingerprint_files
from pricewright.sources.saved_features import load_features, load_or_build
from pricewright.sources.scratch import (
    create_scratch_folder,
    scratch_scope,
    shared_root,
    stage,
)
from pricewright.sources.tables import StoredTable, create_small_dataframe
from tests.comparing import assert_same_rows


def make_key_value_df(spark, **values: int):
    return create_small_dataframe(spark, values.items(), "key string, value int")


def collect_table_rows(table: StoredTable) -> list[tuple]:
    return sorted(map(tuple, table.read().collect()))


def test_replace_exposes_only_new_rows_to_all_readers_and_keeps_unrelated_files(
    spark, tmp_path
):
    folder = tmp_path / "odd [name]"
    table = StoredTable(spark, folder)
    first = table.replace(make_key_value_df(spark, a=1, b=1))
    table.replace(make_key_value_df(spark, a=2))
    assert spark.read.parquet(table.location.pattern).select(
        "key", "value"
    ).collect() == [("a", 2)]
    assert pq.read_table(folder)["value"].to_pylist() == [2]
    (folder / "notes.txt").write_text("keep me")
    table.replace(make_key_value_df(spark))
    assert (
        collect_table_rows(table),
        table.read().dtypes,
        (folder / "notes.txt").read_text(),
    ) == ([], first.dtypes, "keep me")
    assert len(list(folder.rglob("_SUCCESS"))) == 1


def test_replace_moves_previous_run_output_to_history(spark, tmp_path, monkeypatch):
    StoredTable(spark, tmp_path).replace(make_key_value_df(spark, a=1))
    monkeypatch.setattr(tables, "_own_writes", set())
    StoredTable(spark, tmp_path).replace(make_key_value_df(spark, a=2))
    assert [row.value for row in spark.read.parquet(str(tmp_path)).collect()] == [2]
    assert [
        pq.read_table(path)["value"].to_pylist()
        for path in tmp_path.glob("_history/superseded-*")
    ] == [[1]]


def test_committed_write_is_recovered_after_failure_before_publish(
    spark, tmp_path, monkeypatch
):
    table = StoredTable(spark, tmp_path)
    table.replace(make_key_value_df(spark, a=1))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(StoredTable, "_tidy", lambda _: 1 / 0)
        table.replace(make_key_value_df(spark, a=2))
    assert (
        collect_table_rows(table) == [("a", 2)]
        and pq.read_table(tmp_path).num_rows == 1
    )


def test_compaction_preserves_upserts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PENDING_WRITES", 3)
    table = StoredTable(spark, tmp_path, ["key"], F.ascii("key"))
    expected = {}
    for batch_id, changes in enumerate(
        [{"a": 1, "b": 1}, {"b": 2, "c": 2}, {"b": 3}, {"a": 4}, {"d": 5}]
    ):
        table.upsert(make_key_value_df(spark, **changes), batch_id)
        table.upsert(make_key_value_df(spark, replayed=0), batch_id)
        expected |= changes
        assert collect_table_rows(table) == sorted(expected.items())
    assert len(list(tmp_path.rglob("_SUCCESS"))) == 2
    assert table.read(table.parts_of(make_key_value_df(spark, b=0))).collect() == [
        ("b", 3)
    ]
    table.compact()
    assert (
        dict(spark.read.parquet(str(tmp_path)).select("key", "value").collect())
        == expected
    )


def test_appends_use_tiered_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PENDING_WRITES", 3)
    table = StoredTable(spark, tmp_path)
    for batch_id in range(14):
        for value in (batch_id, -1):
            assert table.append(
                make_key_value_df(spark, a=value), batch_id
            ).collect() == [("a", batch_id)]
    assert collect_table_rows(table) == [("a", value) for value in range(14)]
    assert sorted(
        pq.read_table(path).num_rows for path in tmp_path.glob("write=*")
    ) == [1, 1, 3, 9]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, tmp_path, ["key"])
    table.upsert(make_key_value_df(spark, a=1), 0)
    with pytest.raises(PySparkException):
        table.upsert(
            spark.range(4).selectExpr(
                "'a' AS key", "int(raise_error('stop')) AS value"
            ),
            1,
        )
    assert (collect_table_rows(table), table.has_batch(1)) == ([("a", 1)], False)
    table.upsert(make_key_value_df(spark, a=2), 1)
    assert collect_table_rows(table) == [("a", 2)]


@pytest.fixture(scope="module")
def features(spark, awkward_data):
    return build_features(spark, awkward_data)


def test_saved_features_are_reused_without_rebuilding(spark, features, tmp_path):
    assert load_or_build(spark, tmp_path, lambda: features)[1] is False
    loaded_df, reused = load_or_build(
        spark, tmp_path, lambda: pytest.fail("built again")
    )
    assert reused
    assert_same_rows(loaded_df, features)
    assert (
        load_or_build(spark, tmp_path, lambda: features.limit(1), rebuild=True)[
            0
        ].count()
        == 1
    )


@pytest.mark.parametrize("subfolder", ["", "_history/write=0000000001-full-from0"])
def test_table_without_success_marker_is_treated_as_missing(
    spark, features, tmp_path, subfolder
):
    path = tmp_path / "features"
    features.limit(5).write.parquet(str(path / subfolder))
    assert load_features(spark, path).count() == 5
    (path / subfolder / "_SUCCESS").unlink()
    rebuilt_df, reused = load_or_build(spark, path, lambda: features)
    assert (reused, rebuilt_df.count(), load_features(spark, path).count()) == (
        False,
        features.count(),
        features.count(),
    )


def test_loading_csv_file_restores_column_types(spark, features, tmp_path):
    export_df = features.withColumn("invoicedate", col("invoicedate").cast("string"))
    export_df.toArrow().to_pandas().to_csv(tmp_path / "features.csv", index=False)
    assert_same_rows(load_features(spark, tmp_path / "features.csv"), features)


def test_truncated_csv_file_is_treated_as_missing(spark, features, tmp_path):
    text = (
        features.drop("description").limit(50).toArrow().to_pandas().to_csv(index=False)
    )
    for i, truncated in enumerate(
        [text[:-2], text[: text.rindex(",") + 1] + "\n", text[:-60] + "\n", ""]
    ):
        (tmp_path / f"{i}.csv").write_text(truncated)
        assert load_features(spark, tmp_path / f"{i}.csv") is None


def test_features_are_rebuilt_when_source_fingerprint_changes(
    spark, features, tmp_path
):
    export_path = tmp_path / "export.csv"
    export_path.write_text("first")

    def is_reused() -> bool:
        fingerprint = fingerprint_files(spark, [export_path])
        return load_or_build(
            spark, tmp_path / "features", lambda: features, source=fingerprint
        )[1]

    assert [is_reused(), is_reused()] == [False, True]
    export_path.write_text("second")
    assert [is_reused(), is_reused()] == [False, True]


def test_report_cleans_up_intermediate_tables(spark, small_data, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "pricewright.sources.scratch.shared_root", lambda _: str(tmp_path)
    )
    assert top_customers(spark, small_data).count() == 10
    assert [pq.read_table(folder).num_rows for folder in tmp_path.iterdir()] == [10]


def test_loading_csv_folder_restores_column_types(spark, features, tmp_path):
    csv_options = {
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    features.repartition(3).write.csv(
        str(tmp_path / "features"), header=True, **csv_options
    )
    assert_same_rows(load_features(spark, tmp_path / "features"), features)


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(conf={}, sparkContext=context))


def test_scratch_uses_checkpoint_dir_and_is_deleted_on_scope_exit(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    outer_dir = Path(urlparse(create_scratch_folder(spark, "outer")).path)
    with scratch_scope():
        staged_dfs = run_concurrently(
            spark,
            lambda: stage(spark.range(3), "a"),
            lambda: stage(spark.range(3), "b"),
        )
        files = [Path(urlparse(df.inputFiles()[0]).path) for df in staged_dfs]
        assert all(file.exists() for file in files)
    assert outer_dir.is_relative_to(
        urlparse(checkpoint_dir or spark.sparkContext.getCheckpointDir()).path
    )
    assert outer_dir.exists() and not any(file.exists() for file in files)
