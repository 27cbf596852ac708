"""Tests for the scan, cache and shuffle costs of training. All test data is synthetic."""

from __future__ import annotations

import gc
import time
from contextlib import closing
from pathlib import Path

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import avg, col, lit, nullif, pmod, sin, when, xxhash64

from pricewright.models import boosting, encoding, growing, trees
from pricewright.models.boosting import BoostingParams, fit_models
from pricewright.models.bundle import TreeModels
from pricewright.models.histograms import Learner, build_bit_layout
from pricewright.models.tasks import Task
from pricewright.sources.scratch import stage
from tests.building import make_stump
from tests.comparing import assert_same_rows

SUCCESS_TASK = Task(
    "success", "is_success", "logistic", inputs=("price", "stockcode", "customer_id")
)


@pytest.mark.parametrize(("n_rows", "waves"), [(40_000_000, 1), (240_000_000, 2)])
def test_tree_level_on_large_dataset_uses_few_tasks_and_no_shuffle(n_rows, waves):
    assert (
        boosting.choose_partition_count(n_rows, 12)
        == 12 * waves
        <= growing.MAX_COLLECTED_PARTITIONS
    )


def make_scored_rows(spark, n_rows: int) -> growing.ScoredRows:
    price = pmod(xxhash64("id"), lit(40)).cast("double")
    columns = {
        "price": price,
        "label": (price + col("id") % 23 > 30).cast("double"),
        "nudge": 1e-6 * sin("id"),
    }
    learner = Learner(build_bit_layout({"price": 40}), "logistic", 1.0, 0.2, 2, 20)
    return growing.ScoredRows(
        spark.range(0, n_rows, 1, 5).withColumns(columns),
        {"price": range(39)},
        learner,
        2,
    )


def test_fit_caches_bins_once_and_refreshes_only_scores(spark):
    def get_cached_bytes() -> dict[int, int]:
        storage_info = spark.sparkContext._jsc.sc().getRDDStorageInfo()
        return {
            rdd.id(): rdd.memSize() + rdd.diskSize()
            for rdd in storage_info
            if rdd.numCachedPartitions() == 2
        }

    before = get_cached_bytes()
    with closing(make_scored_rows(spark, 200_000)) as scored:
        list(scored.grow(4))
        bytes_per_row = {
            round(size / 200_000)
            for rdd_id, size in get_cached_bytes().items()
            if rdd_id not in before
        }
    assert bytes_per_row == {6, 8}, "a word with a nudge, and a score"


def test_bins_recomputed_after_cache_eviction_stay_aligned_with_scores(spark):
    with closing(make_scored_rows(spark, 200_000)) as baseline, closing(
        make_scored_rows(spark, 200_000)
    ) as evicted:
        tree_iter = evicted.grow(7)
        first_trees = [next(tree_iter) for _ in range(4)]
        evicted._fixed.unpersist(blocking=True)
        assert [*first_trees, *tree_iter] == list(baseline.grow(7))


@pytest.fixture(scope="module")
def lines(spark):
    price = pmod(xxhash64("id", lit(1)), lit(40)).cast("double")
    columns = {
        "line_id": col("id"),
        "customer_id": (col("id") % 301).cast("string"),
        "stockcode": nullif(col("id") % 17, lit(0)).cast("string"),
        "period": when(col("id") < 2_000, "train").otherwise("test"),
        "price": price,
        "is_success": (price < pmod(xxhash64("id", lit(2)), lit(90))).cast("int"),
    }
    return stage(spark.range(3_000).withColumns(columns), "test")


def test_early_stopped_classifier_is_calibrated_without_rescoring(lines, monkeypatch):
    task = SUCCESS_TASK.held_out()
    staged_dfs = []
    monkeypatch.setattr(
        boosting, "stage", lambda df, label: staged_dfs.append(df) or stage(df, label)
    )
    with monkeypatch.context() as patch:
        patch.setattr(TreeModels, "raw_score", None)
        models, outcomes = fit_models(
            lines, [task], BoostingParams(max_rounds=20, patience=2, min_leaf_rows=5)
        )
    assert len(outcomes[task.name].trees) < max(outcomes[task.name].curve.values)
    scores_df = (
        staged_dfs[0]
        .where(task.train)
        .select(task.label, models.probability(task.name).alias("probability"))
    )
    observed, predicted = scores_df.agg(avg(task.label), avg("probability")).first()
    assert predicted == pytest.approx(observed, abs=1e-3)


def test_id_effects_are_computed_out_of_fold_with_one_sum_per_row(lines, monkeypatch):
    monkeypatch.setattr(encoding, "stage", lambda df, label: df)
    effects_df = encoding.IdEffects.fit(
        lines, [SUCCESS_TASK], {SUCCESS_TASK.name: 0.5}
    ).table
    plan_nodes = effects_df._jdf.queryExecution().executedPlan().toString().splitlines()
    assert [node for node in plan_nodes if "partial_" in node][-1].count(
        "partial_sum"
    ) == 1

    rows = (
        lines.where("stockcode = '3'")
        .select(encoding.fold(), col(SUCCESS_TASK.label) - 0.5)
        .collect()
    )
    out_of_fold = [
        [residual for fold, residual in rows if fold != held_out]
        for held_out in range(encoding.FOLDS + 1)
    ]
    actual = effects_df.where("column_name = 'stockcode' AND category = '3'").first()
    assert (actual.n_rows, actual.success) == (
        len(rows),
        pytest.approx([sum(r) / (len(r) + 4) for r in out_of_fold]),
    )


def test_large_dictionary_uses_shuffled_hash_join_without_sort(lines, monkeypatch):
    effects = boosting.fit_id_effects(lines, [SUCCESS_TASK])
    expected_df = effects.attach(lines)
    monkeypatch.setattr(encoding, "MAX_HASHED_IDS", 100)
    encoded_df = encoding.IdEffects(effects.table).attach(lines)
    plan = encoded_df._jdf.queryExecution().executedPlan().toString()
    assert (plan.count("ShuffledHashJoin"), plan.count("Sort")) == (2, 0)
    assert_same_rows(encoded_df, expected_df)


def test_worker_gc_skips_library_objects_after_each_tree_level(spark):
    learner = Learner(build_bit_layout({"price": 40}), "logistic", 1.0, 0.2, 2, 20)

    def count_gc_tracked_objects(_):
        learner.histograms([], 1, [], [()])
        return len(gc.get_objects())

    assert (
        spark.sparkContext.parallelize([0], 1).map(count_gc_tracked_objects).sum()
        < 31_000
    )


def test_absolute_loss_histograms_are_built_from_row_counts(monkeypatch):
    monkeypatch.setattr(Learner, "_residuals", None)
    learner = Learner(build_bit_layout({"price": 2}), "absolute", 1.0, 0.2, 2, 1)
    block = learner.block(
        {"price": np.array([0, 0, 0, 1])}, np.array([3.0, 0.0, -1.0, -2.0]), np.zeros(4)
    )
    assert learner.histograms([block], 2, [], [()]).tolist() == [
        [[3, 1], [3, 1], [1, -1]]
    ]


def test_stage_cleans_up_shuffle_files_and_leaves_spark_conf_unchanged(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    files_before = list_shuffle_files()
    conf_before = spark.conf.getAll
    deadline = time.monotonic() + 30
    staged_df = stage(spark.range(1_000).repartition(4, "id"), "test")
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - files_before
    assert (spark.conf.getAll, staged_df.count()) == (conf_before, 1_000)


def test_split_shared_across_trees_is_evaluated_once_per_batch(monkeypatch):
    thresholds, goes_left = [], trees._goes_left
    monkeypatch.setattr(
        trees,
        "_goes_left",
        lambda *args: thresholds.append(args[0].threshold) or goes_left(*args),
    )
    ensemble = [make_stump("price", 1.0 + i % 2, 1.0, 0.0, i) for i in range(20)]
    assert trees.raw_score(
        ensemble, {"price": np.array([[1.0, 2.0], [3.0, np.nan]])}
    ).tolist() == [[20, 10], [0, 0]]
    assert thresholds == [1.0, 2.0]


def test_squared_loss_with_few_bins_skips_per_level_scans_and_yields_same_model(
    lines, monkeypatch
):
    task = Task("units", "units", "squared", inputs=("price", "stockcode")).held_out()
    df = lines.withColumn(
        "units", 500 / (col("price") + 1) + col("line_id") % 17 + col("line_id") % 13
    )
    monkeypatch.setattr(boosting, "MIN_PARTITION_ROWS", 1_000)

    def fit_with_patch(name: str, value: int | None) -> tuple[dict, dict]:
        with monkeypatch.context() as patch:
            patch.setattr(growing, name, value)
            models, outcomes = fit_models(df, [task], BoostingParams(max_rounds=5))
        scores_df = models.encode(df).select("line_id", models.raw_score(task.name))
        return outcomes[task.name].curve.values, dict(scores_df.collect())

    for preaggregated, row_level in zip(
        fit_with_patch("_level_by_level", None), fit_with_patch("MAX_POOLS", 0)
    ):
        assert preaggregated == pytest.approx(row_level, rel=1e-10)


@pytest.mark.parametrize(
    "kept",
    ["true", "period = 'test' OR is_success = 1"],
    ids=["two classes", "one class"],
)
def test_validation_rows_are_joined_to_dictionaries_once(lines, monkeypatch, kept):
    task = SUCCESS_TASK.held_out()
    df = lines.where(kept)
    joins = []
    attach = encoding.IdEffects.attach
    monkeypatch.setattr(boosting, "learning_curve", lambda *args: None)
    monkeypatch.setattr(
        encoding.IdEffects, "attach", lambda *args: joins.append(args) or attach(*args)
    )
    (models, _), validation_df = boosting.fit_with_validation_rows(
        df, [task], BoostingParams(max_rounds=3), keep=["period"]
    )
    assert len(joins) == 1
    columns = (
        "line_id",
        "period",
        task.label,
        models.probability(task.name).alias("probability"),
    )
    assert_same_rows(
        validation_df.select(*columns),
        models.encode(df.where(task.validate)).select(*columns),
    )


def test_learner_is_not_repickled_for_each_tree_level(spark, monkeypatch):
    with closing(make_scored_rows(spark, 20_000)) as scored:
        pickled_types = []
        original_reducer = cloudpickle.Pickler.reducer_override

        def record_pickled_type(pickler, value):
            pickled_types.append(type(value))
            return original_reducer(pickler, value)

        monkeypatch.setattr(
            cloudpickle.Pickler, "reducer_override", record_pickled_type
        )
        assert len(list(scored.grow(3))) == 3
    assert pickled_types and pickled_types.count(Learner) <= 1
