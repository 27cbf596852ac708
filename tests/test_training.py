"""Tests for model training, covering holdout evaluation and invariants of any fit."""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, sin, when, xxhash64

from pricewright.models import boosting, growing, ranks, stopping, training
from pricewright.models.boosting import (
    BoostingParams,
    export_trees,
    fit_models,
    next_round_budget,
)
from pricewright.models.bundle import PREDICTION_COLUMNS, TreeModels
from pricewright.models.encoding import IdEffects
from pricewright.models.histograms import Learner, build_bit_layout
from pricewright.models.tasks import (
    LARGE_ORDER,
    QUANTITY,
    RESPONSE_TASKS,
    SUCCESS,
    positive_weights,
)
from pricewright.operators.lookups import build_top_pair_contexts
from pricewright.plans.common import load_ledger
from pricewright.plans.features import encode_categories
from pricewright.sources.tables import StoredTable
from tests.building import make_leaf
from tests.comparing import assert_same_rows, pairwise_auc, run_reference_sql

FAST_BOOSTING = BoostingParams(max_rounds=3, max_depth=3)


@pytest.fixture(scope="module")
def truth(medium_data):
    return run_reference_sql("training_sets", medium_data).to_pandas()


@pytest.fixture(scope="module")
def sets(spark, small_data):
    return training.materialize_training_sets(load_ledger(spark, small_data).features)


def test_labels_outside_training_period_do_not_leak_into_model(sets):
    task = replace(QUANTITY, train="period = 'train'")
    label = when(expr(task.train), col(task.label)).otherwise(9.0)
    bundles = [
        fit_models(df, [task], FAST_BOOSTING).models
        for df in (sets, sets.withColumn(task.label, label))
    ]
    assert_same_rows(
        *[
            models.score(sets).select("line_id", "pred_regular_qty")
            for models in bundles
        ]
    )


def test_early_stopping_truncates_ensemble_at_best_round(sets):
    fit = fit_models(
        sets,
        [SUCCESS.held_out()],
        BoostingParams(max_rounds=12, patience=2, min_leaf_rows=2),
    )
    curve = fit.outcomes["success"].curve
    assert (
        len(fit.models.ensembles["success"])
        == curve.best_round
        == max(curve.values) - 2
    )
    df = training.get_holdout_rows(sets, fit.models, SUCCESS).select(
        "is_success", fit.models.probability("success")
    )
    assert pairwise_auc(*zip(*df.collect())) == pytest.approx(
        max(curve.values.values())
    )


def test_improving_model_adds_trees_without_changing_earlier_rounds(sets):
    params = BoostingParams(max_rounds=2, patience=1, learning_rate=0.02)
    short_fit, long_fit = (
        fit_models(sets, [QUANTITY.held_out()], replace(params, max_rounds=n))
        for n in (2, 4)
    )
    assert len(long_fit.models.ensembles["quantity"]) == 4
    curves = [
        list(fit.outcomes["quantity"].curve.values.values())
        for fit in (short_fit, long_fit)
    ]
    assert curves[1][:2] == pytest.approx(curves[0])


def test_default_fit_stops_after_10_rounds_without_improvement_or_at_round_100(sets):
    for outcome in training.fit_with_holdout(sets, *RESPONSE_TASKS).outcomes.values():
        assert len(outcome.trees) == outcome.curve.best_round
        assert list(outcome.curve.values) == list(
            range(1, min(outcome.curve.best_round + 10, 100) + 1)
        )


@pytest.mark.parametrize(
    ("best_round", "budget"), [(30, 100), (26, 100), (25, 50), (21, 42)]
)
def test_noisy_curve_with_recent_best_round_gets_full_round_budget(best_round, budget):
    errors = {n: 0.0 if n == best_round else 1 + n % 2 - n / 100 for n in range(1, 31)}
    assert (
        next_round_budget(
            stopping.ValidationCurve(errors, best_round), BoostingParams()
        )
        == budget
    )


def test_round_blocks_are_not_evaluated_twice_or_after_early_stopping(
    sets, monkeypatch
):
    models = TreeModels(
        {"quantity": [make_leaf(0.1 if n <= 7 else -0.1, n) for n in range(1, 101)]}
    )
    task = QUANTITY.held_out()
    evaluate = stopping.judge_rounds
    blocks = []
    single_pass_metrics = evaluate(
        sets.where(task.validate), models, task, range(1, 101)
    )
    monkeypatch.setattr(
        stopping,
        "judge_rounds",
        lambda *args: blocks.append(args[-1]) or evaluate(*args),
    )
    curve = stopping.learning_curve(
        sets, models, task, known=dict(single_pass_metrics[:3])
    )
    assert (curve.best_round, blocks) == (7, [list(range(4, 14)), list(range(14, 24))])
    assert curve.values == pytest.approx(dict(single_pass_metrics[:17]))


def test_stored_dictionary_matches_saved_model_encoding(
    spark, sets, small_data, tmp_path
):
    encode_categories(spark, small_data, tmp_path)
    training.train_final_models(sets, FAST_BOOSTING).save(spark, tmp_path / "models")
    dictionary_df = StoredTable(spark, tmp_path / "dictionaries").read()
    loaded_models = TreeModels.load(spark, tmp_path / "models")
    assert loaded_models.effects.table.columns == dictionary_df.columns
    bundles = loaded_models, TreeModels(
        loaded_models.ensembles, IdEffects(dictionary_df)
    )
    assert_same_rows(
        *[
            models.score(sets).select("line_id", *PREDICTION_COLUMNS)
            for models in bundles
        ]
    )


def test_exported_trees_match_mllib_predictions(sets):
    input_cols = ["price", "hour", "price_deviation"]
    df = VectorAssembler(inputCols=input_cols, outputCol="features").transform(sets)
    mllib_model = GBTClassifier(labelCol="is_success", maxIter=3, maxDepth=3).fit(df)
    exported = TreeModels({"success": export_trees(mllib_model, input_cols, scale=2.0)})
    scores_df = mllib_model.transform(df).select(
        vector_to_array("probability")[1], exported.probability("success")
    )
    np.testing.assert_allclose(*zip(*scores_df.collect()))


@pytest.mark.parametrize(
    ("weighting", "power"), [("majority", 2), ("none", 1), ("balanced", 0)]
)
def test_class_weighting_determines_acceptance_odds(sets, weighting, power):
    n_sales, n_returns = sets.agg(
        F.sum("is_success"), F.sum(1 - col("is_success"))
    ).first()
    weight = positive_weights(sets, weighting)["success"]
    assert weight * n_sales / n_returns == pytest.approx((n_sales / n_returns) ** power)


def test_save_and_load_preserves_predictions_including_null_and_unseen_ids(
    spark, sets, tmp_path
):
    models = training.train_final_models(sets, FAST_BOOSTING)
    TreeModels({}).save(spark, tmp_path)
    models.save(spark, tmp_path)
    unseen_df = sets.withColumns(
        {"line_id": -col("line_id"), "customer_id": lit("new"), "stockcode": lit(None)}
    )
    expected, actual = (
        bundle.score(sets.unionByName(unseen_df))
        .select("line_id", *PREDICTION_COLUMNS)
        .toArrow()
        for bundle in (models, TreeModels.load(spark, tmp_path))
    )
    assert_same_rows(actual, expected)
    assert np.isfinite(actual.to_pandas()).all(axis=None)


@pytest.mark.parametrize(
    ("loss", "partitions"),
    [("logistic", 1), ("logistic", 6), ("absolute", 2), ("squared", 2)],
)
def test_histogram_based_trees_match_mllib(spark, monkeypatch, loss, partitions):
    monkeypatch.setattr(growing, "MAX_COLLECTED_PARTITIONS", 2)
    monkeypatch.setattr(growing, "MAX_CHAINED_UPDATES", 2)
    n_bins = {"price": 40, "hour": 9, "month": 12, "weekday": 1}
    columns = {
        name: pmod(xxhash64("id", lit(name)), lit(n)).cast("double")
        for name, n in n_bins.items()
    }
    signal = col("price") / 9 + col("hour") % 3 + xxhash64("id") / 2.0**62
    label, jitter = (
        ((signal > 5).cast("double"), 1e-6 * sin("id"))
        if loss == "logistic"
        else (signal, lit(0.0))
    )
    df = (
        spark.range(0, 3_000, 1, 4)
        .withColumns(columns)
        .withColumns({"label": label, "nudge": jitter})
    )
    thresholds = {name: list(range(n - 1)) for name, n in n_bins.items()}
    scored = growing.ScoredRows(
        df,
        thresholds,
        Learner(build_bit_layout(n_bins), loss, 3.0, 0.2, 3, 20),
        partitions,
    )
    histogram_trees = list(scored.grow(7))
    scored.close()

    params = {
        "maxIter": 7,
        "maxDepth": 3,
        "maxBins": 64,
        "minInstancesPerNode": 20,
        "stepSize": 0.2,
    }
    estimator = (
        GBTClassifier(weightCol="weight")
        if loss == "logistic"
        else GBTRegressor(lossType=loss)
    )
    estimator.setParams(**params)
    weighted_df = df.withColumn("weight", (1 + 2 * col("label")) * (1 + col("nudge")))
    mllib_model = estimator.fit(
        VectorAssembler(inputCols=list(n_bins), outputCol="features").transform(
            weighted_df
        )
    )
    models = TreeModels(
        {
            "grown": histogram_trees,
            "fitted": export_trees(mllib_model, list(n_bins), scale=1.0),
        }
    )
    scores_df = df.select(models.raw_score("grown"), models.raw_score("fitted"))
    np.testing.assert_allclose(*zip(*scores_df.collect()), atol=1e-10)


def test_long_fit_trains_each_tree_once(sets, monkeypatch):
    trained_rounds, grow = [], growing._in_one_job
    monkeypatch.setattr(
        growing,
        "_in_one_job",
        lambda *args: trained_rounds.extend(args[-1]) or grow(*args),
    )
    fit_models(
        sets,
        [QUANTITY.held_out()],
        BoostingParams(max_rounds=4, patience=1, learning_rate=0.02),
    )
    assert trained_rounds == [1, 2, 3, 4]


def test_validation_metrics_from_cached_rows_match_table_scan(sets, monkeypatch):
    task = QUANTITY.held_out()
    with monkeypatch.context() as patch:
        patch.setattr(stopping, "judge_rounds", None)
        models, outcomes = fit_models(
            sets, [task], BoostingParams(max_rounds=13, learning_rate=0.02)
        )
    scan_metrics = stopping.learning_curve(sets, models, task).values
    assert len(scan_metrics) > stopping.BLOCK_ROUNDS
    assert {
        n: outcomes[task.name].curve.values[n] for n in scan_metrics
    } == pytest.approx(scan_metrics)


@pytest.mark.parametrize("task", [SUCCESS, LARGE_ORDER])
def test_per_round_auc_is_exact_across_ranges_without_materializing_scores(
    sets, monkeypatch, task
):
    models = fit_models(
        sets, [task], BoostingParams(max_rounds=4, min_leaf_rows=5)
    ).models
    encoded_df = models.encode(sets.where(col(task.label).isNotNull()))
    labels, scores = zip(
        *encoded_df.select(
            task.label, models.raw_score_by_round(task.name, [1, 4])
        ).collect()
    )
    monkeypatch.setattr(ranks, "RANGE_ROWS", 300)
    monkeypatch.setattr("pricewright.models.metrics.stage", None)
    expected = {
        n: pairwise_auc(labels, round_scores)
        for n, round_scores in zip([1, 4], zip(*scores))
    }
    assert dict(
        stopping.judge_rounds(encoded_df, models, task, [1, 4])
    ) == pytest.approx(expected, abs=1e-12)
    assert (
        stopping.judge_rounds(
            encoded_df.where(col(task.label) == 1), models, task, [1, 4]
        )
        == []
    )


def test_joint_fit_shares_one_encoding_pass_and_matches_separate_fit(sets, monkeypatch):
    tasks = [SUCCESS, QUANTITY.held_out()]
    staged_labels = []
    stage = boosting.stage
    monkeypatch.setattr(
        boosting,
        "stage",
        lambda df, label: staged_labels.append(label) or stage(df, label),
    )
    joint = fit_models(sets, tasks, FAST_BOOSTING).models
    assert staged_labels == ["encoded-inputs"]
    separate = fit_models(sets, tasks[1:], FAST_BOOSTING).models
    assert_same_rows(
        *[
            models.score(sets).select("line_id", "pred_regular_qty")
            for models in (joint, separate)
        ]
    )
