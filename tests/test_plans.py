"""Tests for physical plan regressions that are cheap locally but expensive on a cluster."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import col, lit, when

from pricewright.operators import returns
from pricewright.operators.cleaning import clean_lines
from pricewright.operators.ledger import LEDGER_COLUMNS, Ledger
from pricewright.operators.lookups import CONTEXT, ContextLookup, traded_contexts
from pricewright.operators.returns import PAIR_WINDOW, match_returns
from pricewright.operators.running import OrderedGroups
from pricewright.operators.search import find_best_prices
from pricewright.plans.common import load_ledger, load_pretrained_models
from pricewright.plans.features import build_features
from pricewright.sources import inputs
from pricewright.sources.scratch import stage
from tests.building import make_dataframe, make_line
from tests.comparing import assert_same_rows, run_reference_sql


def get_executed_plan(df) -> str:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def find_shuffles(plan: str) -> list[str]:
    return re.findall(r"- Exchange (\w+)", plan)


@pytest.fixture
def nothing_is_small(spark):
    """Simulate cluster-scale data by disabling automatic broadcast joins and lowering the AQE skew threshold to 4 KB."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_settings.items():
        spark.conf.set(name, value)


def test_cleaning_parses_fields_once_and_prunes_description(spark, small_data):
    plan = get_executed_plan(
        clean_lines(inputs.read_table(spark, small_data, "invoice_lines")).select(
            *LEDGER_COLUMNS
        )
    )
    assert (
        plan.count("RLIKE(price"),
        find_shuffles(plan),
        "description" in plan,
        "Python" in plan,
    ) == (1, [], False, False)


def test_return_matching_shuffles_lines_once_and_uses_only_semi_join(spark, small_data):
    groups = OrderedGroups(PAIR_WINDOW.keys, PAIR_WINDOW.order, partitions=8)
    plan = get_executed_plan(
        match_returns(load_ledger(spark, small_data).clean, groups)
    )
    assert (
        len(find_shuffles(plan)) == 2
    ), "one for the lines and one for the keys of the returns"
    assert plan.count("Join") == plan.count("LeftSemi") == 1


def test_history_features_split_hot_keys_without_python_udfs(spark, awkward_data):
    plan = get_executed_plan(load_ledger(spark, awkward_data).features)
    assert find_shuffles(plan).count("shufflepartitionidpassthrough") == 2
    assert not re.search(
        r"hashpartitioning\(.*_partition|SinglePartition|Python|Cartesian|NestedLoop",
        plan,
    )


def test_features_match_reference_sql_without_auto_broadcast(
    spark, awkward_data, nothing_is_small, monkeypatch
):
    monkeypatch.setattr("pricewright.operators.ledger.STORE_SETTLED_FROM", 0)
    assert_same_rows(
        build_features(spark, awkward_data),
        run_reference_sql("build_features", awkward_data),
    )


@pytest.fixture(scope="module")
def skewed_features(spark):
    """Return features with a unique customer per row and one hot product on a third of the rows."""
    product = when(col("id") % 3 == 0, "HOT").otherwise(
        (col("id") % 500).cast("string")
    )
    columns = {
        "line_id": col("id"),
        "customer_id": col("id").cast("string"),
        "stockcode": product,
        "invoicedate": lit("2011-01-01").cast("timestamp_ntz"),
        **dict.fromkeys(["price", "quantity", *CONTEXT], lit(1.0)),
    }
    return stage(spark.range(12_000).withColumns(columns), "test")


def test_price_search_scores_once_without_shuffling(spark, small_data, skewed_features):
    contexts_df = skewed_features.withColumns(
        {"historical_avg_price": col("price"), "large_quantity": lit(500.0)}
    )
    best_prices_df = find_best_prices(
        contexts_df, load_pretrained_models(spark, small_data), offer=col("price")
    )
    plan = get_executed_plan(best_prices_df.where("max_expected_revenue > 0"))
    assert (plan.count("ArrowEvalPython"), find_shuffles(plan)) == (1, [])


@pytest.mark.parametrize("filter_words", [1, 1_000])
def test_large_ledger_curation_is_exact_and_stages_only_filter_hits(
    spark, monkeypatch, filter_words
):
    ledger = Ledger(stage(spark.range(20_000).toDF("line_id"), "test"))
    staged = {}
    ledger.dropped_ids = stage(spark.range(0, 20_000, 40).toDF("line_id"), "test")
    monkeypatch.setattr("pricewright.operators.ledger.STORE_SETTLED_FROM", 0)
    monkeypatch.setattr(returns, "MAX_FILTER_WORDS", filter_words)
    monkeypatch.setattr(
        returns, "stage", lambda df, label: staged.setdefault(label, stage(df, label))
    )
    assert sorted(row.line_id for row in ledger.curated.collect()) == [
        n for n in range(20_000) if n % 40
    ]
    assert find_shuffles(get_executed_plan(ledger.curated)) == []
    assert (staged["settled-lines"].count() < 1_000) == (filter_words > 1)


def test_unmatchable_sales_skip_second_matching_pass(spark, monkeypatch):
    sales = [make_line(hour, 6, hour) for hour in range(20)]
    clean_df = Ledger.from_raw(
        make_dataframe(spark, [*sales, make_line(20, 4, 9), make_line(21, -6, 10)])
    ).clean
    captured_dfs = []
    second_pass = returns._with_closest_sales
    monkeypatch.setattr(
        returns,
        "_with_closest_sales",
        lambda *args: captured_dfs.append(args[0]) or second_pass(*args),
    )
    assert [(row.neg_id, row.pos_id) for row in match_returns(clean_df).collect()] == [
        (21, 9)
    ]
    assert sorted(row.line_id for row in captured_dfs[0].collect()) == [9, 20, 21]
