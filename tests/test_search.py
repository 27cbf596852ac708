"""Tests for scoring, price search, refinement and publishing, using hand-computed values and Python references."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest

from pricewright.models.bundle import TreeModels
from pricewright.models.trees import Node, Tree
from pricewright.operators.refinement import refine_prices
from pricewright.operators.search import find_best_prices, build_revenue_curves
from pricewright.plans import pricing
from pricewright.plans.common import load_pretrained_models
from pricewright.rules import PriceSearch
from pricewright.sources.inputs import Inputs
from pricewright.sources.tables import StoredTable, create_small_dataframe
from tests.building import make_leaf, make_line, make_stump, write_tables
from tests.comparing import assert_same_rows, run_reference_sql

CONTEXT = {
    "customer_id string": "7",
    "stockcode string": "P0",
    "month int": 6,
    "weekday int": 2,
    "hour int": 12,
    "customer_trade_count long": 5,
    "customer_cancellation_rate double": 0.0,
    "product_trade_count long": 50,
    "product_rejection_rate double": 0.0,
    "historical_avg_price double": 10.0,
    "large_quantity double": 600.0,
}
DEFAULT_CONTEXT = {column.split()[0]: value for column, value in CONTEXT.items()}


def make_contexts(spark, *overrides: dict):
    return create_small_dataframe(
        spark,
        [(DEFAULT_CONTEXT | fields).values() for fields in overrides or [{}]],
        ", ".join(CONTEXT),
    )


def log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))


def make_constant_models(**overrides: list[Tree]) -> TreeModels:
    defaults = {
        "success": [make_leaf(log_odds(0.8))],
        "large_order": [make_leaf(log_odds(0.1))],
        "quantity": [make_leaf(math.log(21))],
    }
    return TreeModels(defaults | overrides)


def traverse_tree(tree: Tree, row: dict) -> float:
    node = tree.nodes[0]
    while node.feature:
        value = row[node.feature]
        go_left = (
            value in node.categories
            if node.threshold is None
            else value <= node.threshold
        )
        node = tree.nodes[node.left_node if go_left else node.right_node]
    return node.leaf_value


def expected_revenue_at(models: TreeModels, context: dict, price: float) -> float:
    avg_price = context["historical_avg_price"]
    row = context | {
        "price": price,
        "price_deviation": (price - avg_price) / (avg_price + 1e-6),
    }
    raw_scores = {
        name: sum(traverse_tree(tree, row) for tree in trees)
        for name, trees in models.ensembles.items()
    }
    p_success, p_large_order = (
        1 / (1 + math.exp(-raw_scores[name])) for name in ("success", "large_order")
    )
    expected_quantity = (1 - p_large_order) * math.expm1(
        raw_scores["quantity"]
    ) + p_large_order * context["large_quantity"]
    return price * p_success * expected_quantity if p_success >= 0.2 else 0.0


def pick_best_price(
    models: TreeModels, context: dict, baseline: tuple, prices: list[float]
) -> tuple[float, float]:
    return max(
        [
            baseline,
            *[(price, expected_revenue_at(models, context, price)) for price in prices],
        ],
        key=lambda pair: pair[1],
    )


def reference_grid_search(models: TreeModels, context: dict) -> tuple[float, float]:
    avg_price = context["historical_avg_price"]
    min_price = max(0.01, 0.7 * avg_price)
    grid = [
        min_price + index * (1.5 * avg_price - min_price) / 19 for index in range(20)
    ]
    return pick_best_price(models, context, (avg_price, 0.0), grid)


def test_revenue_curve_weights_regular_and_large_orders_over_uniform_grid(spark):
    curve = build_revenue_curves(make_contexts(spark), make_constant_models()).collect()
    assert [row.price for row in curve] == pytest.approx(
        [7 + 8 * index / 19 for index in range(20)]
    )
    assert (curve[0].expected_quantity, curve[0].expected_revenue) == pytest.approx(
        (78, 7 * 0.8 * 78)
    )


@pytest.mark.parametrize(
    ("change", "replaced", "search", "expected"),
    [
        ({}, {}, PriceSearch(), (15, 19, 936)),
        ({"historical_avg_price": 0.0}, {}, PriceSearch(), (0.01, 0, 0.624)),
        (
            {"historical_avg_price": 10.85},
            {"success": [make_stump("price", 9, 0, -9)]},
            PriceSearch(),
            (8.965526, 3, 349.6555),
        ),
        ({}, {"success": [make_leaf(log_odds(0.199))]}, PriceSearch(), (10, None, 0)),
        ({}, {"success": []}, PriceSearch(min_success=0.5), (15, 19, 585)),
        (
            {},
            {"large_order": [make_leaf(-800)], "quantity": [make_leaf(-1)]},
            PriceSearch(),
            (10, None, 0),
        ),
        (
            {},
            {"success": [make_stump("price", 10, 800, 0)]},
            PriceSearch(low=1, high=2, steps=2),
            (10, 0, 780),
        ),
    ],
    ids=[
        "rising",
        "free product",
        "cliff",
        "all refused",
        "at the limit",
        "negative units",
        "tie",
    ],
)
def test_selects_feasible_price_with_max_expected_revenue(
    spark, change, replaced, search, expected
):
    (row,) = find_best_prices(
        make_contexts(spark, change), make_constant_models(**replaced), search
    ).collect()
    assert (
        row.recommended_price,
        row.grid_index,
        row.max_expected_revenue,
    ) == pytest.approx(expected)


def test_scores_tree_with_hundreds_of_nodes(spark):
    nodes = []
    for depth in range(200):
        nodes += [
            Node("price", float(depth), None, 2 * depth + 1, 2 * depth + 2),
            Node(leaf_value=math.log1p(depth)),
        ]
    models = TreeModels({"quantity": [Tree(1, [*nodes, Node(leaf_value=0.0)])]})
    predictions = models.score(
        create_small_dataframe(
            spark, [(0.0,), (64.0,), (198.5,), (None,)], "price double"
        )
    ).collect()
    assert [row.pred_regular_qty for row in predictions] == pytest.approx(
        [0, 64, 199, 0]
    )


def test_refinement_matches_reference_step_halving_search(spark, awkward_data):
    models = load_pretrained_models(spark, awkward_data)
    refined = {
        row[:2]: row[2:]
        for row in pricing.refine_price_search(spark, awkward_data).collect()
    }
    expected = {}
    for context in run_reference_sql("traded_contexts", awkward_data).to_pylist():
        grid_best = best = reference_grid_search(models, context)
        bounds = sorted(
            (
                max(0.01, 0.7 * context["historical_avg_price"]),
                1.5 * context["historical_avg_price"],
            )
        )
        step, n_rounds = (bounds[1] - bounds[0]) / 19, 0
        while round(step, 9) > 0.01:
            step, n_rounds = step / 2, n_rounds + 1
            candidates = [
                price
                for price in (best[0] - step, best[0] + step)
                if bounds[0] <= price <= bounds[1]
            ]
            best = pick_best_price(models, context, best, candidates)
        if grid_best[1] > 0:
            expected[context["customer_id"], context["stockcode"]] = pytest.approx(
                (*grid_best, *best, n_rounds), rel=1e-9
            )
    assert refined == expected
    assert any(row[3] > row[1] for row in refined.values())


def test_refinement_stops_at_one_cent_step_or_after_twenty_rounds(spark):
    contexts_df = make_contexts(
        spark,
        *[{"historical_avg_price": avg_price} for avg_price in (0.2375, 0.2376, 1e12)],
    )
    assert sorted(
        row.n_rounds
        for row in refine_prices(contexts_df, make_constant_models()).collect()
    ) == [0, 1, 20]


def test_models_top_n_limits_and_large_order_threshold_are_configurable(
    spark, tmp_path
):
    lines = [
        make_line(1, 6, price="10"),
        make_line(2, 8, customer_id="2", stockcode="B", price="1"),
    ]
    data_dir = write_tables(tmp_path, invoice_lines=lines)
    (row,) = pricing.recommend_prices(
        spark, data_dir, None, make_constant_models(), 1, 1, large_order_units=7
    ).collect()
    assert row == ("501", "A", 10, 15, pytest.approx(15 * 0.8 * (0.9 * 20 + 0.1 * 8)))


def test_writes_empty_table_with_schema_when_no_pairs_qualify(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", invoice_lines=[make_line(1, stockcode="DOT")]
    )
    assert pricing.recommend_prices(spark, data_dir, tmp_path).count() == 0
    assert (
        StoredTable(spark, tmp_path / "recommendations").read().columns[-1]
        == "max_expected_revenue"
    )


def test_publish_price_list_is_idempotent(spark, awkward_data, tmp_path):
    assert_same_rows(
        *(
            pricing.publish_price_list(spark, awkward_data, tmp_path).toArrow()
            for _ in range(2)
        )
    )


def test_publish_price_list_includes_entries_added_between_runs(spark, tmp_path):
    entries = [
        {
            "entry_id": ord(code),
            "customer_id": "501",
            "stockcode": code,
            "list_price": 9.0,
        }
        for code in "AB"
    ]
    for price_list, expected in (
        ([], {"A": "inserted"}),
        (entries, {"A": "updated", "B": "kept"}),
    ):
        data_dir = write_tables(
            tmp_path / f"data{len(price_list)}",
            invoice_lines=[make_line(1)],
            price_list=price_list,
        )
        make_constant_models().save(spark, tmp_path / "models")
        published_df = pricing.publish_price_list(
            spark, Inputs(data_dir, models=tmp_path / "models"), tmp_path
        )
        assert dict(published_df.select("stockcode", "action").collect()) == expected
