"""Check model metrics against brute-force results and approximate aggregates against their error bounds."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from pricewright.models.metrics import approx_roc_auc, outcome_counts, roc_auc
from pricewright.models.stopping import stop_early
from pricewright.plans import demand, scoring
from pricewright.sources.tables import create_small_dataframe
from tests.comparing import pairwise_auc, run_reference_sql


@pytest.mark.parametrize(
    ("measure", "tolerance"), [(roc_auc, 1e-12), (approx_roc_auc, 0.003)]
)
def test_roc_auc_matches_pairwise_auc(spark, measure, tolerance):
    rng = random.Random(4)
    labels = [int(rng.random() < 0.3) for _ in range(6_000)]
    groups = {
        "by hand": [(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.8)],
        "one class": [(1, 0.3), (1, 0.6)],
        "all tied": [(label, 0.5) for label in labels],
        "few values": [(label, float(rng.randrange(3 + label))) for label in labels],
        "crowded": [
            (label, 1 - 1e-12 * rng.random() / (1 + label)) for label in labels
        ],
    }
    flattened = [(name, *prediction) for name in groups for prediction in groups[name]]
    predictions_df = create_small_dataframe(
        spark, flattened, "name string, label int, score double"
    )
    rows = measure(
        predictions_df.select("name", "score", *outcome_counts(col("label"))), ["name"]
    ).collect()
    assert {row.name: row.roc_auc for row in rows} == {
        name: pytest.approx(pairwise_auc(*zip(*group)), abs=tolerance)
        for name, group in groups.items()
    }
    assert pairwise_auc(*zip(*groups["by hand"])) == 0.875


def test_early_stopping_respects_patience_and_ignores_later_rounds():
    values = list(enumerate([0.5, 0.7, 0.7 + 1e-13, 0.6, 0.69, 0.9], 1))
    assert stop_early(values, higher_is_better=True, patience=3) == (
        dict(values[:5]),
        2,
    )
    assert stop_early(values, higher_is_better=True, patience=4).best_round == 6
    assert stop_early(values, higher_is_better=False).best_value == 0.5
    assert stop_early([], higher_is_better=True).best_value is None


@pytest.fixture(params=["medium_data", "awkward_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_monthly_auc_is_within_error_bound(spark, data):
    monthly_query = "SELECT model_name, year, month, list(outcome) y, list(score) s FROM result GROUP BY ALL"
    months = run_reference_sql("classifier_cases", data, monthly_query)
    expected = {
        (row["model_name"], row["year"], row["month"]): pytest.approx(
            (row["y"].count(1), row["y"].count(0), pairwise_auc(row["y"], row["s"])),
            abs=0.003,
        )
        for row in months.to_pylist()
    }
    assert {
        row[:3]: row[3:] for row in scoring.approx_classifier_auc(spark, data).collect()
    } == expected


def test_approx_medians_are_within_rank_error_bound(spark, data):
    quantities = defaultdict(list)
    for row in run_reference_sql(
        "build_features", data, "SELECT * FROM result WHERE quantity >= 500"
    ).to_pylist():
        quantities[row["stockcode"]].append(row["quantity"])
    rows = demand.approx_large_order_medians(spark, data).collect()
    assert {row.stockcode: row.n_large for row in rows} == {
        code: len(quantities[code]) for code in quantities if code
    }
    for row in rows:
        product_quantities = np.array(quantities[row.stockcode])
        all_quantities = np.concatenate(list(quantities.values()))
        for values, estimate in (
            (product_quantities, row.large_median),
            (all_quantities, row.global_large_median),
        ):
            assert min(np.mean(values <= estimate), np.mean(values >= estimate)) >= 0.49


def test_approx_distinct_counts_are_within_five_percent(spark, data):
    query = "SELECT date_trunc('month', invoicedate)::DATE m, list([customer_id, stockcode]) p FROM result"
    months = run_reference_sql(
        "clean_invoice_lines",
        data,
        f"{query} WHERE stockcode <> 'DOT' GROUP BY m ORDER BY m",
    ).to_pylist()
    seen_pairs = set()
    for row, month in zip(
        sorted(demand.approx_search_size(spark, data).collect()), months, strict=True
    ):
        pairs = set(map(tuple, month["p"]))
        seen_pairs |= pairs
        customers, products = map(set, zip(*seen_pairs))
        assert row[:2] == (month["m"], len(month["p"]))
        assert row[2:] == pytest.approx(
            [len(pairs), len(customers), len(products), len(seen_pairs)],
            rel=0.05,
            abs=2,
        )
