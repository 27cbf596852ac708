"""Refine grid search prices to one-cent precision."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, least, struct

from pricewright.models import trees
from pricewright.models.bundle import TreeModels, single_eval_arrow_udf
from pricewright.operators.search import find_best_prices, grid_endpoints
from pricewright.rules import PAIR_KEYS, PriceSearch

# Round the step before comparing it with the minimum, so floating-point error cannot trigger an extra iteration.
STEP_DECIMALS = 9


def refine_prices(
    contexts: DataFrame,
    models: TreeModels,
    search: PriceSearch = PriceSearch(),
    min_step: float = 0.01,
    max_iterations: int = 20,
) -> DataFrame:
    """Refine each pair's best grid price with a local search.

    Each iteration halves the step and moves to a neighbouring price if its expected revenue is strictly higher.
    Pairs are independent, so all iterations for a batch run in one task instead of one Spark job per iteration.
    Pairs with no feasible grid price that yields positive revenue are dropped.
    """
    ensembles = models.ensembles
    min_success = search.min_success
    n_intervals = search.steps - 1

    def refine_batch(context: pa.Array, initial_state: pa.Array) -> pa.Array:
        price, revenue, min_price, max_price = trees.read_inputs(initial_state).values()
        step = (max_price - min_price) / n_intervals
        n_iterations = np.zeros(len(price), dtype=np.int32)
        for _ in range(max_iterations):
            active = np.flatnonzero(step.round(STEP_DECIMALS) > min_step)
            if not len(active):
                break
            step[active] /= 2
            n_iterations[active] += 1
            candidates = np.array(
                [price[active] - step[active], price[active] + step[active]]
            )
            predictions = trees.predict_at_prices(
                ensembles, trees.read_inputs(context.take(active)), candidates
            )
            feasible = (
                (min_price[active] <= candidates)
                & (candidates <= max_price[active])
                & (predictions["prob_success"] >= min_success)
            )
            candidate_revenues = np.where(
                feasible, predictions["expected_revenue"], 0.0
            )
            # The lower candidate is evaluated first, so it wins a tie with the higher one.
            for candidate_price, candidate_revenue in zip(
                candidates, candidate_revenues
            ):
                improved = candidate_revenue > revenue[active]
                price[active[improved]], revenue[active[improved]] = (
                    candidate_price[improved],
                    candidate_revenue[improved],
                )
        return trees.to_struct(
            {
                "refined_price": price,
                "refined_revenue": revenue,
                "n_rounds": n_iterations,
            }
        )

    endpoints = grid_endpoints(search)
    grid_columns = col("recommended_price").alias("grid_price"), col(
        "max_expected_revenue"
    ).alias("grid_revenue")
    initial_state = struct(
        *grid_columns,
        least(*endpoints).alias("lowest"),
        greatest(*endpoints).alias("highest"),
    )
    refine_udf = single_eval_arrow_udf(
        refine_batch, "refined_price double, refined_revenue double, n_rounds int"
    )
    return (
        find_best_prices(contexts, models, search)
        .where(col("max_expected_revenue") > 0)
        .select(
            *PAIR_KEYS,
            *grid_columns,
            refine_udf(models.context(), initial_state).alias("refined"),
        )
        .select(*PAIR_KEYS, "grid_price", "grid_revenue", "refined.*")
    )
