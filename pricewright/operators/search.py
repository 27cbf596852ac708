"""Price grid search: score candidate prices for each context and select the one that maximises expected revenue.

A context is a row with a pair's ids, its model inputs other than price, and the product terms. Its revenue
curve is stored as arrays in the same row, so the search needs no shuffle and scales linearly with the pair count.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    arrays_zip,
    coalesce,
    col,
    get,
    greatest,
    lit,
    nanvl,
    posexplode,
    when,
    zip_with,
)

from pricewright.functions.formulas import evenly_spaced
from pricewright.models import trees
from pricewright.models.bundle import (
    PREDICTION_COLUMNS,
    TreeModels,
    single_eval_arrow_udf,
)
from pricewright.rules import PAIR_KEYS, PriceSearch

RECOMMENDATION_COLUMNS = (
    *PAIR_KEYS,
    "historical_avg_price",
    "recommended_price",
    "max_expected_revenue",
)

# The prediction fields needed to select a price.
SCORE_FIELDS = ("prob_success", "expected_revenue")


def grid_endpoints(search: PriceSearch) -> tuple[Column, Column]:
    """Return the first and last candidate prices. For a nearly free product, the floor makes the grid descending."""
    avg_price = col("historical_avg_price")
    return greatest(lit(search.floor), search.low * avg_price), search.high * avg_price


def grid_price(index: Column, search: PriceSearch) -> Column:
    """Return the candidate price at ``index`` on the evenly spaced grid."""
    return evenly_spaced(*grid_endpoints(search), index, search.steps)


def curve(
    models: TreeModels,
    first: Column,
    last: Column,
    steps: int,
    fields: Sequence[str] = SCORE_FIELDS,
) -> Column:
    """Score an encoded context at evenly spaced prices, returning a struct with one prediction array per field."""
    ensembles = models.ensembles

    def score_batch(
        contexts: pa.Array, first_prices: pa.Array, last_prices: pa.Array
    ) -> pa.Array:
        prices = evenly_spaced(
            np.asarray(first_prices),
            np.asarray(last_prices),
            np.arange(steps)[:, None],
            steps,
        )
        predictions = trees.predict_at_prices(
            ensembles, trees.read_inputs(contexts), prices
        )
        return trees.to_struct({name: predictions[name] for name in fields})

    return single_eval_arrow_udf(
        score_batch, ", ".join(f"{name} array<double>" for name in fields)
    )(models.context(), first, last)


def score_price_grid(
    models: TreeModels, search: PriceSearch, fields: Sequence[str] = SCORE_FIELDS
) -> Column:
    """Evaluate ``curve`` over the grid of candidate prices."""
    return curve(models, *grid_endpoints(search), search.steps, fields)


def allowed_revenues(scores: Column, min_success: float) -> Column:
    """Return a curve's revenues, zeroing those that are negative, NaN or fail the ``min_success`` constraint."""

    def mask_revenue(prob_success: Column, revenue: Column) -> Column:
        return when(
            (prob_success >= min_success) & (revenue > 0), nanvl(revenue, lit(0.0))
        ).otherwise(0.0)

    return zip_with(scores["prob_success"], scores["expected_revenue"], mask_revenue)


def best_revenue_index(revenues: Column) -> Column:
    """Return the first index of the maximum revenue, or null if no revenue is positive."""
    max_revenue = array_max(revenues)
    return when(max_revenue > 0, array_position(revenues, max_revenue) - 1).cast("int")


def build_revenue_curves(
    contexts: DataFrame, models: TreeModels, search: PriceSearch = PriceSearch()
) -> DataFrame:
    """Return one scored row per pair and candidate price, including infeasible prices."""
    fields = "price", *PREDICTION_COLUMNS, "expected_quantity", "expected_revenue"
    return (
        models.encode(contexts)
        .select(*PAIR_KEYS, score_price_grid(models, search, fields).alias("curve"))
        .select(*PAIR_KEYS, "curve.*")
        .select(
            *PAIR_KEYS, posexplode(arrays_zip(*fields)).alias("grid_index", "point")
        )
        .select(
            *PAIR_KEYS,
            "grid_index",
            "point.*",
            (col("point.prob_success") >= search.min_success).alias("feasible"),
        )
    )


def _score_offer_price(models: TreeModels, offer: Column) -> Column:
    return when(offer.isNotNull(), curve(models, offer, offer, 1))


def _offer_score_columns() -> dict[str, Column]:
    return {
        "offer_prob_success": get("_offer.prob_success", 0),
        "offer_revenue": get("_offer.expected_revenue", 0),
    }


def score_offers(encoded: DataFrame, models: TreeModels, offer: Column) -> DataFrame:
    """Add ``offer_prob_success`` and ``offer_revenue`` to contexts already encoded by ``models.encode``."""
    return (
        encoded.withColumn("_offer", _score_offer_price(models, offer))
        .withColumns(_offer_score_columns())
        .drop("_offer")
    )


def find_best_prices(
    contexts: DataFrame,
    models: TreeModels,
    search: PriceSearch = PriceSearch(),
    offer: Column | None = None,
    include_predictions: bool = False,
) -> DataFrame:
    """Add ``recommended_price``, its ``grid_index``, ``max_expected_revenue`` and all feasible ``revenues``.

    If no feasible price has positive revenue, falls back to the historical average price, with revenue 0 and a
    null ``grid_index``. ``include_predictions`` adds the three model predictions at the best price. If an ``offer``
    price is given, it is scored as is to add ``offer_prob_success`` and ``offer_revenue``.
    """
    prediction_fields = PREDICTION_COLUMNS if include_predictions else ()
    curves = {
        "_grid": score_price_grid(
            models, search, sorted({*SCORE_FIELDS, *prediction_fields})
        )
    }
    result_columns = {
        "recommended_price": coalesce(
            grid_price(col("grid_index"), search), "historical_avg_price"
        ),
        **{name: get(f"_grid.{name}", "grid_index") for name in prediction_fields},
    }
    if offer is not None:
        curves["_offer"] = _score_offer_price(models, offer)
        result_columns |= _offer_score_columns()
    return (
        models.encode(contexts)
        .withColumns(curves)
        .withColumn("revenues", allowed_revenues(col("_grid"), search.min_success))
        .withColumns(
            {
                "grid_index": best_revenue_index(col("revenues")),
                "max_expected_revenue": array_max("revenues"),
            }
        )
        .withColumns(result_columns)
        .drop(*curves)
    )
