"""Pricing formulas. They use only arithmetic operators, so they work on both Spark columns and NumPy arrays."""

from __future__ import annotations

import sys
from typing import TypeVar

from pyspark import cloudpickle

from pricewright.rules import DEVIATION_EPSILON

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Values = TypeVar("Values")


def evenly_spaced(start: Values, stop: Values, index: Values, n_points: int) -> Values:
    """Return the value at zero-based ``index`` among ``n_points`` evenly spaced over ``[start, stop]``."""
    return start + index * (stop - start) / max(n_points - 1, 1)


def price_deviation(price: Values, reference_price: Values) -> Values:
    """Return the relative deviation from the reference price, positive if the price is higher."""
    return (price - reference_price) / (reference_price + DEVIATION_EPSILON)


def expected_quantity(
    prob_large_order: Values, regular_quantity: Values, large_quantity: Values
) -> Values:
    """Return the expected units of an accepted order: the probability-weighted mean of regular and large quantities."""
    return (1 - prob_large_order) * regular_quantity + prob_large_order * large_quantity


def expected_revenue(price: Values, prob_success: Values, quantity: Values) -> Values:
    """Return revenue weighted by the probability that the customer accepts the price."""
    return price * prob_success * quantity
