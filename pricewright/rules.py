"""Business rules and their default values."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

# Columns that every invoice export must have.
REQUIRED_COLUMNS = (
    "customer_id",
    "invoice",
    "invoicedate",
    "price",
    "quantity",
    "stockcode",
)

# Invoice line fields, in output column order.
LINE_FIELDS = (
    "invoice",
    "stockcode",
    "description",
    "quantity",
    "invoicedate",
    "price",
    "customer_id",
    "country",
)

# Prices are set per customer-product pair. TIME_ORDER defines chronological order throughout.
PAIR_KEYS = ["customer_id", "stockcode"]
ENTITY_KEYS = {"customer": "customer_id", "product": "stockcode"}
TIME_ORDER = ["invoicedate", "line_id"]

# Response model features, in input order. The two ID columns are categorical.
MODEL_INPUTS = (
    "price",
    "stockcode",
    "customer_id",
    "month",
    "weekday",
    "hour",
    "customer_trade_count",
    "customer_cancellation_rate",
    "product_trade_count",
    "product_rejection_rate",
    "price_deviation",
)

# Product statistics used in the revenue formula: historical average price and typical bulk order quantity.
PRODUCT_STAT_COLUMNS = ("historical_avg_price", "large_quantity")

RETURN_PREFIX = "C"  # Invoice number prefix that marks a return.
POSTAGE_CODE = (
    "DOT"  # Postage is billed like a product but is not selected for pricing.
)
LARGE_ORDER_UNITS = 500  # Minimum quantity for a bulk order.
TEST_YEAR = 2011  # Models are trained on earlier years and evaluated on this one.
DEVIATION_EPSILON = 1e-6  # Avoids division by zero in the price deviation when the average price is zero.

# Top-N limits for customer and product selection and for the two reports.
TOP_N_CUSTOMERS = 10
TOP_N_PRODUCTS = 20
TOP_N_RECOMMENDATIONS = 15
TOP_N_FEATURES = 10


class ReturnRule(NamedTuple):
    """Thresholds for quick returns (< ``quick_hours`` after the sale) and full returns (>= ``full_ratio`` of units sold)."""

    quick_hours: float = 24.0
    full_ratio: float = 0.95


@dataclass(frozen=True)
class PriceSearch:
    """Grid search settings: candidate multiples of a product's mean price, and the minimum acceptance probability."""

    low: float = 0.7
    high: float = 1.5
    steps: int = 20
    floor: float = 0.01
    min_success: float = 0.2

    def __post_init__(self) -> None:
        if self.steps < 2:
            raise ValueError("A price grid needs at least two steps")
