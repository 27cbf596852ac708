"""Parse and validate raw invoice lines. All transformations are row-level."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    struct,
    when,
)

from pricewright.functions.parsing import (
    normalize_account_number,
    finite_or_null,
    parse_decimal,
    parse_timestamp,
    text_or_null,
)
from pricewright.rules import LINE_FIELDS, REQUIRED_COLUMNS, RETURN_PREFIX

_PARSERS = {
    "quantity": parse_decimal,
    "invoicedate": parse_timestamp,
    "price": parse_decimal,
    "customer_id": parse_decimal,
}


def require_columns(
    columns: Iterable[str], required: Iterable[str] = REQUIRED_COLUMNS
) -> None:
    """Raise ``ValueError`` listing any required columns missing from ``columns``."""
    missing = sorted(set(required) - set(columns))
    if missing:
        raise ValueError(f"Required column missing: {', '.join(missing)}")


def is_return() -> Column:
    """Identify returns by invoice number prefix, regardless of the sign of the quantity."""
    return coalesce(col("invoice").startswith(RETURN_PREFIX), lit(False))


def parse_lines(raw_df: DataFrame) -> DataFrame:
    """Parse the export fields to typed columns, with null for invalid or missing values. Other columns pass through."""
    require_columns(raw_df.columns)
    text_cols = {
        name: col(name) if name in raw_df.columns else lit(None)
        for name in LINE_FIELDS
        if name not in _PARSERS
    }
    parsed = struct(
        *[
            parse(col(name).cast("string")).alias(name)
            for name, parse in _PARSERS.items()
        ]
    )
    fields = {
        "quantity": finite_or_null(col("_typed.quantity")),
        "invoicedate": col("_typed.invoicedate"),
        "price": finite_or_null(col("_typed.price")),
        "customer_id": normalize_account_number(col("_typed.customer_id")),
        **{
            name: text_or_null(column.cast("string"))
            for name, column in text_cols.items()
        },
    }
    # Catalyst does not inline expressions through a generator, so downstream filters do not repeat the parsing.
    return (
        raw_df.withColumn("_typed", explode(array(parsed)))
        .withColumns(fields)
        .drop("_typed")
    )


def _validation_checks() -> list[tuple[str, str, Column]]:
    """Return the (reason, field, failure condition) checks for a parsed line, in order of precedence."""
    return [
        ("no_date", "invoicedate", isnull("invoicedate")),
        ("no_customer", "customer_id", isnull("customer_id")),
        ("no_quantity", "quantity", isnull("quantity")),
        ("no_price", "price", isnull("price")),
        ("nonpositive_sale", "quantity", ~is_return() & (col("quantity") <= 0)),
        ("negative_price", "price", col("price") < 0),
    ]


def rejection_reason() -> Column:
    """Return the reason for a parsed line's first failed check, or null if it is valid."""
    return coalesce(
        *[when(condition, reason) for reason, _, condition in _validation_checks()]
    )


def is_valid() -> Column:
    """Return whether a parsed line passes all validation checks."""
    return rejection_reason().isNull()


def transaction_type() -> Column:
    """Label returns as ``negative`` and sales as ``positive``."""
    return when(is_return(), "negative").otherwise("positive")


def clean_lines(raw_df: DataFrame) -> DataFrame:
    """Parse lines, drop invalid ones and add ``transaction_type``. Supports batch and streaming DataFrames."""
    return (
        parse_lines(raw_df)
        .where(is_valid())
        .withColumn("transaction_type", transaction_type())
    )


def get_rejected_lines(raw_df: DataFrame) -> DataFrame:
    """Return the raw lines that fail validation, with the ``reason`` and the offending ``raw_value``."""
    raw_values = [
        when(col("reason") == reason, col("_raw")[field])
        for reason, field, _ in _validation_checks()
    ]
    return (
        parse_lines(raw_df.withColumn("_raw", struct("*")))
        .withColumn("reason", rejection_reason())
        .where(col("reason").isNotNull())
        .select("_raw.*", "reason", coalesce(*raw_values).alias("raw_value"))
    )
