"""Type conversion for exported text fields. Malformed values become null and never raise, regardless of ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_replace, when

# Missing-value markers written by spreadsheets and export tools.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Spark's casts accept values that are invalid in the exports ('12d', 'inf', '2011-03'), so validate the format first.
_NUMBER_PATTERN = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"
_YEAR_FIRST_PATTERN = r"\A *+(?!0000)\d{4}-\d\d-\d\d(?: \d\d:\d\d:\d\d)? *+\z"
_MONTH_FIRST_PATTERN = (
    r"\A *+(\d\d?)/(\d\d?)/(?!0000)(\d{4}) (\d\d?:\d\d(?::\d\d)?) *+\z"
)

_FIRST_INEXACT_INTEGER = float(2**53)


def text_or_null(text: Column) -> Column:
    """Replace empty strings and missing-value markers with null."""
    return when(~text.isin(*MISSING_MARKERS), text)


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(number) < float("inf"), number)


def valid_price_or_null(price: Column) -> Column:
    """Replace negative or non-finite input prices with null."""
    return when(price >= 0, finite_or_null(price))


def parse_decimal(text: Column) -> Column:
    """Parse a number with optional sign, decimal point and exponent as a double. Overflow yields infinity."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def normalize_account_number(number: Column) -> Column:
    """Return the canonical account string: numbers parsed from ``071.9`` and ``7.1E1`` both become ``71``."""
    return when(
        F.abs(number) < _FIRST_INEXACT_INTEGER, number.try_cast("long").cast("string")
    )


def parse_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd[ HH:mm:ss]`` or ``M/d/yyyy H:mm[:ss]`` as ``timestamp_ntz``."""
    normalized_text = when(text.rlike(_YEAR_FIRST_PATTERN), text).when(
        text.rlike(_MONTH_FIRST_PATTERN),
        regexp_replace(text, _MONTH_FIRST_PATTERN, "$3-$1-$2 $4"),
    )
    return normalized_text.try_cast("timestamp_ntz")
