"""Calendar arithmetic on ``timestamp_ntz`` columns, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import hour, lit, month, trunc, weekday, year


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional wall-clock hours between two timestamps, ignoring DST transitions."""
    return (end - start).cast("long") / 3600.0


def epoch_micros(timestamp: Column) -> Column:
    """Return wall-clock microseconds since the Unix epoch, ignoring DST transitions."""
    seconds = (timestamp - lit("1970-01-01").cast("timestamp_ntz")).cast(
        "decimal(18, 6)"
    )
    return (seconds * 1_000_000).cast("long")


def month_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return trunc(timestamp.cast("date"), "month")


def calendar_parts(timestamp: Column) -> dict[str, Column]:
    """Return year, month, weekday (Monday is 0) and hour expressions, keyed by column name."""
    return {
        "year": year(timestamp),
        "month": month(timestamp),
        "weekday": weekday(timestamp),
        "hour": hour(timestamp),
    }


def month_number(timestamp: Column | str) -> Column:
    """Return the number of months since year 0 for a date or timestamp."""
    return year(timestamp) * 12 + month(timestamp) - 1
