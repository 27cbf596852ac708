"""Aggregate expressions shared by several reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when


def sum_if(condition: Column, value: Column) -> Column:
    """Sum ``value`` over the rows that match ``condition``, returning 0 if there are none."""
    return coalesce(F.sum(when(condition, value)), lit(0))


def line_value() -> Column:
    """Return the amount of a sale or return line: absolute quantity times price."""
    return F.abs("quantity") * col("price")
