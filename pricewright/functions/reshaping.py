"""Shared helpers for reshaping DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, inline, length, lit, struct

from pricewright.rules import ENTITY_KEYS


def record(**fields: Column | str | float) -> Column:
    """Build a struct from named fields. Non-column values are treated as literals."""
    return struct(*[lit(value).alias(name) for name, value in fields.items()])


def build_summary_rows(df: DataFrame, agg_structs: Iterable[Column]) -> DataFrame:
    """Compute one row per struct of aggregates in a single pass, even when ``df`` is empty."""
    return df.agg(array(*agg_structs).alias("records")).select(inline("records"))


def first_per_group(df: DataFrame, keys: Sequence[str], *order_by: Column) -> DataFrame:
    """Return the first row per group. Spark reduces each input partition first, so hot keys shuffle little data."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).where("_place = 1").drop("_place")


def explode_by_entity(df: DataFrame, with_pairs: bool = False) -> DataFrame:
    """Explode each row into one per ``entity`` (customer, product, optionally pair) with a non-null ``entity_id``."""
    ids = {entity: col(key) for entity, key in ENTITY_KEYS.items()}
    if with_pairs:
        # The length prefix prevents key collisions between pairs whose ids concatenate to the same string.
        ids["pair"] = concat(
            length(ids["customer"]), lit(":"), ids["customer"], ids["product"]
        )
    entities = array(
        [
            record(entity=entity, entity_id=entity_id)
            for entity, entity_id in ids.items()
        ]
    )
    return df.select("*", inline(entities)).where(col("entity_id").isNotNull())
