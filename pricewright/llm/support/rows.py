"""Helpers for adding result columns to a DataFrame, handling column name collisions and duplicate or null ids."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    monotonically_increasing_id,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from pricewright.llm.support import arrays
from pricewright.sources.scratch import stage, stage_result

# Approximate number of text bytes or list elements a task processes at a time.
SLICE_SIZE = 1 << 20

# Lower than Spark's 64 MB limit, because every task holds several copies of a batch, off-heap and in Python.
MAX_BATCH_BYTES = 4 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to ``MAX_BATCH_BYTES``, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, MAX_BATCH_BYTES)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: int | str, slice_size: int = SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into ``slice_size`` bytes or elements of ``column``, plus at most one extra row."""
    for batch in batches:
        values = batch.column(column)
        lengths = (
            pc.list_value_length(values)
            if pa.types.is_nested(values.type)
            else pc.binary_length(values)
        )
        row_offsets = arrays.lengths_to_offsets(lengths.fill_null(0).to_numpy())[:-1]
        for start, end in pairwise(
            arrays.run_offsets(arrays.is_run_start(row_offsets // slice_size))
        ):
            yield batch.slice(start, end - start)


def to_positional_columns(df: DataFrame) -> DataFrame:
    """Rename columns to ``_0``, ``_1``, etc. so they cannot collide with intermediate columns."""
    return df.toDF(*[f"_{position}" for position in range(len(df.columns))])


def get_positional_name(names: Sequence[str], name: str) -> str:
    """Return the name that ``to_positional_columns`` assigns to a column, matching case-insensitively."""
    lowercase_names = [column.lower() for column in names]
    if name.lower() not in lowercase_names:
        raise ValueError(f"No column {name!r} among {list(names)}")
    return f"_{lowercase_names.index(name.lower())}"


def restore_column_names(
    df: DataFrame,
    names: Sequence[str],
    result_columns: Sequence[str] | Mapping[str, str] = (),
) -> DataFrame:
    """Undo ``to_positional_columns`` and add ``result_columns``, replacing input columns of the same name.

    If ``result_columns`` is a mapping, it maps each output name to its source column.
    """
    sources = (
        result_columns
        if isinstance(result_columns, Mapping)
        else dict(zip(result_columns, result_columns))
    )
    pending = {
        name.lower(): col(source).alias(name) for name, source in sources.items()
    }
    result_names, columns = set(pending), []
    for position, name in enumerate(names):
        if name.lower() in pending:
            columns.append(pending.pop(name.lower()))
        elif name.lower() not in result_names:
            columns.append(col(f"_{position}").alias(name))
    return df.select(*columns, *pending.values())


def with_computed_columns(
    df: DataFrame,
    input_columns: Sequence[str],
    compute: Callable[..., Sequence],
    schema: str,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Add the columns in ``schema`` by calling ``compute`` on slices of ``input_columns``, passed as Arrow arrays."""
    configure_arrow_batch_size(df.sparkSession)
    result_schema = StructType.fromDDL(schema)
    positional_df = to_positional_columns(df)
    sources = [get_positional_name(df.columns, name) for name in input_columns]
    temp_names = {
        field.name: f"result_{position}" for position, field in enumerate(result_schema)
    }
    output_schema = StructType(
        [
            *positional_df.schema,
            *[
                StructField(temp_names[field.name], field.dataType)
                for field in result_schema
            ],
        ]
    )
    names = output_schema.names
    arrow_types = [to_arrow_type(field.dataType) for field in result_schema]

    def append_columns(batches):
        for batch in slice_batches(batches, sources[0], slice_size):
            results = zip(
                compute(*[batch[source] for source in sources]),
                arrow_types,
                strict=True,
            )
            yield pa.record_batch(
                [
                    *batch.columns,
                    *[pa.array(values, dtype) for values, dtype in results],
                ],
                names=names,
            )

    return restore_column_names(
        positional_df.mapInArrow(append_columns, output_schema), df.columns, temp_names
    )


def materialize_with_cleanup(
    spark: SparkSession, label: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Run a multi-step job and keep only its result. Each step's shuffle files are deleted once it is materialized."""
    configure_arrow_batch_size(spark)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return stage_result(spark, label, compute)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)


class KeyedRows:
    """A DataFrame wrapper that gives each row a unique integer ``key`` in id order.

    Unique integer ids are used directly as keys. Otherwise rows get surrogate keys, ordered by id (nulls last)
    and then by row hash, and are materialized once. Every row therefore counts as a document, and a duplicate
    row as a later copy.
    """

    def __init__(self, df: DataFrame, id_column: str):
        self.names = df.columns
        positional_df = to_positional_columns(df)
        self._id = self.column(id_column)
        self.count, n_distinct_ids = positional_df.agg(
            count("*"), count_distinct(self._id)
        ).first()
        self._ids_are_keys = self.count == n_distinct_ids and positional_df.select(
            self._id
        ).dtypes[0][1] in ("int", "bigint")
        if self._ids_are_keys:
            self._rows = positional_df.withColumn("key", self._id.cast("long"))
        else:
            tiebreakers = {
                "content": xxhash64(to_json(struct("*"))),
                "copy": monotonically_increasing_id(),
            }
            sorted_df = (
                positional_df.withColumns(tiebreakers)
                .orderBy(self._id.asc_nulls_last(), *tiebreakers)
                .drop(*tiebreakers)
            )
            self._rows = stage(
                sorted_df.withColumn("key", monotonically_increasing_id()),
                "numbered-rows",
            )

    def column(self, name: str) -> Column:
        return col(get_positional_name(self.names, name))

    def select(self, **columns: str) -> DataFrame:
        """Select ``key`` and the given input columns, aliased to their keyword argument names."""
        return self._rows.select(
            "key", *[self.column(name).alias(alias) for alias, name in columns.items()]
        )

    def as_ids(self, results: DataFrame, column: str) -> DataFrame:
        """Map the keys in a column of ``results`` back to the original row ids."""
        if self._ids_are_keys:
            return results
        id_lookup = self._rows.select(col("key").alias(column), self._id.alias("id"))
        return (
            results.join(id_lookup, column)
            .withColumn(column, col("id"))
            .select(results.columns)
        )

    def attach(self, results: DataFrame, **defaults: Column) -> DataFrame:
        """Left join the input rows to ``results`` on ``key``, filling nulls from ``defaults``."""
        joined = self._rows.join(results, "key", "left")
        filled = joined.withColumns(
            {name: coalesce(name, value) for name, value in defaults.items()}
        )
        return restore_column_names(
            filled, self.names, [name for name in results.columns if name != "key"]
        )
