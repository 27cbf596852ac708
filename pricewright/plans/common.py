"""What the jobs share: their inputs, and where their results go."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from pricewright.models.bundle import TreeModels
from pricewright.operators.ledger import LEDGER_COLUMNS, Ledger, SavedFeatures
from pricewright.rules import LINE_FIELDS
from pricewright.sources import inputs
from pricewright.sources.archive import restore_files, restored_file_id
from pricewright.sources.exports import Exports
from pricewright.sources.inputs import DataDir, Inputs
from pricewright.sources.saved_features import load_features
from pricewright.sources.scratch import (
    create_scratch_folder,
    scratch_scope,
    stage_result,
)
from pricewright.sources.tables import StoredTable

CLEAN_COLUMNS = ("line_id", *LINE_FIELDS, "transaction_type")


def load_ledger(
    spark: SparkSession, data_dir: DataDir, columns: Sequence[str] = LEDGER_COLUMNS
) -> Ledger:
    """The ledger of the delivered invoice lines. Long texts are left unread unless ``columns`` asks for them."""
    return Ledger.from_raw(inputs.invoice_lines(spark, data_dir), columns)


def load_feature_source(
    spark: SparkSession, data_dir: DataDir
) -> Ledger | SavedFeatures:
    """The saved feature table that the inputs name, or else the ledger from which the same rows follow."""
    path = Inputs.of(data_dir).features
    if path is None:
        return load_ledger(spark, data_dir)
    if (features := load_features(spark, path)) is None:
        raise FileNotFoundError(
            f"The feature table at {path} is missing or only half written"
        )
    return SavedFeatures(features)


def restore_exports(spark: SparkSession, data_dir: DataDir) -> Exports:
    """The archived exports, put back into storage and read as files."""
    return Exports.from_paths(
        spark,
        [restore_files(inputs.invoice_files(spark, data_dir))],
        restored_file_id(),
    )


def load_pretrained_models(spark: SparkSession, data_dir: DataDir) -> TreeModels:
    """The saved models that the inputs name, or else the ready-made ones in the data folder."""
    if path := Inputs.of(data_dir).models:
        return TreeModels.load(spark, path)
    return TreeModels.from_table(inputs.read_table(spark, data_dir, "response_trees"))


def report(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make a job compute its result at once, so that it leaves no working copy of the ledger behind."""

    @wraps(job)
    def run(spark: SparkSession, *arguments, **options) -> DataFrame:
        return stage_result(
            spark, job.__name__, lambda: job(spark, *arguments, **options)
        )

    return run


def result_folder(spark: SparkSession, output: str | None) -> str:
    """The folder under which a job stores its tables: ``output``, or without one a new scratch folder."""
    return str(output) if output else create_scratch_folder(spark, "results")


def result_table(spark: SparkSession, output: str | None, name: str) -> StoredTable:
    """The table of that name in the result folder."""
    return StoredTable(spark, f"{result_folder(spark, output)}/{name}")


def run_and_save(
    spark: SparkSession, job: Callable[..., DataFrame], data_dir: DataDir, output: str
) -> DataFrame:
    """Run a job so that its result lies under ``output``: in its own tables, or else in one named after it."""
    if "output" in inspect.signature(job).parameters:
        return job(spark, data_dir, output=output)
    with scratch_scope():
        return result_table(spark, output, job.__name__).replace(job(spark, data_dir))
