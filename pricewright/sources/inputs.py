"""Readers for the input tables, each stored as a named Parquet table in a data folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Inputs:
    """Input locations for a job: a data folder, a saved feature table and saved models.

    If ``features`` is set, feature-based jobs skip reading raw lines. ``models`` overrides ``response_trees``.
    """

    folder: str | None = None
    features: str | None = None
    models: str | None = None

    @classmethod
    def of(cls, data_dir: DataDir) -> Inputs:
        return data_dir if isinstance(data_dir, cls) else cls(str(data_dir))


DataDir = str | Inputs


def read_table(spark: SparkSession, data_dir: DataDir, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from the data folder."""
    folder = Inputs.of(data_dir).folder
    if folder is None:
        raise ValueError(f"This job needs a data folder with the table {name}")
    return spark.read.parquet(f"{folder}/{name}.parquet")


def spread(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` if the scan would use at most half the cores. Larger inputs are not shuffled."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def invoice_lines(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Read the raw invoice lines, leaving every exported field as a string."""
    return spread(read_table(spark, data_dir, "invoice_lines"), "line_id")


def invoice_files(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Read the archived CSV exports as ``file_id`` and binary ``content``."""
    return spread(
        read_table(spark, data_dir, "invoice_files").select("file_id", "content"),
        "file_id",
    )
