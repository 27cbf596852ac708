"""Feature importance based on split gain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline, row_number

from pricewright.models.encoding import input_name
from pricewright.operators.ranking import RANKING_DECIMALS
from pricewright.rules import TOP_N_FEATURES


def _aggregate_gains(trees_df: DataFrame) -> DataFrame:
    return (
        trees_df.select("model_name", inline("nodes"))
        .where(col("feature").isNotNull())
        .groupBy("model_name", input_name(col("feature")).alias("feature"))
        .agg(F.sum("gain").alias("total_gain"), count("*").alias("n_splits"))
        .where(col("total_gain") > 0)
    )


def _select_top_features(gains_df: DataFrame, score: Column, n: int) -> DataFrame:
    window = Window.partitionBy("model_name").orderBy(score.desc(), "feature")
    return gains_df.withColumn("position", row_number().over(window)).where(
        col("position") <= n
    )


def total_gains(trees_df: DataFrame, n: int = TOP_N_FEATURES) -> DataFrame:
    """Return each model's top ``n`` features with their total gain and split count."""
    top_df = _select_top_features(
        _aggregate_gains(trees_df), F.round("total_gain", RANKING_DECIMALS), n
    )
    return top_df.select("model_name", "feature", "position", "total_gain", "n_splits")


def gain_shares(trees_df: DataFrame, n: int = TOP_N_FEATURES) -> DataFrame:
    """Return each model's top ``n`` features with their share of total gain, which is comparable across models."""
    share = col("total_gain") / F.sum("total_gain").over(
        Window.partitionBy("model_name")
    )
    top_df = _select_top_features(
        _aggregate_gains(trees_df).withColumn("gain_share", share), col("gain_share"), n
    )
    return top_df.select("model_name", "position", "feature", "gain_share")
