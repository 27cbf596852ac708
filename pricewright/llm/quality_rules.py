"""Interpretable quality filtering: two fixed base rules, followed by a decision list learned from labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, pmod, when, xxhash64

from pricewright.llm.decision_list import DecisionList, learn_decision_list
from pricewright.llm.support.rows import (
    restore_column_names,
    to_positional_columns,
    get_positional_name,
)
from pricewright.llm.text_statistics import COUNT_COLUMNS, features, with_statistics
from pricewright.sources.scratch import scratch_scope, stage

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> DecisionList:
    """Learn rejection rules for documents that pass the base rules. Labels are 1 for good and 0 for bad.

    The rules are fitted on at most ``max_examples`` labelled documents, sampled by id hash; only their statistics
    are collected to the driver. Null, unmatched and conflicting labels are ignored, and rows are deduplicated.
    The decision list is empty unless there are both good and bad examples.
    """

    def select_with_id(df: DataFrame, column: str, alias: str) -> DataFrame:
        selected_columns = [
            get_positional_name(df.columns, name) for name in (id_column, column)
        ]
        return to_positional_columns(df).select(selected_columns).toDF("id", alias)

    texts_df = select_with_id(docs, text_column, "text")
    labels_df = select_with_id(labels, label_column, "label")
    label = col("label").cast("int")
    consistent_labels_df = (
        labels_df.groupBy("id")
        .agg(F.min(label).alias("good"), F.max(label).alias("best"))
        .where("good = best")
    )
    with scratch_scope():
        valid_labels_df = stage(
            consistent_labels_df.join(texts_df, "id", "left_semi").drop("best"),
            "usable-labels",
        )
        sample_fraction = max_examples / max(valid_labels_df.count(), 1)
        sample_key = pmod(xxhash64("id"), lit(1 << 40)) / (1 << 40)
        sample_df = (
            valid_labels_df.where(sample_key < sample_fraction)
            .orderBy(sample_key, "id")
            .limit(max_examples)
        )
        examples_df = (
            with_statistics(texts_df.join(broadcast(sample_df), "id"))
            .select("id", "good", *COUNT_COLUMNS)
            .distinct()
        )
        train_df = examples_df.orderBy(sample_key, "id", *COUNT_COLUMNS).limit(
            max_examples
        )
        table = train_df.select(
            "good", *[value.alias(name) for name, value in features().items()]
        ).toArrow()
    return learn_decision_list(
        {name: table[name].to_numpy() for name in features()},
        table["good"].to_numpy() == 0,
    )


def apply_quality_rules(
    docs: DataFrame, rules: DecisionList, text_column: str = "text"
) -> DataFrame:
    """Add statistics for each full text, ``base_failed``, ``kept`` and ``rejected_by`` (the first matching rule).

    Null or empty texts have no words and so fail the base rules. A value exactly at a base rule's threshold passes.
    Each row is evaluated independently, using only its text.
    Empty input returns no rows. Other columns are preserved unless an output column of the same name overwrites them.
    """
    stats_df = with_statistics(
        to_positional_columns(docs), get_positional_name(docs.columns, text_column)
    )
    reason = coalesce(_base_rejection_reason(), rules.first_match(features()))
    result_columns = {
        "base_failed": _base_rejection_reason().isNotNull(),
        "kept": reason.isNull(),
        "rejected_by": reason,
    }
    return restore_column_names(
        stats_df.withColumns(result_columns),
        docs.columns,
        [*COUNT_COLUMNS, *result_columns],
    )


def filter_by_quality(
    docs: DataFrame, rules: DecisionList, text_column: str = "text"
) -> DataFrame:
    """Keep rows that pass all quality rules. Rows are returned unchanged."""
    evaluated_df = apply_quality_rules(
        to_positional_columns(docs),
        rules,
        get_positional_name(docs.columns, text_column),
    )
    return restore_column_names(evaluated_df.where("kept"), docs.columns)


def _base_rejection_reason() -> Column:
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return when(col("n_words") < MIN_WORDS, f"n_words < {MIN_WORDS}").when(
        too_repetitive, f"repeat_word_share > {MAX_REPEAT_PERCENT / 100}"
    )
