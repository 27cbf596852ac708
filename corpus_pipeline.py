"""Five-stage pipeline from raw documents to packed training sequences. Each stage reads the previous one's full output.

Every stage takes a SparkSession, its input documents and the data directory. Null or empty text is rejected by both
filters, passes through both deduplication stages unchanged and is packed as a single end-of-document token. Long texts
are not truncated, repeated rows count as duplicates, ties are broken by the smaller id, extra columns are preserved
until packing, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from pricewright.llm import jobs, language_id, quality_rules
from pricewright.llm.jaccard_join import drop_near_duplicates
from pricewright.llm.packing import pack_documents
from pricewright.llm.suffix_dedup import remove_repeated_bytes
from pricewright.llm.support.rows import (
    restore_column_names,
    to_positional_columns,
    get_positional_name,
    materialize_with_cleanup,
)


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that clearly match a corpus language. Without language labels, keep those containing a letter."""
    model = language_id.train_language_model(docs.where(~jobs.is_held_out()))
    return (
        language_id.filter_by_language(docs, model)
        if model.languages
        else docs.where(col("text").rlike(r"\p{L}"))
    )


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the fixed quality rules or by rules learned from the ``labels`` table."""
    rules = quality_rules.learn_quality_rules(
        docs, spark.read.parquet(f"{sf_dir}/labels.parquet")
    )
    return quality_rules.filter_by_quality(docs, rules)


def drop_similar_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the first document of each group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of passages of at least 100 bytes, and drop documents that become empty."""
    id_column, text_column = (
        get_positional_name(docs.columns, name) for name in ("doc_id", "text")
    )
    deduped_df = remove_repeated_bytes(
        to_positional_columns(docs), id_column=id_column, text_column=text_column
    )
    filtered_df = deduped_df.where((col("n_removed") == 0) | (col(text_column) != ""))
    return restore_column_names(
        filtered_df.withColumn("n_chars", length(text_column).cast("long")),
        docs.columns,
        ["n_chars"],
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into 4096-token sequences, returning each chunk's token ids and position."""
    packed_df = pack_documents(
        docs, jobs.resolve_tokenizer_path(), jobs.END_OF_DOCUMENT_ID
    )
    return packed_df.withColumn("ids_crc32", crc32("token_ids"))


STAGES = [
    ("language_id", filter_languages),
    ("quality_rules", filter_quality),
    ("jaccard_join", drop_similar_documents),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Each stage's Parquet output is deleted once the next is written."""

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return jobs.documents(spark, sf_dir)
        *upstream_stages, (name, transform) = stages
        return materialize_with_cleanup(
            spark, name, lambda: transform(spark, run_stages(upstream_stages), sf_dir)
        )

    return run_stages(STAGES)
