"""Jobs that run each corpus operator on a full table in a data directory, replacing large outputs with hashes."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from pricewright.llm import (
    bpe,
    embedding_dedup,
    html_extraction,
    language_id,
    licenses,
    packing,
    quality_rules,
)
from pricewright.llm.jaccard_join import jaccard_join
from pricewright.llm.substring_dedup import remove_repeated_words
from pricewright.llm.suffix_dedup import remove_repeated_bytes
from pricewright.sources.inputs import read_table, spread

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, with columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spread(read_table(spark, data_dir, "documents"), "doc_id")


def resolve_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the tokenizer path in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def is_held_out() -> Column:
    """Return a predicate for the third of the corpus held out from language model training for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word spans that occur earlier, returning each document's counts and a hash of the remaining text."""
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    digest = sha2(coalesce(normalized_text, lit("")), 256).alias("kept_sha256")
    deduped = remove_repeated_words(
        documents(spark, data_dir).select("doc_id", "text"), min_words=20
    )
    return deduped.select("doc_id", "n_words", "n_removed", digest)


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with hashes of its token ids and decoded text."""
    texts = documents(spark, data_dir).select("doc_id", "text")
    return bpe.encode_texts(
        texts, resolve_tokenizer_path(tokenizer_dir), decode=True
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained without the held-out documents."""
    docs = documents(spark, data_dir)
    model = language_id.train_language_model(docs.where(~is_held_out()))
    predictions = language_id.identify_languages(docs.select("doc_id", "text"), model)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and quality filter result, using rules learned from the ``labels`` table."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    rules = quality_rules.learn_quality_rules(
        docs, read_table(spark, data_dir, "labels")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    results = quality_rules.apply_quality_rules(docs, rules)
    return results.select(
        "doc_id", *count_columns, "base_failed", "kept", "rejected_by"
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = spread(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html"), "page_id"
    )
    return html_extraction.extract_main_text(pages).drop("html")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 100-byte spans that occur earlier, returning each document's counts and a hash of the remaining bytes."""
    return remove_repeated_bytes(
        documents(spark, data_dir).select("doc_id", "text"), min_bytes=100
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's component and link count, using five-word shingles and a Jaccard threshold of 0.8."""
    components = jaccard_join(documents(spark, data_dir).select("doc_id", "text"))
    return components.select("doc_id", "class_id", "n_links", "kept")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's component and link count, using a cosine similarity threshold of 0.9."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return embedding_dedup.cluster_embeddings(vectors, threshold=0.9).select(
        "vec_id", "n_links", "component_id", "kept"
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4096-token training sequences and return the position of each document chunk."""
    chunks = packing.pack_documents(
        documents(spark, data_dir),
        resolve_tokenizer_path(tokenizer_dir),
        END_OF_DOCUMENT_ID,
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect known licence texts and licence notices in each document."""
    return licenses.scan_licenses(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).drop("text")
