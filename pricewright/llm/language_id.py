"""Language identification using multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pricewright.llm.support import arrays
from pricewright.llm.support.rows import (
    restore_column_names,
    to_positional_columns,
    get_positional_name,
    slice_batches,
    configure_arrow_batch_size,
    with_computed_columns,
)

UNDETERMINED = "und"

# The model stores 2^17 floats per language, so it is at most 128 MB regardless of corpus size.
FEATURE_BITS, MAX_LANGUAGES = 17, 256

_CHARS_PER_BLOCK = 1 << 17
_NON_ALPHA_BYTES = bytes(byte for byte in range(128) if not chr(byte).isalpha())
_NON_ALPHA_TO_SPACE = bytes.maketrans(_NON_ALPHA_BYTES, b" " * len(_NON_ALPHA_BYTES))


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log priors and log-likelihoods of hashed n-grams of up to ``max_order`` characters."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    max_order: int


def train_language_model(
    docs: DataFrame,
    max_order: int = 4,
    smoothing: float = 0.1,
    text_column: str = "text",
    lang_column: str = "lang",
) -> LanguageModel:
    """Train a model on the full text of every row that has a language label and at least one letter.

    Rows are not deduplicated. If no row qualifies, the model has no languages.
    Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` distinct labels.
    """
    lang, text = (
        col(get_positional_name(docs.columns, name))
        for name in (lang_column, text_column)
    )
    labelled_df = to_positional_columns(docs).select(
        lang.alias("lang"), text.alias("text")
    )
    labelled_df = labelled_df.where(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    doc_counts = dict(
        sorted(labelled_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"{lang_column!r} has over {MAX_LANGUAGES} different values")
    languages = tuple(doc_counts)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(languages), 1 << FEATURE_BITS), np.int64)
        for batch in slice_batches(batches, "text"):
            for language in batch["lang"].unique().to_pylist():
                for _, _, features in _iter_ngram_feature_blocks(
                    batch["text"].filter(pc.equal(batch["lang"], language)), max_order
                ):
                    totals[languages.index(language)] += np.bincount(
                        features.ravel(), minlength=1 << FEATURE_BITS
                    )
        nonzero_indices = np.flatnonzero(totals)
        yield pa.record_batch(
            {"cell": nonzero_indices, "n": totals.ravel()[nonzero_indices]}
        )

    configure_arrow_batch_size(docs.sparkSession)
    sparse_counts = (
        labelled_df.mapInArrow(count_ngrams, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.full((len(languages), 1 << FEATURE_BITS), float(smoothing))
    counts.ravel()[sparse_counts["cell"].to_numpy()] += sparse_counts["n"].to_numpy()
    log_likelihoods = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(
        np.float32
    )
    priors = np.array(list(doc_counts.values()), float)
    return LanguageModel(
        languages, np.log(priors / priors.sum()), log_likelihoods, max_order
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full text, and ``score``, its posterior probability.

    Null texts and texts without letters get ``und`` and a score of 0, as do all texts if the model has no languages.
    Ties resolve to the first language in sort order. Each row is classified independently, using only its text.
    Empty input returns no rows. Other columns are preserved unless an output column of the same name overwrites them.
    """
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(model.log_likelihoods)
    labels = np.array([*model.languages, UNDETERMINED])
    log_priors = model.log_priors
    max_order = model.max_order

    def predict(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not len(log_priors):
            return labels.repeat(len(texts)), np.zeros(len(texts))
        scores = np.tile(log_priors, (len(texts), 1))
        for row_indices, row_starts, features in _iter_ngram_feature_blocks(
            texts, max_order
        ):
            for lang_index, weights in enumerate(broadcast_weights.value):
                scores[row_indices, lang_index] += np.add.reduceat(
                    weights.take(features).sum(axis=0), row_starts, dtype=float
                )
        posterior = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
        has_letter = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        return (
            labels[np.where(has_letter, scores.argmax(axis=1), -1)],
            posterior * has_letter,
        )

    return with_computed_columns(
        docs, [text_column], predict, "lang_pred string, score double"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.65,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows classified as one of ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all languages in the model. Rows are returned unchanged.
    """
    predictions_df = identify_languages(
        to_positional_columns(docs),
        model,
        get_positional_name(docs.columns, text_column),
    )
    is_target_language = col("lang_pred").isin(
        list(model.languages if languages is None else languages)
    )
    return restore_column_names(
        predictions_df.where(is_target_language & (col("score") >= min_score)),
        docs.columns,
    )


def _iter_ngram_feature_blocks(
    texts: pa.Array, max_order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield blocks of the sparse text-feature matrix as (row indices, row start offsets, features per n-gram order).

    Texts are lowercased, and each run of non-letter ASCII characters is collapsed to a single space.
    """
    lowercased = pc.utf8_lower(texts.fill_null("")).cast(pa.large_binary()).to_pylist()
    padded = [
        f" {' '.join(text.translate(_NON_ALPHA_TO_SPACE).decode().split())}{' ' * max_order}"
        for text in lowercased
    ]
    offsets = arrays.lengths_to_offsets([len(text) for text in padded])
    code_points = np.frombuffer(
        ("".join(padded) + " " * max_order).encode("utf-32-le"), np.uint32
    )
    for start in range(0, offsets[-1], _CHARS_PER_BLOCK):
        end = min(start + _CHARS_PER_BLOCK, offsets[-1])
        features = np.empty((max_order, end - start), np.intp)
        hashes = np.zeros(end - start, np.uint32)
        for order in range(max_order):
            hashes = (hashes + code_points[start + order : end + order]) * np.uint32(
                0x9E3779B1
            )
            features[order] = hashes >> 32 - FEATURE_BITS
        row_indices = np.arange(
            np.searchsorted(offsets, start, "right") - 1, np.searchsorted(offsets, end)
        )
        yield row_indices, np.maximum(offsets[row_indices] - start, 0), features
