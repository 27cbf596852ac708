"""Count and ratio features that distinguish prose from lists, spam and other low-quality text."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit

from pricewright.llm.support import arrays
from pricewright.llm.support.rows import with_computed_columns
from pricewright.llm.support.words import Words, is_space

REPEAT_WINDOW_WORDS = 5

_COUNTED_CHARACTERS = {
    "n_symbols": "#*$%&|<>",
    "n_punctuation": string.punctuation,
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
}
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    *_COUNTED_CHARACTERS,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

# Maps each ratio feature to its (numerator, denominator) count columns.
RATIO_FEATURES = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


def with_statistics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add the ``COUNT_COLUMNS``, computed over each full text. All counts are 0 for null or empty text.

    ``word_chars`` counts the code points in words. Lines are split on line feeds and blank lines are ignored;
    ``n_dup_lines`` counts lines that duplicate an earlier one. ``n_repeat_words`` counts words covered by a
    5-gram that occurs more than once in the text, including its first occurrence.
    """
    return with_computed_columns(
        docs,
        [text_column],
        _compute_counts,
        ", ".join(f"{name} long" for name in COUNT_COLUMNS),
    )


def features() -> dict[str, Column]:
    """Return the features available to rules, as expressions over the counts. A ratio with a zero denominator is 0."""
    ratios = {
        name: col(numerator) / greatest(denominator, lit(1))
        for name, (numerator, denominator) in RATIO_FEATURES.items()
    }
    return {**ratios, "n_words": col("n_words").cast("double")}


def _compute_counts(texts: pa.Array) -> list[np.ndarray]:
    words = Words.of(texts)

    def count_bytes(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), words.byte_offsets))

    is_continuation_byte = words.data & 0xC0 == 0x80
    word_chars = np.diff(words.byte_offsets) - count_bytes(
        is_space(words.data) | is_continuation_byte
    )
    char_counts = [
        count_bytes(arrays.build_byte_lookup(chars.encode()).take(words.data))
        for chars in _COUNTED_CHARACTERS.values()
    ]
    return [
        words.counts,
        word_chars,
        *char_counts,
        *_count_lines(texts),
        _count_repeated_words(words),
    ]


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count the non-blank lines in each text, and how many of them duplicate an earlier line."""
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    has_word = pc.greater(
        pc.binary_length(pc.ascii_ltrim_whitespace(lines.flatten())), 0
    )
    text_idx = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    line_ids = lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    n_lines = np.bincount(text_idx, minlength=len(texts))
    return n_lines, n_lines - np.bincount(
        np.unique(text_idx << 32 | line_ids) >> 32, minlength=len(texts)
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    text_idx, start, hashes = words.windows(REPEAT_WINDOW_WORDS)
    hashes = arrays.chain_hashes(text_idx, arrays.mix64(hashes))
    order = np.argsort(hashes)
    repeated_idx = order[arrays.is_in_multirow_run(arrays.is_run_start(hashes[order]))]
    in_repeated_ngram = np.zeros(len(words.starts), bool)
    for offset in range(REPEAT_WINDOW_WORDS):
        in_repeated_ngram[
            words.offsets[text_idx[repeated_idx]] + start[repeated_idx] + offset
        ] = True
    return arrays.segment_sums(in_repeated_ngram, words.offsets)
