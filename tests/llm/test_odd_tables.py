"""Test every operator against empty input, duplicate rows, null ids and column name collisions."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from pricewright.llm.bpe import encode_texts
from pricewright.llm.embedding_dedup import cluster_embeddings
from pricewright.llm.html_extraction import extract_main_text
from pricewright.llm.jaccard_join import jaccard_join
from pricewright.llm.language_id import identify_languages, train_language_model
from pricewright.llm.licenses import scan_licenses
from pricewright.llm.packing import pack_documents
from pricewright.llm.quality_rules import apply_quality_rules, learn_quality_rules
from pricewright.llm.substring_dedup import remove_repeated_words
from pricewright.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.building import generate_text, tokenizer_file

FIRST, SECOND = (
    " ".join(generate_text(random.Random(seed), 40).split()) for seed in (0, 1)
)
ROWS = [(1, FIRST), (1, FIRST), (1, SECOND), (None, SECOND), (2, None), (None, None)]
VECTORS = {FIRST: [1.0, 0.0], SECOND: [0.0, 1.0], None: None}
PASSTHROUGH_COLUMNS = (
    "key",
    "group",
    "_0",
    "_1",
    "digest",
    "content",
    "id",
    "label",
    "a.b",
    "with space",
)
OUTPUT_COLUMNS = (
    "n_words",
    "N_LINKS",
    "kept",
    "score",
    "token_ids",
    "removed_spans",
    "licenses",
    "n_chars",
)

# Test case name -> (operator, output column to check, expected values for ROWS).
OPERATORS = {
    "words": (remove_repeated_words, "text", [FIRST, "", SECOND, "", None, None]),
    "bytes": (remove_repeated_bytes, "text", [FIRST, "", SECOND, "", None, None]),
    "shingles": (jaccard_join, "class_id", [1, 1, 1, 1, 2, None]),
    "vectors": (
        lambda df: cluster_embeddings(df, id_column="doc_id"),
        "kept",
        [True, False] * 2 + [True] * 2,
    ),
    "tokens": (
        lambda df: encode_texts(df, tokenizer_file("byte_bpe_50k.json"), decode=True),
        "decoded_text",
        [text or "" for _, text in ROWS],
    ),
    "language": (
        lambda df: identify_languages(df, train_language_model(df)),
        "lang_pred",
        ["xx"] * 4 + ["und"] * 2,
    ),
    "quality": (
        lambda df: apply_quality_rules(df, learn_quality_rules(df, df)),
        "n_words",
        [40] * 4 + [0] * 2,
    ),
    "html": (
        lambda df: extract_main_text(df, "text"),
        "text",
        [text or "" for _, text in ROWS],
    ),
    "licenses": (scan_licenses, "is_license_text", [False] * 6),
}


@pytest.fixture(scope="module")
def odd_table(spark):
    rows = [
        (doc_id, text, "xx" if doc_id else None, None, VECTORS[text])
        for doc_id, text in ROWS
    ]
    df = spark.createDataFrame(
        rows,
        "doc_id long, text string, lang string, quality int, embedding array<float>",
    )
    return df.select(
        "*", *[lit(name).alias(name) for name in PASSTHROUGH_COLUMNS + OUTPUT_COLUMNS]
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_processes_every_row_and_preserves_passthrough_columns(odd_table, name):
    operator, column, expected = OPERATORS[name]
    result = operator(odd_table).toArrow()
    assert Counter(result[column].to_pylist()) == Counter(expected)
    assert all(
        result[col_name].to_pylist() == [col_name] * len(ROWS)
        for col_name in PASSTHROUGH_COLUMNS
    )
    assert (
        len({col_name.lower() for col_name in result.column_names})
        == result.num_columns
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_output(odd_table, name):
    operator, column, _ = OPERATORS[name]
    assert operator(odd_table.limit(0)).toArrow()[column].to_pylist() == []


def test_packing_includes_every_row_and_drops_extra_columns(odd_table):
    chunks = pack_documents(odd_table, tokenizer_file(), 1).toArrow()
    assert Counter(chunks["doc_id"].to_pylist()) == Counter(
        doc_id for doc_id, _ in ROWS
    )
    assert chunks["length"].to_pylist().count(1) == 2 and chunks.num_columns == 7
    assert pack_documents(odd_table.limit(0), tokenizer_file(), 1).collect() == []
