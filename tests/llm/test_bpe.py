from __future__ import annotations

import hashlib
import json
import random
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pricewright.llm import jobs
from pricewright.llm.bpe import Encoder, Vocabulary, decode_ids, encode_texts
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    make_documents_df,
    tokenizer_file,
)

FRAGMENTS = [
    *"aAbesStzÉéßÿ×µ019 \t\n\r.,!'<|>=_\x1c\x85\xa0  　̸́ΣİǄ漢😀",
    *[
        "'s",
        "'ll",
        "  ",
        "the",
        "ing",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|EndOfText|>",
        "a" * 45,
        "ha" * 40,
    ],
]
text_strategy = st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)


@cache
def encoder_and_library(name):
    return Encoder(Vocabulary.from_file(tokenizer_file(name))), Tokenizer.from_file(
        tokenizer_file(name)
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@settings(max_examples=200, deadline=None)
@given(st.lists(text_strategy | st.text(), min_size=1, max_size=8))
@example(
    [
        "a" * 100_001,
        "".join(random.Random(0).choices("aaaeeinthos", k=100_000)),
        "!" * 777 + "ab" * 5000,
    ]
)
def test_encode_and_decode_match_reference_tokenizer(name, texts):
    encoder, tokenizer = encoder_and_library(name)
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected
    assert encoder.vocabulary.decode(ids, offsets) == tokenizer.decode_batch(
        expected, skip_special_tokens=False
    )


def test_byte_level_bpe_round_trips_on_spark(spark):
    path = tokenizer_file("byte_bpe_50k.json")
    rows = collect_sorted(
        decode_ids(encode_texts(make_documents_df(spark, EDGE_CASE_TEXTS), path), path)
    )
    assert [row["decoded_text"] for row in rows] == [
        text or "" for text in EDGE_CASE_TEXTS
    ]


def test_null_and_unknown_ids_are_skipped(spark):
    df = spark.createDataFrame(
        [(0, None), (1, [64, None, -3, 999_999, 65])],
        "doc_id long, token_ids array<int>",
    )
    decoded_df = decode_ids(df, tokenizer_file("byte_bpe_50k.json"))
    assert [row["decoded_text"] for row in collect_sorted(decoded_df)] == ["", "ab"]


def test_rejects_unsupported_tokenizer_options(tmp_path):
    config = json.loads(Path(tokenizer_file()).read_text(encoding="utf-8")) | {
        "normalizer": {"type": "NFKC"}
    }
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="normalizer"):
        Vocabulary.from_file(tmp_path / "other.json")


def test_round_trip_job_digests_match_reference_tokenizer(spark, small_data):
    _, tokenizer = encoder_and_library("word_bpe_49k.json")
    actual = collect_sorted(jobs.token_round_trip(spark, small_data))
    for doc, row in zip(
        collect_sorted(jobs.documents(spark, small_data)), actual, strict=True
    ):
        ids = tokenizer.encode(doc["text"], add_special_tokens=False).ids
        hash_inputs = (
            " ".join(map(str, ids)),
            tokenizer.decode(ids, skip_special_tokens=False),
        )
        assert list(row.values()) == [
            doc["doc_id"],
            len(ids),
            *[hashlib.sha256(s.encode()).hexdigest() for s in hash_inputs],
        ]
