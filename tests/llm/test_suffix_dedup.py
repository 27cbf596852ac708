from __future__ import annotations

import hashlib
import os
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricewright.llm import jobs
from pricewright.llm.suffix_array import build_lcp_array, build_suffix_array
from pricewright.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.building import (
    collect_sorted,
    generate_texts_with_duplicates,
    make_documents_df,
)


def deduplicate_bytes_by_brute_force(texts, length):
    seen = set()
    for text in texts:
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removal_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", removal_mask)
        ]
        yield bytes(
            byte for byte, removed in zip(data, removal_mask) if not removed
        ), spans, len(data), sum(removal_mask)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 97, 98, 255]), min_size=1, max_size=120).map(bytes),
    st.integers(1, 130),
)
def test_two_stage_sorting_orders_all_suffixes(content, depth):
    data = np.frombuffer(content, np.uint8)
    suffixes = build_suffix_array(data, depth)
    assert sorted(suffixes) == list(range(len(content)))
    prefixes = [content[start : start + depth] for start in suffixes]
    padded = [prefix.ljust(depth, b"\0") for prefix in prefixes]
    assert padded == sorted(padded)
    expected = [
        0,
        *[len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])],
    ]
    assert build_lcp_array(data, suffixes, depth).tolist() == expected


@pytest.mark.parametrize(
    ("min_bytes", "max_anchor_bytes"), [(100, 1 << 20), (100, 400), (17, 1 << 20)]
)
def test_byte_deduplication_matches_brute_force_including_skewed_anchors(
    spark, min_bytes, max_anchor_bytes
):
    texts = [
        *generate_texts_with_duplicates(),
        "\0" * 150,
        "x" + "\0" * 120,
        "q" * 101,
        "periodic only here " * 8,
    ]
    docs = make_documents_df(spark, texts, first_id=-50)
    rows = collect_sorted(
        remove_repeated_bytes(docs, min_bytes, max_anchor_bytes=max_anchor_bytes)
    )
    actual = [
        (row["kept_bytes"], row["removed_spans"], row["n_bytes"], row["n_removed"])
        for row in rows
    ]
    assert actual == list(deduplicate_bytes_by_brute_force(texts, min_bytes))
    assert all(
        row["text"] == text for row, text in zip(rows, texts) if not row["n_removed"]
    )


def test_respects_document_boundaries_and_drops_partial_utf8_characters_from_text(
    spark,
):
    passage = "".join(f"{i:04d}" for i in range(25))
    texts = [
        passage + "é",
        passage[:50],
        passage[50:],
        passage[:99],
        "a" + passage + "è!",
    ]
    rows = collect_sorted(remove_repeated_bytes(make_documents_df(spark, texts)))
    assert [row["text"] for row in rows] == [*texts[:4], "a!"]
    assert rows[4]["kept_bytes"] == b"a\xa8!"


def test_repeated_bytes_job_digests_match_brute_force(spark, small_data):
    texts = [row["text"] for row in collect_sorted(jobs.documents(spark, small_data))]
    deduplicated = deduplicate_bytes_by_brute_force(texts, 100)
    expected = [
        (n_bytes, n_removed, len(spans), hashlib.sha256(kept_bytes).hexdigest())
        for kept_bytes, spans, n_bytes, n_removed in deduplicated
    ]
    assert [
        tuple(row.values())[1:]
        for row in collect_sorted(jobs.repeated_bytes(spark, small_data))
    ] == expected
