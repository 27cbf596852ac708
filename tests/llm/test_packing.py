from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from pricewright.llm import jobs
from pricewright.llm.packing import OpenSequences, pack_documents
from tests.llm.building import (
    collect_sorted,
    generate_texts_with_duplicates,
    make_documents_df,
    tokenizer_file,
)


def test_chunk_placement_minimises_sum_of_squares():
    def sum_of_squares(gaps):
        return sum(count**2 for gap, count in Counter(gaps).items() if gap)

    rng, sequences, gaps = random.Random(0), OpenSequences(20), []
    for length in rng.choices(range(1, 21), k=600):
        candidates = [
            [*gaps[:i], gap - length, *gaps[i + 1 :]]
            for i, gap in enumerate(gaps)
            if gap >= length
        ]
        sequence_id, offset = sequences.place(length)
        gaps += [20] * (not candidates)
        assert offset == 20 - gaps[sequence_id]
        gaps[sequence_id] -= length
        assert sum_of_squares(gaps) == min(map(sum_of_squares, candidates or [gaps]))


def validate_and_measure_sequences(chunks, capacity):
    """Assert that each sequence is contiguous and within capacity, then return the sequence lengths."""
    sequence_lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == sequence_lengths[chunk["sequence_id"]]
        sequence_lengths[chunk["sequence_id"]] += chunk["length"]
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


def best_fit_decreasing(lengths, capacity):
    gaps = []
    for length in sorted(lengths, reverse=True):
        best_gap = min((gap for gap in gaps if gap >= length), default=capacity)
        if best_gap < capacity:
            gaps.remove(best_gap)
        gaps.append(best_gap - length)
    return len(gaps)


@pytest.mark.parametrize("documents_per_shard", [10_000, 100])
def test_packed_chunks_reconstruct_every_document(spark, documents_per_shard):
    texts = [*generate_texts_with_duplicates(), "a " * 511, "a " * 512]
    tokenizer = Tokenizer.from_file(tokenizer_file())
    chunks = collect_sorted(
        pack_documents(
            make_documents_df(spark, texts),
            tokenizer_file(),
            1,
            512,
            documents_per_shard,
        ),
        "piece",
    )
    ids = defaultdict(list)
    for chunk in chunks:
        assert chunk["start"] == len(ids[chunk["doc_id"]]) == 512 * chunk["piece"]
        assert len(chunk["token_ids"]) == 4 * chunk["length"] > 0
        ids[chunk["doc_id"]] += np.frombuffer(chunk["token_ids"], "<u4").tolist()
    assert ids == {
        n: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for n, text in enumerate(texts)
    }
    n_shards = math.ceil(len(texts) / documents_per_shard)
    shards = [
        [chunk["length"] for chunk in chunks if chunk["sequence_id"] % n_shards == n]
        for n in range(n_shards)
    ]
    assert len(validate_and_measure_sequences(chunks, 512)) <= sum(
        best_fit_decreasing(lengths, 512) for lengths in shards
    )


def test_packing_job_is_near_optimal_and_checksums_token_ids(spark, small_data):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    chunks = collect_sorted(jobs.packed_sequences(spark, small_data))
    texts = {
        row["doc_id"]: row["text"]
        for row in collect_sorted(jobs.documents(spark, small_data))
    }
    for chunk in chunks:
        ids = np.array(
            [
                *tokenizer.encode(texts[chunk["doc_id"]], add_special_tokens=False).ids,
                1,
            ],
            "<u4",
        )
        assert chunk["ids_crc32"] == zlib.crc32(ids[chunk["start"] :][:4096].tobytes())
    sequence_lengths = validate_and_measure_sequences(chunks, 4096)
    assert len(sequence_lengths) <= math.ceil(sum(sequence_lengths) / 4096) + 1
