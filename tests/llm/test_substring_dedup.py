from __future__ import annotations

import random
from collections import Counter

import pytest

from pricewright.llm import definitions, jobs
from pricewright.llm.substring_dedup import find_longest_repeats, remove_repeated_words
from tests.comparing import assert_same_rows
from tests.llm.building import (
    run_duckdb_query,
    collect_sorted,
    generate_text,
    generate_texts_with_duplicates,
    make_documents_df,
    words_of,
)


def deduplicate_words_by_brute_force(texts, length):
    seen = set()
    for words in map(words_of, texts):
        removed_indices = set()
        for start in range(len(words) - length + 1):
            ngram = tuple(words[start : start + length])
            if ngram in seen:
                removed_indices.update(range(start, start + length))
            seen.add(ngram)
        yield [word for i, word in enumerate(words) if i not in removed_indices], len(
            words
        ), len(removed_indices)


@pytest.mark.parametrize("min_words", [20, 13, 3])
def test_word_deduplication_matches_brute_force(spark, min_words):
    texts = generate_texts_with_duplicates()
    rows = collect_sorted(
        remove_repeated_words(make_documents_df(spark, texts, first_id=-50), min_words)
    )
    actual = [(words_of(row["text"]), row["n_words"], row["n_removed"]) for row in rows]
    assert actual == list(deduplicate_words_by_brute_force(texts, min_words))
    assert all(
        row["text"] == text for row, text in zip(rows, texts) if not row["n_removed"]
    )


def test_preserves_line_breaks_and_repeats_below_min_length(spark):
    passage = [f"w{i}" for i in range(20)]
    texts = [
        " ".join(passage),
        " ".join(passage[:19]),
        "first line " + "\t".join(passage) + "\nsecond  line\n",
    ]
    rows = collect_sorted(remove_repeated_words(make_documents_df(spark, texts)))
    assert [row["text"] for row in rows] == [*texts[:2], "first line\nsecond  line\n"]
    assert rows[2]["removed_spans"] == [{"start": 2, "end": 22}]


def test_ngram_length_doubles_until_no_repeats_remain(spark):
    rng = random.Random(1)
    base = words_of(generate_text(rng, 90))
    texts = [
        " ".join(base),
        " ".join(base[3:48]),
        " ".join(base[:11]),
        generate_text(rng, 50),
        None,
    ]
    expected = [0] * len(texts)
    for length in (5, 10, 20, 40, 80):
        ngrams_by_doc = [
            [tuple(w[i : i + length]) for i in range(len(w) - length + 1)]
            for w in map(words_of, texts)
        ]
        counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
        expected = [
            length if any(counts[ngram] > 1 for ngram in ngrams) else previous
            for ngrams, previous in zip(ngrams_by_doc, expected)
        ]
    assert [
        row["repeat_words"]
        for row in collect_sorted(find_longest_repeats(make_documents_df(spark, texts)))
    ] == expected


def test_repeated_words_job_matches_reference_sql(spark, small_data):
    expected = run_duckdb_query(
        definitions.REPEATED_WORDS_SQL, documents=jobs.documents(spark, small_data)
    )
    assert_same_rows(jobs.repeated_words(spark, small_data), expected)
