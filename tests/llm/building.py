"""Builders for small synthetic corpora with duplicates, shared passages and edge cases."""

from __future__ import annotations

import os
import random
import re

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "12 34 !!",
    "no\xa0break inside a\x1cword\x00 here",
    "Ελληνικά ΣΑΣ 漢字かな 😀😀 é İstanbul",
    "la " * 700,
    "z" * 3000,
    "é" * 400,
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghilmnoprstué"
) -> str:
    words = (
        "".join(rng.choices(alphabet, k=rng.randint(1, 9))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n", "  "]) for word in words
    ).strip()


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = words_of(text)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
    return " ".join(words)


def generate_texts_with_duplicates(seed: int = 0) -> list[str | None]:
    """Generate originals, exact and near duplicates, edge cases and a very long text. A third share one passage."""
    rng = random.Random(seed)
    originals = [generate_text(rng, rng.randint(5, 200)) for _ in range(40)]
    passage = generate_text(rng, 55)
    texts = [
        *originals,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *originals[:8],
        *[originals[0]] * 15,
    ]
    texts += [
        apply_random_edits(rng, rng.choice(originals[:10]), rng.randint(1, 6))
        for _ in range(60)
    ]
    texts += [
        f"{generate_text(rng, rng.randint(0, 30))} {passage} {generate_text(rng, rng.randint(0, 30))}"
        for _ in range(70)
    ]
    texts += [f"{passage} {passage}", f"{generate_text(rng, 30_000)} {originals[3]}"]
    rng.shuffle(texts)
    return texts


def make_documents_df(
    spark: SparkSession, texts: list[str | None], first_id: int = 0
) -> DataFrame:
    """Build a DataFrame of texts with sequential ids, stored in reverse order across three partitions."""
    rows = list(enumerate(texts, first_id))[::-1]
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(
        3, "doc_id"
    )


def collect_sorted(df: DataFrame, sort_key: str = "doc_id") -> list[dict]:
    return df.toArrow().sort_by(sort_key).to_pylist()


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def run_duckdb_query(query: str, **tables: DataFrame) -> pa.Table:
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        return pa.table(connection.sql(query))
