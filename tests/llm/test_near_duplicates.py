from __future__ import annotations

import math
import random

import numpy as np
import pytest

from pricewright.llm import definitions, jobs
from pricewright.llm.embedding_dedup import Quantiser, cluster_embeddings
from pricewright.llm.jaccard_join import LshForest, jaccard_join
from pricewright.llm.support.components import connected_components
from tests.comparing import assert_same_rows
from tests.llm.building import (
    run_duckdb_query,
    apply_random_edits,
    collect_sorted,
    generate_text,
    generate_texts_with_duplicates,
    make_documents_df,
    words_of,
)

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def test_connected_components_of_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(100, 160), 60)
    edges = [
        *zip(chain, chain[1:]),
        *[(99, leaf) for leaf in range(30)],
        (7, 7),
        (500, 500),
    ]
    actual = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    assert actual == dict.fromkeys(range(101, 160), 100) | dict.fromkeys(
        [*range(1, 30), 99], 0
    )


@pytest.mark.parametrize("block_shingles", [400_000, 6_000])
def test_jaccard_join_matches_brute_force_regardless_of_block_size(
    spark, block_shingles
):
    rng = random.Random(3)
    base_text = generate_text(rng, 150)
    words = words_of(generate_text(rng, 500))
    near_duplicates = [
        apply_random_edits(rng, base_text, rng.randint(0, 4)) for _ in range(120)
    ]
    overlapping_texts = [
        " ".join(words[start : start + 100])
        for start in rng.sample(range(0, 400, 8), 50)
    ]
    docs = make_documents_df(
        spark, [*generate_texts_with_duplicates(), *near_duplicates, *overlapping_texts]
    )
    actual = jaccard_join(docs, block_shingles=block_shingles).select(
        "doc_id", "class_id", "n_links", "kept"
    )
    assert_same_rows(
        actual, run_duckdb_query(definitions.SIMILAR_DOCUMENTS_SQL, documents=docs)
    )


def test_links_pairs_at_jaccard_threshold_but_not_below(spark):
    def make_text(pair_id, n_shingles):
        return " ".join(f"{pair_id}-{i}" for i in range(n_shingles + 4))

    texts = [
        make_text(pair_id, n_shingles)
        for pair_id in range(400)
        for n_shingles in (100, 80 - pair_id % 2)
    ]
    assert [
        row["n_links"]
        for row in collect_sorted(jaccard_join(make_documents_df(spark, texts)))
    ] == [1, 1, 0, 0] * 200


def test_higher_recall_or_lower_threshold_requires_shorter_lsh_prefixes():
    assert (
        LshForest(recall=0.9).depths[0]
        > LshForest().depths[0]
        > LshForest(threshold=0.6).depths[0]
    )
    with pytest.raises(ValueError, match="recall"):
        LshForest(n_trees=2)


def test_similar_documents_job_matches_reference_sql(spark, small_data):
    expected = run_duckdb_query(
        definitions.SIMILAR_DOCUMENTS_SQL, documents=jobs.documents(spark, small_data)
    )
    assert_same_rows(jobs.similar_documents(spark, small_data), expected)


def make_vector_with_cosine(rng, vector, cosine):
    """Generate a vector of random magnitude with the given cosine similarity to ``vector``."""
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= orthogonal @ unit * unit
    return rng.uniform(0.1, 10) * (
        cosine * unit
        + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(orthogonal)
    )


def test_quantised_cosine_estimates_are_unbiased_with_expected_variance():
    rng = np.random.default_rng(0)
    base = rng.standard_normal(32)
    unit_vectors = np.stack(
        [
            vector / np.linalg.norm(vector)
            for vector in (base, make_vector_with_cosine(rng, base, 0.9))
        ]
    )
    z_scores = []
    for quantiser in (Quantiser(min_bits=64, seed=seed) for seed in range(400)):
        (left, a), (right, b) = (
            quantiser.decode(*quantiser.encode(unit_vectors), 32, index)
            for index in (0, 1)
        )
        z_scores.append(
            (left[0] @ right[1] - 0.9)
            / math.sqrt((0.19 * (a[0] + b[1]) + a[0] * b[1]) / 31)
        )
    assert abs(np.mean(z_scores)) < 0.15 and 0.85 < np.std(z_scores) < 1.15


@pytest.mark.parametrize("cell_rows", [512, 40])
def test_embedding_clusters_match_brute_force_regardless_of_cell_size(spark, cell_rows):
    rng = np.random.default_rng(1)
    vectors = list(rng.standard_normal((400, 64)))
    vectors += [
        make_vector_with_cosine(rng, vectors[index], 0.9 + (-1) ** index * 1e-7)
        for index in range(300)
    ]
    vectors += [
        make_vector_with_cosine(rng, vectors[0], rng.uniform(0.93, 1))
        for _ in range(250)
    ] + [vectors[1]] * 100
    for _ in range(40):
        vectors.append(make_vector_with_cosine(rng, vectors[-1], 0.92))
    edge_cases = [
        None,
        [],
        [0.0] * 64,
        [None, *[1.0] * 63],
        [math.nan] * 64,
        [math.inf, *[1.0] * 63],
        [1.0, 2.0],
        [3.0],
    ]
    embeddings = (
        [vector.tolist() for vector in vectors]
        + edge_cases
        + edge_cases
        + [[1.1, 2.0], [-3.0], [5.0]]
    )
    df = spark.createDataFrame(
        zip(rng.permutation(len(embeddings)).tolist(), embeddings), VECTOR_SCHEMA
    )
    actual = cluster_embeddings(df, cell_rows=cell_rows).drop("embedding")
    assert_same_rows(
        actual, run_duckdb_query(definitions.SIMILAR_EMBEDDINGS_SQL, embeddings=df)
    )


def test_extreme_vector_magnitudes_do_not_overflow_or_underflow(spark):
    df = spark.createDataFrame(
        [(0, [1e300, 2e300]), (1, [1e-300, 2.1e-300]), (2, [-1e300, 0.0])],
        VECTOR_SCHEMA,
    )
    assert [
        row["component_id"] for row in collect_sorted(cluster_embeddings(df), "vec_id")
    ] == [0, 0, 2]


def test_similar_embeddings_job_matches_reference_sql(spark, small_data):
    df = spark.read.parquet(f"{small_data}/embeddings.parquet")
    expected = run_duckdb_query(definitions.SIMILAR_EMBEDDINGS_SQL, embeddings=df)
    assert_same_rows(jobs.similar_embeddings(spark, small_data), expected)
