from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql.functions import avg, coalesce, col, lit

from pricewright.llm import jobs
from pricewright.llm.decision_list import DecisionList, learn_decision_list
from pricewright.llm.quality_rules import apply_quality_rules, learn_quality_rules
from tests.llm.building import (
    collect_sorted,
    generate_text,
    generate_texts_with_duplicates,
    make_documents_df,
    words_of,
)


def count_by_brute_force(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    }


def test_counts_match_brute_force(spark):
    boundary_text = "a b c d e " * 2 + " ".join(map(str, range(40)))
    texts = [
        *generate_texts_with_duplicates(),
        "a\na\r\n a\n \n \na\n\n",
        "<b> 5% & #1 *$|",
        boundary_text,
        boundary_text[:-3],
    ]
    for text, row in zip(
        texts,
        collect_sorted(
            apply_quality_rules(make_documents_df(spark, texts), DecisionList())
        ),
        strict=True,
    ):
        assert row.items() >= count_by_brute_force(text).items()
        assert row["kept"] != row["base_failed"]


def test_decision_list_recovers_rules_from_noisy_labels_and_spark_matches_numpy(spark):
    rng = np.random.default_rng(0)
    features = {name: rng.random(4000) for name in ("x", "y", "z", "idle")}
    true_labels = (features["x"] > 0.7) & (features["y"] <= 0.5) | (features["z"] > 0.9)
    model = learn_decision_list(features, true_labels ^ (rng.random(4000) < 0.03))
    first_match = np.select(
        [rule.holds(features) for rule in model.rules], list(map(str, model.rules)), ""
    )
    assert np.mean((first_match != "") == true_labels) > 0.99
    assert sum(len(rule.conditions) for rule in model.rules) <= 8
    df = spark.createDataFrame(pd.DataFrame({**features, "first": first_match}))
    first_match_expr = model.first_match({name: col(name) for name in features})
    assert df.where(coalesce(first_match_expr, lit("")) != col("first")).isEmpty()


def test_training_ignores_invalid_labels_and_limits_sample_size(spark):
    rng = random.Random(0)
    texts = [
        (
            generate_text(rng, 60).replace(" ", "### ")
            if doc_id % 4 == 0
            else generate_text(rng, 60)
        )
        for doc_id in range(200)
    ]
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(200)]
    labels += [*labels[:50], (None, 0), (1, None), (2, 0), (999, 0)]
    docs = make_documents_df(spark, texts)
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    model = learn_quality_rules(docs.union(docs), labels, max_examples=60)
    assert len(model.rules) == 1 and model.rules[0].n_covered < 30
    assert [
        row["kept"] for row in collect_sorted(apply_quality_rules(docs, model))
    ] == [n % 4 > 0 for n in range(200)]
    assert learn_quality_rules(docs, labels.where("quality = 1")) == DecisionList()


def test_rules_generalise_to_held_out_labels(spark, medium_data):
    docs = jobs.documents(spark, medium_data)
    labels = spark.read.parquet(f"{medium_data}/labels.parquet")
    predictions_df = apply_quality_rules(
        docs, learn_quality_rules(docs, labels.where(~jobs.is_held_out()))
    )
    held_out_df = predictions_df.where(jobs.is_held_out() & ~col("base_failed")).join(
        labels, "doc_id"
    )
    pass_rates = dict(
        held_out_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.15
