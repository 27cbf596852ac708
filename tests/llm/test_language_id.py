from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col, when

from pricewright.llm import jobs
from pricewright.llm.language_id import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from tests.llm.building import collect_sorted, generate_text, make_documents_df

ALPHABETS = {"aa": "aeioukt", "bb": "aeiçñlmr", "cc": "жзиклмн"}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (generate_text(rng, 200, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for _ in range(10)
    ]
    invalid_rows = [(None, "dd"), ("123", "ee"), ("words without a label", None)]
    return train_language_model(
        spark.createDataFrame(rows + invalid_rows, "text string, lang string")
    )


def test_classifies_unseen_texts_and_marks_non_alphabetic_texts_undetermined(
    spark, model
):
    rng = random.Random(1)
    texts = [
        *[generate_text(rng, 12, alphabet) for alphabet in ALPHABETS.values()],
        None,
        "",
        "12 !! 😀 ́",
    ]
    rows = collect_sorted(identify_languages(make_documents_df(spark, texts), model))
    assert model.languages == ("aa", "bb", "cc")
    assert [row["lang_pred"] for row in rows] == ["aa", "bb", "cc", "und", "und", "und"]
    assert [row["score"] for row in rows] == pytest.approx([1, 1, 1, 0, 0, 0])
    assert [
        row["doc_id"]
        for row in collect_sorted(
            filter_by_language(make_documents_df(spark, texts), model, ["aa", "cc"])
        )
    ] == [0, 2]


def test_classifies_long_text_without_truncation(spark, model):
    rng = random.Random(2)
    text = f"{generate_text(rng, 30_000, ALPHABETS['aa'])} {generate_text(rng, 90_000, ALPHABETS['cc'])}"
    assert (
        identify_languages(make_documents_df(spark, [text]), model).first().lang_pred
        == "cc"
    )


def test_scores_are_naive_bayes_posteriors_and_ties_resolve_to_first_language(spark):
    examples = {"xx": "aab", "yy": "abb"}
    docs = spark.createDataFrame(examples.items(), "lang string, text string")
    rows = collect_sorted(
        identify_languages(
            make_documents_df(spark, ["bb", "ab"]),
            train_language_model(docs, max_order=1),
        )
    )
    likelihoods = [
        math.prod(Counter(f" {text} ")[char] + 0.1 for char in " bb ")
        for text in examples.values()
    ]
    assert (rows[0]["lang_pred"], rows[0]["score"]) == (
        "yy",
        pytest.approx(likelihoods[1] / sum(likelihoods), 1e-4),
    )
    assert (rows[1]["lang_pred"], rows[1]["score"]) == ("xx", pytest.approx(0.5, 1e-4))


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    empty_model = train_language_model(
        spark.createDataFrame([], "text string, lang string")
    )
    assert tuple(
        identify_languages(make_documents_df(spark, ["words"]), empty_model).first()
    )[2:] == ("und", 0)


def test_held_out_accuracy_does_not_depend_on_held_out_labels(
    spark, medium_data, tmp_path
):
    docs = jobs.documents(spark, medium_data)
    masked_df = docs.withColumn(
        "lang", when(jobs.is_held_out(), "zz").otherwise(col("lang"))
    )
    masked_df.write.parquet(f"{tmp_path}/documents.parquet")
    held_out_df = (
        jobs.document_languages(spark, str(tmp_path))
        .where("held_out")
        .join(docs, "doc_id")
    )
    assert (
        held_out_df.agg(avg((col("lang") == col("lang_pred")).cast("int"))).first()[0]
        > 0.98
    )
