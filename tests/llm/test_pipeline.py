from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.building import apply_random_edits, collect_sorted, generate_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
RNG = random.Random(0)
SHARED_PASSAGE = generate_text(RNG, 60)
CLEAN_DOCS = {
    doc_id: generate_text(RNG, 150 if doc_id else 20_000) for doc_id in range(30)
}
OVERLAPPING_DOCS = {
    30: f"{generate_text(RNG, 100)} ({SHARED_PASSAGE})",
    31: f"{generate_text(RNG, 100)} [{SHARED_PASSAGE}]",
}
DUPLICATE_DOCS = {40: CLEAN_DOCS[1], 41: apply_random_edits(RNG, CLEAN_DOCS[2], 1)}
LOW_QUALITY_DOCS = {50: "too short", 51: "spam " * 50} | {
    n: generate_text(RNG, 80).replace(" ", "$$$ ") for n in range(52, 62)
}
NO_WORD_DOCS = {70: None, 71: "", 72: "1 2 3 4 5 6 7 8 9 10 11 12"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    texts = (
        CLEAN_DOCS | OVERLAPPING_DOCS | DUPLICATE_DOCS | LOW_QUALITY_DOCS | NO_WORD_DOCS
    )
    rows = [
        (n, text, None if n == 5 else "xx", None, text and len(text) or 0)
        for n, text in texts.items()
    ]
    docs = spark.createDataFrame([*rows, rows[3], (None, *rows[4][1:])], SCHEMA)
    docs.withColumns(
        {name: lit("mine") for name in ("kept", "score", "key", "n_removed")}
    ).write.parquet(f"{path}/documents.parquet")
    labels = [
        (doc_id, int(doc_id in CLEAN_DOCS)) for doc_id in (*range(15), *range(52, 58))
    ]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{path}/labels.parquet"
    )
    return str(path)


def test_stages_filter_and_deduplicate_while_preserving_clean_documents(
    spark, folder, tmp_path
):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    input_dtypes, ids_by_stage = docs.dtypes, []
    for name, stage_fn in corpus_pipeline.STAGES[:-1]:
        stage_fn(spark, docs, folder).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.dtypes == input_dtypes
        ids_by_stage.append([row["doc_id"] for row in collect_sorted(docs)])
    retained_ids = [*CLEAN_DOCS, *OVERLAPPING_DOCS]
    assert ids_by_stage == [
        [*sorted([*retained_ids, 3, *DUPLICATE_DOCS, *LOW_QUALITY_DOCS]), None],
        [*sorted([*retained_ids, 3, *DUPLICATE_DOCS]), None],
        retained_ids,
        retained_ids,
    ]
    expected = (
        CLEAN_DOCS
        | OVERLAPPING_DOCS
        | {31: OVERLAPPING_DOCS[31].replace(SHARED_PASSAGE, "")}
    )
    actual = [
        (row["text"], row["n_chars"], row["kept"]) for row in collect_sorted(docs)
    ]
    assert actual == [(text, len(text), "mine") for text in expected.values()]


def test_pipeline_packs_retained_documents(spark, folder):
    assert {
        row["doc_id"] for row in collect_sorted(corpus_pipeline.run(spark, folder))
    } == {*CLEAN_DOCS, *OVERLAPPING_DOCS}


@pytest.mark.parametrize("stage", range(len(corpus_pipeline.STAGES)))
def test_stage_handles_empty_input_and_all_null_rows(spark, folder, stage):
    _, stage_fn = corpus_pipeline.STAGES[stage]
    nulls_df = spark.createDataFrame([(None,) * 5] * 2, SCHEMA)
    assert stage_fn(spark, nulls_df.limit(0), folder).collect() == []
    assert len(stage_fn(spark, nulls_df, folder).collect()) == (0 if stage < 2 else 2)
