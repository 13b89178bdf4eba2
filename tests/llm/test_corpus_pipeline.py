"""Every stage of the corpus preparation on made-up documents, and all of them in a row."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline
from radarline.llm import packing

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _id string"
SYLLABLES = [a + b for a in "kmstrl" for b in "aeiou"]


def text(seed: int, n: int = 60) -> str:
    """Made-up words; texts of different seeds have hardly any in common."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=4)) for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    texts = {i: text(i) for i in range(12)}
    texts[20], texts[21] = texts[3], texts[4] + " more"
    texts[22] = text(22) + "\n" + texts[5]
    texts[23] = text(23, 10) + " " + text(99, 40)
    texts[24], texts[25], texts[26] = None, "12 34", ""
    rows = [(i, t, "aa", "s", len(t or ""), "taken") for i, t in texts.items()]
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows + rows[:1], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("b1", text(99, 40))], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def kept(df) -> set[int]:
    return {r["doc_id"] for r in df.collect()}


@pytest.mark.parametrize("labelled", [True, False])
def test_language_stage_keeps_texts_with_letters(spark, tables, labelled):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    docs = docs if labelled else docs.selectExpr("doc_id", "text", "CAST(NULL AS string) AS lang", "source", "n_chars")
    done = pipeline.keep_known_languages(spark, docs, tables)
    assert kept(done) == kept(docs) - {24, 25, 26} and done.columns == docs.columns


def test_language_stage_scores_each_text_once(spark, tables):
    done = pipeline.keep_known_languages(spark, spark.read.parquet(f"{tables}/documents.parquet"), tables)
    assert done._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def test_benchmark_stage(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    assert kept(docs) - kept(pipeline.remove_benchmark_texts(spark, docs, tables)) == {23}


def test_all_stages(spark, tables, tmp_path):
    plain = str(tmp_path)
    spark.read.parquet(f"{tables}/documents.parquet").drop("_id").write.parquet(f"{plain}/documents.parquet")
    spark.read.parquet(f"{tables}/benchmark.parquet").write.parquet(f"{plain}/benchmark.parquet")
    pieces = pipeline.run(spark, plain).collect()
    # Copies, the repeated line, contaminated and empty texts are gone; all other documents stay.
    assert {p["doc_id"] for p in pieces} == set(range(12)) | {22}
    assert all(0 <= p["offset"] <= packing.LENGTH - p["length"] for p in pieces)


def test_no_documents(spark, tables, tmp_path):
    empty = str(tmp_path)
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{empty}/documents.parquet")
    spark.read.parquet(f"{tables}/benchmark.parquet").write.parquet(f"{empty}/benchmark.parquet")
    assert pipeline.run(spark, empty).count() == 0
