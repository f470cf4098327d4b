"""The corpus pipeline, stage by stage and as a whole, with odd rows and columns named like helpers."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from topicmill.llm.corpus import read_table
from topicmill.llm.credentials import MASK
from topicmill.llm.pieces import MODEL_FILE, PieceModel, with_text
from topicmill.session import fresh_path

CLASHING = ("end", "whole", "rest", "language", "domain", "origin", "tokens", "epoch", "fingerprint", "runs", "quality")
SECRET = "AKIA" + "Z9Y8X7W6V5U4T3S2"  # made up for the test


@pytest.fixture(scope="module")
def docs(spark, sf0001):
    given = read_table(spark, sf0001, "documents")
    odd = spark.createDataFrame(
        [(900_001, None), (900_002, ""), (900_003, f"The key {SECRET} opens it."), (None, "A text without an id."), (900_004, "same id one two three"),
         (900_004, "another text under the same id"), (900_005, "copied words stand here twice"), (900_006, "copied words stand here twice")],
        "doc_id long, text string")
    odd = odd.withColumns({"lang": F.lit(None).cast("string"), "source": F.lit("web"), "n_chars": F.length("text").cast("long")})
    both = given.unionByName(odd.select(given.columns)).unionByName(given.limit(3))
    return both.withColumns({c: F.concat(F.lit(c), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) for c in CLASHING}).cache()


def kept_whole(found, docs) -> None:
    """Columns are those of ``docs``, and each helper-named one still has its row's own value."""
    assert found.columns == docs.columns
    for c in CLASHING:
        assert found.where(F.col(c) != F.concat(F.lit(c), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))).isEmpty()


def test_quality_keeps_good_documents(spark, docs, sf0001):
    found = pipeline.keep_good(spark, docs, sf0001)
    kept_whole(found, docs)
    labels = read_table(spark, sf0001, "labels").where("quality is not null").join(docs.select("doc_id").distinct(), "doc_id")
    labels = labels.withColumnRenamed("quality", "good").join(found.select("doc_id", F.lit(1).alias("kept")).distinct(), "doc_id", "left")
    shares = {r["good"]: r["share"] for r in labels.groupBy("good").agg(F.avg(F.coalesce("kept", F.lit(0))).alias("share")).collect()}
    assert shares[1] > 0.95 and shares[0] < 0.2


def test_one_of_each_group_stays(spark, docs, sf0001):
    found = pipeline.keep_one_of_each_group(spark, docs, sf0001)
    kept_whole(found, docs)
    ids = [r["doc_id"] for r in found.collect()]
    assert ids.count(900_004) == 2 and ids.count(None) == 1 and 900_005 in ids and 900_006 not in ids
    named = found.where("doc_id is not null and text <> ''")
    assert named.count() == named.select("text").distinct().count()


def test_secrets_are_masked(spark, docs, sf0001):
    found = pipeline.mask_secrets(spark, docs, sf0001)
    kept_whole(found, docs)
    rows = {r["doc_id"]: r for r in found.where("doc_id > 900000").collect()}
    assert found.count() == docs.count() and rows[900_001]["text"] is None
    assert rows[900_003]["text"] == f"The key {MASK} opens it." and rows[900_003]["n_chars"] == len(rows[900_003]["text"])


def test_mixture_keeps_rows_as_they_are(spark, docs, sf0001):
    found = pipeline.mix(spark, docs, sf0001)
    kept_whole(found, docs)
    assert found.join(docs, docs.columns, "left_anti").where("lang is not null").isEmpty()
    assert 0 < found.count() < 4 * docs.count()


def test_encoding_round_trip(spark, docs, sf0001):
    texts = docs.where("text is not null").select("doc_id", "text")
    model = PieceModel.load(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    back = with_text(pipeline.encode(spark, docs, sf0001).where("doc_id is not null"), model)
    assert back.select("doc_id", "text").join(texts, ["doc_id", "text"], "left_anti").where("text <> ''").isEmpty()


def test_run(spark, docs, sf0001):
    folder = fresh_path(spark, "pipeline-test")
    docs.write.parquet(f"{folder}/documents.parquet")
    read_table(spark, sf0001, "labels").write.parquet(f"{folder}/labels.parquet")
    found = pipeline.run(spark, folder)
    assert [name for name, _ in pipeline.STAGES] == ["quality", "near_duplicates", "secrets", "mixture", "pieces"]
    assert found.count() > 50 and found.join(docs.where("doc_id is not null"), "doc_id", "left_anti").where("doc_id is not null").isEmpty()
    docs.limit(0).write.parquet(f"{folder}/none/documents.parquet")
    read_table(spark, sf0001, "labels").write.parquet(f"{folder}/none/labels.parquet")
    assert pipeline.run(spark, f"{folder}/none").isEmpty()
