"""Ingest quarantines unusable rows and drops copies; upserts keep the latest row per id."""

from __future__ import annotations

import datetime as dt

import pytest

from topicmill.plans import ingest as I
from topicmill.sources.reviews import REVIEW_SCHEMA

T0 = dt.datetime(2020, 6, 1, 12, 0, 0)


def rows(spark, data):
    full = [(rid, "u1", "b1", stars, 0, 0, 0, text, T0, T0 + dt.timedelta(hours=h)) for rid, stars, text, h in data]
    return spark.createDataFrame(full, REVIEW_SCHEMA)


def test_ingest_quarantine_and_copies(spark):
    df = rows(spark, [("a", 5, "  good pizza \n", 1), ("a", 5, "good pizza", 1), (None, 4, "x", 1),
                      ("  ", 4, "x", 1), ("b", 3, None, 1), ("c", 3, "   ", 1), ("d", 2, "edit one", 1),
                      ("d", 2, "edit one UPDATE: more", 2)])
    clean, quarantine = I.split_feed(df)
    assert sorted((r["review_id"], r["text"]) for r in clean.collect()) == [
        ("a", "good pizza"), ("d", "edit one"), ("d", "edit one UPDATE: more")]
    assert sorted(((r["review_id"], r["reason"]) for r in quarantine.collect()), key=str) == sorted(
        [(None, "no_id"), ("  ", "no_id"), ("b", "no_text"), ("c", "no_text")], key=str)


@pytest.mark.parametrize("buckets", [1, 4])
def test_upsert_merges_in_place_and_repeats_as_no_op(spark, tmp_path, buckets):
    base = rows(spark, [("a", 5, "old", 1), ("b", 4, "keep", 1), ("a", 5, "older", 0)])
    batch = rows(spark, [("a", 1, "new", 5), ("c", 3, "insert", 5), ("b", 4, "stale", 0), (None, 1, "x", 9)])
    path = str(tmp_path / "table")
    I.write_review_table(I.latest_per_id(base), path, buckets)
    assert I.merge_reviews(spark, batch, path) == 2
    got = {r["review_id"]: r["text"] for r in I.read_review_table(spark, path).collect()}
    assert got == {"a": "new", "b": "keep", "c": "insert"}
    files = sorted(p.name for p in tmp_path.joinpath("table").rglob("*.parquet"))
    assert I.merge_reviews(spark, batch, path) == 0
    assert sorted(p.name for p in tmp_path.joinpath("table").rglob("*.parquet")) == files


def test_upsert_into_an_empty_table_and_between_tied_versions(spark, tmp_path):
    path = str(tmp_path / "table")
    I.write_review_table(rows(spark, []), path, 2)
    assert I.merge_reviews(spark, rows(spark, [("a", 3, "x", 1)]), path) == 1
    assert I.merge_reviews(spark, rows(spark, [("a", 4, "tied", 1), ("a", None, "tied", 1)]), path) == 1
    assert [(r["stars"], r["text"]) for r in I.read_review_table(spark, path).collect()] == [(4, "tied")]


def test_upsert_equals_latest_per_id(spark, sf001, tmp_path):
    from pyspark.sql import functions as F
    from topicmill.sources.tables import Tables

    reviews = Tables(spark, sf001).reviews()
    got = I.review_upsert(spark, sf001, table_dir=str(tmp_path / "t"))
    want = I.latest_per_id(reviews)
    assert got.count() == want.count() == reviews.where(F.col("review_id").isNotNull()).select("review_id").distinct().count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0
