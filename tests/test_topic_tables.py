"""Topic tables equal one scoring of all latest versions, whatever the batches, repeats and stops. Reviews are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from topicmill.functions.hashing import TRAIN
from topicmill.operators import corpus as C
from topicmill.operators import lda as L
from topicmill.plans import topic_tables as T
from topicmill.plans.ingest import latest_per_id
from topicmill.session import fresh_path
from topicmill.sources import fs
from topicmill.sources.lexicon import Lexicon
from topicmill.sources.reviews import REVIEW_SCHEMA

TEXTS = ["pizza table pizza waiter", "hotel room hotel pool", "pizza hotel", "room table", "xyzzy", ""]


def review(number: int, business: int, day: int, text: str | None):
    when = dt.datetime(2020, 1, 1) + dt.timedelta(days=day)
    return (f"r{number}", "u", f"b{business}", 3, 0, 0, 0, text, when, when)


BATCHES = [
    [review(i, i % 5, i % 7, TEXTS[i % 6]) for i in range(40)],
    # edits, one of them moves the latest review of its business away; a repeat; an older version; a new business
    [review(6, 1, 20, TEXTS[0]), review(8, 9, 21, TEXTS[1]), review(12, 2, 5, TEXTS[0]), review(13, 3, 0, TEXTS[1]), review(99, 9, 22, None)],
    [review(8, 3, 30, TEXTS[1]), review(6, 1, 31, "xyzzy"), review(100, 8, 2, TEXTS[2]), (None, *review(1, 1, 90, TEXTS[0])[1:])],
    [review(100, 7, 40, TEXTS[3])],
]


@pytest.fixture(scope="module")
def tm(spark):
    docs = spark.createDataFrame([(str(i), t.split(), TRAIN) for i, t in enumerate(TEXTS[:4] * 5)], "review_id string, terms array<string>, split string")
    vocabulary = C.Vocabulary.collect(C.vocabulary_frame(docs))
    return L.fit_topics(C.vectorize(docs, vocabulary), vocabulary, L.ONLINE, k=3, iterations=5)


def expected(spark, tm, batches) -> dict:
    rows = spark.createDataFrame([r for b in batches for r in b], REVIEW_SCHEMA)
    found = {}
    for r in T.with_mixture(tm, latest_per_id(rows), Lexicon.empty()).where("mixture is not null").collect():
        found.setdefault(r["business_id"], []).append((r["loaded_at"], r["mixture"]))
    return {b: (len(v), max(v)[0], [sum(m[i] for _, m in v) / len(v) for i in range(3)]) for b, v in found.items()}


def same(spark, path, wanted) -> None:
    found = {r["business_id"]: r for r in T.business_topics(spark, path).collect()}
    assert set(found) == set(wanted)
    for business, (n, last, share) in wanted.items():
        assert (found[business]["reviews"], found[business]["last_loaded_at"]) == (n, last)
        assert found[business]["topic_share"] == pytest.approx(share, abs=1e-9)


def test_batches_repeats_and_moves(spark, tm):
    path = fresh_path(spark, "topic-tables-test")
    T.create_topic_tables(tm, path)
    for i, batch in enumerate(BATCHES):
        rows = spark.createDataFrame(batch, REVIEW_SCHEMA)
        assert T.refresh_topic_tables(rows, Lexicon.empty(), path) > 0
        same(spark, path, expected(spark, tm, BATCHES[: i + 1]))
        assert T.refresh_topic_tables(rows, Lexicon.empty(), path) == 0
    assert T.refresh_topic_tables(spark.createDataFrame(BATCHES[0], REVIEW_SCHEMA), Lexicon.empty(), path) == 0
    same(spark, path, expected(spark, tm, BATCHES))
    assert T.review_topics(spark, path).agg(F.count("*"), F.countDistinct("review_id")).first()[:] == (42, 42)


@pytest.mark.parametrize("stop", ["replace_rows", "_moved_totals"])
def test_a_stopped_batch_is_finished_later(spark, tm, monkeypatch, stop):
    path = fresh_path(spark, "topic-tables-test")
    T.create_topic_tables(tm, path)
    first, second = (spark.createDataFrame(b, REVIEW_SCHEMA) for b in BATCHES[:2])
    T.refresh_topic_tables(first, Lexicon.empty(), path)

    def stopped(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(T, stop, stopped)
        T.refresh_topic_tables(second, Lexicon.empty(), path)
    assert T.refresh_topic_tables(second, Lexicon.empty(), path) == 0
    same(spark, path, expected(spark, tm, BATCHES[:2]))
    assert not fs.list_names(spark, f"{path}/changes")
