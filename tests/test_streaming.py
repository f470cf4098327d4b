"""Streaming jobs over a small feed built here: results equal the batch answers across a restart."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from topicmill.operators.prepare import with_nouns, with_tokens
from topicmill.sources.lexicon import Lexicon
from topicmill.sources.reviews import REVIEW_COLUMNS, REVIEW_SCHEMA
from topicmill.streaming import feed as S

T0 = dt.datetime(2021, 3, 1, 8, 0, 0)


def feed_rows(start: int, n: int):
    """Made-up review records; every fifth is delivered twice and every seventh is written late."""
    out = []
    for i in range(start, start + n):
        written = T0 - dt.timedelta(days=200 if i % 7 == 0 else 0, hours=i)
        loaded = T0 + dt.timedelta(minutes=10 * i)
        text = None if i % 11 == 0 else f"pizza table hotel review{i % 4} quickly walked"
        row = (f"r{i}", "u1", "b1", 1 + i % 5, 0, 0, 0, text, written if i % 13 else None, loaded)
        out.append(row)
        if i % 5 == 0:
            out.append(row)
    return out


def land(spark, path, rows):
    spark.createDataFrame(rows, REVIEW_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def lexicon(spark):
    return Lexicon.load(spark.createDataFrame([("table", "NN"), ("hotel", "NN")], "word string, tag string"))


def test_dedup_stream_survives_restart(spark, tmp_path):
    src, out, ck = (str(tmp_path / x) for x in ("feed", "out", "ck"))
    first, second = feed_rows(0, 20), feed_rows(20, 25)
    land(spark, src, first)
    S.dedup_stream(spark, src, out, ck)
    land(spark, src, second)
    got = S.dedup_stream(spark, src, out, ck)
    S.dedup_stream(spark, src, out, ck)
    want = spark.createDataFrame(first + second, REVIEW_SCHEMA).distinct()
    assert got.count() == want.count() == 45
    assert got.exceptAll(want.select(*REVIEW_COLUMNS)).count() == 0


def test_dedup_keeps_late_records_in_any_order(spark, tmp_path):
    rows = [(*r[:9], r[9] + dt.timedelta(days=40 * (i % 4))) for i, r in enumerate(feed_rows(0, 40))]
    want = spark.createDataFrame(rows, REVIEW_SCHEMA).distinct()
    for order in (sorted(rows, key=lambda r: r[9]), sorted(rows, key=lambda r: r[9], reverse=True), rows[::3] + rows[1::3] + rows[2::3] + rows[:9]):
        folder = tmp_path / str(len(list(tmp_path.iterdir())))
        src, out, ck = (str(folder / x) for x in ("feed", "out", "ck"))
        for part in (order[:15], order[15:30], order[30:]):
            land(spark, src, part)
            got = S.dedup_stream(spark, src, out, ck)
        assert got.count() == want.count() and got.exceptAll(want.select(*REVIEW_COLUMNS)).isEmpty()


def test_prepare_stream_equals_batch(spark, tmp_path):
    src, out, ck = (str(tmp_path / x) for x in ("feed", "out", "ck"))
    lex = lexicon(spark)
    rows = feed_rows(0, 30)
    land(spark, src, rows[:15])
    S.prepare_stream(spark, src, lex, out, ck)
    land(spark, src, rows[15:])
    got = S.prepare_stream(spark, src, lex, out, ck)
    batch = with_nouns(with_tokens(spark.createDataFrame(rows, REVIEW_SCHEMA), "text"), lex, out_col="nouns")
    want = batch.select("review_id", "loaded_at", "tokens", "nouns")
    assert got.count() == len(rows)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_daily_counts_equal_batch(spark, tmp_path):
    src, out, ck = (str(tmp_path / x) for x in ("feed", "out", "ck"))
    lex = lexicon(spark)
    rows = feed_rows(0, 40)
    land(spark, src, rows[:20])
    S.daily_term_counts_stream(spark, src, lex, out, ck)
    land(spark, src, rows[20:])
    got = S.daily_term_counts_stream(spark, src, lex, out, ck)
    df = with_nouns(with_tokens(spark.createDataFrame(rows, REVIEW_SCHEMA), "text"), lex, out_col="nouns")
    want = (df.where(F.col("date").isNotNull())
            .select(F.to_date("date").alias("day"), F.explode(F.filter("nouns", lambda t: t != "na")).alias("term"))
            .groupBy("day", "term").agg(F.count("*").alias("term_count")))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_topic_scoring_stream_matches_batch_scoring(spark, tmp_path):
    from topicmill.operators import corpus as C
    from topicmill.operators import mixtures as M

    src, out, ck = (str(tmp_path / x) for x in ("feed", "out", "ck"))
    lex = lexicon(spark)
    history = spark.createDataFrame(feed_rows(0, 60), REVIEW_SCHEMA)
    tm = S.fit_snapshot(spark, history, lex, F.lit(True), "Online", k=3, iterations=5)
    later = feed_rows(100, 20)
    land(spark, src, later[:10])
    S.topic_scoring_stream(spark, src, tm, lex, out, ck)
    land(spark, src, later[10:])
    got = S.topic_scoring_stream(spark, src, tm, lex, out, ck)
    assert got.count() == len(later)
    batch = with_nouns(with_tokens(spark.createDataFrame(later, REVIEW_SCHEMA), "text"), lex, out_col="terms")
    want = M.topic_mixtures(tm, C.vectorize(batch, tm.vocabulary), ["review_id", "loaded_at"])
    a = sorted((r["review_id"], r["loaded_at"], tuple(r["topic_distribution"])) for r in got.collect())
    b = sorted((r["review_id"], r["loaded_at"], tuple(r["topic_distribution"])) for r in want.collect())
    assert [x[:2] for x in a] == [x[:2] for x in b]
    assert all(abs(u - v) < 1e-9 for x, y in zip(a, b) for u, v in zip(x[2], y[2]))
