"""Nouns don't depend on whether the lexicon is small enough to travel in the plan."""

from __future__ import annotations

from topicmill.operators import corpus as C
from topicmill.sources.lexicon import Lexicon
from topicmill.sources.tables import Tables


def test_joined_lexicon_gives_every_review_its_own_nouns(spark, sf001):
    tables = Tables(spark, sf001)
    raw = tables.lexicon_raw()
    inline = C.prepared_docs(tables.reviews(), Lexicon.load(raw))
    joined = C.prepared_docs(tables.reviews(), Lexicon.load(raw, max_inline_words=0))
    assert joined.count() == inline.count()
    assert inline.exceptAll(joined).isEmpty()
    assert joined.exceptAll(inline).isEmpty()


def test_rows_without_tokens_stay(spark):
    rows = spark.createDataFrame([("a", ""), ("b", "the table"), ("c", None), ("b", "the table")], "review_id string, text string")
    lexicon = spark.createDataFrame([("table", "NN")], "word string, tag string")
    for most in (10, 0):
        docs = C.prepared_docs(rows, Lexicon.load(lexicon, max_inline_words=most))
        assert sorted((r["review_id"], r["n_tokens"]) for r in docs.collect())[0] == ("a", 0)
        assert docs.count() == 4


def test_vocabulary_cut_through_ties(spark):
    words = ["b", "a", "ab", "abc", "é", "aa", "c", "c", "d", "d", "d"]
    docs = spark.createDataFrame([([w],) for w in words], "terms array<string>")
    order = sorted(set(words), key=lambda w: (-words.count(w), w.encode()))
    for size in range(1, len(order) + 2):
        found = C.vocabulary_frame(docs, max_size=size).orderBy("term_index").collect()
        assert [r["term"] for r in found] == order[:size]
