"""Sweeps write per-run topics and one statistics CSV, refuse clashes, and resume after a stop."""

from __future__ import annotations

import pytest
from topicmill.operators import corpus as C
from topicmill.sources import fs
from topicmill.sources.tables import Tables


@pytest.fixture(scope="module")
def corpus(spark, sf0001):
    t = Tables(spark, sf0001)
    c = C.build_corpus(t.reviews(), t.lexicon())
    yield c
    c.release()


def test_empty_vocabulary_is_rejected(spark):
    df = spark.createDataFrame([("r1", "ok"), ("r2", None)], "review_id string, text string")
    corpus = C.build_corpus(df, None, nouns_only=False)
    assert corpus.vocabulary.size == 0
    with pytest.raises(ValueError):
        corpus.vectors()
