"""Releases are published as a whole; the backlog survives bad files and failed fits."""

from __future__ import annotations

import math

import pytest

from topicmill.operators import corpus as C
from topicmill.operators import lda as L
from topicmill.plans import backlog, release
from topicmill.sources import fs
from topicmill.sources.tables import Tables

GRID = '{"params": [{"runid": %d, "alpha": 0.1, "beta": 0.1, "k": 3, "iterations": 3}, {"runid": 8, "alpha": 0.2, "beta": 0.1, "k": 4, "iterations": 3}]}'


def grids(monkeypatch, spark, files: dict[str, str]) -> None:
    frame = spark.createDataFrame(list(files.items()), "grid_path string, content string")
    monkeypatch.setattr(Tables, "run_grids", lambda self: frame)


def test_distinctive_words_by_their_rule(spark):
    terms = ["a", "b", "c", "d"]
    docs = spark.createDataFrame([(str(i), t) for i, t in enumerate([["a", "b", "b"], ["c", "d", "a"], ["a", "a", "d"]] * 4)], "review_id string, terms array<string>")
    vocabulary = C.Vocabulary(terms, [16, 8, 4, 8])
    tm = L.fit_topics(C.vectorize(docs, vocabulary), vocabulary, L.ONLINE, k=2, iterations=4)
    weights = {}
    for r in L.topic_term_matrix(tm).collect():
        weights.setdefault(r["topic"], {})[r["term"]] = r["weight"]
    for r in release.distinctive_words(tm, 3).collect():
        w = weights[r["topic"]]
        share = dict(zip(terms, (n / 36 for n in vocabulary.counts), strict=True))
        order = sorted(terms, key=lambda t: (-(0.6 * math.log(w[t]) + 0.4 * math.log(w[t] / share[t])), t))
        assert r["distinctive_words"] == order[:3]
