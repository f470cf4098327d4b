"""Periodic runs against a brute-force search over all periods. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from topicmill.llm import periods


def brute_runs(words: list) -> list[list[int]]:
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end > start and end - start + period >= max(24, 3 * period):
                found.setdefault((start, end - start + period), period)
            start = max(end, start + 1)
    return sorted([start, length, period] for (start, length), period in found.items())


@pytest.mark.parametrize("seed", range(6))
def test_runs_equal_brute_force(seed):
    draw = random.Random(seed)
    texts = []
    for _ in range(40):
        size = draw.choice([0, 1, 23, 24, 90, 250])
        text = [draw.randrange(draw.choice([1, 2, 3, 60])) for _ in range(size)]
        if size:
            start, period = draw.randrange(size), draw.randint(1, 14)
            for i in range(start + period, min(size, start + draw.randint(10, 120))):
                text[i] = text[i - period]
        texts += [text] * draw.choice([1, 1, 3])  # equal neighbours must not make runs across texts
    found = periods.runs_of([np.array(t, np.int64) for t in texts])
    assert [f.tolist() for f in found] == [brute_runs(t) for t in texts]


def test_agreement_equals_comparison():
    draw = np.random.default_rng(3)
    text = np.concatenate([draw.integers(1, 3, 400), np.tile(draw.integers(1, 3, 11), 20), [9]])
    a, b = draw.integers(0, len(text), (2, 500))
    a, b = a[a != b], b[a != b]
    expected = []
    for i, j in zip(a, b, strict=True):
        n = 0
        while max(i, j) + n < len(text) and text[i + n] == text[j + n]:
            n += 1
        expected.append(n)
    assert periods.agreement(periods.recompressed(text), a, b).tolist() == expected


def test_report_and_odd_rows(spark):
    loop = "start " + "one two three " * 10 + "end"
    rows = [(1, loop, "x"), (2, None, None), (3, "", ""), (4, " \t\n", ""), (5, "a " * 5000, ""), (5, "a " * 5000, ""), (None, "Word " * 23, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = {(r["doc_id"], r["n_runs"], r["start"], r["length"], r["period"], r["exponent_milli"]) for r in periods.run_report(docs).collect()}
    assert found == {
        (1, 1, 1, 30, 3, 10_000), (2, 0, None, None, None, None), (3, 0, None, None, None, None), (4, 0, None, None, None, None),
        (5, 1, 0, 5000, 1, 5_000_000), (None, 0, None, None, None, None),
    }
    first = periods.run_report(docs.where("doc_id = 1")).first()
    assert first["runs_sha256"] == hashlib.sha256(b"1,30,3\n").hexdigest()
    assert first["collapsed_sha256"] == hashlib.sha256(b"start one two three end").hexdigest()
    assert periods.run_report(docs.limit(0)).isEmpty()
    assert periods.with_runs(docs).columns == [*docs.columns, "periodic"]


def test_most_periods_win_and_ties_go_to_the_first(spark):
    text = " ".join(["a b"] * 12 + ["x"] + ["c"] * 30 + ["y"] + ["d"] * 30)
    row = periods.run_report(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row["n_runs"], row["start"], row["length"], row["period"]) == (3, 25, 30, 1)
