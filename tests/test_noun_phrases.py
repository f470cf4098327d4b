"""Noun phrases equal a count word by word in plain Python."""

from __future__ import annotations

import math
import re
from collections import Counter

from topicmill.operators import terms as TR
from topicmill.plans import reports
from topicmill.sources.lexicon import Lexicon
from topicmill.sources.tables import Tables


def by_hand(texts, nouns, min_count):
    words, phrases = Counter(), Counter()
    for text in texts:
        text = (text or "").lower()
        found = [m for m in re.finditer(r"[a-z0-9_]{4,}", text) if m[0] in nouns]
        words.update(m[0] for m in found)
        phrases.update((a[0], b[0]) for a, b in zip(found, found[1:]) if re.fullmatch(r"[ \t\r\n]+", text[a.end():b.start()]))
    total = sum(words.values())
    return {p: (n, math.log(n * total / (words[p[0]] * words[p[1]]))) for p, n in phrases.items() if n >= min_count}


def found_phrases(rows):
    return {(r["first_word"], r["second_word"]): (r["phrase_count"], r["score"]) for r in rows.collect()}


def test_phrases_equal_a_count_by_hand(spark, sf0001, odd_dir):
    for folder in (sf0001, odd_dir):
        nouns = {r["token"] for r in reports.review_token_tags(spark, folder).where("tag like '%NN%'").distinct().collect()}
        texts = [r["text"] for r in Tables(spark, folder).reviews().select("text").collect()]
        got, want = found_phrases(reports.noun_phrases(spark, folder)), by_hand(texts, nouns, 5)
        assert got.keys() == want.keys() and got
        assert all(got[p][0] == want[p][0] and math.isclose(got[p][1], want[p][1], abs_tol=1e-9) for p in want)


def test_what_breaks_a_phrase(spark):
    texts = ["Pizza  cheese\nbread", "pizza, cheese", "pizza the bread", "bread bread bread", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    lexicon = spark.createDataFrame([("pizza", "NN")], "word string, tag string")
    for most in (10, 0):  # a lexicon in the plan, and one that is joined
        found = found_phrases(TR.noun_phrases(rows, Lexicon.load(lexicon, max_inline_words=most), min_count=1))
        assert {p: n for p, (n, _) in found.items()} == {("pizza", "cheese"): 1, ("cheese", "bread"): 1, ("bread", "bread"): 2}
    assert TR.noun_phrases(rows.limit(0), Lexicon.empty()).count() == 0
