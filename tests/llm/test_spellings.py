"""Spelling variants against a brute-force comparison of all words. All words are made up for the tests."""

from __future__ import annotations

import random

import pandas as pd
import pytest

from topicmill.llm import spellings


def one_edit(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def brute_variants(words: dict[str, int]) -> set[tuple]:
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w, n in words.items():
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 2 * n else None

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def made_up_words(seed: int) -> dict[str, int]:
    draw = random.Random(seed)
    words = {"".join(draw.choices("aetbzé", k=draw.randint(3, 7))) for _ in range(250)}
    words |= {"e" * n for n in (30, 31, 32, 33, 40, 41)} | {"e" * 40 + "b", "b" + "e" * 40, "e" * 20 + "t" + "e" * 20, "ñandú", "日本語テキスト", "日本語テキスツ"}
    return {w: draw.choice([3, 3, 6, 12, 24, 50]) for w in words}


@pytest.mark.parametrize("part_words", [1_000_000, 40])
def test_variants_equal_brute_force(spark, monkeypatch, part_words):
    monkeypatch.setattr(spellings, "PART_WORDS", part_words)  # small parts deal words out and cut blocks
    words = made_up_words(part_words)
    found = spellings.spelling_variants(spark.createDataFrame(list(words.items()), "word string, n long")).collect()
    assert {tuple(r) for r in found} == brute_variants(words) and len(found) == len(words)


def test_search_reaches_every_near_word():
    words = pd.Series(sorted(made_up_words(7)))
    found = set()
    for i, j, alike in spellings.Trie(words).search(spellings.group_counts(words)):
        for a, b, same in zip(i.tolist(), j.tolist(), alike.tolist(), strict=True):
            found |= {(a, b)} if same else {(a, b), (b, a)}
    near = {(a, b) for a in range(len(words)) for b in range(len(words)) if one_edit(words[a], words[b])}
    assert near <= found and len(found) < len(words) ** 2 / 3


def test_long_chains_end_at_their_root(spark):
    words = [(f"w{i}", f"w{i + 1}" if i < 40 else None) for i in range(41)] + [("alone", None)]
    found = spellings.with_roots(spark.createDataFrame(words, "word string, form string")).collect()
    assert {r["word"]: r["root"] for r in found} == {f"w{i}": "w40" for i in range(41)} | {"alone": "alone"}


def test_counted_words_and_odd_texts(spark):
    texts = ["Größe GRößE größe grÖße", None, "", "don't Über-Größe 12 größe", "É" * 5 + " éÉÉÉÉ", "long " * 20_000 + "Words words WORDS"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    counts = {r["word"]: r["n"] for r in spellings.word_counts(docs, 5, 2).collect()}
    assert counts == {"größe": 5, "words": 3}
    assert spellings.document_variants(docs.limit(0)).isEmpty()
    assert spellings.document_variants(docs.where("text is null")).isEmpty()
