"""Spelling variants: words one edit apart, grouped around their most frequent form.

Words are arranged in a trie by their length and then by how often they have each group
of letters. One inserted, deleted or replaced letter changes the length and the counts by
a surplus and a deficit of one at most, so a depth-first search that may spend one of each
reaches the leaves of all near words, which are then verified letter by letter. The top of
the trie deals words out over the cluster: each word is searched for in the parts that its
search can reach, and parts that are too large for one task are cut into blocks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations
from math import ceil
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmill.session import staged

LETTERS = r"[A-Za-zÀ-ÿ]+"
LEAST_LETTERS = 5
LEAST_COUNT = 3
TIMES_MORE = 2  # how many times as frequent as a word its form must be

TOP = "etai"  # letters whose counts, after the length, deal words out
GROUPS = "etaionrsluhdcmg"  # letters with a level of their own; all others share the last one
WIDTH = 32  # larger counts share a branch
PART_WORDS = 50_000
PAIRS = 1 << 20
EDGE = 16
HELD_WORDS = 1 << 20

# what of the budget is left: a surplus may only follow a deficit, so each pair is found from one side
BOTH, SURPLUS, NOTHING, DEFICIT, START = range(5)
SPENT = -1
NEXT = {  # what is left after a count that is equal, one less or one more than the word's own
    0: np.array([BOTH, SURPLUS, NOTHING, DEFICIT, BOTH]),
    -1: np.array([SURPLUS, SPENT, SPENT, NOTHING, DEFICIT]),
    1: np.array([SPENT, NOTHING, SPENT, SPENT, SPENT]),
}


def word_counts(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, n): words of ``docs`` (text) with at least so many letters and occurrences. Only A-Z are lower-cased."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()

        def flush() -> pa.RecordBatch:
            words = [w for w in held if len(w) >= least_letters]
            found = pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([held[w] for w in words], pa.int64())], ["word", "n"])
            held.clear()
            return found

        search = re.compile(LETTERS).finditer
        for batch in batches:
            for text in batch.column(0):
                held.update(map(itemgetter(0), search((text.as_py() or b"").lower().decode())))
                if len(held) > HELD_WORDS:
                    yield flush()
        yield flush()

    found = docs.select(F.col("text").cast("binary")).mapInArrow(count, "word string, n bigint")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


class Trie:
    """Words by length and letter-group counts. Leaves hold the words that agree in all of them."""

    def __init__(self, words: pd.Series):
        counts = group_counts(words)
        node = np.zeros(len(words), np.int64)
        self.branches = []
        for level in counts.T:
            keys, following = np.unique(node * WIDTH + level, return_inverse=True)
            branch = np.full((int(node.max(initial=0)) + 1) * WIDTH, -1)
            branch[keys] = np.arange(len(keys))
            self.branches.append(branch)
            node = following
        self.order = np.argsort(node, kind="stable")
        self.leaves = np.searchsorted(node[self.order], np.arange(node.max(initial=0) + 2))

    def search(self, counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(row of ``counts``, word, whether all counts agree) for all words within the budget, in blocks."""
        n = len(counts)
        waiting = [(0, np.arange(n), np.zeros(n, np.int64), np.full(n, START))]
        while waiting:
            level, row, node, left = waiting.pop()
            if len(row) > PAIRS:
                waiting += [(level, row[s], node[s], left[s]) for s in (slice(None, len(row) // 2), slice(len(row) // 2, None))]
            elif level < counts.shape[1]:
                found = []
                for change, after in NEXT.items():
                    branch = counts[row, level] + change
                    rest = after[left]
                    may = (rest != SPENT) & (branch >= 0) & (branch < WIDTH)
                    child = self.branches[level][node[may] * WIDTH + branch[may]]
                    there = child >= 0
                    found.append((row[may][there], child[there], rest[may][there]))
                waiting.append((level + 1, *map(np.concatenate, zip(*found, strict=True))))
            else:
                yield from self._words(row, node, left)

    def _words(self, row: np.ndarray, leaf: np.ndarray, left: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        sizes = self.leaves[leaf + 1] - self.leaves[leaf]
        ends = np.cumsum(sizes)
        for start in range(0, int(ends[-1]) if len(ends) else 0, PAIRS):
            place = np.arange(start, min(start + PAIRS, int(ends[-1])))
            at = np.searchsorted(ends, place, side="right")
            yield row[at], self.order[self.leaves[leaf[at]] + place - (ends[at] - sizes[at])], left[at] == BOTH


def _codes(words: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words in a row, and each word's length."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32), words.str.len().to_numpy(np.int64)


def group_counts(words: pd.Series) -> np.ndarray:
    """Per word its length and how often it has each group of letters, up to 31."""
    codes, lengths = _codes(words)
    group = np.full(0x100, len(GROUPS))
    group[[ord(c) for c in GROUPS]] = np.arange(len(GROUPS))
    levels = len(GROUPS) + 1
    own = np.repeat(np.arange(len(words)), lengths) * levels + group[np.minimum(codes, 0xFF)]
    counts = np.bincount(own, minlength=len(words) * levels).reshape(-1, levels)
    return np.minimum(np.column_stack([lengths, counts]), WIDTH - 1)


def edges(words: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """The first and the last 16 letters of each word, from the outside in, one byte each."""
    codes, lengths = _codes(words)
    codes = np.append(codes.astype(np.uint8), np.uint8(0))
    ends = np.cumsum(lengths)[:, None]
    step = np.arange(EDGE)
    inside = step < lengths[:, None]
    return codes[np.where(inside, ends - lengths[:, None] + step, -1)], codes[np.where(inside, ends - 1 - step, -1)]


def _agreeing(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many of their first columns agree, for each pair of rows."""
    differ = a != b
    return np.where(differ.any(axis=1), differ.argmax(axis=1), EDGE)


def _pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Candidate pairs of one part after another: its own words come first, then those to search for."""
    part, held, trie = None, [], None
    for batch in batches:
        for key, rows in batch.groupby(["part", "block"], sort=False):
            if key != part:
                part, held, trie = key, [], None
            own = rows[~rows["asked"]]
            asked = rows[rows["asked"]]
            if len(own):
                held.append(own)
            if not len(asked) or not held:
                continue
            if trie is None:
                words = pd.concat(held, ignore_index=True)
                trie, heads, tails = Trie(words["word"]), *edges(words["word"])
                lengths = words["word"].str.len().to_numpy()
            asked_heads, asked_tails = edges(asked["word"])
            asked_lengths = asked["word"].str.len().to_numpy()
            for i, j, alike in trie.search(group_counts(asked["word"])):
                # all letters but one agree from one end or the other; long words are left to the exact check
                before, after = _agreeing(asked_heads[i], heads[j]), _agreeing(asked_tails[i], tails[j])
                near = (before + after >= np.maximum(asked_lengths[i], lengths[j]) - 1) | (before == EDGE) | (after == EDGE)
                i, j, alike = i[near], j[near], alike[near]
                yield pd.DataFrame({
                    "word": asked["word"].to_numpy()[i], "n": asked["n"].to_numpy()[i],
                    "other": words["word"].to_numpy()[j], "other_n": words["n"].to_numpy()[j], "alike": alike,
                })


def _top(word: Column, parts: int) -> tuple[Column, Column]:
    """The part of a word, and all parts that its search can reach."""
    length = F.length(word)
    counts = [length - F.length(F.translate(word, letter, "")) for letter in TOP]

    def part(shorter: int, *changed: int) -> Column:
        """Where the counts of letters in ``changed`` are one less, the second one more."""
        change = dict(zip(changed, (-1, 1), strict=False))
        return F.pmod(F.hash(length - shorter, *[c + change.get(i, 0) for i, c in enumerate(counts)]), F.lit(parts))

    one = [(i,) for i in range(len(TOP))]
    reach = [part(0, *c) for c in [(), *one, *combinations(range(len(TOP)), 2)]] + [part(1, *c) for c in [(), *one]]
    return part(0), F.array_distinct(F.array(*reach))


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, other, other_n) for all pairs of ``words`` (word, n) that are one edit apart, from both sides."""
    parts = max(1, ceil(words.count() / PART_WORDS))
    own, reach = _top(F.col("word"), parts)
    placed = words.select("word", "n", own.alias("part"))
    blocks = placed.groupBy("part").agg(F.ceil(F.count("*") / (2 * PART_WORDS)).alias("blocks"))
    placed = placed.join(blocks, "part").withColumn("block", F.pmod(F.xxhash64("word"), F.col("blocks")))
    asked = words.select("word", "n", F.explode(reach).alias("part")).join(blocks, "part")
    asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    columns = ["part", "block", "word", "n"]
    dealt = placed.select(*columns, F.lit(False).alias("asked")).unionByName(asked.select(*columns, F.lit(True).alias("asked")))
    dealt = dealt.repartition("part", "block").sortWithinPartitions("part", "block", "asked")
    pairs = dealt.mapInPandas(_pairs, "word string, n bigint, other string, other_n bigint, alike boolean")
    pairs = pairs.where(F.levenshtein("word", "other", 1) == 1)
    # words with equal counts find each other; of the rest, only one finds the other
    turned = F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    sides = F.array(F.struct("word", "n", "other", "other_n"), F.when(~F.col("alike"), turned))
    return pairs.select(F.inline(F.array_compact(sides)))


def with_roots(words: DataFrame) -> DataFrame:
    """``words`` (word, form, ...) with ``root``, the last word that following ``form`` leads to; forms must not form rings.

    Each round doubles the steps taken, so chains of any length take few rounds.
    """
    steps = staged(words.select("word", F.col("form").alias("root")).where("form is not null"), "forms")
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = staged(steps.join(onward, "root", "left").select("word", "root", "next"), "forms")
        if further.where("next is not null").isEmpty():
            break
        steps = further.select("word", F.coalesce("next", "root").alias("root"))
    return words.join(steps, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(words: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for ``words`` (word, n), which are distinct and not null.

    ``n_near`` counts the words one edit away. ``form`` is the most frequent of them (ties
    to the first in code-point order) if it is at least twice as frequent as the word, else
    null; ``root`` is where following the forms ends.
    """
    words = staged(words.select("word", "n"), "words")
    best = F.min(F.struct((-F.col("other_n")).alias("n"), F.col("other").alias("word"))).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    form_n = -F.col("best.n")
    formed = form_n >= TIMES_MORE * F.col("n")
    found = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(formed, F.col("best.word")).alias("form"), F.when(formed, form_n).alias("form_n"),
    )
    return with_roots(staged(found, "variants")).select("word", "form", "root", "n", "n_near", "form_n")


def document_variants(docs: DataFrame) -> DataFrame:
    """Spelling variants among the words of at least 5 letters that occur at least 3 times in ``docs`` (text)."""
    return spelling_variants(word_counts(docs))
