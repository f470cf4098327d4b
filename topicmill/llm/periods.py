"""Periodic runs of words, found by recompression, and texts without their repeats.

A run is a stretch that repeats the same few words again and again, as broken page
extraction or a looping generator leaves it. The texts of a batch are joined to one
sequence of word numbers and recompressed: by turns, blocks of equal symbols and pairs
of neighbours get new symbols, until no symbol occurs twice. Equal stretches are cut
alike but for their ends, so the levels of this run-length grammar tell how far two
places agree in a few steps each. A run with period p keeps agreeing with itself p words
on; candidates lie on a grid whose step grows with p, and both extensions are exact.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

LEAST_WORDS = 24
LEAST_PERIODS = 3
CHUNK_WORDS = 1 << 17
RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
MIX = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Level:
    """Symbols of one level, and how they are grouped into the symbols of the next one."""

    symbols: np.ndarray
    parent: np.ndarray  # place in the next level, for each symbol
    first: np.ndarray  # place of the first symbol, for each symbol of the next level; then the length
    blocks: bool  # groups are blocks of equal symbols, else pairs and single symbols

    def mirrored(self) -> Level:
        """The same level read from its end."""
        last = len(self.first) - 2
        return Level(self.symbols[::-1], last - self.parent[::-1], len(self.symbols) - self.first[::-1], self.blocks)


def recompressed(symbols: np.ndarray) -> list[Level]:
    """The levels of the grammar of ``symbols``, up to one (left out) in which no symbol occurs twice."""
    levels: list[Level] = []
    blocks, distinct, turn = True, False, 0
    while not distinct:
        starts = np.ones(len(symbols), bool)
        if blocks:
            starts[1:] = symbols[1:] != symbols[:-1]
        else:  # a coin per symbol and turn says whether it opens or closes pairs
            turn += 1
            coin = (symbols.astype(np.uint64) + np.uint64(turn * 0x10001)) * np.uint64(MIX) >> np.uint64(40) & np.uint64(1)
            opens = coin == 1
            starts[1:] = ~(opens[:-1] & ~opens[1:])
        if not starts.all():
            first = np.append(np.flatnonzero(starts), len(symbols))
            sizes = np.diff(first)
            heads = symbols[first[:-1]]
            if blocks:
                names = heads * (int(sizes.max()) + 1) + sizes
            else:
                names = heads * (int(symbols.max()) + 2) + np.where(sizes == 2, symbols[first[1:] - 1] + 1, 0)
            levels.append(Level(symbols, np.cumsum(starts) - 1, first, blocks))
            symbols, known = pd.factorize(names)
            distinct = len(known) == len(symbols)
        blocks = not blocks
    return levels


def agreement(levels: list[Level], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols agree from places ``a`` and ``b`` on (``a != b``; a symbol that occurs once ends each).

    Going up, symbols that agree are passed as ever larger groups; at the first difference
    the way leads down again, into the groups that differ.
    """
    origin, who = a, np.arange(len(a))
    differ = []
    for level in levels:
        same = level.symbols[a] == level.symbols[b]
        apart = [(who[~same], a[~same], b[~same])]
        who, a, b = who[same], a[same], b[same]
        group_a, group_b = level.parent[a], level.parent[b]
        inside = (level.first[group_a] < a) | (level.first[group_b] < b)
        left_a, left_b = level.first[group_a + 1] - a, level.first[group_b + 1] - b
        step = np.where(inside, np.minimum(left_a, left_b), 0)
        a, b = a + step, b + step
        ended = inside & (left_a != left_b)
        apart.append((who[ended], a[ended], b[ended]))
        differ.append(apart)
        who, a, b = who[~ended], level.parent[a[~ended]], level.parent[b[~ended]]
    for level, apart in zip(reversed(levels), reversed(differ), strict=True):
        sizes = np.minimum(level.first[a + 1] - level.first[a], level.first[b + 1] - level.first[b])
        a, b = level.first[a], level.first[b]
        step = np.where(level.symbols[a] == level.symbols[b], sizes if level.blocks else 1, 0)
        who, a, b = (np.concatenate(x) for x in zip((who, a + step, b + step), *apart, strict=True))
    found = np.empty(len(origin), np.int64)
    found[who] = a
    return found - origin


def runs_of(texts: list[np.ndarray]) -> list[np.ndarray]:
    """Per text (word numbers from 0 on) its runs as rows of start, length, period, by start and then period."""
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes + 1)  # each text follows a mark of its own, and a last mark ends them
    marks = -1 - np.arange(len(texts) + 1)
    joined = np.concatenate([x for mark, text in zip(marks, texts, strict=False) for x in ([mark], text)] + [marks[-1:]])
    joined = joined - marks[-1]
    longest = int(sizes.max(initial=0))
    places, periods = [], []
    for period in range(1, longest // LEAST_PERIODS + 1):
        # a run agrees with itself over all but its last period, so a grid of this step can't miss it
        step = max(LEAST_WORDS - period, (LEAST_PERIODS - 1) * period)
        hits = np.flatnonzero(joined[:-period:step] == joined[period::step]) * step
        if len(hits):
            places.append(hits)
            periods.append(np.full(len(hits), period))
    if not places:
        return [np.zeros((0, 3), np.int64)] * len(texts)
    place, period = np.concatenate(places), np.concatenate(periods)
    text = np.searchsorted(ends, place, side="right")
    within = text == np.searchsorted(ends, place + period, side="right")
    place, period = place[within], period[within]
    levels = recompressed(joined)
    after = agreement(levels, place, place + period)
    last = len(joined) - 1
    before = agreement([level.mirrored() for level in levels], last - place, last - place - period) - 1
    start, length = place - before, before + after + period
    long_enough = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    found = np.unique(np.column_stack([start, length, period])[long_enough], axis=0)
    # a stretch found with several periods has the smallest
    smallest = np.ones(len(found), bool)
    smallest[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
    found = found[smallest]
    found = found[np.lexsort((found[:, 2], found[:, 0]))]
    owner = np.searchsorted(ends, found[:, 0], side="right")
    found[:, 0] -= ends[owner] - sizes[owner]
    return np.split(found, np.searchsorted(owner, np.arange(1, len(texts))))


def kept_words(n: int, runs: np.ndarray) -> np.ndarray:
    """Which of ``n`` words stay when of each run only the first period is kept."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change[:n]) == 0


def _collapsed(texts: pa.Array) -> pa.Array:
    found, clean, waiting = [], [], []

    def flush() -> None:
        numbers = defaultdict(count().__next__)
        coded = [np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)) for words in waiting]
        for words, runs in zip(waiting, runs_of(coded), strict=True):
            found.append([dict(zip(("start", "length", "period"), run, strict=True)) for run in runs.tolist()])
            kept = [w for w, keep in zip(words, kept_words(len(words), runs), strict=True) if keep] if len(runs) else words
            clean.append(b" ".join(kept))
        waiting.clear()

    size = 0
    for text in texts:
        waiting.append((text.as_py() or b"").split())
        size += len(waiting[-1])
        if size >= CHUNK_WORDS:
            flush()
            size = 0
    if waiting:
        flush()
    return pa.StructArray.from_arrays(
        [pa.array(found, pa.list_(RUN_TYPE)), pa.array(clean, pa.binary()).cast(pa.string())], ["runs", "text"]
    )


def with_runs(docs: DataFrame, column: str = "periodic") -> DataFrame:
    """``docs`` with ``column``: a struct of ``runs`` and ``text``, the text without their repeats.

    Words are stretches without ASCII white space. A run is a stretch of at least 24 words
    and three periods that no neighbouring word extends; ``runs`` lists (start, length,
    period) in words, by start and then period. ``text`` has one space between words and of
    each run only the first period. Null and empty texts have no runs and an empty ``text``.
    """
    returns = "struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,text:string>"
    return docs.withColumn(column, arrow_udf(_collapsed, returns)(F.col("text").cast("binary")))


def run_report(docs: DataFrame) -> DataFrame:
    """One row per document of ``docs`` (doc_id, text): its runs, digests of them and of the text without repeats.

    ``start``, ``length``, ``period`` and ``exponent_milli`` (1000 * length / period, rounded
    down) describe the run with the most periods; ties go to the smallest start, then period.
    """
    runs, best = F.col("_periodic.runs"), F.col("_best")
    # quotients of whole numbers below 2**26 are equal as doubles only if they are equal
    ranked = F.transform(runs, lambda r: F.struct(
        (r["length"] / r["period"]).alias("periods"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length")
    ))
    lines = F.array_join(F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    found = with_runs(docs.select("doc_id", "text"), "_periodic").withColumn("_best", F.array_max(ranked))
    return found.select(
        "doc_id", F.size(runs).cast("long").alias("n_runs"), (-best["start"]).alias("start"), best["length"].alias("length"),
        (-best["period"]).alias("period"), F.expr("1000 * _best.length div -_best.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("_periodic.text", 256).alias("collapsed_sha256"),
    )
