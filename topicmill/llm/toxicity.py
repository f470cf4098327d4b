"""Toxic spans and document toxicity by a linear-chain conditional random field.

Labels are per document, so tokens are labelled first: a token of a toxic document is
labelled toxic when it begins with a stem (a word beginning) that is frequent in toxic
documents and rare in clean ones. The same word in a clean document is labelled clean, so
the chain has to tell the two apart: it sees every such stem a word begins with and how
many other words with such stems are near. Its forward-backward marginals give each
token's probability. A document's score is that of its worst token, its spans are the
tokens above one half.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from topicmill.session import staged

from .corpus import fold_of, labelled_sample, read_table

TRAINING_ROWS = 2_500
TRAINING_STRETCHES = 40_000
FOLDS = 5
TOXIC_FROM = 0.5
WORD = re.compile(r"[^\W\d_]+")
STEM_LENGTHS = (3, 4, 5, 6, 7, 8)
NEAR = 100  # words on either side
NEAR_MOST = 3
WIDTH = 40
PURITY = 0.15
CACHED_WORDS = 400_000
TOKENS_AT_ONCE = 2_000_000


def stems(word: str) -> list[str]:
    """Beginnings of a lower-case word by which it can be recognised; short words stand whole."""
    return [word[:n] for n in STEM_LENGTHS if len(word) >= n] or [word]


def frequent_stems(counts: dict[str, tuple[int, int]], n_stems: int, n_toxic: int, n_clean: int, purity: float = PURITY) -> list[str]:
    """All stems that are frequent in toxic texts and rare in clean ones, given how many toxic and clean texts hold each.

    A stem may occur in clean texts at ``purity`` of its rate in toxic ones at most. It must
    be in three toxic texts, and the two rates must differ by more than chance would bring
    about in one of all the ``n_stems`` stems compared (likelihood ratio test).
    """
    expected = n_toxic / max(1, n_toxic + n_clean)
    least = log(max(1, n_stems))
    chosen = []
    for stem, (n, other) in counts.items():
        if n < 3 or other * n_toxic > purity * n * n_clean:
            continue
        ratio = n * log(n / ((n + other) * expected)) + (other and other * log(other / ((n + other) * (1 - expected))))
        if n_clean == 0 or ratio >= least:
            chosen.append(stem)
    return sorted(chosen)


def toxic_stems(sample: DataFrame) -> list[str]:
    """The stems by which tokens of the toxic texts of ``sample`` (text, label) are labelled.

    Stems are counted over whole texts in Spark; only those that could be chosen are collected.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: tuple[Counter[str], Counter[str]] = Counter(), Counter()
            for text, label in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                counts[label].update({s for w in {w.lower() for w in WORD.findall(text.as_py() or "")} for s in stems(w)})
            found = sorted(counts[1].keys() | counts[0].keys())
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.string()), *(pa.array([counts[y][s] for s in found], pa.int64()) for y in (1, 0))],
                ["stem", "toxic", "clean"])

    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    counted = sample.select("text", "label").mapInArrow(count, "stem string, toxic bigint, clean bigint")
    counted = staged(counted.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")), "stems")
    likely = counted.where((F.col("toxic") >= 3) & (F.col("clean") * n_toxic <= PURITY * F.col("toxic") * n_clean))
    counts = {r["stem"]: (r["toxic"], r["clean"]) for r in likely.collect()}
    return frequent_stems(counts, counted.count(), n_toxic, n_clean)


def messages(odds: np.ndarray, lengths: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward messages of many chains at once, as odds of state 1 against state 0.

    ``odds`` holds the emission odds of all tokens, chain after chain; ``links`` the 2 x 2
    transition potentials. All chains advance together, so the loop is as long as the longest.
    """
    starts = np.cumsum(lengths) - lengths
    order = np.argsort(-lengths, kind="stable")
    starts, ordered = starts[order], -lengths[order]
    longest = int(-ordered[0]) if len(ordered) else 0
    alive = np.searchsorted(ordered, -np.arange(longest), side="left")  # chains longer than t
    forward, backward = odds.copy(), np.ones_like(odds)
    (a, b), (c, d) = links
    for t in range(1, longest):
        at = starts[: alive[t]] + t
        before = forward[at - 1]
        forward[at] *= (b + d * before) / (a + c * before)
    for t in range(longest - 2, -1, -1):
        at = starts[: alive[t + 1]] + t
        after = odds[at + 1] * backward[at + 1]
        backward[at] = (c + d * after) / (a + b * after)
    return forward, backward


def near_counts(found: np.ndarray) -> np.ndarray:
    """For each word the number of other words within ``NEAR`` words where ``found`` holds, at most ``NEAR_MOST``."""
    so_far = np.concatenate([[0], np.cumsum(found)])
    at = np.arange(len(found))
    near = so_far[np.minimum(at + NEAR + 1, len(found))] - so_far[np.maximum(at - NEAR, 0)] - found
    return np.minimum(near, NEAR_MOST)


@dataclass(frozen=True)
class ToxicityModel:
    """Log emission odds by a word's longest known stem ('' for none) and near count, and the log transition potentials."""

    stems: tuple[str, ...]
    weights: np.ndarray
    links: np.ndarray

    def __post_init__(self):
        object.__setattr__(self, "places", {s: i for i, s in enumerate(self.stems)})

    def place(self, word: str) -> int:
        """Row of ``weights`` for a word; 0 for one without a known stem."""
        return next((self.places[s] for s in reversed(stems(word.lower())) if s in self.places), 0)


def untrained(chosen: list[str]) -> ToxicityModel:
    """A model that knows the ``chosen`` stems and calls no word toxic."""
    return ToxicityModel(("", *chosen), np.full((len(chosen) + 1, NEAR_MOST + 1), -12.0), np.zeros((2, 2)))


def stretches(model: ToxicityModel, text: str) -> list[np.ndarray]:
    """One stretch of ``WIDTH`` words, from anywhere in the text by its hash, and all that hold a known stem.

    Stretches are given as cells of ``model.weights``.
    """
    places = np.array([model.place(w) for w in WORD.findall(text)], np.int64)
    cells = places * (NEAR_MOST + 1) + near_counts(places > 0)
    starts = range(0, len(places), WIDTH)
    plain = crc32(text.encode()) % max(1, len(starts)) * WIDTH
    return [cells[i: i + WIDTH] for i in starts if i == plain or places[i: i + WIDTH].any()]


def fit_chain(model: ToxicityModel, rows: list[np.ndarray], toxic: list[int], steps: int = 250) -> ToxicityModel:
    """Maximise the conditional likelihood of the token labels over stretches of words.

    ``toxic`` says which stretches are from toxic texts; there, words with a known stem are labelled toxic.
    """
    if not any(toxic) or len(model.stems) == 1:
        return model
    lengths = np.array([len(r) for r in rows])
    cells = np.concatenate(rows)
    truth = ((cells > NEAR_MOST) & np.repeat(np.array(toxic, bool), lengths)).astype(float)
    # a cell's features: each known stem that its stem begins with ('' for any word), the same for words
    # without others near, and the near count
    known = np.array([[t in ("", *stems(s)) for t in model.stems] for s in model.stems], float)
    near = np.eye(NEAR_MOST + 1)
    features = np.hstack([np.repeat(known, len(near), axis=0), np.kron(known, near[:, :1]), np.tile(near, (len(known), 1))])
    inner = np.ones(len(cells), bool)
    inner[np.cumsum(lengths) - 1] = False
    left = np.flatnonzero(inner)
    seen = np.zeros((2, 2))
    np.add.at(seen, (truth[left].astype(int), truth[left + 1].astype(int)), 1)
    parameters = np.zeros(features.shape[1] + 4)
    first, second = np.zeros_like(parameters), np.zeros_like(parameters)
    for step in range(1, steps + 1):
        emission, links = np.exp(features @ parameters[:-4])[cells], np.exp(parameters[-4:].reshape(2, 2))
        forward, backward = messages(emission, lengths, links)
        marginal = forward * backward / (1 + forward * backward)
        f, g = forward[left], emission[left + 1] * backward[left + 1]
        joint = np.array([[np.ones_like(f) * links[0, 0], g * links[0, 1]], [f * links[1, 0], f * g * links[1, 1]]])
        expected = (joint / joint.sum(axis=(0, 1))).sum(axis=2)
        slope = np.concatenate([np.bincount(cells, truth - marginal, len(features)) @ features, (seen - expected).ravel()])
        slope = slope / len(rows) - 1e-4 * parameters
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        parameters += 0.2 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
    weights = (features @ parameters[:-4]).reshape(len(known), NEAR_MOST + 1)
    return ToxicityModel(model.stems, weights, parameters[-4:].reshape(2, 2))


def trained_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit on at most ``per_class`` labelled documents per class, outside the held-out fold 0 of 5.

    Their whole texts are cut into stretches in Spark, of which at most 40,000, chosen by hash, reach Spark's driver.
    """
    training = fold_of(F.col("doc_id"), FOLDS) != 0
    sample = staged(labelled_sample(docs, labels, "toxic", training, per_class).select("text", "label"), "labelled-texts")
    model = untrained(toxic_stems(sample))

    @arrow_udf("array<array<bigint>>")
    def cut(texts: pa.Array) -> pa.Array:
        return pa.array([stretches(model, t.as_py() or "") for t in texts], pa.list_(pa.list_(pa.int64())))

    found = sample.select("label", F.explode(cut("text")).alias("cells"))
    rows = found.orderBy(F.xxhash64("cells", "label"), "cells", "label").limit(TRAINING_STRETCHES).collect()
    return fit_chain(model, [np.array(r["cells"], np.int64) for r in rows], [r["label"] for r in rows])


class _Places(dict):
    """Rows of the emission table by word, looked up at first sight; emptied when it grows too large."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.model = model

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        place = self[word] = self.model.place(word)
        return place


def with_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """``docs`` with struct ``column``: score (0 to 1) and spans ('start:end' code points, comma-joined).

    Whole texts are tagged. Null texts and texts without words score 0 and have no spans.
    """
    links, emissions = np.exp(model.links), np.exp(model.weights)

    def tagged(texts: list[str], odds: list[np.ndarray]) -> Iterator[tuple[float, str]]:
        lengths = np.array([len(o) for o in odds], np.int64)
        forward, backward = messages(np.concatenate(odds), lengths, links)
        marginals = np.split(forward * backward / (1 + forward * backward), np.cumsum(lengths)[:-1])
        for text, p in zip(texts, marginals, strict=True):
            score = float(p.max(initial=0.0))
            bad = p >= 0.5
            places = (m.span() for m, b in zip(WORD.finditer(text), bad, strict=True) if b) if bad.any() else ()
            yield score, ",".join(f"{a}:{b}" for a, b in places)

    @arrow_udf("struct<score:double,spans:string>")
    def tag(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = _Places(model)
        for batch in batches:
            done: list[tuple[float, str]] = []
            texts: list[str] = []
            odds: list[np.ndarray] = []
            waiting = 0
            for value in batch:
                texts.append(text := value.as_py() or "")
                places = np.array([known[w] for w in WORD.findall(text)], np.int64)
                odds.append(emissions[places, near_counts(places > 0)])
                waiting += len(odds[-1])
                if waiting >= TOKENS_AT_ONCE:
                    done += tagged(texts, odds)
                    texts, odds, waiting = [], [], 0
            if texts:
                done += tagged(texts, odds)
            yield pa.StructArray.from_arrays(
                [pa.array([d[0] for d in done], pa.float64()), pa.array([d[1] for d in done], pa.string())],
                ["score", "spans"],
            )

    return docs.withColumn(column, tag("text"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted (1 from a score of 0.5), spans."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = trained_toxicity(docs, read_table(spark, folder, "labels"))
    return with_toxicity(docs, model).select(
        "doc_id",
        (fold_of(F.col("doc_id"), FOLDS) == 0).alias("held_out"),
        "toxicity.score",
        (F.col("toxicity.score") >= TOXIC_FROM).cast("int").alias("predicted"),
        "toxicity.spans",
    )
