"""Language identification by rank-order profiles of character n-grams.

A profile lists the most frequent n-grams (one to three letters, words bounded by
blanks) in order. A document gets the language whose profile is nearest to its own
by the out-of-place distance: the sum of rank differences, with the full profile
length for an n-gram that the language's profile lacks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from .corpus import SAMPLE_SEED, fold_of, read_table

PROFILE = 400
TRAINING_ROWS = 2_000
FOLDS = 4
HELD_OUT = 2
UNKNOWN = "und"
CHUNK = 1 << 20
BORDER = 1  # stands for what is between words, so that a word's first letter differs from the letter alone


@cache
def _letters() -> np.ndarray:
    """Lower-case code point of every letter, 0 for all other characters."""
    table = np.zeros(0x110000, np.int64)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            table[code] = ord(char.lower()[0])
    return table


def ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """N-grams of a text as 63-bit codes (21 bits a character), most frequent first, and their counts."""
    parts, carried = [], np.zeros(1, np.int64)
    for start in range(0, len(text or ""), CHUNK):  # bounds the memory for very long texts
        points = np.frombuffer(text[start: start + CHUNK].encode("utf-32-le", "surrogatepass"), np.uint32)
        last = start + CHUNK >= len(text)
        line = np.concatenate([carried, _letters()[points], np.zeros(int(last), np.int64)])
        line = line[np.concatenate([[True], (line[1:] != 0) | (line[:-1] != 0)])]
        marked = np.maximum(line, BORDER)
        pairs = marked[:-1] << 21 | marked[1:]
        triples = np.where(line[1:-1] != 0, pairs[:-1] << 21 | marked[2:], 0)
        # n-grams that end before the new characters were counted with the chunk before
        new = len(carried)
        found, counts = np.unique(np.concatenate([line[new:], pairs[new - 1:], triples[max(0, new - 2):]]), return_counts=True)
        parts.append((found[found != 0], counts[found != 0]))
        carried = line[-2:]
    if not parts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    codes, counts = parts[0]
    if len(parts) > 1:
        codes, at = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
        counts = np.bincount(at, np.concatenate([p[1] for p in parts])).astype(np.int64)
    order = np.lexsort((codes, -counts))
    return codes[order], counts[order]


def _counted(texts: pa.Array) -> pa.Array:
    rows = [[{"gram": int(g), "n": int(n)} for g, n in zip(*ngrams(t.as_py()), strict=True)] for t in texts]
    return pa.array(rows, pa.list_(pa.struct([("gram", pa.int64()), ("n", pa.int64())])))


@dataclass(frozen=True)
class LanguageProfiles:
    """Ranks of all profile n-grams: one row a language, ``size`` where its profile lacks the n-gram."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    def nearest(self, text: str | None) -> tuple[str, float]:
        """(language, score): score is 1 for an identical profile, 0 for one with nothing in common."""
        own = ngrams(text)[0][: self.size]
        if not len(own) or not self.languages:
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        ranks = np.where(self.grams[at] == own, self.ranks[:, at], self.size)
        places = np.abs(ranks - np.arange(len(own)))
        distance = np.where(ranks == self.size, self.size, places).sum(axis=1)
        best = int(distance.argmin())  # ties: the first language by name
        return self.languages[best], float(1 - distance[best] / (self.size * len(own)))


def learn_profiles(labelled: DataFrame, size: int = PROFILE, per_language: int = TRAINING_ROWS) -> LanguageProfiles:
    """Profiles from ``labelled`` (doc_id, text, lang), by about ``per_language`` documents of each language.

    The sample goes by a seeded hash of the id. Rows without a language teach nothing.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("lang is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageProfiles([], np.zeros(0, np.int64), np.zeros((0, 0), np.int64), size)
    place = F.pmod(F.xxhash64("doc_id", F.lit(SAMPLE_SEED)), F.lit(1 << 30)) / float(1 << 30)
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))])
    counted = arrow_udf(_counted, "array<struct<gram:bigint,n:bigint>>")
    counts = (
        labelled.where(place <= F.element_at(share, F.col("lang")))
        .select("lang", F.explode(counted("text")).alias("g"))
        .groupBy("lang", "g.gram").agg(F.sum("g.n").alias("n"))
    )
    ranked = counts.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")))
    top = ranked.where(F.col("rank") <= size).select("lang", "gram", "rank").collect()
    languages = sorted({r["lang"] for r in top})
    grams = np.array(sorted({r["gram"] for r in top}), np.int64)
    ranks = np.full((len(languages), len(grams)), size, np.int64)
    for r in top:
        ranks[languages.index(r["lang"]), np.searchsorted(grams, r["gram"])] = r["rank"] - 1
    return LanguageProfiles(languages, grams, ranks, size)


def with_language(docs: DataFrame, profiles: LanguageProfiles, column: str = "language") -> DataFrame:
    """``docs`` with struct ``column`` (lang_pred, score) from the whole text; 'und' and 0 for texts without letters."""

    @arrow_udf("struct<lang_pred:string,score:double>")
    def nearest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [profiles.nearest(t.as_py()) for t in texts]
            yield pa.StructArray.from_arrays(
                [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                ["lang_pred", "score"],
            )

    return docs.withColumn(column, nearest("text"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learnt outside fold 2 of 4: doc_id, held_out, lang_pred, score."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = fold_of(F.col("doc_id"), FOLDS) == HELD_OUT
    profiles = learn_profiles(docs.where(~held_out))
    return with_language(docs.select("doc_id", "text"), profiles).select(
        "doc_id", held_out.alias("held_out"), "language.lang_pred", "language.score"
    )
