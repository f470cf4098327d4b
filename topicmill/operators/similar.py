"""Exact nearest neighbours by cosine for short vectors, without comparing all pairs.

Unit vectors are dealt to the cells of the nearest of some sampled pivots. Each vector first
finds its best matches in its own cell. Their distance bounds how far a better match can be,
and the triangle inequality tells which other cells may hold one; only those are searched.
Pivots are drawn from the vectors, so dense regions have many and cells stay small.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import staged

MAX_PIVOTS = 16_384
BLOCK_ROWS = 4_000
SEED = 11
SLACK = 1e-7  # above the rounding errors of distances made from cosines
MATCHES = "id string, other string, cosine double"


def _stacked(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()) if len(column) else np.zeros((0, 1))


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosines of all pairs of unit vectors, at most 1, summed in a fixed order so that each pair has one value."""
    total = np.zeros((len(a), len(b)))
    for x, y in zip(a.T, b.T, strict=True):
        total += x[:, None] * y
    return np.minimum(total, 1.0)


def best_matches(asked: pd.DataFrame, rows: pd.DataFrame, n: int) -> pd.DataFrame:
    """The n best of ``rows`` (id, vector) for each of ``asked``: highest cosine, ties to the smaller id, never itself."""
    if asked.empty or rows.empty:
        return pd.DataFrame({"id": [], "other": [], "cosine": []}).astype({"id": str, "other": str})
    found = cosines(_stacked(asked["vector"]), _stacked(rows["vector"]))
    ids, others = asked["id"].to_numpy(), rows["id"].to_numpy()
    found[ids[:, None] == others] = -np.inf
    cut = np.partition(found, -n, axis=1)[:, -n] if len(rows) > n else np.full(len(ids), -np.inf)
    i, j = np.nonzero((found >= cut[:, None]) & (found > -np.inf))
    pairs = pd.DataFrame({"id": ids[i], "other": others[j], "cosine": found[i, j]})
    return pairs.sort_values(["id", "cosine", "other"], ascending=[True, False, True]).groupby("id").head(n)


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * vectors @ pivots.T, 0.0))


def in_cells(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """``vectors`` (id, vector) with the ``cell`` of the nearest pivot and the distance ``off`` to it."""

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                apart = _distances(_stacked(rows["vector"]), pivots)
                yield rows.assign(cell=apart.argmin(axis=1).astype(np.int32), off=apart.min(axis=1))

    return vectors.mapInPandas(assign, "id string, vector array<double>, cell int, off double")


def cells_to_search(bounded: DataFrame, pivots: np.ndarray, radius: np.ndarray) -> DataFrame:
    """(id, vector, cell) for each cell that may hold a vector within ``bound`` of the vector, but for its own ``home``."""

    def reach(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                near = _distances(_stacked(rows["vector"]), pivots) - radius <= rows["bound"].to_numpy()[:, None] + SLACK
                near[np.arange(len(rows)), rows["home"].to_numpy()] = False
                i, cell = np.nonzero(near)
                yield rows[["id", "vector"]].iloc[i].assign(cell=cell.astype(np.int32))

    return bounded.mapInPandas(reach, "id string, vector array<double>, cell int")


def _search(asked: DataFrame, cells: DataFrame, n: int) -> DataFrame:
    """The best matches of ``asked`` within their cells, from blocks of bounded size."""

    def blocks(frame: DataFrame, name: str) -> DataFrame:
        return frame.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias(name))

    sizes = staged(blocks(cells, "parts").join(blocks(asked, "asks"), "cell"), "cell-sizes")

    def dealt(frame: DataFrame, own: str, own_blocks: str, other: str, other_blocks: str) -> DataFrame:
        placed = frame.select("id", "vector", "cell").join(sizes, "cell")
        placed = placed.withColumn(own, F.pmod(F.xxhash64("id"), F.col(own_blocks)))
        placed = placed.withColumn(other, F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(other_blocks) - 1)))
        return placed.select(*key, "id", "vector").toDF(*key, "id", "vector")  # columns of its own, if both sides are one table

    key = ["cell", "part", "ask"]
    rows, questions = dealt(cells, "part", "parts", "ask", "asks"), dealt(asked, "ask", "asks", "part", "parts")
    return questions.groupBy(key).cogroup(rows.groupBy(key)).applyInPandas(lambda a, b: best_matches(a, b, n), MATCHES)


def _ranked(matches: DataFrame, n: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("cosine"), "other"))
    return matches.withColumn("rank", rank).where(F.col("rank") <= n)


def nearest_by_cosine(vectors: DataFrame, n: int = 5) -> DataFrame:
    """(id, rank, other, cosine): the n other rows of ``vectors`` (id, vector) most alike each one, exactly.

    Ids are distinct strings, vectors have one length and aren't zero. Ties go to the smaller
    id; a row has fewer matches only if there are fewer others.
    """
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    unit = staged(vectors.select("id", F.transform("vector", lambda x: x / length).alias("vector")), "unit-vectors")
    n_pivots = min(MAX_PIVOTS, max(1, ceil(sqrt(unit.count()))))
    drawn = unit.orderBy(F.xxhash64("id", F.lit(SEED)), "id").limit(n_pivots).collect()
    if not drawn:
        return unit.select("id", F.lit(1).alias("rank"), F.col("id").alias("other"), F.lit(0.0).alias("cosine"))
    pivots = np.array([r["vector"] for r in drawn])
    cells = staged(in_cells(unit, pivots), "cells")
    radius = np.full(len(pivots), -np.inf)  # a cell without vectors is never searched
    for r in cells.groupBy("cell").agg(F.max("off").alias("radius")).collect():
        radius[r["cell"]] = r["radius"]
    own = staged(_search(cells, cells, n), "own-matches")
    bounds = _ranked(own, n).where(F.col("rank") == n).select("id", F.sqrt(F.greatest(2 - 2 * F.col("cosine"), F.lit(0.0))).alias("bound"))
    bounded = cells.join(bounds, "id", "left").select(
        "id", "vector", F.col("cell").alias("home"), F.coalesce("bound", F.lit(2.0)).alias("bound"))
    others = _search(staged(cells_to_search(bounded, pivots, radius), "searches"), cells, n)
    return _ranked(own.unionByName(others), n).select("id", F.col("rank").cast("int"), "other", "cosine")
