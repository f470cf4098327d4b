"""Nearest neighbours by cosine equal a comparison of all pairs, and compare far fewer."""

from __future__ import annotations

import numpy as np
import pytest

from topicmill.operators import similar


def profiles(n: int, seed: int) -> np.ndarray:
    """Topic shares around a few corners, as businesses of a few kinds have them; some rows are equal."""
    draw = np.random.default_rng(seed)
    found = draw.dirichlet(np.full(10, 0.05), n)
    found[: n // 10] = found[0]
    return found


@pytest.mark.parametrize(("rows", "block"), [(700, 4_000), (300, 20), (4, 4_000), (1, 4_000), (0, 4_000)])
def test_equal_to_all_pairs(spark, monkeypatch, rows, block):
    monkeypatch.setattr(similar, "BLOCK_ROWS", block)
    vectors = profiles(rows, rows + 1) if rows else np.zeros((0, 10))
    frame = spark.createDataFrame([(f"b{i:04}", v.tolist()) for i, v in enumerate(vectors)], "id string, vector array<double>")
    found = {(r["id"], r["rank"]): (r["other"], r["cosine"]) for r in similar.nearest_by_cosine(frame, 5).collect()}
    length = np.sqrt(sum(vectors[:, i] ** 2 for i in range(10)))
    whole = similar.cosines(vectors / length[:, None], vectors / length[:, None])
    expected = {}
    for i in range(rows):
        order = sorted((-whole[i, j], j) for j in range(rows) if j != i)[:5]
        expected |= {(f"b{i:04}", r + 1): (f"b{j:04}", -c) for r, (c, j) in enumerate(order)}
    assert found == expected


def test_most_cells_are_left_out(spark):
    vectors = profiles(3_000, 5)[300:]
    vectors /= np.sqrt((vectors**2).sum(axis=1))[:, None]
    pivots = vectors[::50]
    frame = spark.createDataFrame([(str(i), v.tolist()) for i, v in enumerate(vectors)], "id string, vector array<double>")
    cells = similar.in_cells(frame, pivots)
    radius = np.zeros(len(pivots))
    for r in cells.groupBy("cell").agg({"off": "max"}).collect():
        radius[r["cell"]] = r[1]
    whole = np.sort(similar.cosines(vectors, vectors), axis=1)[:, -6]
    bounds = spark.createDataFrame([(str(i), float(np.sqrt(2 - 2 * c))) for i, c in enumerate(whole)], "id string, bound double")
    searched = similar.cells_to_search(cells.withColumnRenamed("cell", "home").join(bounds, "id"), pivots, radius)
    assert searched.count() < len(vectors) * len(pivots) / 4
