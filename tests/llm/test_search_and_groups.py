"""Top-k search, near-duplicate groups and components against brute force."""

from __future__ import annotations

import numpy as np
import pytest
import xxhash

from topicmill.llm import simhash, topk
from topicmill.llm.components import connected_components


def brute_components(values: list[int]) -> dict[int, int]:
    root = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= 3 and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(300, 8)).round(2)
    vectors[50:120] = vectors[50]  # many ties
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [1.0, None] + [0.0] * 6), (902, [float("nan")] * 8), (903, [float("inf")] * 8), (None, [1.0] * 8)]
    frame = spark.createDataFrame(rows + odd + rows[:3], "vec_id long, embedding array<float>")
    data = topk.integer_vectors(frame)
    whole = np.floor(1024 * vectors.astype(np.float32).astype(float)).astype(int)
    found = topk.top_k(data.where("vec_id % 10 = 0"), data, k=5, pivots=4).collect()
    expected = set()
    for q in range(0, 300, 10):
        scores = whole @ whole[q]
        best = sorted((-s, i) for i, s in enumerate(scores) if i != q)[:5]
        expected |= {(q, r + 1, i, -s) for r, (s, i) in enumerate(best)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_bounds_exclude_far_cells(spark):
    rows = [(i, [1000 * (i % 2) + i % 7, 1000 * (1 - i % 2)]) for i in range(60)]
    data = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = topk.top_k(data.where("vec_id < 4"), data, k=3, pivots=2).collect()
    for q in range(4):
        scores = sorted((-sum(a * b for a, b in zip(rows[q][1], v)), i) for i, v in rows if i != q)[:3]
        assert [(r["score"], r["vec_id"]) for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == q] == [(-s, i) for s, i in scores]


def test_empty_search(spark):
    empty = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert topk.top_k(empty, empty).isEmpty()


def test_fingerprint_by_definition():
    text = "One two\tTHREE four ÄB five one two three"
    words = "one two three four Äb five one two three".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text.encode()) % 2**64 == expected
    assert simhash.fingerprint(b"One Two") % 2**64 == xxhash.xxh64_intdigest("one two", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(b" \n") == 0


@pytest.mark.parametrize("block", [2_048, 5])
def test_links_connect_all_near_fingerprints(spark, monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK", block)
    rng = np.random.default_rng(3)
    values = {0, 1, 2**63, 2**63 | 7}
    for base in rng.integers(0, 2**63, 12):
        for _ in range(10):
            flips = rng.choice(64, rng.integers(0, 5), replace=False)
            values.add(int(base) ^ sum(1 << int(f) for f in flips))
    expected = brute_components(sorted(values))
    signed = {v: v - 2**64 if v >= 2**63 else v for v in values}
    frame = spark.createDataFrame([(v,) for v in signed.values()], "fingerprint long")
    roots = {r["node"]: r["root"] for r in connected_components(simhash.linked_fingerprints(frame)).collect()}
    groups: dict[int, set[int]] = {}
    for v in values:
        groups.setdefault(roots.get(signed[v], signed[v]), set()).add(expected[v])
    assert all(len(g) == 1 for g in groups.values()) and len(groups) == len(set(expected.values()))


def test_one_document_of_each_group_stays(spark):
    rows = [(3, "a b c d", "x"), (1, "A b c d", "x"), (7, None, "x"), (5, "", "x"), (9, "other words here", "x"), (9, "other words here", "x"), (None, "a b c d", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 1, 5, 9]


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    roots = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert roots == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_different_texts_under_one_id_are_judged_apart(spark):
    rows = [(1, "a b c d e f g"), (5, "a b c d e f g"), (5, "quite other words stand in here"), (5, "quite other words stand in here"), (6, "x y z")]
    kept = simhash.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect())) == [rows[0], rows[2], rows[4]]


def test_components_equal_brute_force(spark):
    draw = np.random.default_rng(8)
    words = [f"w{i}" for i in range(40)]
    base = [" ".join(draw.choice(words, 60)) for _ in range(12)]
    texts = [b.replace(f"w{i}", "new", int(i % 2)) for i in range(8) for b in base] + [None, "", "one two"]
    rows = [(1000 - i, t) for i, t in enumerate(texts)]
    found = {r["doc_id"]: r for r in simhash.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    prints = {i: simhash.fingerprint((t or "").encode()) % 2**64 for i, t in rows}
    root = brute_components(sorted(set(prints.values())))
    first = {r: min(i for i, p in prints.items() if root[p] == r) for r in set(root.values())}
    assert {i: r["component_id"] for i, r in found.items()} == {i: first[root[p]] for i, p in prints.items()}
    assert {i for i, r in found.items() if r["stays"]} == set(first.values())


def test_vectors_under_one_id_all_compete(spark):
    rows = [(0, [1, 0]), (1, [5, 0]), (1, [9, 1]), (2, [7, 0]), (2, [7, 0]), (3, [1, 1])]
    data = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = topk.top_k(data.where("vec_id = 0"), data, k=3, pivots=2).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in found] == [(1, 9), (2, 7), (1, 5)]
    empty = spark.createDataFrame([(1, []), (2, [1.0]), (3, [2.0])], "vec_id long, embedding array<float>")
    assert [r["vec_id"] for r in topk.integer_vectors(empty).collect()] == [2, 3]
