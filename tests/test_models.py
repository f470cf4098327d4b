"""Model fits: planted topics are recovered, and the invariants of topics and scores hold."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from topicmill.functions.hashing import TEST, TRAIN
from topicmill.operators import corpus as C
from topicmill.operators import evaluate as E
from topicmill.operators import lda as L
from topicmill.operators import mixtures as M
from topicmill.sources.tables import Tables

GROUPS = [
    ["pizza", "cheese", "salad", "sauce", "bread"],
    ["hotel", "room", "pool", "lobby", "suite"],
    ["salon", "hair", "nails", "massage", "stylist"],
]


def planted(spark):
    """60 made-up documents of 20 tokens, each drawn from one of three disjoint word groups."""
    rows = []
    for i in range(60):
        words = GROUPS[i % 3]
        rows.append((f"d{i:03d}", [words[(i + j * j + j // 3) % 5] for j in range(20)]))
    docs = spark.createDataFrame(rows, "review_id string, terms array<string>")
    vocab = C.Vocabulary(sorted(w for g in GROUPS for w in g), [1] * 15)
    return C.vectorize(docs, vocab, "terms"), vocab


@pytest.mark.parametrize("optimizer,params", [
    ("EM", dict(alpha=1.1, beta=1.1)),
    ("Online", dict(alpha=0.1, beta=0.1, subsampling_rate=1.0, learning_offset=1.0)),
])
def test_planted_topics_are_recovered(spark, optimizer, params):
    vectors, vocab = planted(spark)
    tm = L.fit_topics(vectors, vocab, optimizer, k=3, iterations=20, num_partitions=1, **params)
    got = {frozenset(r["term_words"][:5]) for r in L.describe_topics(tm).collect()}
    assert got == {frozenset(g) for g in GROUPS}


@pytest.fixture(scope="module")
def fitted(spark, sf0001):
    t = Tables(spark, sf0001)
    corpus = C.build_corpus(t.reviews(), t.lexicon())
    models = {opt: L.fit_topics(corpus.vectors(TRAIN), corpus.vocabulary, opt, k=4, iterations=10)
              for opt in ("EM", "Online")}
    yield corpus, models
    corpus.release()


@pytest.mark.parametrize("optimizer", ["EM", "Online"])
def test_topic_invariants(fitted, optimizer):
    corpus, models = fitted
    tm = models[optimizer]
    rows = L.describe_topics(tm).collect()
    v = corpus.vocabulary.size
    assert [r["topic"] for r in rows] == list(range(tm.k))
    for r in rows:
        idx, w, words = r["term_indices"], r["term_weights"], r["term_words"]
        assert len(idx) == min(10, v) == len(set(idx))
        assert all(0 <= i < v for i in idx)
        assert all(x > 0 for x in w) and all(a >= b for a, b in zip(w, w[1:])) and sum(w) <= 1 + 1e-12
        assert words == [corpus.vocabulary.terms[i] for i in idx]


@pytest.mark.parametrize("optimizer", ["EM", "Online"])
def test_matrix_rows_sum_to_one(spark, fitted, optimizer):
    corpus, models = fitted
    m = L.topic_term_matrix(models[optimizer])
    sums = m.groupBy("topic").agg(F.sum("weight").alias("s"), F.count("*").alias("n")).collect()
    assert len(sums) == models[optimizer].k
    assert all(abs(r["s"] - 1) < 1e-9 and r["n"] == corpus.vocabulary.size for r in sums)


def test_perplexity_law_and_comparable(spark, fitted):
    corpus, models = fitted
    for tm in models.values():
        bounds = E.split_bounds(tm, corpus)
        for (s, ll, n), (_, lp, n2) in zip(bounds, E.perplexity_rows(bounds)):
            assert n == n2 and n > 0
            assert abs(lp * n + ll) <= 1e-9 * abs(ll)
        prior = E.topic_prior_term(tm, corpus.vectors(TRAIN).select("features"))
        for (s, opt, cp, n), (_, ll, _) in zip(E.comparable_rows(tm, corpus, bounds), bounds):
            assert abs(-cp * n + prior - ll) <= 1e-9 * abs(ll)


def test_em_training_likelihood_is_finite_and_negative(fitted):
    _, models = fitted
    ll = E.training_log_likelihood(models["EM"])
    assert math.isfinite(ll) and ll <= 0


def test_mixture_laws(spark, fitted):
    corpus, models = fitted
    tm = models["Online"]
    mix = M.corpus_mixtures(tm, corpus, ["review_id", "split"]).collect()
    assert len(mix) == corpus.docs.count()
    for r in mix:
        d = r["topic_distribution"]
        assert len(d) == tm.k and min(d) >= 0
        assert abs(sum(d) - 1) < 1e-9 if r["has_terms"] else sum(d) == 0


def test_plug_in_is_finite(spark, fitted):
    corpus, models = fitted
    for s, opt, value, n in E.plug_in_rows(models["Online"], corpus):
        assert n > 0 and math.isfinite(value) and value >= 0


def test_save_and_reload_scores_equal(spark, fitted, tmp_path):
    corpus, models = fitted
    tm = models["Online"]
    L.save_topic_model(tm, str(tmp_path / "m"))
    loaded = L.load_topic_model(spark, str(tmp_path / "m"))
    test = corpus.vectors(TEST)
    a = sorted((r["review_id"], tuple(r["topic_distribution"])) for r in M.topic_mixtures(tm, test, ["review_id"]).collect())
    b = sorted((r["review_id"], tuple(r["topic_distribution"]))
               for r in M.topic_mixtures(loaded, C.vectorize(corpus.docs.where(F.col("split") == TEST),
                                                               loaded.vocabulary), ["review_id"]).collect())
    assert len(a) == len(b)
    for (ia, da), (ib, db) in zip(a, b):
        assert ia == ib and all(abs(x - y) < 1e-9 for x, y in zip(da, db))


def test_refit_is_reproducible(spark, fitted):
    corpus, _ = fitted
    fits = [L.fit_topics(corpus.vectors(TRAIN), corpus.vocabulary, "Online", k=3, iterations=5) for _ in range(2)]
    a, b = (sorted(tuple(r["term_weights"]) for r in L.describe_topics(tm).collect()) for tm in fits)
    assert all(abs(x - y) < 1e-9 for ra, rb in zip(a, b) for x, y in zip(ra, rb))


def test_bad_parameters_are_rejected(fitted):
    corpus, _ = fitted
    for opt, kw in [("EM", dict(k=1)), ("EM", dict(alpha=1.0)), ("EM", dict(beta=0.9)), ("Online", dict(k=1))]:
        with pytest.raises(ValueError):
            L.fit_topics(corpus.vectors(TRAIN), corpus.vocabulary, opt, iterations=1, **kw)


def test_top_reviews_per_topic(spark, fitted):
    corpus, models = fitted
    tm = models["Online"]
    mix = M.corpus_mixtures(tm, corpus, ["review_id"])
    top = M.top_reviews_per_topic(mix, 3).collect()
    by_topic: dict[int, list] = {}
    for r in top:
        by_topic.setdefault(r["topic"], []).append(r)
    assert set(by_topic) == set(range(tm.k))
    best = {}
    for r in mix.where("has_terms").collect():
        for t, v in enumerate(r["topic_distribution"]):
            best.setdefault(t, []).append((-v, r["review_id"]))
    for t, rows in by_topic.items():
        rows.sort(key=lambda r: r["rank"])
        want = sorted(set(best[t]))[:3]
        assert [(-r["share"], r["review_id"]) for r in rows] == want


def test_profile_laws(spark, fitted, sf0001):
    corpus, models = fitted
    tm = models["Online"]
    businesses = Tables(spark, sf0001).businesses()
    keep = ["review_id", "business_id", "user_id", "stars", "date", "loaded_at", "split"]
    mix = M.corpus_mixtures(tm, corpus, keep).cache()
    n_with_terms = mix.where("has_terms").count()
    prof = M.business_profile(mix, businesses, tm.k).collect()
    assert sum(r["reviews"] for r in prof) == n_with_terms
    for r in prof:
        assert abs(sum(r["topic_share"]) - 1) < 1e-6 and r["reviews"] >= 1
        assert r["dominant_topic"] == r["topic_share"].index(max(r["topic_share"]))
    for r in M.category_profile(mix, businesses, tm.k).collect():
        assert abs(sum(r["topic_share"]) - 1) < 1e-6 and r["businesses"] >= 1
    for df, key in ((M.prevalence_by_month(mix, tm.k), "month"), (M.prevalence_by_stars(mix, tm.k), "stars")):
        groups: dict = {}
        for r in df.collect():
            groups.setdefault(r[key], []).append(r)
        for rows in groups.values():
            assert len(rows) == tm.k and len({r["reviews"] for r in rows}) == 1
            assert abs(sum(r["share"] for r in rows) - 1) < 1e-6
    for r in M.user_profile(mix, tm.k, min_reviews=1).collect():
        assert abs(sum(r["topic_share"]) - 1) < 1e-6
    for r in M.dominant_topic(mix).collect():
        assert r["topic"] is None or r["share"] >= 1 / tm.k - 1e-12
    mix.unpersist()


def test_coherence_is_exact_given_words(spark, fitted):
    corpus, models = fitted
    topics = L.describe_topics(models["Online"])
    got = {r["topic"]: r["coherence"] for r in E.topic_coherence(topics, corpus.docs).collect()}
    docs = [set(r["terms"]) for r in corpus.docs.where(F.col("split") == TRAIN).collect()]
    for r in topics.collect():
        ws = r["term_words"]
        want = 0.0
        for i in range(len(ws)):
            for j in range(i):
                d_j = sum(1 for d in docs if ws[j] in d)
                d_ij = sum(1 for d in docs if ws[i] in d and ws[j] in d)
                want += math.log((d_ij + 1) / d_j)
        assert abs(got[r["topic"]] - want) < 1e-9


def test_plug_in_equals_brute_force(spark, fitted):
    import numpy as np

    corpus, models = fitted
    tm = models["Online"]
    phi = np.zeros((tm.k, corpus.vocabulary.size))
    for r in L.topic_term_matrix(tm).collect():
        phi[r["topic"], r["term_index"]] = r["weight"]
    scored = tm.scorer().transform(corpus.vectors()).select("split", "features", "topicDistribution").collect()
    want = {}
    for r in scored:
        f, theta = r["features"], r["topicDistribution"].toArray()
        if f.numNonzeros() == 0:
            continue
        p = theta @ phi[:, f.indices]
        ll, n = want.get(r["split"], (0.0, 0))
        want[r["split"]] = (ll + float(np.sum(f.values * np.log(p))), n + int(f.values.sum()))
    for s, opt, value, n in E.plug_in_rows(tm, corpus):
        ll, n2 = want[s]
        assert n == n2 and abs(value - (-ll / n2)) <= 1e-9 * abs(value)
