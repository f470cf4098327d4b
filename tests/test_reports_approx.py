"""Reports without exact SQL: sketches within their error bounds, alignment against brute force."""

from __future__ import annotations

from pyspark.sql import functions as F

from topicmill.plans import reports
from topicmill.plans.modelling import topic_alignment


def test_vocabulary_estimate_within_five_percent(spark, sf001):
    est = reports.approx_vocabulary_size(spark, sf001).first()
    docs = reports.corpus_docs(spark, sf001)
    exact = docs.select(F.explode("terms").alias("t")).where("t <> 'na'").distinct().count()
    assert abs(est["distinct_terms_estimate"] - exact) <= 0.05 * exact
    assert est["documents"] == docs.count()


def test_length_quantiles_rank_error(spark, sf001):
    got = reports.approx_review_length_quantiles(spark, sf001).orderBy("p").collect()
    lengths = sorted(r["n"] for r in reports.review_stop_words_removed(spark, sf001)
                     .select(F.size("tokens").alias("n")).collect())
    n = len(lengths)
    prev = -1
    for r in got:
        v = r["length_at_p"]
        assert v in set(lengths) and v >= prev
        lo = sum(1 for x in lengths if x < v)
        hi = sum(1 for x in lengths if x <= v)
        assert lo - 0.01 * n <= r["p"] * n <= hi + 0.01 * n
        prev = v


def test_alignment_equals_brute_force(spark):
    em = spark.createDataFrame([(0, ["a", "b", "c"]), (1, ["d", "e", "f"]), (2, ["x", "y", "z"])],
                               "topic int, term_words array<string>")
    on = spark.createDataFrame([(0, ["c", "d", "q"]), (1, ["a", "b", "q"]), (2, ["d", "e", "f"])],
                               "topic int, term_words array<string>")
    got = {r["em_topic"]: (r["online_topic"], r["jaccard"], r["shared_words"])
           for r in topic_alignment(em, on).collect()}
    e_rows, o_rows = em.collect(), on.collect()
    for e in e_rows:
        a = set(e["term_words"])
        scored = [(-(len(a & set(o["term_words"])) / len(a | set(o["term_words"]))), o["topic"]) for o in o_rows]
        nj, best = min(scored)
        assert got[e["topic"]][:2] == (best, -nj)
        assert got[e["topic"]][2] == sorted(a & set(next(o for o in o_rows if o["topic"] == best)["term_words"]))
