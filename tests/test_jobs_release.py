"""Jobs leave no cached data behind, and category models use their own category's reviews.

Online fits only: an EM model of MLlib holds its graph until it is garbage-collected.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from topicmill.operators import corpus as C
from topicmill.plans import modelling, reports
from topicmill.sources.reviews import business_categories
from topicmill.sources.tables import Tables

SHORT = {"k": 3, "iterations": 2}
JOBS = {
    "online_topics": lambda spark, folder: modelling.online_topics(spark, folder, **SHORT),
    "online_fitted_prior": lambda spark, folder: modelling.online_fitted_prior(spark, folder, **SHORT),
    "log_perplexity_scores": lambda spark, folder: modelling.log_perplexity_scores(spark, folder, **SHORT),
    "business_topic_profile": lambda spark, folder: modelling.business_topic_profile(spark, folder, **SHORT),
    "user_topic_profile": lambda spark, folder: modelling.user_topic_profile(spark, folder, **SHORT),
    "topic_coherence": lambda spark, folder: modelling.topic_coherence(spark, folder, **SHORT),
    "corpus_profile": reports.corpus_profile,
    "review_term_counts": reports.review_term_counts,
}


def cached(spark) -> set[int]:
    return set(spark.sparkContext._jsc.getPersistentRDDs().keySet())


@pytest.mark.parametrize("name", JOBS)
def test_no_cached_data_remains(spark, sf0001, name):
    before = cached(spark)
    assert JOBS[name](spark, sf0001).count() > 0
    assert cached(spark) <= before


def test_category_models_use_their_own_reviews(spark, sf0001):
    t = Tables(spark, sf0001)
    docs = reports.corpus_docs(spark, sf0001).where("split = 'train'").join(business_categories(t.businesses()), "business_id")
    sizes = {r["category"]: r["count"] for r in docs.groupBy("category").count().collect()}
    least = sorted(sizes.values())[-2]
    found = modelling.per_category_topic_models(spark, sf0001, min_reviews=least, k=2, iterations=2)
    topics = found.collect()
    assert {r["category"] for r in topics} == {c for c, n in sizes.items() if n >= least}
    for category in {r["category"] for r in topics}:
        own = [r for r in topics if r["category"] == category]
        words = {w for r in own for w in r["term_words"]}
        known = C.vocabulary_frame(docs.where(F.col("category") == category)).where(F.col("term").isin(list(words)))
        assert len(own) == 2 and known.count() == len(words)
    assert modelling.per_category_topic_models(spark, sf0001, min_reviews=10**9).isEmpty()
