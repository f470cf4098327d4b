"""Peer ratings equal a sum over all competitors' rows in plain Python."""

from __future__ import annotations

import math
from collections import defaultdict

from topicmill.operators.mixtures import peer_ratings
from topicmill.plans import modelling
from topicmill.sources.tables import Tables

MIXTURES = "business_id string, stars int, topic_distribution array<double>, has_terms boolean"


def by_hand(rows, categories, min_reviews):
    per = defaultdict(list)
    for r in rows:
        if r["has_terms"] and r["stars"] is not None:
            per[r["business_id"]].append((r["stars"], r["topic_distribution"]))

    def rating(some, topic):
        weight = math.fsum(mix[topic] for _, mix in some)
        return math.fsum(stars * mix[topic] for stars, mix in some) / weight if weight else None

    found = {}
    for business, own in per.items():
        for category in categories.get(business, ()) if len(own) >= min_reviews else ():
            peers = [row for other, more in per.items() if other != business and category in categories.get(other, ()) for row in more]
            for topic in range(len(own[0][1])):
                found[business, category, topic] = (len(own), rating(own, topic), rating(peers, topic))
    return found


def same(got, want):
    got = {(r["business_id"], r["category"], r["topic"]): (r["reviews"], r["rating"], r["peer_rating"], r["gap"]) for r in got}
    assert got.keys() == want.keys() and got
    for key, (reviews, rating, peers) in want.items():
        gap = None if rating is None or peers is None else rating - peers
        for a, b in zip(got[key], (reviews, rating, peers, gap), strict=True):
            assert (a is None and b is None) or math.isclose(a, b, abs_tol=1e-9), (key, got[key])


def test_small_cases(spark):
    rows = [("a", 5, [0.9, 0.1], True), ("a", 1, [0.2, 0.8], True), ("b", 3, [1.0, 0.0], True), ("b", 4, [1.0, 0.0], True),
            ("c", 2, [0.5, 0.5], True), ("a", None, [0.5, 0.5], True), ("a", 2, [0.0, 0.0], False), ("unlisted", 1, [0.5, 0.5], True)]
    mixtures = spark.createDataFrame(rows, MIXTURES)
    listed = [("a", " Food,food, Bars"), ("b", "FOOD"), ("c", "food"), ("d", "bars"), ("e", None)]
    businesses = spark.createDataFrame(listed, "business_id string, categories string")
    categories = {"a": {"food", "bars"}, "b": {"food"}, "c": {"food"}, "d": {"bars"}}
    got = peer_ratings(mixtures, businesses, 2).collect()
    same(got, by_hand(mixtures.collect(), categories, 2))
    alone = [r for r in got if r["category"] == "bars"]
    assert alone and all(r["peer_rating"] is None and r["gap"] is None for r in alone)
    assert [r["rating"] for r in got if r["business_id"] == "b"].count(None) == 1
    assert peer_ratings(mixtures.limit(0), businesses).count() == 0


def test_fitted_topics(spark, sf0001):
    businesses = Tables(spark, sf0001).businesses().select("business_id", "categories").collect()
    categories = {r["business_id"]: {c.strip().lower() for c in (r["categories"] or "").split(",")} - {""} for r in businesses}
    mix, _ = modelling._mixtures(spark, sf0001, "Online", ["business_id", "stars"], k=3, iterations=3)
    same(peer_ratings(mix, Tables(spark, sf0001).businesses()).collect(), by_hand(mix.collect(), categories, 5))
