"""Topic-model jobs over a folder of tables: fit, describe, score and profile.

Every job prepares the corpus once (tokens, nouns, hash split, capped training
vocabulary), fits on the training split and then reads results off the model
with distributed passes. Models are fitted with each optimizer's defaults
unless parameters say otherwise.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.hashing import TEST, TRAIN
from ..operators import corpus as C
from ..operators import evaluate as E
from ..operators import lda as L
from ..operators import mixtures as M
from ..operators.similar import nearest_by_cosine
from ..session import fresh_path, staged
from ..sources.reviews import business_categories
from ..sources.tables import Tables


def fit_on_tables(spark: SparkSession, data_dir: str, optimizer: str, nouns_only: bool = True,
                  **params) -> tuple[C.Corpus, L.TopicModel]:
    """Prepare the corpus of ``data_dir`` and fit one model on its training split."""
    t = Tables(spark, data_dir)
    corpus = C.build_corpus(t.reviews(), t.lexicon(), nouns_only=nouns_only)
    tm = L.fit_topics(corpus.vectors(TRAIN), corpus.vocabulary, optimizer, **params)
    return corpus, tm


def model_on_tables(spark: SparkSession, data_dir: str, optimizer: str, **params) -> L.TopicModel:
    """``fit_on_tables`` for results that come from the model alone: the corpus is released after the fit."""
    corpus, tm = fit_on_tables(spark, data_dir, optimizer, **params)
    corpus.release()
    return tm


def em_topics(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """EM fit (k=20, alpha=3.0, beta=1.1, 100 iterations, seed 80); ten heaviest words per topic."""
    tm = model_on_tables(spark, data_dir, L.EM, **params)
    return L.describe_topics(tm)


def online_topics(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Online fit (k=10, alpha=beta=0.1, 100 mini-batches of 5%); ten heaviest words per topic."""
    tm = model_on_tables(spark, data_dir, L.ONLINE, **params)
    return L.describe_topics(tm)


def em_long_fit_checkpointed(spark: SparkSession, data_dir: str, iterations: int = 200) -> DataFrame:
    """A long EM fit, checkpointed every 10 iterations; checkpoint files are removed afterwards."""
    tm = model_on_tables(spark, data_dir, L.EM, iterations=iterations, checkpoint_interval=10)
    rows = L.describe_topics(tm).collect()
    return spark.createDataFrame(rows, L.TOPICS_SCHEMA)


def online_fitted_prior(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """The per-topic document prior learnt by the Online fit, beside its starting value."""
    tm = model_on_tables(spark, data_dir, L.ONLINE, **params)
    return L.fitted_prior(tm)


def em_training_log_likelihood(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Log likelihood of the training tokens under the EM model, with the training token count."""
    corpus, tm = fit_on_tables(spark, data_dir, L.EM, **params)
    ll = E.training_log_likelihood(tm)
    tokens = E.token_count(corpus.vectors(TRAIN).select("features"))
    corpus.release()
    return spark.createDataFrame([(ll, tokens)], "training_log_likelihood double, tokens bigint")


def corpus_log_likelihood(spark: SparkSession, data_dir: str, optimizer: str = L.ONLINE, **params) -> DataFrame:
    """Variational bound of each split under a fitted model."""
    corpus, tm = fit_on_tables(spark, data_dir, optimizer, **params)
    bounds = E.split_bounds(tm, corpus)
    corpus.release()
    return E.bounds_frame(spark, bounds)


def log_perplexity_scores(spark: SparkSession, data_dir: str, optimizer: str = L.ONLINE, **params) -> DataFrame:
    """Minus the bound over the in-vocabulary token count, per split."""
    corpus, tm = fit_on_tables(spark, data_dir, optimizer, **params)
    rows = E.perplexity_rows(E.split_bounds(tm, corpus))
    corpus.release()
    return spark.createDataFrame(rows, "split string, log_perplexity double, tokens bigint")


def _both_fits(spark: SparkSession, data_dir: str, em_params: dict | None,
               online_params: dict | None) -> Iterator[tuple[C.Corpus, L.TopicModel]]:
    """One fit of each optimizer on a corpus prepared once, which is released after the last."""
    t = Tables(spark, data_dir)
    corpus = C.build_corpus(t.reviews(), t.lexicon())
    try:
        for opt, params in ((L.EM, em_params or {}), (L.ONLINE, online_params or {})):
            yield corpus, L.fit_topics(corpus.vectors(TRAIN), corpus.vocabulary, opt, **params)
    finally:
        corpus.release()


def comparable_perplexity(spark: SparkSession, data_dir: str, em_params: dict | None = None,
                          online_params: dict | None = None) -> DataFrame:
    """Per-token bound without the topic-prior term, for both optimizers."""
    rows = []
    for corpus, tm in _both_fits(spark, data_dir, em_params, online_params):
        rows += E.comparable_rows(tm, corpus, E.split_bounds(tm, corpus))
    return spark.createDataFrame(rows, "split string, optimizer string, log_perplexity double, tokens bigint")


def plug_in_perplexity(spark: SparkSession, data_dir: str, em_params: dict | None = None,
                       online_params: dict | None = None) -> DataFrame:
    """Per-token negative log probability under inferred mixtures and fitted topics, both optimizers."""
    rows = []
    for corpus, tm in _both_fits(spark, data_dir, em_params, online_params):
        rows += E.plug_in_rows(tm, corpus)
    return spark.createDataFrame(rows, "split string, optimizer string, perplexity_per_token double, tokens bigint")


def topic_term_matrix(spark: SparkSession, data_dir: str, optimizer: str = L.ONLINE, **params) -> DataFrame:
    """Every topic's probability for every vocabulary term, in long form with words."""
    tm = model_on_tables(spark, data_dir, optimizer, **params)
    return L.topic_term_matrix(tm)


def _mixtures(spark: SparkSession, data_dir: str, optimizer: str, keep: list[str], **params):
    """Every review's inferred mixture, written once so that reports on it infer nothing again, and the model."""
    corpus, tm = fit_on_tables(spark, data_dir, optimizer, **params)
    mixtures = staged(M.corpus_mixtures(tm, corpus, keep), "mixtures")
    corpus.release()
    return mixtures, tm


def review_topic_mixture(spark: SparkSession, data_dir: str, optimizer: str = L.ONLINE, **params) -> DataFrame:
    """Each review row's inferred topic mixture, for both splits."""
    mix, _ = _mixtures(spark, data_dir, optimizer, ["review_id", "split"], **params)
    return mix.select("review_id", "split", "topic_distribution")


def dominant_topic_per_review(spark: SparkSession, data_dir: str, optimizer: str = L.ONLINE, **params) -> DataFrame:
    mix, _ = _mixtures(spark, data_dir, optimizer, ["review_id"], **params)
    return M.dominant_topic(mix)


def business_topic_profile(spark: SparkSession, data_dir: str, optimizer: str = L.ONLINE, **params) -> DataFrame:
    mix, tm = _mixtures(spark, data_dir, optimizer, ["business_id"], **params)
    return M.business_profile(mix, Tables(spark, data_dir).businesses(), tm.k)


def business_similarity_by_topics(spark: SparkSession, data_dir: str, optimizer: str = L.ONLINE, min_reviews: int = 5,
                                  n: int = 5, **params) -> DataFrame:
    """For each business with enough counted reviews, the n others whose topic profiles are most alike, by cosine."""
    profiles = business_topic_profile(spark, data_dir, optimizer, **params).where(F.col("reviews") >= min_reviews)
    found = nearest_by_cosine(profiles.select(F.col("business_id").alias("id"), F.col("topic_share").alias("vector")), n)
    return found.select(F.col("id").alias("business_id"), "rank", F.col("other").alias("other_business_id"), "cosine")


def business_peer_ratings(spark: SparkSession, data_dir: str, optimizer: str = L.ONLINE, min_reviews: int = 5,
                          **params) -> DataFrame:
    """On which topics the reviewers of a business are happier or unhappier than those of its competitors."""
    mix, _ = _mixtures(spark, data_dir, optimizer, ["business_id", "stars"], **params)
    return M.peer_ratings(mix, Tables(spark, data_dir).businesses(), min_reviews)


def category_topic_profile(spark: SparkSession, data_dir: str, optimizer: str = L.ONLINE, **params) -> DataFrame:
    mix, tm = _mixtures(spark, data_dir, optimizer, ["business_id"], **params)
    return M.category_profile(mix, Tables(spark, data_dir).businesses(), tm.k)


def topic_prevalence_by_month(spark: SparkSession, data_dir: str, optimizer: str = L.ONLINE, **params) -> DataFrame:
    mix, tm = _mixtures(spark, data_dir, optimizer, ["date"], **params)
    return M.prevalence_by_month(mix, tm.k)


def topic_prevalence_by_stars(spark: SparkSession, data_dir: str, optimizer: str = L.ONLINE, **params) -> DataFrame:
    mix, tm = _mixtures(spark, data_dir, optimizer, ["stars"], **params)
    return M.prevalence_by_stars(mix, tm.k)


def user_topic_profile(spark: SparkSession, data_dir: str, optimizer: str = L.ONLINE, min_reviews: int = 3,
                       **params) -> DataFrame:
    mix, tm = _mixtures(spark, data_dir, optimizer, ["user_id", "review_id", "loaded_at"], **params)
    return M.user_profile(mix, tm.k, min_reviews)


def topic_top_reviews(spark: SparkSession, data_dir: str, optimizer: str = L.ONLINE, n: int = 5,
                      **params) -> DataFrame:
    """For each topic, the n reviews it dominates most: examples to read when naming a topic."""
    mix, _ = _mixtures(spark, data_dir, optimizer, ["review_id"], **params)
    return M.top_reviews_per_topic(mix, n)


def topic_coherence(spark: SparkSession, data_dir: str, optimizer: str = L.ONLINE, **params) -> DataFrame:
    """Co-occurrence coherence of each topic's ten words over the training reviews."""
    corpus, tm = fit_on_tables(spark, data_dir, optimizer, **params)
    coherence = E.topic_coherence(L.describe_topics(tm), corpus.docs)
    corpus.release()
    return coherence


def optimizer_topic_alignment(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each EM topic matched to the Online topic sharing the most top words (Jaccard)."""
    t = Tables(spark, data_dir)
    corpus = C.build_corpus(t.reviews(), t.lexicon())
    em = L.describe_topics(L.fit_topics(corpus.vectors(TRAIN), corpus.vocabulary, L.EM, k=k))
    on = L.describe_topics(L.fit_topics(corpus.vectors(TRAIN), corpus.vocabulary, L.ONLINE, k=k))
    corpus.release()
    return topic_alignment(em, on)


def topic_alignment(em: DataFrame, online: DataFrame) -> DataFrame:
    """Best Jaccard match per EM topic among the Online topics, ties to the lowest Online topic.

    Overlaps come from an equi-join on shared words, so only topic pairs that
    share a word are ever formed; a topic sharing none gets the lowest Online
    topic with Jaccard 0.
    """
    a = em.select(F.col("topic").alias("em_topic"), F.explode(F.array_distinct("term_words")).alias("word"))
    b = online.select(F.col("topic").alias("online_topic"), F.explode(F.array_distinct("term_words")).alias("word"))
    size_a = a.groupBy("em_topic").agg(F.count(F.lit(1)).alias("na"))
    size_b = b.groupBy("online_topic").agg(F.count(F.lit(1)).alias("nb"))
    shared = a.join(b, "word").groupBy("em_topic", "online_topic").agg(
        F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_list("word")).alias("shared_words"))
    scored = shared.join(size_a, "em_topic").join(size_b, "online_topic").select(
        "em_topic", "online_topic", (F.col("n") / (F.col("na") + F.col("nb") - F.col("n"))).alias("jaccard"),
        "shared_words")
    best = scored.groupBy("em_topic").agg(
        F.min_by(F.struct("online_topic", "jaccard", "shared_words"),
                 F.struct((-F.col("jaccard")).alias("nj"), F.col("online_topic"))).alias("m"))
    first_online = online.agg(F.min("topic").alias("o")).first()["o"]
    everyone = em.select(F.col("topic").alias("em_topic")).join(best, "em_topic", "left")
    return everyone.select(
        "em_topic",
        F.coalesce(F.col("m.online_topic"), F.lit(first_online)).cast("int").alias("online_topic"),
        F.coalesce(F.col("m.jaccard"), F.lit(0.0)).alias("jaccard"),
        F.coalesce(F.col("m.shared_words"), F.array().cast("array<string>")).alias("shared_words"),
    ).orderBy("em_topic")


def model_save_and_score(spark: SparkSession, data_dir: str, optimizer: str = L.ONLINE, path: str | None = None,
                         **params) -> DataFrame:
    """Save model and vocabulary to a folder, load them in a new session and score the test split there.

    The new session reads only the saved folder and the reviews to score; the
    training data and the fitted objects of the first session are not used.
    """
    tm = model_on_tables(spark, data_dir, optimizer, **params)
    target = path or fresh_path(spark, "topic-model")
    L.save_topic_model(tm, target)
    fresh = spark.newSession()
    loaded = L.load_topic_model(fresh, target)
    t = Tables(fresh, data_dir)
    test = C.prepared_docs(t.reviews(), t.lexicon()).where(F.col("split") == TEST)
    return M.topic_mixtures(loaded, C.vectorize(test, loaded.vocabulary), ["review_id"]).select(
        "review_id", "topic_distribution")


def per_category_topic_models(spark: SparkSession, data_dir: str, min_reviews: int = 1000, k: int = 5,
                              **params) -> DataFrame:
    """A small Online model per large category, on that category's own training reviews and vocabulary.

    The reviews of large categories are written once, in a folder per category, so each fit reads only its own.
    """
    t = Tables(spark, data_dir)
    cats = business_categories(t.businesses())
    train = C.with_split(t.reviews()).where(F.col("split") == TRAIN)
    sizes = train.groupBy("business_id").agg(F.count(F.lit(1)).alias("n")).join(cats, "business_id")
    large = sizes.groupBy("category").agg(F.sum("n").alias("n")).where(F.col("n") >= min_reviews)
    qualifying = sorted(r["category"] for r in large.collect())
    docs = C.prepared_docs(t.reviews(), t.lexicon()).where(F.col("split") == TRAIN)
    in_cat = docs.join(cats.where(F.col("category").isin(qualifying)), "business_id").select("review_id", "terms", "category")
    in_cat = staged(in_cat.hint("rebalance", "category"), "category-reviews", "category")
    rows = []
    for category in qualifying:
        own = in_cat.where(F.col("category") == category)
        vocab = C.Vocabulary.collect(C.vocabulary_frame(own, "terms"))
        tm = L.fit_topics(C.vectorize(own, vocab, "terms"), vocab, L.ONLINE, k=k, **params)
        rows += [(category, r["topic"], r["term_words"], r["term_weights"]) for r in L.describe_topics(tm).collect()]
    return spark.createDataFrame(rows, "category string, topic int, term_words array<string>, term_weights array<double>")
