"""Topic releases: from the raw feed to topics for readers, published as a whole.

A release is a folder with the clean reviews' quarantine, the sweep (topics and statistics
of every run, and the models), and the described topics. The topics are written last, so a
release counts as published once their table is complete; readers take the newest one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import corpus as C
from ..operators import lda as L
from ..operators import mixtures as M
from ..session import fresh_path, staged
from ..sources import fs
from ..sources.grids import load_runs
from ..sources.tables import Tables
from .ingest import latest_per_id, split_feed
from .studies import COMPARABLE, best_of
from .sweep import DEFAULT_GRIDS, model_path, run_sweep

# Weight of a term's share in the topic against how much more common it is there than elsewhere.
COMMONNESS = 0.6


def distinctive_words(tm: L.TopicModel, n: int = L.N_TERMS) -> DataFrame:
    """(topic, distinctive_words): the terms with the highest 0.6 ln(w) + 0.4 ln(w / p), ties by term.

    w is the term's weight in the topic and p its share of the training tokens.
    """
    matrix = L.topic_term_matrix(tm)
    counts = tm.vocabulary.frame(matrix.sparkSession).select("term_index", "term_count")
    lift = F.log("weight") - F.log(F.col("term_count") / float(sum(tm.vocabulary.counts)))
    scored = matrix.join(counts, "term_index").withColumn("score", COMMONNESS * F.log("weight") + (1 - COMMONNESS) * lift)
    place = F.row_number().over(Window.partitionBy("topic").orderBy(F.desc("score"), "term"))
    best = scored.withColumn("place", place).where(F.col("place") <= n)
    words = best.groupBy("topic").agg(F.sort_array(F.collect_list(F.struct("place", "term"))).alias("w"))
    return words.select("topic", F.col("w.term").alias("distinctive_words"))


def described_topics(tm: L.TopicModel, mixtures: DataFrame) -> DataFrame:
    """One row per topic of ``tm``: its share of ``mixtures`` (topic_distribution, has_terms, stars), mean stars and words."""
    totals = mixtures.agg(F.count("*").alias("documents"), F.count_if("has_terms").alias("counted"))
    values = mixtures.where("has_terms").select("stars", F.posexplode("topic_distribution").alias("topic", "value"))
    rated = F.col("stars").isNotNull()
    per_topic = values.groupBy("topic").agg(
        F.sum("value").alias("total"),
        (F.sum(F.when(rated, F.col("value") * F.col("stars"))) / F.nullif(F.sum(F.when(rated, F.col("value"))), F.lit(0.0))).alias("mean_stars"),
    )
    found = L.describe_topics(tm).select("topic", "term_words").join(per_topic, "topic", "left").join(distinctive_words(tm), "topic")
    sizes = totals.first()
    return found.select(
        "topic", F.lit(sizes["documents"]).alias("documents"), (F.col("total") / float(sizes["counted"] or 1)).alias("share"),
        "mean_stars", "term_words", "distinctive_words")


def topic_release(spark: SparkSession, data_dir: str, optimizer: str = L.ONLINE, grid_path: str | None = None,
                  out_dir: str | None = None) -> DataFrame:
    """Clean the feed, fit and score every run of a grid, and publish the topics of the best run.

    The grid is checked before anything else. Documents are the latest versions of the clean reviews.
    """
    opt = L.normalize_optimizer(optimizer)
    t = Tables(spark, data_dir)
    runs = load_runs(t.run_grids(), grid_path or DEFAULT_GRIDS[opt], opt)
    base = out_dir or fresh_path(spark, "topic-releases")
    number = max(map(int, fs.list_names(spark, base)), default=0) + 1
    release = f"{base}/{number}"
    clean, quarantine = split_feed(t.reviews())
    quarantine.write.parquet(f"{release}/reviews_quarantine")
    corpus = C.build_corpus(staged(latest_per_id(clean), "latest-reviews"), t.lexicon())
    try:
        sweep = run_sweep(corpus, runs, opt, f"{release}/sweep", evaluate=True, save_models=True)
        best = best_of(spark, sweep.records, COMPARABLE).first()
        if best is None:
            raise ValueError("no run has a held-out score: the test split has no vocabulary term")
        tm = L.load_topic_model(spark, model_path(sweep.out_dir, best["run_id"]))
        mixtures = staged(M.corpus_mixtures(tm, corpus, ["stars"]), "mixtures")
    finally:
        corpus.release()
    topics = described_topics(tm, mixtures).select(F.lit(best["run_id"]).alias("run_id"), "*")
    topics.coalesce(1).write.parquet(f"{release}/topics")
    return published_topics(spark, base)


def published_topics(spark: SparkSession, base: str) -> DataFrame:
    """The topics of the newest release under ``base`` that was finished."""
    numbers = [int(n) for n in fs.list_names(spark, base) if fs.is_complete(spark, f"{base}/{n}/topics")]
    if not numbers:
        raise FileNotFoundError(f"no finished release under {base}")
    return spark.read.parquet(f"{base}/{max(numbers)}/topics")
