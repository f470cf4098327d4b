"""Per-review topic mixtures and the profiles built from them.

Mixtures come from variational inference under the fitted model, in batches of
documents on the executors. Profiles average mixtures per group with one
``avg`` per topic, which Spark aggregates partially before the shuffle, so a
hot business or month costs no more than a cold one. Category profiles first
sum per business and only then fan out to categories, so the review-level
rows never meet the category join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.reviews import business_categories, utc_month
from .corpus import Corpus, vector_nnz
from .inference import mixtures_of
from .lda import TopicModel


def topic_mixtures(tm: TopicModel, vectors: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns, ``topic_distribution`` (k shares) and ``has_terms`` for every row of ``vectors``."""
    return vectors.select(
        *keep,
        mixtures_of(tm.scorer(), vectors).alias("topic_distribution"),
        (vector_nnz("features") > 0).alias("has_terms"),
    )


def corpus_mixtures(tm: TopicModel, corpus: Corpus, keep: list[str] | None = None) -> DataFrame:
    cols = keep or ["review_id", "split"]
    return topic_mixtures(tm, corpus.vectors(), cols)


def argmax(arr: Column) -> Column:
    """Zero-based index of the largest value (ties to the lowest index)."""
    return (F.array_position(arr, F.array_max(arr)) - 1).cast("int")


def dominant_topic(mixtures: DataFrame) -> DataFrame:
    dist = F.col("topic_distribution")
    return mixtures.select(
        "review_id",
        F.when(F.col("has_terms"), argmax(dist)).alias("topic"),
        F.when(F.col("has_terms"), F.array_max(dist)).alias("share"),
    )


def mean_array(col: str, k: int) -> list[Column]:
    return [F.avg(F.col(col)[i]).alias(f"_t{i}") for i in range(k)]


def sum_array(col: str, k: int) -> list[Column]:
    return [F.sum(F.col(col)[i]).alias(f"_t{i}") for i in range(k)]


def _share(k: int) -> Column:
    return F.array(*[F.col(f"_t{i}") for i in range(k)])


def business_profile(mixtures: DataFrame, businesses: DataFrame, k: int) -> DataFrame:
    """Mean mixture of each business's reviews that have vocabulary terms, with its dominant topic."""
    per = mixtures.where("has_terms").groupBy("business_id").agg(
        F.count(F.lit(1)).alias("reviews"), *mean_array("topic_distribution", k))
    per = per.select("business_id", "reviews", _share(k).alias("topic_share"))
    named = per.join(businesses.select("business_id", "name"), "business_id", "left")
    return named.select("business_id", "name", "reviews", "topic_share",
                        argmax(F.col("topic_share")).alias("dominant_topic"))


def category_profile(mixtures: DataFrame, businesses: DataFrame, k: int) -> DataFrame:
    """Mean mixture of the reviews of each cleaned category (reviews of known businesses)."""
    per_business = mixtures.where("has_terms").groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n"), *sum_array("topic_distribution", k))
    cats = business_categories(businesses)
    joined = per_business.join(cats, "business_id")
    agg = joined.groupBy("category").agg(
        F.countDistinct("business_id").alias("businesses"), F.sum("n").alias("reviews"),
        *[F.sum(f"_t{i}").alias(f"_t{i}") for i in range(k)])
    return agg.select("category", F.col("businesses").cast("long"), F.col("reviews").cast("long"),
                      F.array(*[F.col(f"_t{i}") / F.col("reviews") for i in range(k)]).alias("topic_share"))


def peer_ratings(mixtures: DataFrame, businesses: DataFrame, min_reviews: int = 5) -> DataFrame:
    """How each business is rated on each topic, beside its competitors: all other businesses of a category.

    A rating is the mean of the rows' stars, weighted by their shares of the topic; it is null
    where those sum to 0, as without competitors. Rows without stars or vocabulary terms
    don't count. Businesses with fewer than ``min_reviews`` rows get no row but are
    competitors of others.

    Rows are summed per business before they meet the categories. A category's total less the
    business's own part leaves the competitors; as decimals, so that nothing is left where there are none.
    """
    rated = mixtures.where(F.col("has_terms") & F.col("stars").isNotNull())
    shares = rated.select("business_id", "stars", F.posexplode("topic_distribution").alias("topic", "share"))
    per_business = shares.groupBy("business_id", "topic").agg(
        F.count(F.lit(1)).alias("reviews"), F.sum("share").cast("decimal(38,18)").alias("weight"),
        F.sum(F.col("share") * F.col("stars")).cast("decimal(38,18)").alias("stars"))
    own = per_business.join(business_categories(businesses), "business_id")
    totals = own.groupBy("category", "topic").agg(F.sum("weight").alias("all_weight"), F.sum("stars").alias("all_stars"))

    def rating(stars: Column, weight: Column) -> Column:
        return F.when(weight > 0, F.round(stars.cast("double") / weight.cast("double"), 12))

    found = own.where(F.col("reviews") >= min_reviews).join(totals, ["category", "topic"]).select(
        "business_id", "category", F.col("topic").cast("int"), "reviews", rating(F.col("stars"), F.col("weight")).alias("rating"),
        rating(F.col("all_stars") - F.col("stars"), F.col("all_weight") - F.col("weight")).alias("peer_rating"))
    return found.withColumn("gap", F.col("rating") - F.col("peer_rating"))


def prevalence(mixtures: DataFrame, key: Column, key_name: str, k: int) -> DataFrame:
    """One row per group and topic: rows counted and the mean share of that topic."""
    per = mixtures.where("has_terms").where(key.isNotNull()).groupBy(key.alias(key_name)).agg(
        F.count(F.lit(1)).alias("reviews"), *mean_array("topic_distribution", k))
    return per.select(key_name, F.posexplode(_share(k)).alias("topic", "share"), "reviews").select(
        key_name, F.col("topic").cast("int"), F.col("reviews").cast("long"), "share")


def prevalence_by_month(mixtures: DataFrame, k: int) -> DataFrame:
    return prevalence(mixtures, utc_month(F.col("date")), "month", k)


def prevalence_by_stars(mixtures: DataFrame, k: int) -> DataFrame:
    return prevalence(mixtures, F.col("stars"), "stars", k)


def user_profile(mixtures: DataFrame, k: int, min_reviews: int = 3) -> DataFrame:
    """Mean mixture per author; one review id counts once per author (its latest load)."""
    rows = mixtures.where("has_terms")
    with_id = rows.where(F.col("review_id").isNotNull()).groupBy("user_id", "review_id").agg(
        F.max_by("topic_distribution", F.struct("loaded_at", "topic_distribution")).alias("topic_distribution"))
    no_id = rows.where(F.col("review_id").isNull()).select("user_id", "review_id", "topic_distribution")
    latest = with_id.unionByName(no_id)
    per = latest.groupBy("user_id").agg(F.count(F.lit(1)).alias("reviews"), *mean_array("topic_distribution", k))
    per = per.where(F.col("reviews") >= min_reviews)
    return per.select("user_id", F.col("reviews").cast("long"), _share(k).alias("topic_share"),
                      argmax(_share(k)).alias("dominant_topic"))


def top_reviews_per_topic(mixtures: DataFrame, n: int = 5) -> DataFrame:
    """The n reviews with the largest share of each topic (exact copies collapse to one rank).

    Ranks are dense over (share, review_id), so Spark limits each topic to n
    ranks within every partition before the shuffle; only n candidates per
    topic and partition move, however many reviews there are.
    """
    shares = mixtures.where("has_terms").where(F.col("review_id").isNotNull()).select(
        "review_id", F.posexplode("topic_distribution").alias("topic", "share"))
    w = Window.partitionBy("topic").orderBy(F.col("share").desc(), F.col("review_id").asc())
    ranked = shares.withColumn("rank", F.dense_rank().over(w)).where(F.col("rank") <= n)
    return ranked.select(F.col("topic").cast("int"), F.col("rank").cast("int"), "review_id", "share").distinct()
