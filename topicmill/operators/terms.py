"""Term reports: most used terms per group, star lift, monthly trends and sketches.

Every report counts (group, term) pairs with a partial aggregation first, so a
hot group (one business holding a tenth of all reviews) folds map-side, and
ranks within a group touch only that group's distinct terms. Reports that
need the business catalogue join it after the per-business pre-aggregation,
never on review-level rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import (
    ASCII_WORD, EMPTY_PLACEHOLDER, MIN_TOKEN_LENGTH, english_stop_words, is_noun, is_noun_tag, suffix_tag,
)
from ..session import staged
from ..sources.lexicon import Lexicon
from ..sources.reviews import business_categories, clean_city, utc_month


def real_terms(terms_col: str = "terms", ignore: str | None = EMPTY_PLACEHOLDER) -> Column:
    return F.col(terms_col) if ignore is None else F.filter(terms_col, lambda t: t != ignore)


def term_counts_by(docs: DataFrame, key: Column | str, key_name: str, terms_col: str = "terms") -> DataFrame:
    """(key, term, term_count) over all rows, placeholder ignored; rows with a null key are dropped."""
    k = F.col(key) if isinstance(key, str) else key
    return (docs.select(k.alias(key_name), F.explode(real_terms(terms_col)).alias("term"))
            .where(F.col(key_name).isNotNull())
            .groupBy(key_name, "term").agg(F.count(F.lit(1)).alias("term_count")))


def top_n(counts: DataFrame, key_name: str, n: int) -> DataFrame:
    """Ranks 1..n per key by count descending, then term ascending."""
    w = Window.partitionBy(key_name).orderBy(F.col("term_count").desc(), F.col("term").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select(key_name, F.col("rank").cast("int"), "term", F.col("term_count").cast("long")))


def business_top_terms(docs: DataFrame, n: int = 10) -> DataFrame:
    return top_n(term_counts_by(docs, "business_id", "business_id"), "business_id", n)


def city_top_terms(docs: DataFrame, businesses: DataFrame, n: int = 20) -> DataFrame:
    per_business = term_counts_by(docs, "business_id", "business_id")
    cities = businesses.select("business_id", clean_city(F.col("city")).alias("city")).where(F.col("city").isNotNull())
    per_city = per_business.join(cities, "business_id").groupBy("city", "term").agg(
        F.sum("term_count").alias("term_count"))
    return top_n(per_city, "city", n)


def category_top_terms(docs: DataFrame, businesses: DataFrame, n: int = 20) -> DataFrame:
    per_business = term_counts_by(docs, "business_id", "business_id")
    per_category = per_business.join(business_categories(businesses), "business_id").groupBy(
        "category", "term").agg(F.sum("term_count").alias("term_count"))
    return top_n(per_category, "category", n)


def monthly_term_trends(docs: DataFrame, n: int = 20) -> DataFrame:
    """The n most frequent terms of each month with their share of the month's terms.

    Months' totals are aggregated apart from the ranking, which keeps n terms a task
    before it shuffles; so no task gets all terms of a month.
    """
    counts = staged(term_counts_by(docs, utc_month(F.col("date")), "month"), "monthly-terms")
    totals = counts.groupBy("month").agg(F.sum("term_count").alias("total"))
    return (top_n(counts, "month", n).join(F.broadcast(totals), "month")
            .select("month", "rank", "term", "term_count", (F.col("term_count") / F.col("total")).alias("share")))


def rising_terms(docs: DataFrame, n: int = 20, min_reviews: int = 5) -> DataFrame:
    """The n terms of each month that most exceed what the twelve months before suggest.

    A term counts once for each review that holds it. ``expected`` is its share of the
    reviews of the year before, smoothed by one, times the month's reviews; ``surge`` is the
    excess in square roots of that. Terms in fewer than ``min_reviews`` reviews of the month
    are left out, and months without reviews in the year before.

    Each review also counts once under the null term, which gives the totals in the same
    pass. The look back is a window over the months of one term, so it stays small.
    """
    marks = F.array_append(F.array_distinct(real_terms()), F.lit(None).cast("string"))
    marked = docs.where(F.col("date").isNotNull()).select(utc_month(F.col("date")).alias("month"), F.explode(marks).alias("term"))
    counts = staged(marked.groupBy("month", "term").agg(F.count(F.lit(1)).alias("reviews")), "monthly-reviews")

    year_before = Window.partitionBy("term").orderBy(F.year("month") * 12 + F.month("month")).rangeBetween(-12, -1)
    counts = counts.withColumn("before", F.coalesce(F.sum("reviews").over(year_before), F.lit(0)))
    totals = counts.where(F.col("term").isNull() & (F.col("before") > 0)).select(
        "month", F.col("reviews").alias("all_reviews"), F.col("before").alias("all_before"))
    expected = F.col("all_reviews") * (F.col("before") + 1) / (F.col("all_before") + 1)
    risen = counts.where(F.col("term").isNotNull() & (F.col("reviews") >= min_reviews)).join(F.broadcast(totals), "month")
    risen = risen.withColumn("expected", expected).where(F.col("reviews") > F.col("expected"))
    risen = risen.withColumn("surge", (F.col("reviews") - F.col("expected")) / F.sqrt("expected"))
    by_surge = Window.partitionBy("month").orderBy(F.col("surge").desc(), "term")
    return risen.withColumn("rank", F.row_number().over(by_surge)).where(F.col("rank") <= n).select(
        "month", "rank", "term", "reviews", "expected", "surge")


def star_term_lift(docs: DataFrame, low: int = 1, high: int = 5) -> DataFrame:
    """Smoothed log ratio of a term's relative frequency in high- versus low-star reviews."""
    counts = term_counts_by(docs.where(F.col("stars").isin(low, high)), "stars", "stars")
    per_term = counts.groupBy("term").agg(
        F.sum(F.when(F.col("stars") == low, F.col("term_count")).otherwise(0)).cast("long").alias("count_1"),
        F.sum(F.when(F.col("stars") == high, F.col("term_count")).otherwise(0)).cast("long").alias("count_5"),
    )
    per_term = staged(per_term, "star-terms")
    totals = per_term.agg(F.sum("count_1").alias("n1"), F.sum("count_5").alias("n5"),
                          F.count(F.lit(1)).alias("v")).first()
    n1, n5, v = int(totals["n1"] or 0), int(totals["n5"] or 0), int(totals["v"] or 0)
    ratio = F.log((F.col("count_5") + 1) / F.lit(float(n5 + v))) - F.log((F.col("count_1") + 1) / F.lit(float(n1 + v)))
    return per_term.select("term", "count_1", "count_5", ratio.alias("log_ratio"))


def approx_vocabulary_size(docs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct terms (placeholder ignored) and the exact row count.

    One pass: each row explodes to its terms (or one null), and position 0 or
    null marks the row once for the exact count.
    """
    exploded = docs.select(F.posexplode_outer(real_terms()).alias("pos", "term"))
    return exploded.agg(
        F.approx_count_distinct("term", rsd).cast("double").alias("distinct_terms_estimate"),
        F.count(F.when(F.col("pos").isNull() | (F.col("pos") == 0), 1)).cast("long").alias("documents"),
    )


def top_terms_overall(docs: DataFrame, n: int = 100) -> DataFrame:
    """The n most frequent terms with their counts (rank by count descending, then term).

    Counts are exact: a partial-aggregated count per term is cheap because the
    number of distinct terms is bounded by the language, not by the corpus, and
    an exact count meets any error allowance of an approximate one.
    """
    counts = docs.select(F.explode(real_terms()).alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).alias("c"))
    top = counts.orderBy(F.col("c").desc(), F.col("term").asc()).limit(n)
    w = Window.orderBy(F.col("c").desc(), F.col("term").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "term",
                      F.col("c").cast("double").alias("approx_count"))


def length_quantiles(docs: DataFrame, probabilities: list[float], tokens_col: str = "tokens",
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of token-list length (Greenwald-Khanna sketch, rank error 1/accuracy)."""
    ps = [float(p) for p in probabilities]
    q = docs.select(F.size(tokens_col).cast("long").alias("n")).agg(
        F.percentile_approx("n", ps, accuracy).alias("q"))
    return q.select(F.inline(F.arrays_zip(F.array(*[F.lit(p) for p in ps]).alias("p"),
                                          F.col("q").alias("length_at_p")))).select(
        F.col("p").cast("double"), F.col("length_at_p").cast("long"))


def top_businesses(reviews: DataFrame, n: int = 50) -> DataFrame:
    """Most reviewed businesses with their share of all review rows (exact counts)."""
    counts = reviews.groupBy("business_id").agg(F.count(F.lit(1)).alias("c"))
    total = reviews.count()
    top = counts.orderBy(F.col("c").desc(), F.col("business_id").asc()).limit(n)
    w = Window.orderBy(F.col("c").desc(), F.col("business_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "business_id",
                      F.col("c").cast("double").alias("approx_reviews"),
                      (F.col("c") / F.lit(float(total) if total else 1.0)).alias("share"))


def noun_phrases(reviews: DataFrame, lexicon: Lexicon, min_count: int = 5) -> DataFrame:
    """Pairs of nouns that follow each other at least ``min_count`` times, with their association.

    Only spaces, tabs or line breaks may stand between the two. ``score`` is the log of how
    much oftener they meet than by chance: ln(phrase_count * N / (c1 * c2)), with the
    counts of both words and of all nouns. Null texts hold none.

    One pass counts each word with the word after it (null for none), which gives the
    words' own counts too; so only distinct words are tagged, not every occurrence.
    """
    parts = F.regexp_extract_all(F.lower("text"), F.lit(f"{ASCII_WORD}+|[^a-z0-9_ \\t\\r\\n]+"), 0)
    split = reviews.select(parts.alias("parts"))
    after = F.slice("parts", F.lit(2), F.greatest(F.size("parts"), F.lit(0)))
    pairs = split.select(F.explode_outer(F.zip_with("parts", after, lambda a, b: F.struct(a.alias("a"), b.alias("b")))).alias("p"))
    word = f"^{ASCII_WORD}{{{MIN_TOKEN_LENGTH},}}$"
    pairs = pairs.where(F.col("p.a").rlike(word)).select(
        F.col("p.a").alias("first_word"), F.when(F.col("p.b").rlike(word), F.col("p.b")).alias("second_word"))
    counts = staged(pairs.groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("phrase_count")), "word-pairs")

    words = counts.groupBy(F.col("first_word").alias("word")).agg(F.sum("phrase_count").alias("n"))
    words = words.where(~F.col("word").isin(english_stop_words()))
    if lexicon.inline:
        nouns = words.where(is_noun(F.col("word"), lexicon.words_by_tag))
    else:
        nouns = words.join(lexicon.table, "word", "left").where(is_noun_tag(F.coalesce("tag", suffix_tag(F.col("word")))))
    nouns = staged(nouns.select("word", "n"), "nouns")
    total = float(nouns.agg(F.sum("n")).first()[0] or 0)
    firsts, seconds = (nouns.select(F.col("word").alias(f"{c}_word"), F.col("n").alias(c)) for c in ("first", "second"))
    found = counts.where(F.col("phrase_count") >= min_count).join(firsts, "first_word").join(seconds, "second_word")
    score = F.log(F.col("phrase_count") * F.lit(total) / (F.col("first").cast("double") * F.col("second")))
    return found.select("first_word", "second_word", "phrase_count", score.alias("score"))
