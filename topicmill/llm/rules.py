"""Quality rules: base counts, and a log-likelihood ratio between trusted text and the whole corpus.

Word unigrams and bigrams are hashed into buckets. Two multinomials are counted over
all documents: one over the whole corpus, one over documents that look edited. A
document's verdict compares the mean log ratio of its n-grams with a threshold taken
from documents of edited form and any length: a low quantile of their own log ratios.
Everything is built from Spark SQL functions.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.session import staged

from .corpus import read_table

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "grams")
WINDOW = 5
BUCKETS = 16_384
SMOOTHING = 1.0
STEPS = 1_000
EDITED_BELOW = 0.001  # share of the documents of edited form that may fall below the threshold


def _from(items: Column, first: int) -> Column:
    """``items`` from position ``first`` (1-based) on."""
    return F.slice(items, F.lit(first), F.size(items))


def with_measures(docs: DataFrame) -> DataFrame:
    """``docs`` with the base counts and ``grams``, the buckets of its words and word pairs.

    Lists that several expressions read are columns of their own step, so that each is
    computed once a row. Null texts have no words. Columns named like a measure are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    hashes, windows, repeated, places = F.col("_hashes"), F.col("_windows"), F.col("_repeated"), F.col("_places")
    words = docs.withColumn("_words", F.array_remove(F.split(text, SPACES), ""))
    words = words.withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
    words = words.withColumn("_pairs", F.zip_with(hashes, _from(hashes, 2), lambda a, b: F.xxhash64(a, b)))
    words = words.withColumn(
        "_fours", F.zip_with("_pairs", _from(F.col("_pairs"), 3), lambda a, b: F.xxhash64(a, b))
    )
    windows_of = F.zip_with("_fours", _from(hashes, WINDOW), lambda a, b: F.xxhash64(a, b))
    words = words.withColumn("_windows", F.slice(windows_of, F.lit(1), F.greatest(F.size(hashes) - WINDOW + 1, F.lit(0))))
    # only texts in which a window comes back need their windows sorted
    again = F.size(F.array_distinct(windows)) < F.size(windows)
    words = words.withColumn("_repeated", F.sort_array(F.transform(
        F.when(again, windows).otherwise(F.array().cast("array<bigint>")), lambda h, i: F.struct(h.alias("h"), i.alias("i"))
    )))
    equal_neighbours = F.zip_with(
        repeated, _from(repeated, 2), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>"))
    )
    words = words.withColumn("_places", F.sort_array(F.array_distinct(F.flatten(equal_neighbours))))
    covered = F.zip_with(places, _from(places, 2), lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
    words = words.withColumn("_lines", F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
    pairs = F.slice("_pairs", F.lit(1), F.greatest(F.size(hashes) - 1, F.lit(0)))
    return words.select(
        *[F.col(f"`{c}`") for c in docs.columns if c not in MEASURES],
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.aggregate(covered, F.lit(0), lambda total, n: total + n).cast("long").alias("n_repeat_words"),
        F.transform(F.concat(hashes, pairs), lambda h: F.pmod(h, F.lit(BUCKETS)).cast("int")).alias("grams"),
    )


def looks_edited(text: Column, least_words: int = 50) -> Column:
    """Documents whose form speaks for edited prose; they make up the trusted multinomial.

    At least ``least_words`` words, no junk symbols, no repeated line, few exclamation marks.
    """
    return (
        (F.col("n_words") >= least_words) & (F.col("n_symbols") == 0) & (F.col("n_dup_lines") == 0)
        & (100 * (F.length(text) - F.length(F.translate(text, "!", ""))) < F.col("n_words"))
    )


def log_ratios(measured: DataFrame, trusted: Column) -> list[float]:
    """Log of trusted against corpus probability for every bucket, from the n-grams of all documents."""
    # the outer form: explode() adds a filter on the list, which Spark would compute anew below every step
    grams = measured.select(trusted.cast("long").alias("trusted"), "grams")
    grams = grams.select("trusted", F.explode_outer("grams").alias("bucket"))
    counts = grams.groupBy("bucket").agg(F.count("bucket").alias("n"), F.sum("trusted").alias("t")).collect()
    corpus, target = [0] * BUCKETS, [0] * BUCKETS
    for r in counts:  # at most BUCKETS rows, and one for documents without words
        if r["bucket"] is not None:
            corpus[r["bucket"]], target[r["bucket"]] = r["n"], r["t"]
    all_corpus, all_target = sum(corpus) + SMOOTHING * BUCKETS, sum(target) + SMOOTHING * BUCKETS
    return [
        log((t + SMOOTHING) / all_target) - log((n + SMOOTHING) / all_corpus) for n, t in zip(corpus, target, strict=True)
    ]


def with_log_ratio(measured: DataFrame, ratios: list[float]) -> DataFrame:
    """``measured`` with ``log_ratio``, the mean over the n-grams; 0 without any."""
    weights = F.split(F.lit(",".join(f"{r:.6f}" for r in ratios)), ",").cast("array<double>")  # folds to a constant
    total = F.aggregate("grams", F.lit(0.0), lambda acc, b: acc + F.get(weights, b))
    return measured.withColumn("log_ratio", total / F.greatest(F.size("grams"), F.lit(1)))


def keep_threshold(scored: DataFrame) -> float:
    """The log ratio, in steps of 1/1000, that all but ``EDITED_BELOW`` of the ``edited`` documents reach; 0 if there are none.

    It comes from exact counts per step, so it doesn't depend on how the rows are dealt out.
    Log ratios lie within the logarithm of the number of all n-grams, which bounds the steps.
    """
    steps = scored.where("edited").groupBy(F.floor(F.col("log_ratio") * STEPS).alias("step")).agg(F.count("*").alias("n")).collect()
    below = EDITED_BELOW * sum(r["n"] for r in steps)
    for r in sorted(steps, key=lambda r: r["step"]):
        below -= r["n"]
        if below < 0:
            return r["step"] / STEPS
    return 0.0


def with_verdict(scored: DataFrame, keep_from: float) -> DataFrame:
    """``scored`` with ``base_failed`` and ``kept``."""
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return scored.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("log_ratio") >= keep_from))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Base counts and verdict of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    measured = with_measures(docs)
    scored = with_log_ratio(measured, log_ratios(measured, looks_edited(text))).withColumn("edited", looks_edited(text, 10))
    scored = staged(scored.drop("text", "grams"), "rules")
    return with_verdict(scored, keep_threshold(scored)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "log_ratio"
    )
