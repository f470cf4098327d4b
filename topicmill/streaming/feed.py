"""Structured Streaming jobs over a landing folder of the review feed.

The feed arrives as Parquet files in loaded_at order. Every job reads it with
the declared review schema, keeps its progress (and any state) in a
checkpoint folder and writes through a sink that commits each micro-batch
exactly once, so a job can be stopped at any point and restarted from its
checkpoint without losing or repeating records. ``run_available`` processes
what has landed and stops (``availableNow``); a long-running deployment uses
the same ``DataStreamWriter`` with a processing-time trigger instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType

from ..functions.hashing import TRAIN
from ..functions.text import EMPTY_PLACEHOLDER
from ..operators import corpus as C
from ..operators import lda as L
from ..operators.prepare import with_nouns, with_tokens
from ..sources import fs
from ..sources.lexicon import Lexicon
from ..sources.reviews import REVIEW_COLUMNS, REVIEW_SCHEMA, utc_date, utc_month

# Feed read per micro-batch: enough to keep a cluster busy, little enough to redo after a failure.
MAX_BYTES_PER_TRIGGER = 16 << 30
# Records as de-duplication stores them.
STORED_SCHEMA = StructType([
    *REVIEW_SCHEMA.fields, StructField("record_key", StringType()), StructField("batch", IntegerType()), StructField("load_month", DateType())])


def read_feed(spark: SparkSession, source_dir: str, max_bytes: int = MAX_BYTES_PER_TRIGGER) -> DataFrame:
    return spark.readStream.schema(REVIEW_SCHEMA).option("maxBytesPerTrigger", max_bytes).parquet(source_dir)


def run_available(writer: DataStreamWriter, checkpoint_dir: str, path: str | None = None) -> None:
    """Process everything that has landed, commit it, and stop."""
    q = writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True)
    query = q.start(path) if path is not None else q.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")


def write_batches(feed: DataFrame, transform: Callable[[DataFrame], DataFrame], out_dir: str,
                  checkpoint_dir: str) -> DataFrame:
    """Write ``transform`` of every micro-batch to its own ``batch=<id>`` folder; return all of them.

    Batches are ordinary DataFrames, so a transform may join and aggregate. A batch
    repeated after a failure replaces its folder, and counts once.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        transform(batch).write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    run_available(feed.writeStream.foreachBatch(publish), checkpoint_dir)
    return feed.sparkSession.read.parquet(out_dir).drop("batch")


def prepare_stream(spark: SparkSession, source_dir: str, lexicon: Lexicon, out_dir: str, checkpoint_dir: str,
                   max_bytes: int = MAX_BYTES_PER_TRIGGER) -> DataFrame:
    """Each record's stop-word-filtered tokens and nouns, as a Parquet token table."""
    def tokens(batch: DataFrame) -> DataFrame:
        prepared = with_nouns(with_tokens(batch, "text"), lexicon, out_col="nouns")
        return prepared.select("review_id", "loaded_at", "tokens", "nouns")

    return write_batches(read_feed(spark, source_dir, max_bytes), tokens, out_dir, checkpoint_dir)


def record_key() -> Column:
    """SHA-256 of a whole review record; null and empty values differ."""
    exact = [F.unix_micros(c).alias(c) if c in ("date", "loaded_at") else F.col(c) for c in REVIEW_COLUMNS]
    return F.sha2(F.to_json(F.struct(*exact)), 256)


def dedup_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                 max_bytes: int = MAX_BYTES_PER_TRIGGER) -> DataFrame:
    """Write each distinct record once; exact copies (equal in every column) are dropped, however late they come.

    Records are stored by month of loading with a digest. Copies share their load time, so a batch
    is compared only with the digests of the months that it holds. A batch repeated after a
    failure replaces its own folder and is compared with the earlier ones.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        load_month = F.coalesce(utc_month(F.col("loaded_at")), F.lit("1970-01-01").cast("date"))
        keyed = batch.withColumns({"record_key": record_key(), "load_month": load_month}).dropDuplicates(["record_key"])
        if batch_id > 0 and fs.exists(spark, out_dir):
            months = [r["load_month"] for r in batch.select(load_month.alias("load_month")).distinct().collect()]
            stored = spark.read.schema(STORED_SCHEMA).parquet(out_dir)
            seen = stored.where((F.col("batch") < batch_id) & F.col("load_month").isin(months)).select("record_key")
            keyed = keyed.join(seen, "record_key", "left_anti")
        keyed.write.mode("overwrite").partitionBy("load_month").parquet(f"{out_dir}/batch={batch_id}")

    run_available(read_feed(spark, source_dir, max_bytes).writeStream.foreachBatch(publish), checkpoint_dir)
    return spark.read.schema(STORED_SCHEMA).parquet(out_dir).select(*REVIEW_COLUMNS)


def daily_term_counts_stream(spark: SparkSession, source_dir: str, lexicon: Lexicon, out_dir: str,
                             checkpoint_dir: str, max_bytes: int = MAX_BYTES_PER_TRIGGER) -> DataFrame:
    """Noun counts per UTC day of writing and term, kept current as records arrive.

    Every batch stores its own counts, which are summed on reading. So records count
    however late they come, and the result doesn't depend on how the feed is cut.
    """
    def counts(batch: DataFrame) -> DataFrame:
        nouns = with_nouns(with_tokens(batch.where(F.col("date").isNotNull()), "text"), lexicon, out_col="nouns")
        terms = nouns.select(utc_date(F.col("date")).alias("day"),
                             F.explode(F.filter("nouns", lambda t: t != EMPTY_PLACEHOLDER)).alias("term"))
        return terms.groupBy("day", "term").agg(F.count(F.lit(1)).alias("term_count"))

    write_batches(read_feed(spark, source_dir, max_bytes), counts, out_dir, checkpoint_dir)
    return daily_counts_table(spark, out_dir)


def daily_counts_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Count per day and term over all committed batches."""
    return spark.read.parquet(out_dir).groupBy("day", "term").agg(F.sum("term_count").alias("term_count"))


def fit_snapshot(spark: SparkSession, reviews: DataFrame, lexicon: Lexicon, cutoff_col, optimizer: str,
                 **params) -> L.TopicModel:
    """Fit on the training rows loaded before the cutoff (the snapshot)."""
    corpus = C.build_corpus(reviews.where(cutoff_col), lexicon)
    try:
        return L.fit_topics(corpus.vectors(TRAIN), corpus.vocabulary, optimizer, **params)
    finally:
        corpus.release()


def topic_scoring_stream(spark: SparkSession, source_dir: str, tm: L.TopicModel, lexicon: Lexicon, out_dir: str,
                         checkpoint_dir: str, max_bytes: int = MAX_BYTES_PER_TRIGGER) -> DataFrame:
    """Score every arriving record with a model fitted once on an earlier snapshot."""
    def scores(batch: DataFrame) -> DataFrame:
        prepared = with_nouns(with_tokens(batch, "text"), lexicon, out_col="terms")
        scored = tm.scorer().transform(C.vectorize(prepared, tm.vocabulary, "terms"))
        return scored.select("review_id", "loaded_at", vector_to_array("topicDistribution").alias("topic_distribution"))

    return write_batches(read_feed(spark, source_dir, max_bytes), scores, out_dir, checkpoint_dir)
