"""Ingest of the review feed: quarantine and de-duplication, and upserts of later batches.

The clean table drops re-delivered exact copies with one hash-partitioned
distinct over whole rows (copies spread by content, so a hot business does not
concentrate them). The upsert keeps the review table bucketed by a hash of
the review id, one folder per bucket, in as many buckets as its size asks for;
merging a batch rewrites only the buckets whose rows change, through Spark's
dynamic partition overwrite, and skips the write entirely when nothing
changes, so a repeated merge is a no-op.
"""

from __future__ import annotations

from datetime import datetime, timezone
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from ..session import fresh_path
from ..sources import fs
from ..sources.lines import read_lines
from ..sources.reviews import REVIEW_COLUMNS, REVIEW_SCHEMA, strip_ws
from ..sources.tables import Tables

DEFAULT_CUTOFF = "2021-01-01T00:00:00+00:00"
# Characters of review text that a bucket of the review table is planned for.
BUCKET_CHARS = 512_000_000


def blank(c: Column) -> Column:
    return c.isNull() | (strip_ws(c) == "")


def split_feed(reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows with trimmed text and exact copies removed, quarantined rows with a reason)."""
    bad_id = blank(F.col("review_id"))
    bad_text = blank(F.col("text"))
    quarantine = reviews.where(bad_id | bad_text).withColumn(
        "reason", F.when(bad_id, F.lit("no_id")).otherwise(F.lit("no_text")))
    clean = reviews.where(~(bad_id | bad_text)).withColumn("text", strip_ws(F.col("text")))
    return clean.dropDuplicates().select(*REVIEW_COLUMNS), quarantine


def review_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None, mode: str = "error") -> DataFrame:
    """Write ``reviews_clean`` and ``reviews_quarantine`` under ``out_dir``; return the clean table."""
    target = out_dir or fresh_path(spark, "review-ingest")
    clean, quarantine = split_feed(Tables(spark, data_dir).reviews())
    quarantine.write.mode(mode).parquet(f"{target}/reviews_quarantine")
    clean.write.mode(mode).parquet(f"{target}/reviews_clean")
    return spark.read.parquet(f"{target}/reviews_clean")


def load_review_files(spark: SparkSession, path: str, out_dir: str | None = None, mode: str = "error") -> DataFrame:
    """Load JSON Lines files of the feed: good lines to ``reviews``, broken ones to ``lines_quarantine``.

    Both tables are under ``out_dir``. Broken lines stay as they are, each with its reason
    (see ``sources.lines``), so they can be mended and loaded again. The files are parsed
    once, to a table that goes when both are written. Returns the loaded reviews.
    """
    target = out_dir or fresh_path(spark, "review-files")
    lines = fresh_path(spark, "review-lines")
    read_lines(spark, path, REVIEW_SCHEMA).withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line"))).write.parquet(lines)
    parsed = spark.read.parquet(lines)
    parsed.where("reason is not null").select("line", "reason").write.mode(mode).parquet(f"{target}/lines_quarantine")
    parsed.where("reason is null").select("record.*").write.mode(mode).parquet(f"{target}/reviews")
    fs.delete(spark, lines)
    return spark.read.schema(REVIEW_SCHEMA).parquet(f"{target}/reviews")


def epoch_seconds(ts: str) -> float:
    dt = datetime.fromisoformat(ts)
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    return dt.timestamp()


def version() -> Column:
    """What orders the rows of one review: loaded_at, then the other columns in table order, nulls lowest."""
    return F.struct("loaded_at", *[c for c in REVIEW_COLUMNS if c not in ("review_id", "loaded_at")])


def latest_per_id(rows: DataFrame) -> DataFrame:
    """The latest version of each non-null review_id (partial aggregation per id), whatever the row order."""
    picked = rows.where(F.col("review_id").isNotNull()).groupBy("review_id").agg(F.max(version()).alias("r"))
    return picked.select(*[F.col("review_id") if c == "review_id" else F.col(f"r.{c}") for c in REVIEW_COLUMNS])


def buckets_for(rows: DataFrame) -> int:
    """Number of buckets for a table of ``rows``, by the length of their texts."""
    return max(1, ceil((rows.agg(F.sum(F.length("text"))).first()[0] or 0) / BUCKET_CHARS))


def in_buckets(rows: DataFrame, buckets: int) -> DataFrame:
    """``rows`` with their place in the table: the number of buckets and the row's own, by a hash of its id."""
    own = F.pmod(F.xxhash64("review_id"), F.lit(buckets)).cast("int")
    return rows.drop("buckets", "bucket").select("*", F.lit(buckets).alias("buckets"), own.alias("bucket"))


def write_review_table(rows: DataFrame, path: str, buckets: int, mode: str = "error", **options: str) -> None:
    """Store one row per review id, in ``buckets`` folders.

    Rebalancing lets several tasks write a large bucket, and one task several small ones.
    """
    in_buckets(rows, buckets).hint("rebalance", "bucket").write.mode(mode).options(**options) \
        .partitionBy("buckets", "bucket").parquet(path)


def read_review_table(spark: SparkSession, path: str, *more: StructField) -> DataFrame:
    """The stored reviews with ``buckets`` and ``bucket``; a table without rows is empty. ``more`` columns follow the review's."""
    places = [StructField("buckets", IntegerType()), StructField("bucket", IntegerType())]
    return spark.read.schema(StructType([*REVIEW_SCHEMA.fields, *more, *places])).parquet(path)


def newer_versions(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """The latest version of each id in ``batch`` that ``stored`` lacks or has an older version of.

    The other columns of the stored row come along as the struct ``old``, null for a new id.
    """
    others = [c for c in stored.columns if c not in REVIEW_COLUMNS or c in ("business_id", "loaded_at")]
    old = stored.select("review_id", version().alias("_stored"), F.struct(*others).alias("old"))
    found = latest_per_id(batch).join(old, "review_id", "left")
    return found.where(F.col("_stored").isNull() | (version() > F.col("_stored"))).drop("_stored")


def replace_rows(stored: DataFrame, changed: DataFrame, path: str) -> None:
    """Put ``changed`` (rows with their buckets) in place of the stored rows of the same ids.

    Only buckets that hold a changed row are rewritten. Dynamic overwrite swaps them in when
    the whole write is done, so it may read the buckets that it replaces.
    """
    places = changed.select("buckets", "bucket").distinct().collect()
    if not places:
        return
    keep = stored.where(F.col("bucket").isin([r["bucket"] for r in places]))
    keep = keep.join(changed.select("review_id"), "review_id", "left_anti")
    write_review_table(keep.unionByName(changed), path, places[0]["buckets"], "overwrite", partitionOverwriteMode="dynamic")


def merge_reviews(spark: SparkSession, batch: DataFrame, path: str) -> int:
    """Upsert ``batch`` into the review table at ``path`` in place; return the number of rows changed.

    For each id, the batch's latest version replaces the stored one when it is
    later, or is inserted when the id is new.
    """
    stored = read_review_table(spark, path)
    first = stored.select("buckets").first()
    buckets = first["buckets"] if first else buckets_for(batch)
    changed = in_buckets(newer_versions(batch, stored).select(*REVIEW_COLUMNS), buckets).cache()
    try:
        n_changed = changed.count()
        if n_changed:
            replace_rows(stored, changed, path)
        return n_changed
    finally:
        changed.unpersist()


def review_upsert(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF, table_dir: str | None = None,
                  buckets: int | None = None) -> DataFrame:
    """Build the table from rows loaded before ``cutoff``, merge the later rows into it, return the table."""
    reviews = Tables(spark, data_dir).reviews()
    cut = F.timestamp_seconds(F.lit(epoch_seconds(cutoff)))
    path = table_dir or fresh_path(spark, "reviews-table")
    base = reviews.where(F.col("loaded_at") < cut)
    write_review_table(latest_per_id(base), path, buckets or buckets_for(base))
    merge_reviews(spark, reviews.where(F.col("loaded_at") >= cut), path)
    return read_review_table(spark, path).select(*REVIEW_COLUMNS)
