"""Topic tables that stay current: each review's latest mixture, and each business's mean mixture.

A saved model scores only reviews that are new or changed. The business table is kept
from the changes: a review's old mixture is taken off its old business's total and the new
one added to the new one's, so a batch costs what it changes and not what is stored.

A batch is applied in steps that can be repeated. Its changes are written first, with what
they replace; then the review table gets them, and then the business table gets a new
version of the same number. If the job stops in between, the next call finishes the batch.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField

from ..operators import corpus as C
from ..operators import lda as L
from ..operators.prepare import with_nouns, with_tokens
from ..session import fresh_path
from ..sources import fs
from ..sources.lexicon import Lexicon
from ..sources.reviews import REVIEW_COLUMNS
from ..sources.tables import Tables
from ..streaming.feed import fit_snapshot
from .ingest import buckets_for, epoch_seconds, in_buckets, newer_versions, read_review_table, replace_rows

CUTOFFS = ("2021-01-01T00:00:00+00:00", "2022-01-01T00:00:00+00:00")
MIXTURE = StructField("mixture", ArrayType(DoubleType()))
BUSINESS_SCHEMA = "business_id string, reviews bigint, last_loaded_at timestamp, total array<double>"


def with_mixture(tm: L.TopicModel, reviews: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``reviews`` with ``mixture``, the topic shares under ``tm``; null for a review without a vocabulary term."""
    prepared = with_nouns(with_tokens(reviews, "text"), lexicon, out_col="_terms")
    scored = tm.scorer().transform(C.vectorize(prepared, tm.vocabulary, "_terms"))
    shares = F.when(C.vector_nnz("features") > 0, vector_to_array("topicDistribution"))
    return scored.select(*reviews.columns, shares.alias("mixture"))


def create_topic_tables(tm: L.TopicModel, path: str) -> None:
    """Empty topic tables under ``path`` for reviews scored with ``tm``, which is saved there too."""
    L.save_topic_model(tm, f"{path}/model")


def _versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the business table's complete versions, in order; 0 stands for the empty table."""
    names = [n for n in fs.list_names(spark, f"{path}/businesses") if fs.is_complete(spark, f"{path}/businesses/{n}")]
    return sorted([0, *map(int, names)])


def _totals(spark: SparkSession, path: str) -> DataFrame:
    last = _versions(spark, path)[-1]
    return spark.read.schema(BUSINESS_SCHEMA).parquet(f"{path}/businesses/{last}") if last else spark.createDataFrame([], BUSINESS_SCHEMA)


def _reviews(spark: SparkSession, path: str) -> DataFrame | None:
    return read_review_table(spark, f"{path}/reviews", MIXTURE) if fs.exists(spark, f"{path}/reviews") else None


def review_topics(spark: SparkSession, path: str) -> DataFrame:
    """The latest version of each review with its ``mixture``."""
    return _reviews(spark, path).drop("buckets", "bucket")


def business_topics(spark: SparkSession, path: str) -> DataFrame:
    """(business_id, reviews, last_loaded_at, topic_share) of each business with reviews that have vocabulary terms."""
    share = F.transform("total", lambda x: x / F.col("reviews"))
    return _totals(spark, path).select("business_id", "reviews", "last_loaded_at", share.alias("topic_share"))


def _moved_totals(spark: SparkSession, path: str, changes: DataFrame, k: int) -> DataFrame:
    """The business table after ``changes``: old mixtures taken off, new ones added."""
    added = changes.select("business_id", "loaded_at", "mixture", F.lit(1).alias("sign"))
    removed = changes.select("old.business_id", "old.loaded_at", "old.mixture", F.lit(-1).alias("sign"))
    moves = added.unionByName(removed).where("mixture is not null").groupBy("business_id").agg(
        F.sum("sign").alias("more"), F.max(F.when(F.col("sign") > 0, F.col("loaded_at"))).alias("came"),
        F.max(F.when(F.col("sign") < 0, F.col("loaded_at"))).alias("went"),
        F.array(*[F.sum(F.col("sign") * F.col("mixture")[i]) for i in range(k)]).alias("change"),
    )
    found = _totals(spark, path).join(moves, "business_id", "full").select(
        "business_id", (F.coalesce("reviews", F.lit(0)) + F.coalesce("more", F.lit(0))).alias("reviews"),
        F.greatest("last_loaded_at", "came").alias("last_loaded_at"),
        F.when(F.col("total").isNull(), F.col("change")).when(F.col("change").isNull(), F.col("total"))
        .otherwise(F.zip_with("total", "change", lambda a, b: a + b)).alias("total"),
        (F.coalesce(F.col("went") >= F.greatest("last_loaded_at", "came"), F.lit(False))).alias("unsure"),
    ).where("reviews > 0")
    # a business whose latest review went to another one: only the review table knows the latest now
    stored = _reviews(spark, path).where("mixture is not null").select("business_id", "loaded_at")
    latest = stored.join(found.where("unsure").select("business_id"), "business_id", "left_semi")
    latest = latest.groupBy("business_id").agg(F.max("loaded_at").alias("latest"))
    return found.join(latest, "business_id", "left").select(
        "business_id", "reviews", F.coalesce("latest", "last_loaded_at").alias("last_loaded_at"), "total")


def finish_batches(spark: SparkSession, path: str) -> None:
    """Apply written changes that are not in the tables yet, and drop what a stopped job left incomplete."""
    for name in fs.list_names(spark, f"{path}/changes"):
        folder = f"{path}/changes/{name}"
        if fs.is_complete(spark, folder):
            changes = spark.read.parquet(folder)
            new = changes.drop("old")
            stored = _reviews(spark, path)
            replace_rows(new.limit(0) if stored is None else stored, new, f"{path}/reviews")
            if int(name) not in _versions(spark, path):
                k = spark.read.json(f"{path}/model/params").first()["k"]
                _moved_totals(spark, path, changes, int(k)).write.mode("overwrite").parquet(f"{path}/businesses/{name}")
        fs.delete(spark, folder)
    for number in _versions(spark, path)[1:-2]:  # readers of the version before the last may still be at work
        fs.delete(spark, f"{path}/businesses/{number}")


def refresh_topic_tables(batch: DataFrame, lexicon: Lexicon, path: str) -> int:
    """Merge ``batch`` (rows of the feed) into the topic tables under ``path``; return the number of changed reviews.

    A review's latest version counts, as in a review upsert; rows without an id are left
    out. A batch that comes again changes nothing and scores nothing.
    """
    spark = batch.sparkSession
    finish_batches(spark, path)
    stored = _reviews(spark, path)
    first = stored.select("buckets").first() if stored is not None else None
    buckets = first["buckets"] if first else buckets_for(batch)
    if stored is None:
        stored = spark.createDataFrame([], batch.select(*REVIEW_COLUMNS).schema).withColumn("mixture", F.lit(None).cast("array<double>"))
    tm = L.load_topic_model(spark, f"{path}/model")
    changes = in_buckets(with_mixture(tm, newer_versions(batch, stored.drop("buckets", "bucket")), lexicon), buckets)
    folder = f"{path}/changes/{_versions(spark, path)[-1] + 1}"
    changes.write.parquet(folder)
    changed = spark.read.parquet(folder).count()
    if changed:
        finish_batches(spark, path)
    else:
        fs.delete(spark, folder)
    return changed


def topic_tables_refresh(spark: SparkSession, data_dir: str, optimizer: str = L.ONLINE, cutoffs: tuple[str, ...] = CUTOFFS,
                         path: str | None = None, **params) -> DataFrame:
    """Topic tables built from the reviews loaded before the first cutoff, then refreshed with what each later one adds.

    The model comes from the first batch's training reviews and stays as it is.
    """
    t = Tables(spark, data_dir)
    target, lexicon, reviews = path or fresh_path(spark, "topic-tables"), t.lexicon(), t.reviews()
    cuts = [F.timestamp_seconds(F.lit(epoch_seconds(c))) for c in cutoffs]
    create_topic_tables(fit_snapshot(spark, reviews, lexicon, F.col("loaded_at") < cuts[0], optimizer, **params), target)
    for start, end in zip([None, *cuts], [*cuts, None], strict=True):
        batch = reviews if start is None else reviews.where(F.col("loaded_at") >= start)
        refresh_topic_tables(batch if end is None else batch.where(F.col("loaded_at") < end), lexicon, target)
    return business_topics(spark, target)
