"""What the training-data jobs share: tables of a folder, training folds, bounded labelled samples."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SAMPLE_SEED = 17
ROWS_AT_ONCE = 500


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def in_parts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Arrow batches of whole texts cut into parts of ``ROWS_AT_ONCE``, so that a worker holds few results at once.

    Memory that Arrow kept from the worker's earlier tasks is given back first.
    """
    pa.default_memory_pool().release_unused()
    for batch in batches:
        for start in range(0, len(batch), ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


def fold_of(key: Column, folds: int) -> Column:
    """Fold 0..folds-1 of a row: CRC-32 of the key's text, modulo ``folds``. A null key counts as ''."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit(""))) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, training: Column, per_class: int) -> DataFrame:
    """(text, label) of at most ``per_class`` labelled documents of each class, for fitting a model.

    ``labels`` has ``doc_id`` and the 0/1 column ``label``; only its rows where
    ``training`` holds are used. The choice goes by a seeded hash of the id, so it
    is the same on any partitioning. Ids labelled twice count once, with the larger
    label. The ids are broadcast: ``2 * per_class`` rows of two columns at most.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & training)
    known = known.select("doc_id", F.col(label).cast("int").alias("label"))
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    place = F.pmod(F.xxhash64("doc_id", F.lit(SAMPLE_SEED)), F.lit(1 << 30)) / float(1 << 30)
    parts = []
    for value, size in sorted(sizes.items()):
        # a little more than needed by the hash, then cut exactly: the sort sees few rows
        some = known.where((F.col("label") == value) & (place < min(1.0, 1.3 * per_class / size)))
        parts.append(some.distinct().orderBy(place, "doc_id").limit(per_class))
    if not parts:
        return docs.select("text", F.lit(0).alias("label")).limit(0)
    chosen = parts[0]
    for part in parts[1:]:
        chosen = chosen.unionByName(part)
    chosen = chosen.groupBy("doc_id").agg(F.max("label").alias("label"))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
