"""Near-duplicate documents by SimHash fingerprints, joined by anchor-point covering.

Fingerprints have 64 bits; two documents are linked when at most three differ. Then at
least one half of 32 bits differs in at most one bit. For each half a covering code
serves as anchors: the (31, 26) Hamming code with one free bit, in which every value
lies within one bit of an anchor. A fingerprint is copied to each anchor within the
covering radius plus the threshold of a half, that is two bits (17 anchors a half at
most), so that linked fingerprints meet at an anchor, where all 64 bits are compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from topicmill.session import staged

from .components import connected_components
from .corpus import read_table

SHINGLE = 3
DISTANCE = 3
SEED = 42
BLOCK = 2_048
CHUNK = 1 << 16


def fingerprint(text: bytes | None) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit number; 0 for a text without words.

    Words are stretches without ASCII white space, with A-Z in lower case. A bit is set
    when more than half of the shingle hashes have it. Repeated shingles count each time.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < SHINGLE:
        shingles = [b" ".join(words)]
    else:
        shingles = [b" ".join(s) for s in zip(*(words[i:] for i in range(SHINGLE)), strict=False)]
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for start in range(0, len(shingles), CHUNK):  # bounds the memory for very long texts
        part = shingles[start: start + CHUNK]
        hashes = np.fromiter((digest(s, SEED) for s in part), np.uint64, len(part))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(shingles), bitorder="little").view(np.int64)[0])


def _fingerprints(texts: pa.Array) -> pa.Array:
    return pa.array([fingerprint(t.as_py()) for t in texts], pa.int64())


def with_fingerprint(docs: DataFrame, column: str = "fingerprint") -> DataFrame:
    return docs.withColumn(column, arrow_udf(_fingerprints, "bigint")(F.col("text").cast("binary")))


def anchors(value: Column) -> Column:
    """All anchors within two bits of a 32-bit ``value`` (as a long).

    Bits 0 to 30 belong to the Hamming code, in which the XOR of the (1-based) places of
    the set bits is zero for a code word. Bit 31 is free: both its values are anchors.
    """
    checks = [sum(1 << (place - 1) for place in range(1, 32) if place >> k & 1) for k in range(5)]
    syndrome = sum(
        ((F.bit_count(value.bitwiseAND(F.lit(mask).cast("long"))) % 2) * (1 << k) for k, mask in enumerate(checks)), F.lit(0)
    ).cast("int")
    # bit[p] is the number with only place p set; bit[0] is 0
    bit = F.array(F.lit(0).cast("long"), *[F.lit(1 << p).cast("long") for p in range(31)])
    places = F.filter(F.array(*map(F.lit, range(1, 32))), lambda p: p < p.bitwiseXOR(syndrome))
    nearest = value.bitwiseXOR(F.get(bit, syndrome))
    two_off = F.transform(places, lambda p: value.bitwiseXOR(F.get(bit, p)).bitwiseXOR(F.get(bit, p.bitwiseXOR(syndrome))))
    free = F.lit(1 << 31).cast("long")
    return F.concat(F.array(nearest, nearest.bitwiseXOR(free)), F.when(syndrome != 0, two_off).otherwise(F.array().cast("array<bigint>")))


def near_links(fingerprints: np.ndarray) -> list[tuple[int, int]]:
    """Links that join all fingerprints which a chain of small distances joins; one fewer than each chain's members."""
    left, links = fingerprints.view(np.uint64), []
    while len(left) > 1:
        waiting, left = [left[0]], left[1:]
        while waiting and len(left):
            at = waiting.pop()
            near = np.bitwise_count(left ^ at) <= DISTANCE
            found, left = left[near], left[~near]
            links += [(int(at.view(np.int64)), int(f)) for f in found.view(np.int64)]
            waiting.extend(found)
    return links


def _links(groups: pa.Array) -> pa.Array:
    found = [
        [{"a": a, "b": b} for a, b in near_links(np.unique(np.array(g.as_py(), np.int64)))] for g in groups
    ]
    return pa.array(found, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))


def linked_fingerprints(distinct: DataFrame) -> DataFrame:
    """Links (a, b) among distinct fingerprints that connect whatever differs in three bits or fewer.

    An anchor with more than 2,048 fingerprints is cut into blocks, and each pair of blocks
    is compared in a group of its own, so no group grows with the data.
    """
    low = F.col("fingerprint").bitwiseAND(F.lit(0xFFFFFFFF).cast("long"))
    high = F.shiftrightunsigned("fingerprint", 32)
    halves = distinct.select("fingerprint", F.posexplode(F.array(low, high)).alias("half", "value"))
    copies = halves.select("fingerprint", "half", F.explode(anchors(F.col("value"))).alias("anchor"))
    sizes = copies.groupBy("half", "anchor").agg(F.count("*").alias("n")).where(F.col("n") > BLOCK)
    sizes = staged(sizes.select("half", "anchor", F.ceil(F.col("n") / BLOCK).alias("blocks")), "anchors")
    placed = copies.join(sizes, ["half", "anchor"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    placed = placed.select("*", own.alias("own")).select(
        "fingerprint", "half", "anchor", "own", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    )
    groups = placed.groupBy("half", "anchor", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    groups = groups.agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1)
    links = arrow_udf(_links, "array<struct<a:bigint,b:bigint>>")
    return groups.select(F.explode(links("members")).alias("link")).select("link.a", "link.b").distinct()


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint, component_id, stays) for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that links of three or fewer differing bits
    reach, the document itself included; null where no document of the group has an id.
    Null and empty texts have fingerprint 0 and are linked like others. Copies share a
    fingerprint, so only distinct ones are compared. ``stays`` marks the row that stands for
    its group: the smallest id, and of its texts the one with the smallest fingerprint.
    """
    prints = staged(with_fingerprint(docs.select("doc_id", "text")).select("doc_id", "fingerprint"), "fingerprints")
    distinct = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct")
    # the stored table is small and so has few parts, but each row becomes many copies
    spread = distinct.select("fingerprint").repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "fingerprint")
    parts = connected_components(linked_fingerprints(spread))
    members = distinct.join(parts.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    members = members.withColumn("root", F.coalesce("root", "fingerprint"))
    least = F.min(F.when(F.col("first").isNotNull(), F.struct("first", "fingerprint"))).alias("least")
    classes = members.join(members.groupBy("root").agg(least), "root").select("fingerprint", "least")
    stays = F.coalesce((F.col("doc_id") == F.col("least.first")) & (F.col("fingerprint") == F.col("least.fingerprint")), F.lit(False))
    return prints.join(classes, "fingerprint").select(
        "doc_id", "fingerprint", F.col("least.first").alias("component_id"), stays.alias("stays"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that of the smallest doc_id.

    Different texts under one id are judged apart. Rows without a doc_id are kept as they are.
    """
    groups = staged(near_duplicate_groups(docs.where("doc_id is not null")), "groups")
    kept = groups.where("stays").select("doc_id", "fingerprint").distinct()
    repeated = groups.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id")
    once = docs.join(kept.join(repeated, "doc_id", "left_anti"), "doc_id", "left_semi")
    # under a repeated id, the fingerprint tells which text stays; stored first, as Spark would otherwise
    # move the second join below this one and take the fingerprint of every text
    again = with_fingerprint(staged(docs.join(repeated, "doc_id", "left_semi"), "repeated"), "_print")
    again = again.join(kept.withColumnRenamed("fingerprint", "_print"), ["doc_id", "_print"], "left_semi")
    again = again.dropDuplicates(["doc_id", "_print"]).select(docs.columns)
    return once.select(docs.columns).unionByName(again).unionByName(docs.where("doc_id is null"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, with its fingerprint in hexadecimal."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.drop("stays").withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
