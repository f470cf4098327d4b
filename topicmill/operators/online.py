"""Online variational Bayes for LDA over mini-batches of documents.

The algorithm, its random start, its mini-batches and so its topics are those of MLlib's
Online optimizer. MLlib decodes every training vector again for each mini-batch, takes the
documents one by one and passes on a topic matrix from each partition. Here documents are
stored as bytes, of which only those drawn are decoded, to be taken many at once by as
many tasks as there are cores.
"""

from __future__ import annotations

import math
import pickle
import time
from collections.abc import Generator, Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import Vectors
from pyspark.serializers import NoOpSerializer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .inference import digamma, dirichlet, expected_logs, start

PAIR = np.dtype([("term", "<i4"), ("count", "<f8")])
SMALL_SUMS = 1_000_000  # numbers up to which the tasks' sums go straight to the driver
DOCUMENTS = 20_000  # taken from a mini-batch at once


def trigamma(x: np.ndarray) -> np.ndarray:
    """The derivative of digamma for x > 0, by its series at x + 8."""
    z = 1 / (x + 8)
    y = z * z
    return z + y / 2 + z * y * (1 / 6 - y * (1 / 30 - y * (1 / 42 - y / 30))) + sum(1 / (x + i) ** 2 for i in range(8))


def next_prior(prior: np.ndarray, logs: np.ndarray, n: int, weight: float) -> np.ndarray:
    """The document prior after a Newton step towards the mean log shares ``logs`` of ``n`` documents."""
    slope = n * (logs - expected_logs(prior))
    c, q = n * trigamma(prior.sum()), -n * trigamma(prior)
    step = -(slope - (slope / q).sum() / (1 / c + (1 / q).sum())) / q
    moved = prior + weight * step
    return moved if (moved > 0).all() else prior


def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch's documents as a list of bytes: the partition's number, then the pairs of term and count."""
    for batch in batches:
        part, indices, values = batch.columns
        sizes = indices.value_lengths().to_numpy() + 1
        ends = np.cumsum(sizes)
        pairs = np.zeros(sizes.sum(), PAIR)
        first = np.zeros(len(pairs), bool)
        first[ends - sizes] = True
        pairs["term"][first] = part.to_numpy()
        pairs["term"][~first], pairs["count"][~first] = indices.flatten().to_numpy(), values.flatten().to_numpy()
        data, ends = pairs.tobytes(), (ends * PAIR.itemsize).tolist()
        yield pa.RecordBatch.from_pydict({"block": [pickle.dumps([data[a:b] for a, b in zip([0, *ends], ends)])]})


def unpacked(documents: list[bytes]) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """The partitions' numbers, terms and counts of packed documents."""
    pairs = np.frombuffer(b"".join(documents), PAIR)
    sizes = np.fromiter(map(len, documents), np.int64, len(documents)) // PAIR.itemsize
    first = np.zeros(len(pairs), bool)
    first[np.cumsum(sizes) - sizes] = True
    ends = np.concatenate([[0], np.cumsum(sizes - 1)]).astype(np.int32)
    terms, counts = (pa.ListArray.from_arrays(ends, pairs[name][~first]) for name in PAIR.names)
    return pairs["term"][first], terms, counts


def batch_sums(documents: Iterable[bytes], words: np.ndarray, prior: np.ndarray, seed: int) -> np.ndarray:
    """Over all documents, in one array: topic shares by term (topics x terms), expected log shares by topic, and their number."""
    (k, size), starts = words.shape, {}
    found = np.zeros(k * size + k + 1)
    by_term, documents = found[:k * size].reshape(k, size), iter(documents)
    while some := list(islice(documents, DOCUMENTS)):
        part, indices, values = unpacked(some)
        parts, place = np.unique(part, return_inverse=True)
        for p in parts:
            if p not in starts:
                starts[p] = start(seed + int(p), k)
        gamma = dirichlet(indices, values, words, prior, np.array([starts[p] for p in parts]).T.take(place, axis=1))
        expected = expected_logs(gamma)
        terms, counts = indices.values.to_numpy(), values.values.to_numpy()
        shares = np.exp(expected).repeat(indices.value_lengths().to_numpy(), axis=1)
        scale = counts / (np.einsum("kn,kn->n", words.take(terms, axis=1), shares) + 1e-100)
        for total, share in zip(by_term, shares, strict=True):
            total += np.bincount(terms, share * scale, size)
        found[k * size:-1] += expected.sum(axis=1)
        found[-1] += len(some)
    return found


def fit(data: DataFrame, size: int, k: int, alpha: float, beta: float, seed: int, rate: float, offset: float, decay: float,
        fit_prior: bool, features: str = "features") -> Generator[tuple[np.ndarray, np.ndarray, float] | None, int, None]:
    """A fit that is sent numbers of mini-batches, in rising order, and goes on until each.

    It gives the topic weights by term (k rows of ``size`` terms), the document prior and the seconds they took.
    ``data`` holds count vectors with at least one term each; a mini-batch draws the share ``rate`` of them.
    """
    iterations = yield
    began = time.monotonic()
    spark = data.sparkSession
    context = spark.sparkContext
    # no iterations: MLlib's random start
    one = spark.createDataFrame([(Vectors.sparse(size, [0], [1.0]),)], [features])
    topics = LDA(k=k, maxIter=0, seed=seed, optimizer="online", featuresCol=features).fit(one).topicsMatrix().toArray().T
    random = context._jvm.java.util.Random(seed)
    random.nextLong()  # spent on that start
    prior = np.full(k, alpha)

    vector = F.unwrap_udt(features)
    pairs = data.select(F.spark_partition_id().alias("part"), vector.getField("indices").alias("terms"),
                        vector.getField("values").alias("counts"))
    blocks = pairs.mapInArrow(packed, "block binary").rdd
    # as single byte strings, for the JVM to draw from as MLlib does
    rows = blocks.flatMap(lambda row: pickle.loads(row.block))._reserialize(NoOpSerializer())._jrdd
    rows = rows.persist(context._getJavaStorageLevel(StorageLevel.MEMORY_AND_DISK_DESER))
    try:
        documents, done, drawn = rows.count(), 0, random.nextLong()
        batches, seconds = 0, 0.0
        while True:
            while batches < iterations:
                batches += 1
                sample = rows.sample(True, rate, drawn).coalesce(context.defaultParallelism)
                words, drawn = np.exp(expected_logs(topics, 1)), random.nextLong()
                sent = context.broadcast(words)

                def sums(batch, sent=sent, prior=prior, seed=drawn):
                    yield batch_sums(batch, sent.value, prior, seed)

                found = RDD(sample, context, NoOpSerializer()).mapPartitions(sums).treeReduce(np.add, 1 if k * size < SMALL_SUMS else 2)
                sent.destroy()
                n = int(found[-1])
                if n == 0:
                    continue  # an empty mini-batch spends one number only
                done += 1
                weight = (offset + done) ** -decay
                by_term = found[:k * size].reshape(k, size) * words
                topics = (1 - weight) * topics + weight * (by_term * (documents / math.ceil(rate * documents)) + beta)
                if fit_prior:
                    prior = next_prior(prior, found[k * size:-1] / n, n, weight)
                drawn = random.nextLong()
            seconds += time.monotonic() - began
            iterations = yield topics, prior, seconds
            began = time.monotonic()
    finally:
        rows.unpersist()
