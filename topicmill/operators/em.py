"""Expectation-maximisation for LDA over blocks of documents.

The algorithm, its random start and so its topics are those of MLlib's EM optimizer.
MLlib sends a message along every pair of document and term in each iteration, which
shuffles many times the corpus. Here a document's terms stay together in a block, with
the document's topic counts, and an iteration passes on only each partition's sums of
topic counts by term.
"""

from __future__ import annotations

import pickle
import time
from collections.abc import Generator, Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources import fs

BLOCK_PAIRS = 100_000  # pairs of document and term in a block, unless one document has more
DRAWN_PAIRS = 4_000  # pairs whose random start is drawn at once
DRAWS = np.uint64(0x5DEECE66D), np.uint64(11)  # factor and step of the 48-bit generator that MLlib's start draws from
LOW_48 = np.uint64(2**48 - 1)


def uniform_draws(state: int, n: int) -> tuple[np.ndarray, int]:
    """The next ``n`` numbers from 0 to 1 of ``java.util.Random`` in ``state``, and its state after them."""
    (factor, step), last = DRAWS, np.uint64(state)
    with np.errstate(over="ignore"):
        states = np.array([last * factor + step & LOW_48], np.uint64)
        while len(states) < 2 * n:
            # all states so far, moved on by their number
            states = np.concatenate([states, states * factor + step & LOW_48])
            factor, step = factor * factor, factor * step + step
    high, low = states[:2 * n:2] >> np.uint64(22), states[1:2 * n:2] >> np.uint64(21)
    return ((high << np.uint64(27)) + low) * 2.0**-53, int(states[2 * n - 1])


def packed_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of count vectors as blocks of whole documents; a partition's first block carries its number."""
    part = None
    for batch in batches:
        parts, indices, values = batch.columns
        first_part = parts[0].as_py() if part is None and len(parts) else None
        ends = np.cumsum(indices.value_lengths().to_numpy())
        terms, counts = indices.flatten().to_numpy(), values.flatten().to_numpy()
        first = 0
        while first < len(ends):
            start = ends[first - 1] if first else 0
            last = max(int(np.searchsorted(ends, start + BLOCK_PAIRS, "right")), first + 1)
            sizes = np.diff(ends[first:last], prepend=start).astype(np.int32)
            pairs = slice(start, ends[last - 1])
            block = first_part, sizes, terms[pairs], small_counts(counts[pairs])
            part, first_part, first = 0, None, last
            yield pa.RecordBatch.from_pydict({"block": [pickle.dumps(block)]})


def small_counts(counts: np.ndarray) -> np.ndarray:
    """The same counts in a byte each, where that holds them exactly."""
    if counts.min() < 0 or counts.max() > 255:
        return counts
    small = counts.astype(np.uint8)
    return small if (small == counts).all() else counts


def starting_blocks(packed: Iterator[tuple], k: int, seed: int) -> Iterator[tuple]:
    """Blocks whose terms are dealt to topics at random, with the topic shares of their pairs.

    The shares are drawn where they are summed up, since they take many times the room of the counts.
    """
    state = 0
    for part, sizes, terms, counts in packed:
        if part is not None:
            state = (part + seed ^ int(DRAWS[0])) & int(LOW_48)
        shares = np.empty((k, len(terms)))
        for i in range(0, len(terms), DRAWN_PAIRS):
            some = slice(i, i + DRAWN_PAIRS)
            draws, state = uniform_draws(state, k * len(terms[some]))
            draws = draws.reshape(-1, k)
            shares[:, some] = (draws / draws.sum(axis=1, keepdims=True) * counts[some, None]).T
        yield (sizes, terms, counts, sums_by_document(shares, sizes)), shares


def sums_by_document(shares: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Each topic's shares summed by document, whose pairs lie together."""
    return np.add.reduceat(shares, np.cumsum(sizes) - sizes, axis=1)


def with_sums(blocks, k: int, size: int) -> Iterator:
    """The blocks of (block, topic shares of its pairs), and after the last one the sums of all shares by term."""
    total = np.zeros((k, size))
    for block, shares in blocks:
        terms = block[1].astype(np.intp)
        for by_term, row in zip(total, shares, strict=True):
            by_term += np.bincount(terms, row, size)
        yield block
    yield total


def term_chances(term_topics: np.ndarray, beta: float) -> np.ndarray:
    """Each topic's smoothed probability of each term."""
    smooth = term_topics + (beta - 1)
    return smooth / smooth.sum(axis=1, keepdims=True)


def pair_chances(block, by_term: np.ndarray, alpha: float, room: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each topic's weight in every pair of document and term, their sum, and the documents' smoothed topic counts.

    The weights lie in ``room``, which the next call takes again.
    """
    sizes, terms, _, doc_topics = block
    k, n = len(by_term), len(terms)
    if not room or room[0].size < k * n:
        room[:] = [np.empty(k * n)]
    by_doc = doc_topics + (alpha - 1)
    # "clip" spares a copy; all terms are inside
    weights = by_term.take(terms, axis=1, out=room[0][:k * n].reshape(k, n), mode="clip")
    weights *= by_doc.repeat(sizes, axis=1)
    return weights, weights.sum(axis=0), by_doc


def next_blocks(blocks, term_topics: np.ndarray, alpha: float, beta: float) -> Iterator:
    """One iteration: each pair's count is dealt to topics by the counts of its document and its term."""
    by_term, room = term_chances(term_topics, beta), []
    for block in blocks:
        sizes, terms, counts, _ = block
        shares, total, _ = pair_chances(block, by_term, alpha, room)
        shares *= counts / total
        yield (sizes, terms, counts, sums_by_document(shares, sizes)), shares


def log_likelihoods(blocks, term_topics: np.ndarray, alpha: float, beta: float) -> Iterator[float]:
    """Log likelihood of each block's tokens under the topics and the documents' mixtures."""
    by_term, room = term_chances(term_topics, beta), []
    for block in blocks:
        _, total, by_doc = pair_chances(block, by_term, alpha, room)
        yield float(block[2] @ np.log(total / by_doc.sum(axis=0).repeat(block[0])))


def only_blocks(items) -> Iterator:
    return (item for item in items if isinstance(item, tuple))


def only_sums(items) -> Iterator:
    return (item for item in items if not isinstance(item, tuple))


def fit(data: DataFrame, size: int, k: int, alpha: float, beta: float, seed: int, checkpoint_interval: int,
        features: str = "features") -> Generator[tuple[np.ndarray, float, float] | None, int, None]:
    """A fit that is sent numbers of iterations, in rising order, and goes on until each.

    It gives the topic counts by term (k rows of ``size`` terms), the seconds they took and the training
    tokens' log likelihood. ``data`` holds count vectors with at least one term each. The documents' topic
    counts are written to the checkpoint folder every ``checkpoint_interval`` iterations, in place of the last ones.
    """
    iterations = yield
    began = time.monotonic()
    spark = data.sparkSession
    context = spark.sparkContext
    vector = F.unwrap_udt(features)
    pairs = data.select(F.spark_partition_id().alias("part"), vector.getField("indices").alias("terms"),
                        vector.getField("values").alias("counts"))
    started = pairs.mapInArrow(packed_blocks, "block binary").rdd
    if started.getNumPartitions() > context.defaultParallelism:
        started = started.coalesce(context.defaultParallelism)
    state = started.mapPartitions(
        lambda rows: with_sums(starting_blocks((pickle.loads(row.block) for row in rows), k, seed), k, size))
    saved, sent, seconds, done = None, [], 0.0, 0

    def settle(new: RDD, old: RDD | None) -> np.ndarray:
        """Store the new state, let go of the old one, and add up the sums."""
        new.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        # small sums go straight to the driver, large ones are added up on the way
        total = new.mapPartitions(only_sums).treeReduce(np.add, 1 if k * size < 1_000_000 else 2)
        if old is not None:
            old.unpersist()
        return total

    try:
        term_topics = settle(state, None)
        while True:
            while done < iterations:
                done += 1
                sent.append(context.broadcast(term_topics))

                def step(items, topics=sent[-1]):
                    return with_sums(next_blocks(only_blocks(items), topics.value, alpha, beta), k, size)

                old, state = state, state.mapPartitions(step)
                if checkpoint_interval > 0 and done % checkpoint_interval == 0:
                    state.checkpoint()
                term_topics = settle(state, old)
                if state.isCheckpointed():
                    # nothing before this state is needed again
                    if saved:
                        fs.delete(spark, saved)
                    saved = state.getCheckpointFile()
                    while len(sent) > 1:
                        sent.pop(0).destroy()
            seconds += time.monotonic() - began
            topics = context.broadcast(term_topics)
            found = state.mapPartitions(lambda items, topics=topics: log_likelihoods(only_blocks(items), topics.value, alpha, beta)).sum()
            topics.destroy()
            iterations = yield term_topics, seconds, found
            began = time.monotonic()
    finally:
        state.unpersist()
        if saved:
            fs.delete(spark, saved)
        for old in sent:
            old.destroy()
