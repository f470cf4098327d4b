"""Topic mixtures of documents, inferred for many count vectors at once.

The method, its random start and its tolerance are those of MLlib's Online LDA, which takes
one document at a time. Here the documents of a batch take each step together, and those
that have settled drop out.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

SHAPE = 100.0  # of the gamma distribution that starts are drawn from, with mean 1
START_SEED = 1421925485  # of MLlib's models, whatever the seed of their fit
SETTLED = 1e-3  # mean change of a document's parameters at which it stops
CHUNK_PAIRS = 24_000  # pairs of document and term that take their steps together, unless one document has more
LEFT_OVER = 8  # a chunk ends when one in so many of its documents has not settled


def digamma(x: np.ndarray) -> np.ndarray:
    """The derivative of ln(gamma(x)) for x >= 0, by its series at x + 8."""
    square = x * (x + 7)
    with np.errstate(divide="ignore"):
        # 1/x + 1/(x + 1) + ... + 1/(x + 7), in pairs from both ends
        below = (2 * x + 7) * (1 / square + 1 / (square + 6) + 1 / (square + 10) + 1 / (square + 12))
    inverse = 1 / (x + 8)
    y = inverse * inverse
    return np.log(x + 8) - inverse / 2 - y * (1 / 12 - y * (1 / 120 - y * (1 / 252 - y * (1 / 240 - y / 132)))) - below


def expected_logs(parameters: np.ndarray, axis: int = 0) -> np.ndarray:
    """E[ln p] of Dirichlet distributions whose parameters lie along ``axis``."""
    return digamma(parameters) - digamma(parameters.sum(axis=axis, keepdims=True))


def start(seed: int, k: int) -> np.ndarray:
    """``k`` gamma draws, the parameters that every document begins with under ``seed``."""
    twister = np.random.RandomState([seed >> 32 & 0xFFFFFFFF, seed & 0xFFFFFFFF])
    spare, found = [], []
    size = SHAPE - 1 / 3

    def uniform() -> float:
        high, low = np.frombuffer(twister.bytes(8), "<u4") >> 6
        return (int(high) << 26 | int(low)) * 2.0**-52

    def normal() -> float:
        if not spare:
            angle, radius = 2 * math.pi * uniform(), math.sqrt(-2 * math.log(uniform()))
            spare.extend((radius * math.sin(angle), radius * math.cos(angle)))
        return spare.pop()

    while len(found) < k:
        x = normal()
        v = (1 + x / math.sqrt(9 * size)) ** 3
        if v > 0:
            u = uniform()
            if u < 1 - 0.0331 * x**4 or math.log(u) < x * x / 2 + size * (1 - v + math.log(v)):
                found.append(size * v / SHAPE)
    return np.array(found)


def settle(chances: np.ndarray, counts: np.ndarray, prior: np.ndarray, gamma: np.ndarray, leave: int) -> tuple[np.ndarray, np.ndarray]:
    """The Dirichlet parameters (topics x documents) of documents with the given ``counts`` (places x documents).

    ``chances`` holds every topic's weight of the term at every place, ``gamma`` the first parameters.
    Ends when at most ``leave`` documents have not settled, and gives their places too.
    """
    left, prior = np.arange(counts.shape[1]), prior[:, None]
    found = np.empty_like(gamma)
    while len(left) > leave:
        moving = np.ones(len(left), bool)
        while 4 * np.count_nonzero(moving) > 3 * len(left):
            shares = np.exp(digamma(gamma))  # their scale does not matter
            weights = np.einsum("kln,kn->ln", chances, shares) + 1e-100
            last, gamma = gamma, shares * np.einsum("kln,ln->kn", chances, counts / weights) + prior
            stops = moving & (np.abs(gamma - last).sum(axis=0) <= SETTLED * len(prior))
            found[:, left[stops]] = gamma[:, stops]
            moving &= ~stops
        left, gamma, chances, counts = (x.compress(moving, axis=-1) for x in (left, gamma, chances, counts))
    found[:, left] = gamma
    return found, left


def dirichlet(indices: pa.Array, values: pa.Array, words: np.ndarray, prior: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """The Dirichlet parameters (topics x documents) of count vectors; without terms they are the prior's.

    ``begin`` has the first parameters, a column for each document or one for all.
    Documents of like length are laid side by side, the shorter ones filled up with counts of 0.
    The few that take long to settle go on beside the next ones.
    """
    sizes = pc.list_value_length(indices).to_numpy()
    terms, counts, starts = indices.flatten().to_numpy(), values.flatten().to_numpy(), np.cumsum(sizes) - sizes
    gamma = np.where(sizes > 0, begin, prior[:, None])
    waiting = np.argsort(sizes, kind="stable")[np.count_nonzero(sizes == 0):]
    left = waiting[:0]
    while len(waiting) or len(left):
        some = sizes[waiting[:CHUNK_PAIRS]]
        n = int(np.searchsorted(some * np.arange(len(left) + 1, len(left) + len(some) + 1), CHUNK_PAIRS, "right"))
        if not len(left):
            n = max(n, 1)
        docs, waiting = np.concatenate([left, waiting[:n]]), waiting[n:]
        places = np.arange(sizes[docs].max())[:, None]
        inside = places < sizes[docs]
        at = np.where(inside, starts[docs] + places, starts[docs])
        gamma[:, docs], open_ = settle(words.take(terms[at], axis=1), np.where(inside, counts[at], 0.0), prior, gamma[:, docs],
                                       len(docs) // LEFT_OVER if n and len(waiting) else 0)
        left = docs[open_]
    return gamma


def mixtures_of(model, vectors: DataFrame, features: str = "features") -> Column:
    """Each row's topic mixture under an LDA ``model``, as an array of shares; zeros for a row without terms."""
    words = np.exp(expected_logs(model.topicsMatrix().toArray().T, 1))
    prior = model.estimatedDocConcentration().toArray()
    begin = start(START_SEED, len(prior))[:, None]
    sent = vectors.sparkSession.sparkContext.broadcast(words)

    @arrow_udf("array<double>")
    def shares(indices: pa.Array, values: pa.Array) -> pa.Array:
        gamma = dirichlet(indices, values, sent.value, prior, begin)
        found = np.where(pc.list_value_length(indices).to_numpy() > 0, gamma / gamma.sum(axis=0), 0.0)
        ends = np.arange(len(indices) + 1, dtype=np.int32) * len(prior)
        return pa.ListArray.from_arrays(ends, found.T.ravel())

    vector = F.unwrap_udt(features)
    return shares(vector.getField("indices"), vector.getField("values"))
