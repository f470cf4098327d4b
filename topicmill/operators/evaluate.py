"""Scores of fitted topic models: likelihoods, perplexities and topic coherence.

The variational bound is MLlib's. It includes a topic-prior term that does not
depend on the scored documents and differs in kind between EM and Online models,
so the comparable score subtracts it (it is the bound on an empty corpus). MLlib
itself computes that term. The documents' part and the plug-in score compare count
vectors with the topic matrix in Arrow batches, after the mixtures were inferred:
MLlib's own bound takes exponentials of the whole topic matrix for every document.
Coherence is a plain aggregation.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ..functions.hashing import TEST, TRAIN
from .corpus import Corpus, vector_total
from .inference import digamma, mixtures_of
from .lda import TopicModel

SPLITS = (TRAIN, TEST)


def token_count(vectors: DataFrame) -> int:
    """In-vocabulary tokens of a set of count vectors."""
    total = vectors.agg(F.sum(vector_total("features")).alias("n")).first()["n"]
    return int(round(total or 0.0))


def log_likelihood(tm: TopicModel, vectors: DataFrame) -> float:
    """Variational lower bound on the log likelihood of the documents, with the topic-prior term."""
    return topic_prior_term(tm, vectors) + documents_term(tm, vectors)


def documents_term(tm: TopicModel, vectors: DataFrame) -> float:
    """The bound without the topic-prior term: the sum of the documents' parts."""
    return document_bounds(tm, vectors, []).agg(F.sum("bound")).first()[0] or 0.0


def topic_prior_term(tm: TopicModel, vectors: DataFrame) -> float:
    """The bound's document-independent part: the bound on an empty corpus."""
    return float(tm.scorer().logLikelihood(vectors.limit(0)))


def log_perplexity(tm: TopicModel, vectors: DataFrame, comparable: bool = False) -> float | None:
    """Minus the bound per in-vocabulary token (None without tokens).

    ``comparable=True`` leaves out the topic-prior term, so EM and Online
    models can be ranked against each other.
    """
    n = token_count(vectors)
    if n == 0:
        return None
    ll = log_likelihood(tm, vectors)
    if comparable:
        ll -= topic_prior_term(tm, vectors)
    return -ll / n


def training_log_likelihood(tm: TopicModel) -> float:
    """Log likelihood of the training tokens under the EM model's MAP estimates."""
    if "training_log_likelihood" not in tm.extra:
        raise ValueError("the training log likelihood exists only for EM models")
    return tm.extra["training_log_likelihood"]


def split_bounds(tm: TopicModel, corpus: Corpus, splits=SPLITS) -> list[tuple[str, float | None, int]]:
    """(split, bound or None when the split has no in-vocabulary token, tokens) per split."""
    scored = document_bounds(tm, corpus.vectors().where(F.col("split").isin(list(splits))), ["split"])
    sums = scored.groupBy("split").agg(F.sum("bound").alias("bound"), F.sum("tokens").alias("tokens")).collect()
    found = {r["split"]: (r["bound"], int(r["tokens"])) for r in sums}
    prior = topic_prior_term(tm, corpus.vectors().select("features"))
    rows = [(s, *found.get(s, (0.0, 0))) for s in splits]
    return [(s, prior + bound if n > 0 else None, n) for s, bound, n in rows]


def bounds_frame(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(list(rows), "split string, log_likelihood double, tokens bigint")


def perplexity_rows(bounds) -> list[tuple[str, float | None, int]]:
    return [(s, (-ll / n) if ll is not None and n > 0 else None, n) for s, ll, n in bounds]


def comparable_rows(tm: TopicModel, corpus: Corpus, bounds) -> list[tuple[str, str, float | None, int]]:
    prior = topic_prior_term(tm, corpus.vectors(TRAIN).select("features"))
    return [(s, tm.optimizer, (-(ll - prior) / n) if ll is not None and n > 0 else None, n) for s, ll, n in bounds]


def term_probabilities(tm: TopicModel) -> np.ndarray:
    """Each topic's probability of each vocabulary term, as a k x V matrix."""
    weights = tm.scorer().topicsMatrix().toArray().T
    return weights / weights.sum(axis=1, keepdims=True)


def pair_sums(theta: np.ndarray, phi: np.ndarray, indices: pa.Array, counts: pa.Array) -> np.ndarray:
    """sum_w n_dw ln(sum_k theta_dk phi_kw) of every document."""
    rows = np.repeat(np.arange(len(indices)), pc.list_value_length(indices).to_numpy())
    terms = indices.flatten().to_numpy()
    chance = np.zeros(len(rows))
    for share, words in zip(theta.T, phi, strict=True):
        chance += share[rows] * words[terms]
    return np.bincount(rows, counts.flatten().to_numpy() * np.log(chance), minlength=len(indices))


def log_gamma(x: np.ndarray) -> np.ndarray:
    return np.fromiter(map(math.lgamma, x.ravel()), float, x.size).reshape(x.shape)


def document_bounds(tm: TopicModel, vectors: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns with ``bound``, each row's part of the variational bound, and ``tokens``.

    A mixture is the scaled parameters of its Dirichlet distribution. They add up to
    the prior's and the token count, which gives them back.
    """
    weights = tm.scorer().topicsMatrix().toArray().T
    words = np.exp(digamma(weights) - digamma(weights.sum(axis=1, keepdims=True)))
    prior = tm.scorer().estimatedDocConcentration().toArray()
    sent = vectors.sparkSession.sparkContext.broadcast(words)

    @arrow_udf("double")
    def score(theta: pa.Array, indices: pa.Array, counts: pa.Array, tokens: pa.Array) -> pa.Array:
        n = tokens.to_numpy()
        gamma = theta.flatten().to_numpy().reshape(len(theta), -1) * (prior.sum() + n)[:, None]
        gamma[n == 0] = prior
        expected = digamma(gamma) - digamma(gamma.sum(axis=1, keepdims=True))
        mixture = ((prior - gamma) * expected + log_gamma(gamma) - log_gamma(prior)).sum(axis=1)
        total = log_gamma(prior.sum(keepdims=True)) - log_gamma(gamma.sum(axis=1))
        return pa.array(pair_sums(np.exp(expected), sent.value, indices, counts) + mixture + total)

    return with_mixtures(tm, vectors, keep, score, "bound")


def plug_in_scores(tm: TopicModel, vectors: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns with ``ll`` and ``tokens`` of every row: sum_w n_dw ln(sum_k theta_dk phi_kw) and sum_w n_dw.

    theta is inferred per row. Whole count vectors are scored in batches against the topic
    matrix, which workers hold as they hold the model, so nothing is shuffled or joined.
    """
    phi = vectors.sparkSession.sparkContext.broadcast(term_probabilities(tm))

    @arrow_udf("double")
    def score(theta: pa.Array, indices: pa.Array, counts: pa.Array, _: pa.Array) -> pa.Array:
        shares = theta.flatten().to_numpy().reshape(len(theta), -1)
        return pa.array(pair_sums(shares, phi.value, indices, counts))

    return with_mixtures(tm, vectors, keep, score, "ll")


def with_mixtures(tm: TopicModel, vectors: DataFrame, keep: list[str], score, name: str) -> DataFrame:
    """``keep`` columns, ``score`` of every row's inferred mixture and counts under ``name``, and the row's ``tokens``."""
    features = F.unwrap_udt("features")
    theta, tokens = mixtures_of(tm.scorer(), vectors), vector_total("features")
    found = score(theta, features.getField("indices"), features.getField("values"), tokens)
    return vectors.select(*keep, found.alias(name), tokens.cast("long").alias("tokens"))


def plug_in_rows(tm: TopicModel, corpus: Corpus, splits=SPLITS) -> list[tuple[str, str, float | None, int]]:
    """Per split: -(1/T) sum n_dw ln(sum_k theta_dk phi_kw), theta inferred per document."""
    scored = plug_in_scores(tm, corpus.vectors().where(F.col("split").isin(list(splits))), ["split"])
    agg = scored.groupBy("split").agg(F.sum("ll").alias("ll"), F.sum("tokens").alias("tokens")).collect()
    got = {r["split"]: (r["ll"], int(r["tokens"])) for r in agg}
    rows = []
    for s in splits:
        ll, n = got.get(s, (None, 0))
        rows.append((s, tm.optimizer, (-ll / n) if ll is not None and n > 0 else None, n))
    return rows


def topic_coherence(topics: DataFrame, docs: DataFrame, terms_col: str = "terms") -> DataFrame:
    """Co-occurrence coherence of each topic's words over the training documents.

    coherence = sum over i > j of ln((D(wi, wj) + 1) / D(wj)), with D counting
    training rows that contain the words. Each row is reduced to one bit mask
    per topic (which of its words it holds), masks are counted with a partial
    aggregation, and pair and single counts are read off the small mask table:
    no pair of rows or of words is ever materialised per document.
    """
    spark = docs.sparkSession
    top = topics.select("topic", "term_words").orderBy("topic").collect()
    words_per_topic = [list(r["term_words"]) for r in top]
    topic_ids = [int(r["topic"]) for r in top]
    all_words = sorted({w for ws in words_per_topic for w in ws})
    present = F.array_distinct(F.filter(terms_col, lambda t: t.isin(all_words)))

    def mask(ws):
        bits = [F.when(F.array_contains(F.col("_present"), F.lit(w)), F.lit(1 << i)).otherwise(F.lit(0))
                for i, w in enumerate(ws)]
        expr = F.lit(0)
        for b in bits:
            expr = expr + b
        return expr

    masks = F.array(*[F.struct(F.lit(t).alias("topic"), mask(ws).alias("mask"))
                      for t, ws in zip(topic_ids, words_per_topic)])
    counted = (
        docs.where(F.col("split") == TRAIN).select(present.alias("_present"))
        .select(F.inline(masks)).where(F.col("mask") > 0)
        .groupBy("topic", "mask").agg(F.count(F.lit(1)).alias("n"))
        .collect()
    )
    table: dict[int, list[tuple[int, int]]] = {}
    for r in counted:
        table.setdefault(int(r["topic"]), []).append((int(r["mask"]), int(r["n"])))
    rows = []
    for t, ws in zip(topic_ids, words_per_topic):
        masks_t = table.get(t, [])
        single = [sum(n for m, n in masks_t if m >> j & 1) for j in range(len(ws))]
        total = 0.0
        for i in range(len(ws)):
            for j in range(i):
                both = sum(n for m, n in masks_t if (m >> i & 1) and (m >> j & 1))
                total += math.log((both + 1) / single[j]) if single[j] > 0 else float("nan")
        rows.append((t, total, ws))
    return spark.createDataFrame(rows, "topic int, coherence double, term_words array<string>")
