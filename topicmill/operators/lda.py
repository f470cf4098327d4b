"""LDA topic models on count vectors, with the EM or the Online optimizer.

``fit_topics`` gives an MLlib model with either optimizer. EM runs over blocks of
documents (module ``em``), checkpointed every ``checkpoint_interval`` iterations to
the shared checkpoint folder so lineage stays short. The Online optimizer (module
``online``) is mini-batch variational Bayes whose per-document work runs on the
executors. Training input is repartitioned to a fixed count by the
review id and sorted within partitions, so a refit on the same data and
partitioning reproduces the same topics.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Generator, Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, field

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.clustering import LDAModel, LocalLDAModel
from pyspark.mllib.common import _py2java
from pyspark.mllib.linalg import DenseMatrix, Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

from ..session import passing_checkpoints
from . import em, online
from .corpus import Vocabulary, vector_nnz

EM = "EM"
ONLINE = "Online"
OPTIMIZERS = (EM, ONLINE)
SEED = 80
N_TERMS = 10

# Defaults of each optimizer: k, document prior, topic prior, iterations.
DEFAULTS = {
    EM: {"k": 20, "alpha": 3.0, "beta": 1.1, "iterations": 100},
    ONLINE: {"k": 10, "alpha": 0.1, "beta": 0.1, "iterations": 100},
}

TOPICS_SCHEMA = StructType(
    [
        StructField("topic", IntegerType()),
        StructField("term_indices", ArrayType(IntegerType())),
        StructField("term_weights", ArrayType(DoubleType())),
        StructField("term_words", ArrayType(StringType())),
    ]
)


def normalize_optimizer(optimizer: str) -> str:
    for name in OPTIMIZERS:
        if optimizer.lower() == name.lower():
            return name
    raise ValueError(f"unknown optimizer {optimizer!r}; use 'EM' or 'Online'")


def check_params(optimizer: str, k: int, alpha: float, beta: float, iterations: int) -> None:
    """Reject parameters the optimizer cannot fit: k < 2, no iterations, non-positive priors,
    and for EM priors not above 1 (MAP estimation needs them)."""
    if k < 2:
        raise ValueError(f"k must be at least 2, got {k}")
    if iterations < 1:
        raise ValueError(f"iterations must be at least 1, got {iterations}")
    if not (alpha > 0 and beta > 0):
        raise ValueError(f"alpha and beta must be positive, got alpha={alpha}, beta={beta}")
    if optimizer == EM and not (alpha > 1 and beta > 1):
        raise ValueError(f"EM needs alpha > 1 and beta > 1, got alpha={alpha}, beta={beta}")


def training_input(vectors: DataFrame, num_partitions: int | None = None, id_col: str = "review_id",
                   features: str = "features") -> DataFrame:
    """Non-empty training vectors, hash-partitioned to a fixed count and sorted within partitions.

    Partitioning hashes the id together with the load time, so rows without an
    id spread over all partitions instead of piling into one; the sort makes
    each partition's row order, and so a refit, independent of shuffle timing.
    """
    spark = vectors.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [c for c in (id_col, "loaded_at") if c in vectors.columns]
    return (
        vectors.where(vector_nnz(features) > 0)
        .select(*order, features)
        .repartition(n, *order)
        .sortWithinPartitions(*order)
    )


@dataclass
class TopicModel:
    """A fitted model with its parameters, vocabulary and fit time."""

    model: LDAModel
    optimizer: str
    k: int
    alpha: float
    beta: float
    iterations: int
    vocabulary: Vocabulary
    fit_seconds: float
    seed: int = SEED
    extra: dict = field(default_factory=dict)

    def scorer(self) -> LDAModel:
        """The model used for inference and bounds."""
        return self.model


class GrowingFit:
    """Lets a fit go on where a shorter one with the same input and parameters ended."""

    def __init__(self) -> None:
        self.steps: Generator | None = None

    def until(self, iterations: int, start: Callable[[], Generator]) -> tuple:
        """What the fit has found after ``iterations``; ``start`` begins it, at first and after a failure."""
        if self.steps is None:
            self.steps = start()
            next(self.steps)
        try:
            return self.steps.send(iterations)
        except BaseException:
            self.steps = None
            raise

    def close(self) -> None:
        if self.steps is not None:
            self.steps.close()


@contextmanager
def growing_fit(spark: SparkSession) -> Iterator[GrowingFit]:
    """A fit whose state is kept until the block ends, for longer fits to go on from."""
    fit = GrowingFit()
    with passing_checkpoints(spark):
        try:
            yield fit
        finally:
            fit.close()


def fit_topics(vectors: DataFrame, vocabulary: Vocabulary, optimizer: str, k: int | None = None,
               alpha: float | None = None, beta: float | None = None, iterations: int | None = None,
               seed: int = SEED, checkpoint_interval: int = 10, subsampling_rate: float = 0.05,
               learning_offset: float = 1024.0, learning_decay: float = 0.51,
               optimize_doc_concentration: bool = True, num_partitions: int | None = None,
               prepared: bool = False, features: str = "features", growing: GrowingFit | None = None) -> TopicModel:
    """Fit LDA on ``vectors`` (training counts); unspecified parameters take the optimizer's defaults.

    ``prepared=True`` means ``vectors`` already went through :func:`training_input`
    and is persisted (as in a sweep, where many fits share one input).
    With ``growing``, the fit goes on from the last one that was given it, which must differ in
    nothing but fewer iterations. The model is the same, and its fit time counts from the start.
    """
    opt = normalize_optimizer(optimizer)
    d = DEFAULTS[opt]
    k = int(d["k"] if k is None else k)
    alpha = float(d["alpha"] if alpha is None else alpha)
    beta = float(d["beta"] if beta is None else beta)
    iterations = int(d["iterations"] if iterations is None else iterations)
    check_params(opt, k, alpha, beta, iterations)
    spark = vectors.sparkSession
    extra = {}
    data = vectors
    owned = None
    if not prepared:
        owned = training_input(vectors, num_partitions, features=features).persist(StorageLevel.MEMORY_AND_DISK)
        data = owned
    try:
        with nullcontext(growing) if growing else growing_fit(spark) as fit:
            if opt == EM:
                topics, seconds, extra["training_log_likelihood"] = fit.until(iterations, lambda: em.fit(
                    data, vocabulary.size, k, alpha, beta, seed, checkpoint_interval, features))
                prior = np.full(k, alpha)
            else:
                topics, prior, seconds = fit.until(iterations, lambda: online.fit(
                    data, vocabulary.size, k, alpha, beta, seed, subsampling_rate, learning_offset, learning_decay,
                    optimize_doc_concentration, features))
            model = model_of(spark, topics, prior, beta, seed, features)
    finally:
        if owned is not None:
            owned.unpersist()
    return TopicModel(model, opt, k, alpha, beta, iterations, vocabulary, seconds, seed, extra)


def model_of(spark: SparkSession, topics: np.ndarray, prior: np.ndarray, beta: float, seed: int, features: str) -> LocalLDAModel:
    """An MLlib model with the given topic counts (a row per topic) and document prior, to infer, score, describe and save."""
    sc = spark.sparkContext
    k, size = topics.shape
    clustering = sc._jvm.org.apache.spark
    matrix, alphas = (_py2java(sc, x) for x in (DenseMatrix(size, k, topics.ravel()), Vectors.dense(prior)))
    inner = clustering.mllib.clustering.LocalLDAModel(matrix, alphas, beta, 100.0)
    model = LocalLDAModel(clustering.ml.clustering.LocalLDAModel(f"lda_{uuid.uuid4().hex[:12]}", size, inner, spark._jsparkSession))
    return model.setSeed(seed).setFeaturesCol(features)


def fit_em(vectors: DataFrame, vocabulary: Vocabulary, k: int = 20, alpha: float = 3.0, beta: float = 1.1,
           iterations: int = 100, seed: int = SEED, **options) -> TopicModel:
    """MAP expectation-maximisation LDA with symmetric priors (both must exceed 1)."""
    return fit_topics(vectors, vocabulary, EM, k=k, alpha=alpha, beta=beta, iterations=iterations, seed=seed,
                      **options)


def fit_online(vectors: DataFrame, vocabulary: Vocabulary, k: int = 10, alpha: float = 0.1, beta: float = 0.1,
               iterations: int = 100, seed: int = SEED, **options) -> TopicModel:
    """Online variational Bayes LDA; ``alpha`` is the starting document prior, re-estimated by default."""
    return fit_topics(vectors, vocabulary, ONLINE, k=k, alpha=alpha, beta=beta, iterations=iterations, seed=seed,
                      **options)


def label_terms(topics: DataFrame, vocab_df: DataFrame, indices_col: str = "term_indices",
                out_col: str = "term_words") -> DataFrame:
    """Add the vocabulary word of every zero-based term index, in order.

    The exploded indices (k x n rows) are the broadcast side of an equi-join
    with the vocabulary; words are regrouped per topic in index position order.
    """
    exploded = topics.select("topic", F.posexplode(indices_col).alias("_pos", "term_index"))
    words = (
        F.broadcast(exploded).join(vocab_df.select("term_index", "term"), "term_index")
        .groupBy("topic")
        .agg(F.sort_array(F.collect_list(F.struct("_pos", "term"))).alias("_w"))
        .select("topic", F.col("_w.term").alias(out_col))
    )
    return topics.join(words, "topic", "left").withColumn(
        out_col, F.coalesce(F.col(out_col), F.array().cast("array<string>"))
    )


def describe_topics(tm: TopicModel, n_terms: int = N_TERMS) -> DataFrame:
    """One row per topic: its ``min(n_terms, V)`` heaviest term indices, weights and words."""
    raw = tm.model.describeTopics(min(n_terms, tm.vocabulary.size)).select(
        F.col("topic").cast("int").alias("topic"),
        F.col("termIndices").cast("array<int>").alias("term_indices"),
        F.col("termWeights").cast("array<double>").alias("term_weights"),
    )
    return label_terms(raw, tm.vocabulary.frame(raw.sparkSession)).select(*TOPICS_SCHEMA.fieldNames()).orderBy("topic")


def topic_term_matrix(tm: TopicModel) -> DataFrame:
    """Every topic's full term distribution in long form: topic, term_index, term, weight (k x V rows).

    The distributions come from the local form of the model (k x V doubles,
    bounded by the vocabulary cap), so EM needs no per-partition queues as long
    as the vocabulary; the k rows are spread before they are exploded.
    """
    v = tm.vocabulary.size
    full = tm.scorer().describeTopics(v).repartition(max(1, tm.k))
    long = full.select(
        F.col("topic").cast("int").alias("topic"),
        F.inline(F.arrays_zip(F.col("termIndices").alias("term_index"), F.col("termWeights").alias("weight"))),
    )
    vocab = tm.vocabulary.frame(full.sparkSession).select("term_index", "term")
    return long.join(vocab, "term_index").select(
        "topic", F.col("term_index").cast("int"), "term", F.col("weight").cast("double")
    )


def fitted_prior(tm: TopicModel) -> DataFrame:
    """The document prior the fit ended with, per topic, beside its starting value."""
    spark = SparkSession.getActiveSession()
    alphas = tm.model.estimatedDocConcentration().toArray().tolist()
    rows = [(i, float(a), float(tm.alpha)) for i, a in enumerate(alphas)]
    return spark.createDataFrame(rows, "topic int, alpha double, start_alpha double")


def save_topic_model(tm: TopicModel, path: str) -> None:
    """Save the model and its vocabulary together under ``path`` (model/ and vocabulary/)."""
    spark = SparkSession.builder.getOrCreate()  # threads have no active session
    tm.model.write().overwrite().save(f"{path}/model")
    tm.vocabulary.frame(spark).coalesce(1).write.mode("overwrite").parquet(f"{path}/vocabulary")
    meta = [(tm.optimizer, tm.k, tm.alpha, tm.beta, tm.iterations, tm.seed)]
    spark.createDataFrame(meta, "optimizer string, k int, alpha double, beta double, iterations int, seed int") \
        .coalesce(1).write.mode("overwrite").json(f"{path}/params")


def load_topic_model(spark: SparkSession, path: str) -> TopicModel:
    """Load a model saved by :func:`save_topic_model`; needs nothing but ``path``."""
    model = LocalLDAModel.load(f"{path}/model")
    vocab = Vocabulary.collect(spark.read.parquet(f"{path}/vocabulary"))
    p = spark.read.json(f"{path}/params").first()
    return TopicModel(model, p["optimizer"], int(p["k"]), float(p["alpha"]), float(p["beta"]),
                      int(p["iterations"]), vocab, 0.0, int(p["seed"]))
