"""Quality classifier: regularised quadratic discriminant analysis over document statistics.

Each text is reduced to a dozen transformed statistics (lengths, symbol, case and
punctuation rates, repetition). Each class gets a Gaussian with its own mean and a
covariance shrunk towards its diagonal. A score is the posterior probability of
class 1: the difference of the two log densities, each a Mahalanobis distance by
the cached Cholesky factor of the class.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from .corpus import fold_of, labelled_sample, read_table

TRAINING_ROWS = 8_000
FOLDS = 5
ACCEPT_FROM = 0.3
SYMBOLS = "#*$%&<>|"


def statistics(text: str | None) -> list[float]:
    """Transformed statistics of one text. Null counts as the empty text."""
    text = text or ""
    words = text.split()
    n = len(words)

    def rate(count: int) -> float:
        return float(np.log(0.002 + count / (n + 1)))

    return [
        float(np.log1p(n)),
        float(np.log1p(len(text) / (n + 1))),
        rate(sum(map(text.count, SYMBOLS))),
        rate(text.count("|")),
        rate(text.count("!")),
        rate(text.count(".")),
        rate(text.count(",")),
        rate(text.count("\n")),
        rate(sum(map(str.isupper, words))),
        rate(n - len(set(words))),
        rate(sum(map(eq, words, words[1:]))),
    ]


def _statistics(texts: pa.Array) -> pa.Array:
    return pa.array([statistics(t.as_py()) for t in texts], pa.list_(pa.float64()))


@dataclass(frozen=True)
class ClassDensity:
    """Log density of one class: mean, inverse Cholesky factor of the covariance, constant term."""

    mean: np.ndarray
    whitener: np.ndarray
    constant: float

    @classmethod
    def from_moments(cls, moments: np.ndarray, total: float, shrinkage: float) -> ClassDensity:
        """``moments`` is the sum of outer products of (1, statistics) over the class."""
        n = moments[0, 0]
        mean = moments[0, 1:] / n
        covariance = moments[1:, 1:] / n - np.outer(mean, mean)
        spread = np.diag(np.maximum(np.diag(covariance), 0.0) + 0.01)
        covariance = (1 - shrinkage) * covariance + shrinkage * spread + 0.01 * np.eye(len(mean))
        factor = np.linalg.cholesky(covariance)
        return cls(mean, np.linalg.inv(factor), float(np.log(n / total) - np.log(np.diag(factor)).sum()))

    def log_density(self, rows: np.ndarray) -> np.ndarray:
        return self.constant - 0.5 * (((rows - self.mean) @ self.whitener.T) ** 2).sum(axis=1)


@dataclass(frozen=True)
class QualityModel:
    """Two class densities; with only one class known, every score is that class."""

    densities: dict[int, ClassDensity]

    def scores(self, rows: np.ndarray) -> np.ndarray:
        if set(self.densities) != {0, 1}:
            return np.full(len(rows), float(0 not in self.densities))
        gap = self.densities[1].log_density(rows) - self.densities[0].log_density(rows)
        return 1.0 / (1.0 + np.exp(-np.clip(gap, -500, 500)))


def fit_quality(sample: DataFrame, class_shares: dict[int, float] | None = None, shrinkage: float = 0.1) -> QualityModel:
    """Fit on ``sample`` (text, label 0/1). The class moments are summed by Spark.

    ``class_shares`` are the priors, where the sample's own shares are not those of the corpus.
    """
    size = len(statistics("")) + 1
    rows = sample.select("label", F.concat(F.array(F.lit(1.0)), arrow_udf(_statistics, "array<double>")("text")).alias("x"))
    rows = rows.select("label", "x", F.posexplode("x").alias("i", "a"))
    rows = rows.select("label", "i", "a", F.posexplode("x").alias("j", "b"))
    moments: dict[int, np.ndarray] = {}
    for r in rows.groupBy("label", "i", "j").agg(F.sum(F.col("a") * F.col("b")).alias("s")).collect():
        moments.setdefault(r["label"], np.zeros((size, size)))[r["i"], r["j"]] = r["s"]
    shares = class_shares or {c: m[0, 0] for c, m in moments.items()}
    return QualityModel({
        c: ClassDensity.from_moments(m * (shares[c] / m[0, 0]), sum(shares.values()), shrinkage)
        for c, m in moments.items()
    })


def with_quality(docs: DataFrame, model: QualityModel, column: str = "score") -> DataFrame:
    """``docs`` with the probability of class 1 in ``column`` (replaced if it exists).

    Whole texts are scored; null and empty texts get the score of an empty text.
    """

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = np.array([statistics(t.as_py()) for t in texts]).reshape(len(texts), -1)
            yield pa.array(model.scores(rows) if len(rows) else [], pa.float64())

    return docs.withColumn(column, score("text"))


def trained_quality(docs: DataFrame, labels: DataFrame, per_class: int = TRAINING_ROWS) -> QualityModel:
    """Fit on at most ``per_class`` labelled documents per class, outside the held-out fold 0 of 5."""
    training = fold_of(F.col("doc_id"), FOLDS) != 0
    known = labels.where(F.col("quality").isin(0, 1) & training)
    shares = {r["quality"]: float(r["count"]) for r in known.groupBy("quality").count().collect()}
    return fit_quality(labelled_sample(docs, labels, "quality", training, per_class), shares)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document: doc_id, held_out, score, predicted (1 from a score of 0.3)."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = trained_quality(docs, read_table(spark, folder, "labels"))
    return with_quality(docs, model).select(
        "doc_id",
        (fold_of(F.col("doc_id"), FOLDS) == 0).alias("held_out"),
        "score",
        (F.col("score") >= ACCEPT_FROM).cast("int").alias("predicted"),
    )
