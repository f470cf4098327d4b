"""Training corpus from raw documents: filter, de-duplicate, mask secrets, mix, encode.

Each stage takes (spark, docs, folder) and returns a DataFrame; all but the last keep the
columns of ``documents``. ``run`` writes each stage's result to the shared checkpoint
folder and reads it again, so a lost executor costs a part of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.llm.corpus import read_table
from topicmill.llm.credentials import without_secrets
from topicmill.llm.mixing import by_form_language_source
from topicmill.llm.pieces import encoded_documents
from topicmill.llm.quality import ACCEPT_FROM, trained_quality, with_quality
from topicmill.llm.simhash import without_near_duplicates
from topicmill.session import staged


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts, null and empty texts scored like others.

    It learns from the labels in ``folder``. Rows that repeat an id are judged each by its text.
    """
    model = trained_quality(docs, read_table(spark, folder, "labels"))
    return with_quality(docs, model, "_quality").where(F.col("_quality") >= ACCEPT_FROM).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets masked and ``n_chars`` counted anew where there is a text."""
    clean = without_secrets(docs)
    return clean.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents drawn to the target weights; one taken for several epochs comes as several rows.

    Columns of ``documents`` stay as they are, whatever their names, but for names that begin with '_mix'.
    """
    return by_form_language_source(docs, "_mix_").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece numbers of every document."""
    return encoded_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each_group),
    ("secrets", mask_secrets),
    ("mixture", mix),
    ("pieces", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The encoded training corpus made of the ``documents`` in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name)
    return docs
