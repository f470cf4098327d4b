"""A folder of input tables, one Parquet dataset per table name.

Jobs take the folder as an argument and read the tables they need from it:
``reviews`` (the review feed), ``businesses`` (the catalogue), ``lexicon``
(word/tag pairs) and ``run_grids`` (hyper-parameter documents).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .lexicon import Lexicon
from .reviews import read_businesses, read_reviews


class Tables:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def reviews(self) -> DataFrame:
        return read_reviews(self.spark, self.path("reviews"))

    def businesses(self) -> DataFrame:
        return read_businesses(self.spark, self.path("businesses"))

    def lexicon_raw(self) -> DataFrame:
        return self.spark.read.parquet(self.path("lexicon"))

    def lexicon(self) -> Lexicon:
        return Lexicon.load(self.lexicon_raw())

    def run_grids(self) -> DataFrame:
        return self.spark.read.parquet(self.path("run_grids"))
