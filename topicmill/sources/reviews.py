"""The review feed and the business catalogue, read with declared schemas.

Declaring the schema avoids the inference pass over the whole feed that a
schema-less JSON read costs, and keeps column types stable across loads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

REVIEW_SCHEMA = StructType(
    [
        StructField("review_id", StringType()),
        StructField("user_id", StringType()),
        StructField("business_id", StringType()),
        StructField("stars", IntegerType()),
        StructField("useful", IntegerType()),
        StructField("funny", IntegerType()),
        StructField("cool", IntegerType()),
        StructField("text", StringType()),
        StructField("date", TimestampType()),
        StructField("loaded_at", TimestampType()),
    ]
)
REVIEW_COLUMNS = [f.name for f in REVIEW_SCHEMA.fields]

BUSINESS_SCHEMA = StructType(
    [
        StructField("business_id", StringType()),
        StructField("name", StringType()),
        StructField("city", StringType()),
        StructField("state", StringType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("stars", DoubleType()),
        StructField("review_count", IntegerType()),
        StructField("is_open", IntegerType()),
        StructField("categories", StringType()),
    ]
)


def _reader_format(path: str, fmt: str | None) -> str:
    if fmt:
        return fmt
    return "parquet" if path.rstrip("/").endswith(".parquet") else "json"


def read_table(spark: SparkSession, path: str, schema: StructType, fmt: str | None = None) -> DataFrame:
    """Read Parquet or JSON Lines at ``path`` with a declared schema (no inference pass).

    A JSON line that can't be read stops the job instead of becoming a row of nulls;
    ``plans.ingest.load_review_files`` sets such lines aside.
    """
    return spark.read.schema(schema).option("mode", "FAILFAST").format(_reader_format(path, fmt)).load(path)


def read_reviews(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """The review feed: Parquet, or JSON Lines as the public review dumps deliver it."""
    return read_table(spark, path, REVIEW_SCHEMA, fmt)


def read_businesses(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    return read_table(spark, path, BUSINESS_SCHEMA, fmt)


def read_corpus(
    spark: SparkSession,
    path: str,
    id_col: str = "review_id",
    text_col: str = "text",
    schema: StructType | str | None = None,
    fmt: str | None = None,
) -> DataFrame:
    """Any document table reduced to its id and text columns (renamed review_id, text).

    A JSON line that can't be read stops the job.
    """
    reader = spark.read.option("mode", "FAILFAST").format(_reader_format(path, fmt))
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(path)
    return df.select(F.col(id_col).alias("review_id"), F.col(text_col).cast("string").alias("text"))


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, newlines)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def clean_city(city: Column) -> Column:
    """City trimmed and lower-cased, null when blank, so case and spacing variants merge."""
    c = F.lower(strip_ws(city))
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def clean_categories(categories: Column) -> Column:
    """Distinct, trimmed, lower-cased, non-empty category names of a comma-separated list."""
    pieces = F.transform(F.split(categories, ","), lambda x: F.lower(strip_ws(x)))
    return F.array_distinct(F.filter(pieces, lambda x: x != ""))


def business_categories(businesses: DataFrame) -> DataFrame:
    """One row per business and cleaned category; businesses with null categories give none."""
    return businesses.select(
        "business_id", F.explode(clean_categories(F.col("categories"))).alias("category")
    )


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def utc_month(ts: Column) -> Column:
    """First day of the UTC calendar month of an instant."""
    return F.trunc(utc_date(ts), "month")
