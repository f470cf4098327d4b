"""JSON Lines checked line by line against a declared schema.

Spark's JSON reader turns a broken line into a row of nulls, ignores what follows the
first object of a line and takes numbers for text. Here every line is either read whole,
with the declared types, or kept as it is with the reason why it can't be.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType, TimestampType

MALFORMED = "malformed"
WRONG_TYPE = "wrong_type"
WRITTEN_AS_TEXT = (StringType, TimestampType, DateType)
BROKEN = "_broken"


def _type_in(value: Column, path: str) -> Column:
    """Type of the value at ``path`` as JSON has it; null where there is none."""
    return F.schema_of_variant(F.try_variant_get(value, path, "variant"))


def read_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """(line, reason, record) for every line of the files at ``path`` that isn't blank. Only a line feed ends a line.

    ``record`` has the columns of ``schema``; missing fields are null and others ignored.
    ``reason`` is null for a good line, 'malformed' if the line isn't exactly one JSON
    object, and 'wrong_type' if a field's value doesn't have its column's type.
    """
    lines = spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")
    lines = lines.where(F.trim(F.translate("line", "\t\r", "  ")) != "")
    # within brackets, whatever follows the object makes the line invalid or gives a second element
    whole = lines.withColumn("_whole", F.try_parse_json(F.concat(F.lit("["), "line", F.lit("]"))))
    one_object = _type_in(F.col("_whole"), "$[0]").startswith("OBJECT") & _type_in(F.col("_whole"), "$[1]").isNull()
    texts = [f.name for f in schema.fields if isinstance(f.dataType, WRITTEN_AS_TEXT)]
    no_text = [~F.coalesce(_type_in(F.col("_whole"), f"$[0]['{name}']"), F.lit("VOID")).isin("STRING", "VOID") for name in texts]
    parsed = F.from_json("line", StructType([*schema.fields, StructField(BROKEN, StringType())]), {"columnNameOfCorruptRecord": BROKEN})
    wrong = F.col(f"_parsed.{BROKEN}").isNotNull()
    for test in no_text:
        wrong = wrong | test
    reason = F.when(~F.coalesce(one_object, F.lit(False)), MALFORMED).when(wrong, WRONG_TYPE)
    record = F.struct(*[F.col("_parsed").getField(f.name).alias(f.name) for f in schema.fields])
    return whole.withColumn("_parsed", parsed).select("line", reason.alias("reason"), record.alias("record"))
