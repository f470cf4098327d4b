"""SQL access to noun selection and index-to-word lookup.

``postagger(array<string>)`` and ``termindicestowords(array<int>)`` are session SQL
functions made of native expressions, so no Python runs per row. Their tables, the
lexicon and the vocabulary, are constants of the plan: Spark folds them once per query.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .text import NOUN_TAG_MARK

# Words of a large lexicon that share a bucket, on average.
BUCKET_WORDS = 8


def _sql_string(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _constant(values: list, sql_type: str) -> str:
    """SQL text of a constant ``values``, as JSON in one literal: quick to parse, however many there are."""
    return f"from_json({_sql_string(json.dumps(values, ensure_ascii=False))}, '{sql_type}')"


def _listed(words: list[str]) -> str:
    return f"t IN ({', '.join(_sql_string(w) for w in words)})" if words else "false"


def _bucketed(words: DataFrame) -> str:
    """SQL text that tells whether ``t`` is among ``words`` (word): a look into its bucket of a constant table."""
    buckets = max(1, words.count() // BUCKET_WORDS)
    place = F.pmod(F.xxhash64("word"), F.lit(buckets)).cast("int").alias("bucket")
    table: list[list[str]] = [[] for _ in range(buckets)]
    for row in words.groupBy(place).agg(F.collect_list("word").alias("words")).toLocalIterator():
        table[row["bucket"]] = row["words"]
    return f"array_contains(get({_constant(table, 'array<array<string>>')}, CAST(pmod(xxhash64(t), {buckets}) AS INT)), t)"


def _noun_condition(lexicon) -> str:
    """SQL text of the noun test on lambda variable ``t``, same rules as :func:`text.is_noun`."""
    if lexicon.inline:
        words = {mark: sorted({w for tag, ws in lexicon.words_by_tag.items() if (NOUN_TAG_MARK in tag) == mark for w in ws})
                 for mark in (True, False)}
        nouns, others = _listed(words[True]), _listed(words[False])
    else:
        marked = F.col("tag").contains(NOUN_TAG_MARK)
        nouns, others = _bucketed(lexicon.table.where(marked)), _bucketed(lexicon.table.where(~marked))
    rule = ("(CASE WHEN t RLIKE '^\\\\p{Nd}+$' THEN 'CD' WHEN endswith(t, 'ly') THEN 'RB' "
            "WHEN endswith(t, 'ing') THEN 'VBG' WHEN endswith(t, 'ed') THEN 'VBD' "
            "WHEN endswith(t, 'ble') OR endswith(t, 'ous') OR endswith(t, 'ful') OR endswith(t, 'ive') "
            f"THEN 'JJ' ELSE 'NN' END) LIKE '%{NOUN_TAG_MARK}%'")
    return f"CASE WHEN {nouns} THEN true WHEN {others} THEN false ELSE {rule} END"


def register_postagger(spark: SparkSession, lexicon, name: str = "postagger") -> None:
    """Register ``name(array<string>) -> array<string>``: the noun tokens, in order; null stays null.

    A lexicon too large for a list of words becomes a table of hash buckets, which the
    driver must be able to hold, as with any dictionary.
    """
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(tokens ARRAY<STRING>) RETURNS ARRAY<STRING> "
              f"RETURN filter(tokens, t -> {_noun_condition(lexicon)})")


def register_term_lookup(spark: SparkSession, terms: list[str], name: str = "termindicestowords") -> None:
    """Register ``name(array<int>) -> array<string>``: the vocabulary word of each zero-based index.

    An index outside the vocabulary gives null at that position.
    """
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(indices ARRAY<INT>) RETURNS ARRAY<STRING> "
              f"RETURN transform(indices, i -> get({_constant(terms, 'array<string>')}, i))")


def register_sql_functions(spark: SparkSession, lexicon, vocabulary) -> None:
    """Register ``postagger`` (from a cleaned lexicon) and ``termindicestowords`` (from a vocabulary)."""
    register_postagger(spark, lexicon)
    register_term_lookup(spark, vocabulary.terms)
