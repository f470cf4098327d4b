"""Session SQL functions: noun selection and index-to-word lookup, with small and large tables."""

from __future__ import annotations

from topicmill.functions.sql import register_postagger, register_sql_functions, register_term_lookup
from topicmill.operators.corpus import Vocabulary
from topicmill.sources.lexicon import Lexicon

ROWS = [("great", "JJ"), ("table", "NN"), ("fries", "NNS"), ("vegas", "NNP")]


def run(spark, fn, arg_sql):
    return spark.sql(f"SELECT {fn}({arg_sql}) AS r").first()["r"]


def test_postagger_inline(spark):
    lex = Lexicon.load(spark.createDataFrame(ROWS, "word string, tag string"))
    register_postagger(spark, lex)
    assert run(spark, "postagger", "array('pizza', 'great', 'fries', 'pizza')") == ["pizza", "fries", "pizza"]
    assert run(spark, "postagger", "array('quickly', 'walked', '2019')") == []
    assert run(spark, "postagger", "CAST(NULL AS ARRAY<STRING>)") is None


def test_large_lexicon_gives_the_same_nouns(spark):
    words = [(f"it's{i}ly", "NNS" if i % 2 else "RB") for i in range(3_000)] + ROWS
    table = spark.createDataFrame(words, "word string, tag string")
    for most, name in ((10_000, "small"), (100, "large")):
        register_postagger(spark, Lexicon.load(table, max_inline_words=most), name)
    asked = spark.createDataFrame([([w for w, _ in words] + ["walking", "42", "new"],), (None,), ([],)], "tokens array<string>")
    found = asked.selectExpr("small(tokens) AS small", "large(tokens) AS large")
    assert "Python" not in found._jdf.queryExecution().toString()
    small, large = zip(*found.collect(), strict=True)
    assert small == large and small[1:] == (None, []) and len(small[0]) == 1_504


def test_term_lookup_of_a_full_vocabulary(spark):
    terms = [f"wörd\\{i}'\"" for i in range(262_144)]
    register_term_lookup(spark, terms, "full_lookup")
    found = spark.range(0, 262_144, 9_999).selectExpr("id", "full_lookup(array(CAST(id AS INT), NULL)) AS words")
    assert "Python" not in found._jdf.queryExecution().toString()
    assert all(r["words"] == [terms[r["id"]], None] for r in found.collect())


def test_term_lookup(spark):
    register_term_lookup(spark, ["pizza", "table", "hotel"])
    assert run(spark, "termindicestowords", "array(2, 0, 7, -1)") == ["hotel", "pizza", None, None]


def test_register_both(spark):
    lex = Lexicon.load(spark.createDataFrame(ROWS, "word string, tag string"), max_inline_words=1)
    register_sql_functions(spark, lex, Vocabulary(["a", "b"], [2, 1]))
    assert run(spark, "postagger", "array('table', 'great')") == ["table"]
    assert run(spark, "termindicestowords", "array(1)") == ["b"]


def test_random_split_share(spark, sf001):
    from topicmill.plans.reports import corpus_random_split

    df = corpus_random_split(spark, sf001)
    n = df.count()
    share = df.where("split = 'train'").count() / n
    assert abs(share - 0.8) <= 4 * (0.16 / n) ** 0.5 + 1 / n
