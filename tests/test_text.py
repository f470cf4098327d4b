"""Tokens, stop words, tags and nouns on small rows built here (including odd ones)."""

from __future__ import annotations

from pyspark.sql import functions as F

from topicmill.functions import text as T
from topicmill.operators.prepare import prepare_reviews, token_tags, with_tokens
from topicmill.sources.lexicon import Lexicon, clean_lexicon

LEXICON_ROWS = [("great", "JJ"), ("table", "NN"), ("fries", "NNS"), ("vegas", "NNP")]


def lexicon(spark, rows=LEXICON_ROWS, max_inline_words=50_000):
    return Lexicon.load(spark.createDataFrame(rows, "word string, tag string"), max_inline_words)


def tokens_of(spark, texts, stop=True):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "review_id int, text string")
    out = with_tokens(df, "text", stop_words=stop).orderBy("review_id").collect()
    return [list(r["tokens"]) for r in out]


def test_tokenizer_cases(spark):
    texts = [
        "The PIZZA was great, and the service wasn't slow!",
        "biz_photos http://menu.example.test/2019",
        "Café très délicieux Straße",
        "Couldn't doesn't",
        "ok",
        "",
        None,
        "   \n\t ",
        "24/7 http://menu.example.test/item_42",
    ]
    got = tokens_of(spark, texts, stop=False)
    assert got[0] == ["pizza", "great", "service", "wasn", "slow"]
    assert got[1] == ["biz_photos", "http", "menu", "example", "test", "2019"]
    assert got[2] == ["licieux", "stra"]
    assert got[3] == ["couldn", "doesn"]
    assert got[4] == [] and got[5] == [] and got[6] == [] and got[7] == []
    assert got[8] == ["http", "menu", "example", "test", "item_42"]


def test_unicode_tokenizer_keeps_accented_words(spark):
    df = spark.createDataFrame([("Délicieux Straße café",), ("ASCII only words",)], "text string")
    got = [list(r[0]) for r in df.select(T.tokenize_unicode(F.col("text"))).collect()]
    assert got == [["délicieux", "straße", "café"], ["ascii", "only", "words"]]


def test_stop_words_keep_order_and_repeats(spark):
    got = tokens_of(spark, ["They would have been there", "great wasn great couldn", "PIZZA pizza"])
    assert got == [[], ["great", "wasn", "great", "couldn"], ["pizza", "pizza"]]


def test_lexicon_cleaning_odd_rows(spark):
    rows = [(" Table ", "nn"), ("table", "VB"), ("TABLE", "NN"), ("fries", None), ("", "NN"),
            ("walk", " vbd "), ("walk", "VBD")]
    got = sorted(tuple(r) for r in clean_lexicon(spark.createDataFrame(rows, "word string, tag string")).collect())
    assert got == [("table", "NN"), ("walk", "VBD")]


def test_nouns_and_placeholder(spark):
    lex = lexicon(spark)
    df = spark.createDataFrame(
        [(1, "pizza great fries pizza"), (2, "table terrible vegas"), (3, "quickly walked 2019"),
         (4, None), (5, "They would have been there")],
        "review_id int, text string")
    got = {r["review_id"]: list(r["terms"]) for r in prepare_reviews(df, lex).collect()}
    assert got == {1: ["pizza", "fries", "pizza"], 2: ["table", "vegas"], 3: [], 4: ["na"], 5: ["na"]}


def test_joined_lexicon_path_equals_inline(spark):
    df = spark.createDataFrame(
        [(1, "pizza great fries pizza table"), (2, "table terrible vegas"), (3, "quickly walked 2019"),
         (4, None), (1, "pizza great fries pizza table")],
        "review_id int, text string")
    inline = lexicon(spark)
    joined = lexicon(spark, max_inline_words=1)
    assert inline.inline and not joined.inline
    a = sorted((r["review_id"], tuple(r["terms"])) for r in prepare_reviews(df, inline).collect())
    b = sorted((r["review_id"], tuple(r["terms"])) for r in prepare_reviews(df, joined).collect())
    assert a == b
    ta = sorted(tuple(r) for r in token_tags(with_tokens(df, "text"), inline).collect())
    tb = sorted(tuple(r) for r in token_tags(with_tokens(df, "text"), joined).collect())
    assert ta == tb


def test_suffix_rules(spark):
    words = ["2019", "quickly", "walking", "walked", "terrible", "famous", "helpful", "expensive", "pizza"]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = [r[0] for r in df.select(T.suffix_tag(F.col("w"))).collect()]
    assert got == ["CD", "RB", "VBG", "VBD", "JJ", "JJ", "JJ", "JJ", "NN"]


def test_json_lines_feed_and_placeholder(spark, tmp_path):
    from topicmill.sources.reviews import read_corpus

    path = tmp_path / "reviews.json"
    path.write_text(
        '{"review_id": "r1", "text": "The PIZZA was great, and the service wasn\'t slow!", "stars": 5}\n'
        '{"review_id": "r2", "text": null}\n'
        '{"review_id": "r3"}\n'
        '{"review_id": "r4", "text": "They would have been there"}\n')
    corpus = read_corpus(spark, str(path), schema="review_id string, text string")
    got = {r["review_id"]: list(r["terms"]) for r in prepare_reviews(corpus, lexicon(spark)).collect()}
    assert got == {"r1": ["pizza", "service", "wasn", "slow"], "r2": ["na"], "r3": ["na"], "r4": ["na"]}
