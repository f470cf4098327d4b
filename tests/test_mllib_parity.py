"""Parity with MLlib's own feature transformers on the review table."""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizer, RegexTokenizer, StopWordsRemover
from pyspark.sql import functions as F

from topicmill.functions.hashing import TRAIN
from topicmill.operators import corpus as C
from topicmill.operators.prepare import with_tokens
from topicmill.sources.tables import Tables


def test_tokens_and_stop_words_equal_mllib(spark, sf001):
    reviews = Tables(spark, sf001).reviews().select("review_id", F.coalesce("text", F.lit("an")).alias("text"))
    tok = RegexTokenizer(inputCol="text", outputCol="words", pattern="\\W", minTokenLength=4)
    sw = StopWordsRemover(inputCol="words", outputCol="filtered")
    mllib = sw.transform(tok.transform(reviews)).select("review_id", "text", "words", "filtered")
    ours = with_tokens(with_tokens(mllib, "text", out_col="raw", stop_words=False), "text", out_col="tokens")
    bad = ours.where((F.col("raw") != F.col("words")) | (F.col("tokens") != F.col("filtered"))).count()
    assert bad == 0


def test_vocabulary_and_vectors_equal_mllib(spark, sf001):
    t = Tables(spark, sf001)
    corpus = C.build_corpus(t.reviews(), t.lexicon())
    train = corpus.docs.where(F.col("split") == TRAIN)
    cv = CountVectorizer(inputCol="terms", outputCol="mllib", vocabSize=C.DEFAULT_MAX_VOCAB).fit(train)
    theirs_vocab = list(cv.vocabulary)
    assert set(theirs_vocab) == set(corpus.vocabulary.terms)
    index = {w: i for i, w in enumerate(corpus.vocabulary.terms)}
    rows = cv.transform(corpus.vectors()).select("features", "mllib").collect()
    for r in rows:
        ours = dict(zip(r["features"].indices.tolist(), r["features"].values.tolist()))
        theirs = {index[theirs_vocab[i]]: v for i, v in zip(r["mllib"].indices.tolist(), r["mllib"].values.tolist())}
        assert ours == theirs
    corpus.release()
