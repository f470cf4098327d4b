"""Preparation and corpus reports over a folder of tables, one function per report.

Each function takes ``(spark, data_dir)`` plus its parameters and returns a
DataFrame; nothing is collected except bounded scalars (counts, the capped
vocabulary) that a later step of the same plan needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.hashing import TRAIN
from ..functions.sql import register_sql_functions
from ..operators import corpus as C
from ..operators import prepare as P
from ..operators import terms as TR
from ..session import staged
from ..sources.grids import load_runs, runs_frame
from ..sources.lexicon import clean_lexicon
from ..sources.tables import Tables
from .ingest import latest_per_id


def review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id and text of every review row; a null text becomes 'an'."""
    return P.review_text(Tables(spark, data_dir).reviews())


def review_tokens(spark: SparkSession, data_dir: str, unicode: bool = False) -> DataFrame:
    """Lower-case word tokens of at least four characters, in order."""
    reviews = P.spread_input(Tables(spark, data_dir).reviews())
    return reviews.select("review_id", P.token_column(F.col("text"), unicode).alias("tokens"))


def review_tokens_unicode(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`review_tokens`, with letters and digits of every script as word characters."""
    return review_tokens(spark, data_dir, unicode=True)


def review_stop_words_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens without Spark ML's English stop words, order and repeats kept."""
    reviews = P.spread_input(Tables(spark, data_dir).reviews())
    return P.with_tokens(reviews, "text").select("review_id", "tokens")


def lexicon_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lexicon cleaned to one tag per trimmed lower-case word."""
    return clean_lexicon(Tables(spark, data_dir).lexicon_raw())


def review_token_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every filtered token with its position and part-of-speech tag."""
    t = Tables(spark, data_dir)
    return P.token_tags(P.with_tokens(P.spread_input(t.reviews()), "text"), t.lexicon())


def review_nouns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Noun tokens per review row; rows left with no tokens get ['na']."""
    t = Tables(spark, data_dir)
    docs = P.prepare_reviews(P.spread_input(t.reviews()), t.lexicon(), terms_col="nouns")
    return docs.select("review_id", "nouns")


def sql_topic_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registers ``postagger`` and ``termindicestowords`` and applies ``postagger`` through SQL."""
    t = Tables(spark, data_dir)
    lex = t.lexicon()
    corpus = C.build_corpus(t.reviews(), lex, persist=False)
    register_sql_functions(spark, lex, corpus.vocabulary)
    P.with_tokens(P.spread_input(t.reviews()), "text").select("review_id", "tokens").createOrReplaceTempView("review_filtered_tokens")
    return spark.sql("SELECT review_id, postagger(tokens) AS nouns FROM review_filtered_tokens")


def corpus_split(spark: SparkSession, data_dir: str, seed: int = C.SPLIT_SEED,
                 train_share: float = C.TRAIN_SHARE) -> DataFrame:
    """'train' or 'test' per review row by a seeded hash of its id."""
    reviews = Tables(spark, data_dir).reviews().select("review_id")
    return C.with_split(reviews, seed=seed, train_share=train_share)


def corpus_random_split(spark: SparkSession, data_dir: str, seed: int = C.SPLIT_SEED,
                        train_share: float = C.TRAIN_SHARE) -> DataFrame:
    """'train' or 'test' per review row by a seeded random draw."""
    reviews = Tables(spark, data_dir).reviews().select("review_id")
    return C.with_split(reviews, seed=seed, train_share=train_share, method="random")


def corpus_docs(spark: SparkSession, data_dir: str, nouns_only: bool = True) -> DataFrame:
    """Every review row prepared for modelling: terms (nouns by default), token count and split."""
    t = Tables(spark, data_dir)
    return C.prepared_docs(t.reviews(), t.lexicon(), nouns_only=nouns_only)


def training_vocabulary(spark: SparkSession, data_dir: str, max_size: int = C.DEFAULT_MAX_VOCAB) -> DataFrame:
    """Training-split nouns numbered by falling count, ties by term, capped at ``max_size``."""
    docs = corpus_docs(spark, data_dir)
    return C.vocabulary_frame(docs.where(F.col("split") == TRAIN), "terms", max_size)


def review_term_counts(spark: SparkSession, data_dir: str, max_size: int = C.DEFAULT_MAX_VOCAB) -> DataFrame:
    """Long-form bag of words of every review row over the training vocabulary."""
    corpus = C.corpus_of(staged(corpus_docs(spark, data_dir), "corpus"), max_size)
    return C.long_counts(corpus.vectors(), ["review_id", "split"])


def corpus_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row profile: documents, splits, empty and noun-free documents, tokens, vocabulary size."""
    corpus = C.corpus_of(staged(corpus_docs(spark, data_dir), "corpus"))
    return C.corpus_profile(corpus.docs, corpus.vocabulary.size)


def heldout_vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of test-split noun occurrences and terms that the training vocabulary covers."""
    return C.heldout_coverage(corpus_docs(spark, data_dir))


def term_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document frequency, occurrences and idf of every noun term."""
    return C.term_document_frequency(corpus_docs(spark, data_dir))


def corpus_slice_profile(spark: SparkSession, data_dir: str,
                         fractions: tuple[float, ...] = (0.2, 0.4, 0.6, 0.8, 1.0)) -> DataFrame:
    """Documents and vocabulary size on nested hash slices of growing size."""
    return C.slice_profile(corpus_docs(spark, data_dir), list(fractions))


def business_top_terms(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return TR.business_top_terms(corpus_docs(spark, data_dir), n)


def city_top_terms(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return TR.city_top_terms(corpus_docs(spark, data_dir), Tables(spark, data_dir).businesses(), n)


def category_top_terms(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return TR.category_top_terms(corpus_docs(spark, data_dir), Tables(spark, data_dir).businesses(), n)


def monthly_term_trends(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return TR.monthly_term_trends(corpus_docs(spark, data_dir), n)


def rising_terms(spark: SparkSession, data_dir: str, n: int = 20, min_reviews: int = 5) -> DataFrame:
    """What reviewers suddenly begin to write about, month by month; each review counts in its latest version."""
    t = Tables(spark, data_dir)
    return TR.rising_terms(C.prepared_docs(latest_per_id(t.reviews()), t.lexicon()), n, min_reviews)


def star_term_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.star_term_lift(corpus_docs(spark, data_dir))


def noun_phrases(spark: SparkSession, data_dir: str, min_count: int = 5) -> DataFrame:
    """Two-word noun phrases such as 'happy hour', to name topics by or to add to the vocabulary."""
    t = Tables(spark, data_dir)
    return TR.noun_phrases(P.spread_input(t.reviews().select("text")), t.lexicon(), min_count)


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.approx_vocabulary_size(corpus_docs(spark, data_dir))


def approx_top_terms(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    return TR.top_terms_overall(corpus_docs(spark, data_dir), n)


def approx_review_length_quantiles(spark: SparkSession, data_dir: str,
                                   probabilities: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999)) -> DataFrame:
    docs = P.with_tokens(P.spread_input(Tables(spark, data_dir).reviews()), "text")
    return TR.length_quantiles(docs, list(probabilities))


def approx_business_review_counts(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    return TR.top_businesses(Tables(spark, data_dir).reviews(), n)


def run_grid_load(spark: SparkSession, data_dir: str, grid_path: str = "em/hyper-params.json",
                  optimizer: str = "EM") -> DataFrame:
    """The typed runs of one grid document, by run id; any invalid run fails the whole grid."""
    runs = load_runs(Tables(spark, data_dir).run_grids(), grid_path, optimizer)
    return runs_frame(spark, runs)
