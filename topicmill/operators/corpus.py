"""The prepared corpus: split, training vocabulary, count vectors and corpus reports.

Shape of the work at scale:

* splitting is a hash predicate on the review id (narrow, deterministic);
* the vocabulary is a partial-aggregated term count over the training split,
  cut to ``max_size`` terms, so what reaches the driver is bounded by the cap;
* vectors come from MLlib's ``CountVectorizerModel`` (per-row hash lookups
  against the broadcast vocabulary; no shuffle), and the long form unwraps the
  sparse vector in place instead of exploding and regrouping tokens.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from ..functions import text as T
from ..functions.hashing import TEST, TRAIN, random_split_label, split_label, unit_hash
from ..session import staged
from ..sources.lexicon import Lexicon
from .prepare import prepare_reviews, spread_input

# MLlib CountVectorizer's default vocabulary cap.
DEFAULT_MAX_VOCAB = 262_144
SPLIT_SEED = 1
TRAIN_SHARE = 0.8
SLICE_SEED = 2

VOCAB_SCHEMA = StructType(
    [
        StructField("term_index", IntegerType(), False),
        StructField("term", StringType(), False),
        StructField("term_count", LongType(), False),
    ]
)


def with_split(df: DataFrame, id_col: str = "review_id", seed: int = SPLIT_SEED, train_share: float = TRAIN_SHARE,
               method: str = "hash", out_col: str = "split") -> DataFrame:
    """Label each row 'train' or 'test': by a seeded hash of the id, or by a seeded random draw."""
    if method == "hash":
        return df.withColumn(out_col, split_label(F.col(id_col), seed, train_share))
    if method == "random":
        return df.withColumn(out_col, random_split_label(seed, train_share))
    raise ValueError(f"unknown split method {method!r}; use 'hash' or 'random'")


def first_terms(terms: DataFrame, n: int) -> DataFrame:
    """The ``n`` smallest ``term`` values (byte order, all distinct), found without sorting all in one task.

    The terms are counted by their first character, then those around the cut by their
    second, and so on, until the n-th term is known.
    """
    prefix, taken = "", None
    while True:
        inside = terms.where(F.col("term").startswith(prefix))
        at = len(prefix) + 1
        sizes = inside.groupBy(F.substring("term", at, 1).alias("next")).agg(F.count(F.lit(1)).alias("n")).collect()
        for r in sorted(sizes, key=lambda r: r["next"]):
            if r["n"] >= n:
                if r["n"] == n or not r["next"]:
                    last = prefix + r["next"]
                    found = F.col("term").startswith(last) if r["next"] else F.col("term") == prefix
                    return terms.where((F.col("term") < last) | found)
                prefix += r["next"]
                break
            n -= r["n"]
        else:
            return terms


def top_terms(counts: DataFrame, max_size: int) -> DataFrame:
    """The ``max_size`` rows of ``counts`` (term, term_count) with the largest counts, ties by term.

    How many terms share each count tells the count at which the cut falls; only the terms
    tied there need an order. ``counts`` is read several times, so it should be a stored table.
    """
    left = int(max_size)
    sizes = counts.groupBy("term_count").agg(F.count(F.lit(1)).alias("n")).collect()
    for r in sorted(sizes, key=lambda r: -r["term_count"]):
        if r["n"] > left:
            above = counts.where(F.col("term_count") > r["term_count"])
            tied = counts.where(F.col("term_count") == r["term_count"])
            return above.unionByName(first_terms(tied, left)) if left else above
        left -= r["n"]
    return counts


def vocabulary_frame(docs: DataFrame, terms_col: str = "terms", max_size: int = DEFAULT_MAX_VOCAB) -> DataFrame:
    """Terms of ``docs`` numbered by falling count, ties by term (byte order), capped at ``max_size``.

    The count is a partial aggregation (hot terms fold map-side); the single-partition
    numbering step gets ``max_size`` rows at most, however many partitions there are.
    """
    if max_size < 1:
        raise ValueError("max_size must be at least 1")
    counts = docs.select(F.explode(terms_col).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("term_count"))
    return numbered_terms(top_terms(staged(counts, "term-counts"), max_size))


def numbered_terms(top: DataFrame) -> DataFrame:
    """``top`` (term, term_count) with ``term_index`` from 0 by falling count, ties by term."""
    order = [F.col("term_count").desc(), F.col("term").asc()]
    numbered = top.withColumn("term_index", (F.row_number().over(Window.orderBy(*order)) - 1).cast("int"))
    return numbered.select("term_index", "term", F.col("term_count").cast("long"))


@dataclass
class Vocabulary:
    """A training vocabulary held on the driver; its size is bounded by the cap it was built with."""

    terms: list[str]
    counts: list[int]

    @property
    def size(self) -> int:
        return len(self.terms)

    @classmethod
    def collect(cls, vocab_df: DataFrame) -> "Vocabulary":
        rows = vocab_df.orderBy("term_index").collect()
        return cls([r["term"] for r in rows], [int(r["term_count"]) for r in rows])

    def frame(self, spark: SparkSession) -> DataFrame:
        """The vocabulary as a DataFrame (built once per vocabulary and reused)."""
        cached = self.__dict__.get("_frame")
        if cached is None or cached.sparkSession is not spark:
            data = [(i, t, c) for i, (t, c) in enumerate(zip(self.terms, self.counts))]
            cached = spark.createDataFrame(data, VOCAB_SCHEMA)
            self.__dict__["_frame"] = cached
        return cached


def vectorizer(vocab: Vocabulary, terms_col: str = "terms", out_col: str = "features") -> CountVectorizerModel:
    if vocab.size == 0:
        raise ValueError("the training vocabulary is empty; there is nothing to model")
    return CountVectorizerModel.from_vocabulary(vocab.terms, inputCol=terms_col, outputCol=out_col)


def vectorize(df: DataFrame, vocab: Vocabulary, terms_col: str = "terms", out_col: str = "features") -> DataFrame:
    """Raw term counts per row over ``vocab``; unknown terms are dropped, no weighting."""
    return vectorizer(vocab, terms_col, out_col).transform(df)


def vector_nnz(features: Column | str = "features") -> Column:
    return F.size(F.unwrap_udt(F.col(features) if isinstance(features, str) else features).getField("indices"))


def vector_total(features: Column | str = "features") -> Column:
    """Sum of a count vector's values (its in-vocabulary token count)."""
    values = F.unwrap_udt(F.col(features) if isinstance(features, str) else features).getField("values")
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def long_counts(vectors: DataFrame, keep: list[str], features: str = "features") -> DataFrame:
    """Long form of count vectors: ``keep`` columns plus term_index and count, one row per non-zero."""
    u = F.unwrap_udt(F.col(features))
    pairs = F.arrays_zip(u.getField("indices").alias("term_index"), u.getField("values").alias("count"))
    return vectors.select(*keep, F.inline(pairs)).select(
        *keep, F.col("term_index").cast("int"), F.col("count").cast("long")
    )


@dataclass
class Corpus:
    """Prepared reviews with their split, the training vocabulary and the count vectors.

    ``docs`` keeps the review columns needed downstream plus ``n_tokens``,
    ``terms`` and ``split``; the text itself is dropped once tokenised.
    """

    docs: DataFrame
    vocabulary: Vocabulary
    terms_col: str = "terms"
    persisted: list[DataFrame] = field(default_factory=list, repr=False)

    @property
    def spark(self) -> SparkSession:
        return self.docs.sparkSession

    def vocab_frame(self) -> DataFrame:
        return self.vocabulary.frame(self.spark)

    def vectors(self, split: str | None = None) -> DataFrame:
        docs = self.docs if split is None else self.docs.where(F.col("split") == split)
        return vectorize(docs, self.vocabulary, self.terms_col)

    def release(self) -> None:
        for df in self.persisted:
            df.unpersist()
        self.persisted.clear()


DOC_COLUMNS = ["review_id", "user_id", "business_id", "stars", "date", "loaded_at"]


def prepared_docs(reviews: DataFrame, lexicon: Lexicon | None, nouns_only: bool = True,
                  placeholder: str | None = T.EMPTY_PLACEHOLDER, seed: int = SPLIT_SEED,
                  train_share: float = TRAIN_SHARE) -> DataFrame:
    """Review rows (repeats included) with n_tokens, terms and split.

    Only the terms that feed the model are kept as an array; the text and the
    filtered token list are reduced to the token count, which keeps a
    persisted corpus about half the size.
    """
    keep = [c for c in DOC_COLUMNS if c in reviews.columns]
    prepared = prepare_reviews(spread_input(reviews.select(*keep, "text")), lexicon, nouns_only=nouns_only,
                               placeholder=placeholder)
    slim = prepared.withColumn("n_tokens", F.size("tokens")).drop("text", "tokens")
    return with_split(slim, seed=seed, train_share=train_share)


def build_corpus(reviews: DataFrame, lexicon: Lexicon | None, nouns_only: bool = True,
                 placeholder: str | None = T.EMPTY_PLACEHOLDER, max_size: int = DEFAULT_MAX_VOCAB,
                 seed: int = SPLIT_SEED, train_share: float = TRAIN_SHARE, persist: bool = True) -> Corpus:
    """Prepare, split and count the corpus once; the vocabulary comes from the training split only."""
    docs = prepared_docs(reviews, lexicon, nouns_only, placeholder, seed, train_share)
    persisted = []
    if persist:
        docs = docs.persist(StorageLevel.MEMORY_AND_DISK)
        persisted.append(docs)
    corpus = corpus_of(docs, max_size)
    corpus.persisted += persisted
    return corpus


def corpus_of(docs: DataFrame, max_size: int = DEFAULT_MAX_VOCAB) -> Corpus:
    """Prepared reviews with the vocabulary of their training split."""
    return Corpus(docs, Vocabulary.collect(vocabulary_frame(docs.where(F.col("split") == TRAIN), "terms", max_size)))


def corpus_profile(docs: DataFrame, vocab_size: int) -> DataFrame:
    """One row: documents, split sizes, empty and noun-free documents, training tokens, vocabulary size."""
    is_train = F.col("split") == TRAIN
    return docs.agg(
        F.count(F.lit(1)).alias("documents"),
        F.count(F.when(is_train, 1)).alias("train_documents"),
        F.count(F.when(~is_train, 1)).alias("test_documents"),
        F.count(F.when(F.col("n_tokens") == 0, 1)).alias("empty_documents"),
        F.count(F.when(F.size("terms") == 0, 1)).alias("_nf"),
        F.coalesce(F.sum(F.when(is_train, F.size("terms"))), F.lit(0)).cast("long").alias("train_tokens"),
    ).select(
        "documents", "train_documents", "test_documents", "empty_documents",
        F.col("_nf").cast("long").alias("noun_free_documents"), "train_tokens",
        F.lit(int(vocab_size)).cast("int").alias("vocab_size"),
    )


def heldout_coverage(docs: DataFrame, terms_col: str = "terms", max_size: int = DEFAULT_MAX_VOCAB) -> DataFrame:
    """How much of the test split's term occurrences the training vocabulary covers.

    One pass over the corpus counts each term in both splits.
    """
    rows = docs.select("split", F.explode(terms_col).alias("term"))
    counts = staged(rows.groupBy("term").agg(
        F.count_if(F.col("split") == TRAIN).alias("term_count"), F.count_if(F.col("split") == TEST).alias("n")), "term-counts")
    vocab = top_terms(counts.where("term_count > 0").select("term", "term_count"), max_size)
    marked = counts.where("n > 0").join(vocab.select("term", F.lit(True).alias("known")), "term", "left")
    return marked.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("test_tokens"),
        F.coalesce(F.sum(F.when(F.col("known"), F.col("n"))), F.lit(0)).cast("long").alias("covered_tokens"),
        F.count(F.lit(1)).cast("long").alias("test_terms"),
        F.count(F.when(F.col("known").isNull(), 1)).cast("long").alias("unseen_terms"),
    ).select(
        "test_tokens", "covered_tokens",
        F.when(F.col("test_tokens") > 0, F.col("covered_tokens") / F.col("test_tokens")).alias("coverage"),
        "test_terms", "unseen_terms",
    )


def term_document_frequency(docs: DataFrame, terms_col: str = "terms",
                            ignore: str | None = T.EMPTY_PLACEHOLDER) -> DataFrame:
    """Per term: rows containing it, total occurrences and idf = ln((N + 1) / (doc_freq + 1)).

    Each row's terms are sorted, so a term's first occurrence in the row is the one that
    differs from its predecessor; one partial aggregation then gives both counts.
    """
    n_docs = docs.count()
    terms = F.col(terms_col) if ignore is None else F.filter(terms_col, lambda t: t != ignore)
    ordered = docs.select(F.sort_array(terms).alias("_terms"))
    before = F.concat(F.array(F.lit(None).cast("string")), "_terms")
    marked = F.zip_with("_terms", before, lambda t, b: F.struct(t.alias("term"), (~t.eqNullSafe(b)).alias("first")))
    # the outer form adds no filter that would sort the list again
    rows = ordered.select(F.explode_outer(marked).alias("t")).select("t.term", "t.first").where("term is not null")
    stats = rows.groupBy("term").agg(F.count_if("first").alias("doc_freq"), F.count(F.lit(1)).alias("term_count"))
    return stats.select(
        "term", F.col("doc_freq").cast("long"), F.col("term_count").cast("long"),
        F.log(F.lit(float(n_docs + 1)) / (F.col("doc_freq") + 1)).alias("idf"),
    )


def slice_index(g: Column, fractions: list[float]) -> Column:
    """Index of the smallest fraction f with g < f (null when g is in no slice)."""
    expr = None
    for i, f in enumerate(fractions):
        cond = g < F.lit(float(f))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def slice_profile(docs: DataFrame, fractions: list[float], terms_col: str = "terms",
                  max_size: int = DEFAULT_MAX_VOCAB, seed: int = SLICE_SEED) -> DataFrame:
    """Documents, training documents and vocabulary size on nested hash slices of the corpus.

    One pass serves every slice: each row gets the index of the smallest slice
    holding it, and each training term the smallest slice where it occurs, so
    slice sizes are running sums over those indices (no per-slice rescans).
    """
    spark = docs.sparkSession
    fr = sorted(float(x) for x in fractions)
    idx = docs.withColumn("_slice", slice_index(unit_hash(F.col("review_id"), seed), fr)).where(
        F.col("_slice").isNotNull())
    per_doc = {r["_slice"]: (int(r["d"]), int(r["t"])) for r in idx.groupBy("_slice").agg(
        F.count(F.lit(1)).alias("d"), F.count(F.when(F.col("split") == TRAIN, 1)).alias("t")).collect()}
    first_slice = (idx.where(F.col("split") == TRAIN).select("_slice", F.explode(terms_col).alias("term"))
                   .groupBy("term").agg(F.min("_slice").alias("_slice")))
    per_term = {r["_slice"]: int(r["n"]) for r in first_slice.groupBy("_slice").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    rows, d, t, v = [], 0, 0, 0
    for i, f in enumerate(fr):
        d += per_doc.get(i, (0, 0))[0]
        t += per_doc.get(i, (0, 0))[1]
        v += per_term.get(i, 0)
        rows.append((f, d, t, min(v, int(max_size))))
    return spark.createDataFrame(rows, "fraction double, documents bigint, train_documents bigint, vocab_size int")
