"""Review preparation: text, tokens, stop words, tags and nouns as DataFrame operators.

With an inline lexicon the whole chain is one narrow projection per row (no
shuffle, no Python). With a large lexicon, tags come from a join of the
exploded tokens to the lexicon table; Spark broadcasts the lexicon only when
its measured size is under the broadcast threshold, and adaptive execution
splits hot tokens when it falls back to a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import text as T
from ..sources.lexicon import Lexicon


def spread_input(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a batch input read in fewer splits than the cluster has cores before text work.

    Tokenising is CPU-bound per row; a feed stored in a few unsplittable files
    would otherwise run it on a few cores. Inputs already read in at least
    ``min_partitions`` splits (the norm for a large feed) pass through untouched.
    """
    if df.isStreaming:
        return df
    n = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= n:
        return df
    return df.repartition(n)


def review_text(reviews: DataFrame, id_col: str = "review_id", text_col: str = "text",
                filler: str = T.NULL_TEXT_FILLER) -> DataFrame:
    """Id and text of every review; a null text becomes ``filler``, ids are never filled."""
    return reviews.select(F.col(id_col).alias("review_id"), T.fill_null_text(F.col(text_col), filler).alias("text"))


def token_column(text: Column, unicode: bool = False) -> Column:
    return T.tokenize_unicode(text) if unicode else T.tokenize(text)


def with_tokens(df: DataFrame, text_col: str = "text", out_col: str = "tokens",
                stop_words: bool = True, unicode: bool = False) -> DataFrame:
    """Add the lower-case tokens of ``text_col`` (stop words removed unless ``stop_words=False``)."""
    tokens = token_column(F.col(text_col), unicode)
    if stop_words:
        tokens = T.remove_stop_words(tokens)
    return df.withColumn(out_col, tokens)


def with_nouns(df: DataFrame, lexicon: Lexicon, tokens_col: str = "tokens", out_col: str = "nouns",
               placeholder: str | None = T.EMPTY_PLACEHOLDER) -> DataFrame:
    """Add the noun tokens of ``tokens_col``; an empty token list becomes ``[placeholder]``."""
    if lexicon.inline:
        nouns = T.keep_nouns(F.col(tokens_col), lexicon.words_by_tag)
        return df.withColumn(out_col, T.mark_empty(F.col(tokens_col), nouns, placeholder))
    return _with_nouns_joined(df, lexicon.table, tokens_col, out_col, placeholder)


def _with_nouns_joined(df: DataFrame, table: DataFrame, tokens_col: str, out_col: str,
                       placeholder: str | None) -> DataFrame:
    """Noun selection for a lexicon too large to inline: explode, join, regroup per row.

    Each row gets its number once and keeps it through one lineage. The other columns
    travel with the first token only, so a text isn't copied for every word. Rows
    without tokens explode to one row without a token, and come back as they were.
    """
    numbered = df.select("*", F.monotonically_increasing_id().alias("_row"))
    flat = numbered.select("_row", F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("_cols"),
                           F.posexplode_outer(tokens_col).alias("_pos", "_token"))
    first = F.coalesce("_pos", F.lit(0)) == 0
    flat = flat.select("_row", "_pos", "_token", F.when(first, F.col("_cols")).alias("_cols"))
    tags = table.select(F.col("word").alias("_token"), F.col("tag").alias("_tag"))
    noun = T.is_noun_tag(F.coalesce(F.col("_tag"), T.suffix_tag(F.col("_token"))))
    back = (
        flat.join(tags, "_token", "left").groupBy("_row")
        .agg(F.first("_cols", ignorenulls=True).alias("_cols"),
             F.sort_array(F.collect_list(F.when(noun, F.struct("_pos", "_token")))).alias("_nouns"))
        .select("_cols.*", F.col("_nouns._token").alias("_nouns"))
    )
    return back.withColumn(out_col, T.mark_empty(F.col(tokens_col), F.col("_nouns"), placeholder)).drop("_nouns")


def token_tags(df: DataFrame, lexicon: Lexicon, id_col: str = "review_id", tokens_col: str = "tokens") -> DataFrame:
    """One row per review row and token position: id, position (0-based), token and tag."""
    if lexicon.inline:
        return df.select(
            F.col(id_col), F.posexplode(T.tag_tokens(F.col(tokens_col), lexicon.words_by_tag)).alias("position", "tt")
        ).select(id_col, F.col("position").cast("int"), F.col("tt.token").alias("token"), F.col("tt.tag").alias("tag"))
    exploded = df.select(F.col(id_col), F.posexplode(tokens_col).alias("position", "token"))
    tags = exploded.select(F.col("token").alias("word")).distinct().join(lexicon.table, "word", "left").select(
        F.col("word").alias("token"), F.coalesce(F.col("tag"), T.suffix_tag(F.col("word"))).alias("tag")
    )
    return exploded.join(tags, "token", "left").select(id_col, F.col("position").cast("int"), "token", "tag")


def prepare_reviews(reviews: DataFrame, lexicon: Lexicon | None, nouns_only: bool = True,
                    placeholder: str | None = T.EMPTY_PLACEHOLDER, unicode: bool = False,
                    text_col: str = "text", terms_col: str = "terms") -> DataFrame:
    """Every review row with ``tokens`` (stop-word filtered) and ``terms``, the words that feed the model.

    ``terms`` is the nouns (with the placeholder for an empty list) when
    ``nouns_only``, else the filtered tokens themselves.
    """
    df = with_tokens(reviews, text_col=text_col, unicode=unicode)
    if nouns_only:
        return with_nouns(df, lexicon or Lexicon.empty(), out_col=terms_col, placeholder=placeholder)
    return df.withColumn(terms_col, F.col("tokens"))
