"""Column-level text preparation: tokens, stop words, part-of-speech tags and nouns.

Every function returns a Column made of Spark's own expressions (regular
expressions, higher-order array functions and hash-set membership), so the
whole preparation stays inside whole-stage code generation, needs no shuffle
and runs row by row on the executors, however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word characters of the default tokenizer: ASCII letters, ASCII digits and '_'.
ASCII_WORD = "[a-z0-9_]"
# Word characters of the Unicode tokenizer: letters and decimal digits of every script, and '_'.
UNICODE_WORD = r"[\p{L}\p{Nd}_]"
# Shortest token kept by both tokenizers.
MIN_TOKEN_LENGTH = 4

# Filler for a null review text; shorter than MIN_TOKEN_LENGTH, so it yields no token.
NULL_TEXT_FILLER = "an"
# Term given to a review whose stop-word-filtered token list is empty.
EMPTY_PLACEHOLDER = "na"
# A token is a noun when its tag contains this (NN, NNS, NNP, NNPS).
NOUN_TAG_MARK = "NN"


def empty_tokens() -> Column:
    """An empty array<string> literal."""
    return F.array().cast("array<string>")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fill_null_text(text: Column | str, value: str = NULL_TEXT_FILLER) -> Column:
    """A null text becomes ``value``; every other text is kept as it is."""
    return F.coalesce(_col(text), F.lit(value))


def tokenize(
    text: Column | str,
    min_length: int = MIN_TOKEN_LENGTH,
    word_chars: str = ASCII_WORD,
) -> Column:
    """Lower-case ``text`` and return its maximal runs of ``word_chars`` of at least ``min_length``.

    With the defaults this equals a regex tokenizer splitting at ``\\W`` (ASCII)
    followed by a minimum-length filter: 'délicieux' gives 'licieux' and
    "wasn't" gives 'wasn'. Null text gives an empty list.
    """
    pattern = f"{word_chars}{{{int(min_length)},}}"
    return F.coalesce(F.regexp_extract_all(F.lower(_col(text)), F.lit(pattern), 0), empty_tokens())


def tokenize_unicode(text: Column | str, min_length: int = MIN_TOKEN_LENGTH) -> Column:
    """As :func:`tokenize`, but letters and digits of every script are word characters."""
    return tokenize(text, min_length=min_length, word_chars=UNICODE_WORD)


def english_stop_words() -> list[str]:
    """Spark ML's default English stop-word list (needs an active SparkContext)."""
    from pyspark.ml.feature import StopWordsRemover

    return list(StopWordsRemover.loadDefaultStopWords("english"))


def remove_stop_words(tokens: Column | str, stop_words: Iterable[str] | None = None) -> Column:
    """Drop stop words (case-insensitively) from lower-case ``tokens``, keeping order and repeats.

    The word list becomes a hash set (``INSET``), so each token costs one lookup.
    """
    words = sorted({w.lower() for w in (english_stop_words() if stop_words is None else stop_words)})
    if not words:
        return _col(tokens)
    return F.filter(_col(tokens), lambda t: ~t.isin(words))


def suffix_tag(token: Column) -> Column:
    """Part-of-speech tag of a token that the lexicon does not know, from its form alone.

    The first rule that applies decides: all digits -> CD; ending 'ly' -> RB;
    'ing' -> VBG; 'ed' -> VBD; 'ble', 'ous', 'ful' or 'ive' -> JJ; else NN.
    """
    return (
        F.when(token.rlike(r"^\p{Nd}+$"), F.lit("CD"))
        .when(token.endswith("ly"), F.lit("RB"))
        .when(token.endswith("ing"), F.lit("VBG"))
        .when(token.endswith("ed"), F.lit("VBD"))
        .when(
            token.endswith("ble") | token.endswith("ous") | token.endswith("ful") | token.endswith("ive"),
            F.lit("JJ"),
        )
        .otherwise(F.lit("NN"))
    )


def lexicon_tag(token: Column, words_by_tag: Mapping[str, Iterable[str]]) -> Column:
    """Tag of ``token``: its lexicon tag when the (small) lexicon has it, else :func:`suffix_tag`.

    ``words_by_tag`` maps each tag to its words; each word list becomes one hash set.
    """
    expr = None
    for tag in sorted(words_by_tag):
        words = sorted(set(words_by_tag[tag]))
        if not words:
            continue
        cond = token.isin(words)
        expr = F.when(cond, F.lit(tag)) if expr is None else expr.when(cond, F.lit(tag))
    return suffix_tag(token) if expr is None else expr.otherwise(suffix_tag(token))


def is_noun_tag(tag: Column) -> Column:
    return tag.contains(NOUN_TAG_MARK)


def is_noun(token: Column, words_by_tag: Mapping[str, Iterable[str]]) -> Column:
    """Whether ``token`` is a noun by the lexicon, or by the suffix rules when the lexicon lacks it."""
    nouns = sorted({w for tag, ws in words_by_tag.items() if NOUN_TAG_MARK in tag for w in ws})
    others = sorted({w for tag, ws in words_by_tag.items() if NOUN_TAG_MARK not in tag for w in ws})
    by_rule = is_noun_tag(suffix_tag(token))
    if nouns and others:
        return F.when(token.isin(nouns), F.lit(True)).when(token.isin(others), F.lit(False)).otherwise(by_rule)
    if nouns:
        return token.isin(nouns) | by_rule
    if others:
        return ~token.isin(others) & by_rule
    return by_rule


def keep_nouns(tokens: Column | str, words_by_tag: Mapping[str, Iterable[str]]) -> Column:
    """The noun tokens of ``tokens``, in order and with repeats (may be empty).

    Tags depend only on the token, never on its neighbours.
    """
    return F.filter(_col(tokens), lambda t: is_noun(t, words_by_tag))


def tag_tokens(tokens: Column | str, words_by_tag: Mapping[str, Iterable[str]]) -> Column:
    """``array<struct<token, tag>>``: every token with its tag, in order."""
    return F.transform(
        _col(tokens), lambda t: F.struct(t.alias("token"), lexicon_tag(t, words_by_tag).alias("tag"))
    )


def mark_empty(tokens: Column | str, nouns: Column | str, placeholder: str | None = EMPTY_PLACEHOLDER) -> Column:
    """``[placeholder]`` when ``tokens`` (the list before tagging) is empty, else ``nouns``.

    With ``placeholder=None`` an empty list stays empty.
    """
    if placeholder is None:
        return _col(nouns)
    return F.when(F.size(_col(tokens)) == 0, F.array(F.lit(placeholder))).otherwise(_col(nouns))
