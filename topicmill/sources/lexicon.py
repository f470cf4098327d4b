"""The word/tag lexicon used to tag tokens.

A lexicon is cleaned into one tag per lower-case word. Small lexicons (the
usual case: a few hundred to a few thousand words that correct the suffix
rules) are carried into the plan as hash sets, which costs no shuffle; a
lexicon over ``max_inline_words`` stays a table and is joined instead.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .reviews import strip_ws

# Most words carried into the query plan as literal hash sets; beyond it the lexicon is joined.
MAX_INLINE_WORDS = 50_000


def clean_lexicon(lexicon: DataFrame, word_col: str = "word", tag_col: str = "tag") -> DataFrame:
    """One row per trimmed, lower-cased word with the byte-wise smallest of its cleaned tags.

    Tags are trimmed and upper-cased; rows whose word or tag ends up null or
    empty are dropped, so 'nn' counts as NN and exact copies count once.
    """
    cleaned = lexicon.select(
        F.lower(strip_ws(F.col(word_col))).alias("word"),
        F.upper(strip_ws(F.col(tag_col))).alias("tag"),
    ).where((F.col("word") != "") & (F.col("tag") != ""))
    return cleaned.groupBy("word").agg(F.min("tag").alias("tag"))


@dataclass
class Lexicon:
    """A cleaned lexicon: inline ``words_by_tag`` when small, else the cleaned ``table``."""

    words_by_tag: dict[str, list[str]] | None = None
    table: DataFrame | None = field(default=None, repr=False)

    @property
    def inline(self) -> bool:
        return self.words_by_tag is not None

    @classmethod
    def empty(cls) -> "Lexicon":
        return cls(words_by_tag={})

    @classmethod
    def load(cls, lexicon: DataFrame | None, max_inline_words: int = MAX_INLINE_WORDS) -> "Lexicon":
        """Clean ``lexicon``; bring it to the driver only if it has at most ``max_inline_words`` words."""
        if lexicon is None:
            return cls.empty()
        cleaned = clean_lexicon(lexicon)
        rows = cleaned.limit(max_inline_words + 1).collect()
        if len(rows) > max_inline_words:
            return cls(table=cleaned)
        by_tag: dict[str, list[str]] = {}
        for r in rows:
            by_tag.setdefault(r["tag"], []).append(r["word"])
        return cls(words_by_tag={t: sorted(ws) for t, ws in by_tag.items()})
