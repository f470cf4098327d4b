"""Secret scan with a trigram index.

Each rule's pattern yields a Boolean query over the trigrams that any match must
contain. One pass over a batch of documents lists, for each of those trigrams, the
documents that hold it; a rule's postings are united and intersected, and only the
documents left are searched with the pattern itself. Rules without a mandatory trigram search every document.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from re import _constants as op
from re import _parser as parser

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from .corpus import in_parts, read_table

MASK = "[secret]"
INDEX_BYTES = 1 << 20


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Matches shorter than ``least`` (in group ``group``) don't count."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
)
# what follows the first line of a private key: header fields, stretches of base64 (apart by white space,
# quotes or escaped line ends), a shorter last one, and the last line if there is one
KEY_APART = r"""(?:\\[nr]|[\s"'>#+,|*])*+"""
KEY_END = rf"{KEY_APART}-----END [A-Z ]*PRIVATE KEY-----"
KEY_BODY = (
    rf"(?:(?:{KEY_APART}(?:Proc-Type|DEK-Info):[^\n\\]*+)*+(?:{KEY_APART}[A-Za-z0-9+/]{{20,}}+=*+)++"
    rf"(?:{KEY_APART}[A-Za-z0-9+/]++(?:=++|(?=[^\S\n]*(?:\n|\\n|\Z)|{KEY_END})))?)?(?:{KEY_END})?"
)
# public formats of credentials that carry their own marker
MARKED_RULES = (
    Rule("pem", r"-----BEGIN [A-Z ]*PRIVATE KEY-----" + KEY_BODY),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abeoprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)
RULES = BASE_RULES + MARKED_RULES

# a query is a trigram, or ("and" | "or", queries); None asks for nothing
Query = str | tuple | None


def _both(parts: list[Query]) -> Query:
    parts = [p for p in parts if p]
    return ("and", *parts) if len(parts) > 1 else parts[0] if parts else None


def trigram_query(pattern: str) -> Query:
    """Trigrams (lower-case) that every match of ``pattern`` contains, as a Boolean query."""

    def walk(items) -> Query:
        parts: list[Query] = []
        run = ""
        for code, value in [*items, (None, None)]:
            if code is op.LITERAL and value < 0x80:
                run += chr(value).lower()
                continue
            parts += [run[i: i + 3] for i in range(len(run) - 2)]
            run = ""
            if code is op.SUBPATTERN:
                parts.append(walk(value[3]))
            elif code is op.BRANCH:
                options = [walk(x) for x in value[1]]
                parts.append(("or", *options) if all(options) else None)
            elif code is op.MAX_REPEAT and value[0] >= 1:
                parts.append(walk(value[2]))
        return _both(parts)

    return walk(parser.parse(pattern))


def trigrams(query: Query) -> set[str]:
    """All trigrams that ``query`` names."""
    if query is None or isinstance(query, str):
        return {query} - {None}
    return set().union(*map(trigrams, query[1:]))


def index_of(texts: pa.StringArray, wanted: set[str]) -> dict[str, np.ndarray]:
    """Postings: for each ``wanted`` trigram the numbers of the ``texts`` that hold it, in order.

    One pass over the bytes of all texts, in blocks that overlap by two bytes.
    """
    names = sorted(wanted)
    codes = np.array([int.from_bytes(t.encode()) for t in names], np.int64)
    known = np.zeros(1 << 24, bool)
    known[codes] = True
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset: texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    found = [np.zeros(0, np.int64)]
    for start in range(int(ends[0]), int(ends[-1]), INDEX_BYTES):
        part = data[start: min(start + INDEX_BYTES + 2, int(ends[-1]))].astype(np.int32)
        grams = part[:-2] << 16 | part[1:-1] << 8 | part[2:]
        at = np.flatnonzero(known[grams])
        text = np.searchsorted(ends, at + start, side="right") - 1
        whole = at + start + 3 <= ends[text + 1]  # not across two texts
        found.append(np.unique(np.searchsorted(codes, grams[at[whole]]) * len(texts) + text[whole]))
    gram, text = np.divmod(np.unique(np.concatenate(found)), max(1, len(texts)))
    return dict(zip(names, np.split(text, np.searchsorted(gram, np.arange(1, len(names)))), strict=True)) if names else {}


def candidates(query: Query, postings: dict[str, np.ndarray]) -> np.ndarray:
    """Numbers of the texts that satisfy ``query``, by uniting and intersecting ``postings``."""
    if isinstance(query, str):
        return postings[query]
    found = [candidates(q, postings) for q in query[1:]]
    return reduce(np.intersect1d if query[0] == "and" else np.union1d, found)


def find_secrets(texts: pa.Array, rules: tuple[Rule, ...] = RULES) -> list[list[tuple[int, int, int]]]:
    """Per text its secrets as (start, rule number, end) in code points, in order. A null text has none."""
    texts = pc.fill_null(texts, "")
    queries = [trigram_query(rule.pattern) for rule in rules]
    postings = index_of(pc.ascii_lower(texts), set().union(*map(trigrams, queries)))
    found: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
    for number, (rule, query) in enumerate(zip(rules, queries, strict=True)):
        search = re.compile(rule.pattern, re.ASCII).finditer
        where = range(len(texts)) if query is None else candidates(query, postings)
        for i in where:
            for m in search(texts[int(i)].as_py()):
                if len(m[rule.group]) >= rule.least:
                    found[i].append((m.start(), number, m.end()))
    return [sorted(f) for f in found]


def with_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, column: str = "secrets") -> DataFrame:
    """``docs`` with ``column``: an array of (kind, start, end) in code points, by start and then rule order."""
    kinds = pa.array([r.kind for r in rules])

    @arrow_udf("array<struct<kind:string,start:int,end:int>>")
    def scan(texts: pa.Array) -> pa.Array:
        found = find_secrets(texts, rules)
        offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
        start, number, end = np.array([s for f in found for s in f], np.int32).reshape(-1, 3).T
        spans = pa.StructArray.from_arrays([kinds.take(pa.array(number)), pa.array(start), pa.array(end)], ["kind", "start", "end"])
        return pa.ListArray.from_arrays(pa.array(offsets), spans)

    return docs.withColumn(column, scan("text"))


def masked(text: str, secrets: list[tuple[int, int, int]]) -> str:
    """``text`` with every stretch covered by secrets replaced by a mask; overlapping ones share it."""
    parts, at = [], 0
    for start, _, end in secrets:
        if start >= at:
            parts += [text[at:start], MASK]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def without_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with the secrets in ``text`` masked. Null texts and texts without secrets stay as they are."""

    @arrow_udf("string")
    def clean(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in in_parts(batches):
            found = find_secrets(texts, rules)
            yield pa.array([masked(t.as_py(), f) if f else t.as_py() for t, f in zip(texts, found, strict=True)], pa.string())

    return docs.withColumn("text", clean("text"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: doc_id, counts of the base kinds, digest of the base spans, all spans as text."""
    docs = with_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    base = [r.kind for r in BASE_RULES]

    def listed(secrets):
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    own = listed(F.filter("secrets", lambda s: s["kind"].isin(base)))
    return docs.select("doc_id", *map(count, base), F.sha2(own, 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
