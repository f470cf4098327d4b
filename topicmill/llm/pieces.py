"""SentencePiece encoding and decoding with an Aho-Corasick automaton.

One pass over a stretch of text meets every piece at its end position, by the automaton's
output links, and relaxes the best way to reach that position. For unigram models a way's
score is the sum of its pieces' scores. BPE models aren't additive: there a piece may follow
another only if merging the two texts together gives just these two pieces, which leaves one
way to each position, and that way is the BPE encoding.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from .corpus import in_parts, read_table

BLANK = "▁"
CACHED = 100_000
CACHED_PAIRS = 250_000
LONGEST_CACHED = 40
MODEL_FILE = "piece_bpe_32k.model"
UNKNOWN_TEXT = " ⁇ "


@dataclass(frozen=True)
class PieceModel:
    """Pieces with their scores. ``kinds``: n(ormal), b(yte), u(nknown) or c(ontrol)."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: str
    bpe: bool

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Read a SentencePiece model file: BPE or unigram, without text normalisation, with a blank put in front."""
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        rules = model.normalizer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix:
            raise ValueError(f"{path}: only models that keep the text as it is are supported")
        if model.trainer_spec.model_type not in (1, 2):
            raise ValueError(f"{path}: neither a unigram nor a BPE model")
        kinds = "".join({1: "n", 2: "u", 3: "c", 4: "n", 6: "b"}.get(p.type, "c") for p in model.pieces)
        return cls(tuple(p.piece for p in model.pieces), tuple(p.score for p in model.pieces), kinds, model.trainer_spec.model_type == 2)


class _Neighbours(dict):
    """Whether BPE leaves a piece as it is after another, by their numbers (first -1: at the start or after an unknown character)."""

    def __init__(self, encoder: Encoder):
        super().__init__()
        self.encoder = encoder

    def __missing__(self, pair: tuple[int, int]) -> bool:
        if len(self) >= CACHED_PAIRS:
            self.clear()
        parts = [self.encoder.model.pieces[i] for i in pair if i >= 0]
        fit = self[pair] = self.encoder.merged("".join(parts)) == parts
        return fit


class Encoder:
    """Encodes and decodes texts, and remembers a bounded number of stretches and pairs."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.ids = {p: i for i, (p, kind) in enumerate(zip(model.pieces, model.kinds, strict=True)) if kind == "n"}
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()
        self.unknown = model.kinds.find("u")
        self.bytes = {int(model.pieces[i][3:5], 16): i for i, kind in enumerate(model.kinds) if kind == "b"}
        self.unknown_score = min((model.scores[i] for i in self.ids.values()), default=0.0) - 10
        self.splits = not any(re.search(f"[^{BLANK}]{BLANK}", p) for p in self.ids)
        self.pairs = _Neighbours(self)
        self.characters = frozenset(p for p in self.ids if len(p) == 1)
        self.stretches = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+").findall
        # two generations: stretches that come back outlive the change when the younger is full
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        plain = {"n": lambda p: p.replace(BLANK, " ").encode(), "b": lambda p: bytes([int(p[3:5], 16)]),
                 "u": lambda p: UNKNOWN_TEXT.encode(), "c": lambda p: b""}
        self.texts = [plain[kind](p) for p, kind in zip(model.pieces, model.kinds, strict=True)]

    def merged(self, text: str) -> list[str]:
        """BPE by its definition: merge the best-scored pair, the leftmost of equals, until none is a piece."""
        parts = list(text)
        while True:
            pairs = [(-self.model.scores[self.ids[p]], i) for i in range(len(parts) - 1) if (p := parts[i] + parts[i + 1]) in self.ids]
            if not pairs:
                return parts
            i = min(pairs)[1]
            parts[i: i + 2] = [parts[i] + parts[i + 1]]

    def encoded_known(self, stretch: str) -> bytes:
        """``encoded`` for BPE and a stretch whose characters are all pieces, so that every position is reached."""
        pairs = self.pairs
        last = [None] * len(stretch) + [(-1, 0)]  # by last character; the final entry, place -1, is the start
        for end, piece in self.automaton.iter(stretch):
            if last[end] is None and pairs[last[end - piece[1]][0], piece[0]]:
                last[end] = piece
        found, at = [], len(stretch) - 1
        while at >= 0:
            piece, length = last[at]
            found.append(piece)
            at -= length
        return array("i", found[::-1]).tobytes()

    def encoded(self, stretch: str) -> bytes:
        """Piece numbers of a stretch as packed 32-bit integers."""
        if self.model.bpe and self.characters.issuperset(stretch):
            return self.encoded_known(stretch)
        size = len(stretch)
        best: list[float | None] = [0.0] + [None] * size
        last = [(-1, 0)] * (size + 1)
        bpe, scores, pairs = self.model.bpe, self.model.scores, self.pairs
        at = 0
        for end, piece in chain(self.automaton.iter(stretch), [(size, (-1, 0))]):
            while at < end:  # all pieces that end here are relaxed; a character of no piece stands alone
                if stretch[at] not in self.ids and (best[at + 1] is None or not bpe):
                    score = best[at] + self.unknown_score
                    if best[at + 1] is None or score > best[at + 1]:
                        best[at + 1], last[at + 1] = score, (-1, 1)
                at += 1
            if end == size:
                break
            start = end + 1 - piece[1]
            if best[start] is None:
                continue
            if bpe:
                if best[end + 1] is None and pairs[last[start][0], piece[0]]:
                    best[end + 1], last[end + 1] = 0.0, piece
            else:
                score = best[start] + scores[piece[0]]
                if best[end + 1] is None or score > best[end + 1]:
                    best[end + 1], last[end + 1] = score, piece
        found: list[int] = []
        while size:
            piece, length = last[size]
            if piece >= 0:
                found.append(piece)
            elif self.bytes:
                found += [self.bytes[b] for b in reversed(stretch[size - 1].encode())]
            elif not found or found[-1] != self.unknown:  # neighbouring unknown characters share one piece
                found.append(self.unknown)
            size -= length
        return np.array(found[::-1], np.int32).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Piece numbers of a text; none for the empty text."""
        if not text:
            return np.zeros(0, np.int32)
        text = BLANK + text.replace(" ", BLANK)
        known, parts = self.known, []
        for stretch in self.stretches(text) if self.splits else [text]:
            codes = known.get(stretch)
            if codes is None:
                codes = self.older.get(stretch) or self.encoded(stretch)
                if len(stretch) <= LONGEST_CACHED:
                    if len(known) >= CACHED:
                        self.older, self.known = known, {}
                        known = self.known
                    known[stretch] = codes
            parts.append(codes)
        return np.frombuffer(b"".join(parts), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """Text of piece numbers, without the blank put in front. Bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.texts.__getitem__, ids.tolist())).decode(errors="replace").removeprefix(" ")


@lru_cache(maxsize=1)
def encoder_of(model: PieceModel) -> Encoder:
    """The encoder of a Python worker, which its later tasks use again."""
    return Encoder(model)


def with_pieces(docs: DataFrame, model: PieceModel, column: str = "pieces") -> DataFrame:
    """``docs`` with struct ``column``: token_ids, the piece numbers of the whole ``text``, and restored.

    ``restored`` tells whether decoding gives the text back. It doesn't for a text that holds
    the model's own blank sign, which decodes to a space. A null text has no pieces (an empty list).
    """

    @arrow_udf("struct<token_ids:array<int>,restored:boolean>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = encoder_of(model)
        for values in in_parts(batches):
            found, same = [], []
            for value in values:
                text = value.as_py() or ""
                found.append(encoder.encode(text))
                same.append(encoder.decode(found[-1]) == text)
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*found, np.zeros(0, np.int32)])))
            yield pa.StructArray.from_arrays([ids, pa.array(same, pa.bool_())], ["token_ids", "restored"])

    return docs.withColumn(column, encode("text"))


def with_text(rows: DataFrame, model: PieceModel, ids: str = "token_ids", column: str = "text") -> DataFrame:
    """``rows`` with the text that the piece numbers in ``ids`` stand for. A null list gives a null text."""

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = encoder_of(model)
        for lists in batches:
            yield pa.array([encoder.decode(x.values.to_numpy()) if x.is_valid else None for x in lists], pa.string())

    return rows.withColumn(column, decode(ids))


def encoded_documents(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """(doc_id, n_tokens, token_ids, restored) of every row of ``docs``.

    ``model_path`` defaults to a file in the folder that the environment variable TOKENIZER_DIR names.
    """
    model = PieceModel.load(model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    rows = with_pieces(docs.select("doc_id", "text"), model)
    return rows.select("doc_id", F.size("pieces.token_ids").cast("long").alias("n_tokens"), "pieces.token_ids", "pieces.restored")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece numbers of every document, and whether they decode to its text."""
    return encoded_documents(read_table(spark, folder, "documents"))
