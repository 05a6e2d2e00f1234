"""Byte-level BPE encoding and decoding of whole tables of text."""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer, models

from contrail.llm.batches import slices

#: Where the vocabulary's authors split text; merges never cross a split.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words whose ids a task remembers.
REMEMBERED = 250_000

OFFSETS_SCHEMA = "doc_id bigint, ids binary, starts binary"


def read_ranks(spark: SparkSession, path: str) -> list[tuple[bytes, int]]:
    """The vocabulary of a rank file: lines of base64 token and rank, any path that Spark reads.

    A vocabulary has tens of thousands of entries, whatever the corpus.
    """
    rows = (line.value.split() for line in spark.read.text(path).collect())
    return [(base64.b64decode(token), int(rank)) for token, rank in (r for r in rows if r)]


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the others take the
    characters from U+0100 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def build_tokenizer(ranks: list[tuple[bytes, int]]) -> Tokenizer:
    """A BPE model that merges as the ranks say.

    A rank file lists tokens, not merges: any two neighbours may merge if they
    make a listed token, lowest rank first.  So every way to cut a token into two
    listed ones becomes a merge.
    """
    chars = byte_characters()
    spell = {token: "".join(chars[b] for b in token) for token, _ in ranks}
    merges = [
        (spell[token[:cut]], spell[token[cut:]])
        for token, _ in sorted(ranks, key=lambda r: r[1])
        for cut in range(1, len(token))
        if token[:cut] in spell and token[cut:] in spell
    ]
    vocabulary = {spell[token]: rank for token, rank in ranks}
    return Tokenizer(models.BPE(vocab=vocabulary, merges=merges, cache_capacity=0))


class _Encoder:
    """Encodes the texts of one task, remembering the ids of words and pieces seen before.

    The split pattern always begins a new piece at a blank that follows a
    non-blank, so a text can be cut there first and each word looked up with the
    blank before it.  Texts in which a blank follows white space are split whole.
    """

    def __init__(self, ranks: list[tuple[bytes, int]]):
        self.model = build_tokenizer(ranks).model
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.blank_after_space = re.compile(r"\s ").search
        self.chars = dict(enumerate(byte_characters()))
        self.known_words: dict[str, bytes] = {}
        self.known_pieces: dict[str, bytes] = {}

    def whole(self, text: str) -> bytes:
        known = self.known_pieces
        pieces = self.split(text)
        for piece in pieces:
            if piece not in known:
                spelled = piece if piece.isascii() and piece.isalpha() else self.spell(piece)
                known[piece] = array("I", [token.id for token in self.model.tokenize(spelled)]).tobytes()
        return b"".join([known[piece] for piece in pieces])

    def spell(self, piece: str) -> str:
        return piece.encode().decode("latin-1").translate(self.chars)

    def ids(self, text: str) -> bytes:
        for known in (self.known_words, self.known_pieces):
            if len(known) > REMEMBERED:
                known.clear()
        if text.startswith(" ") or self.blank_after_space(text):
            return self.whole(text)
        first, *words = text.split(" ")
        known = self.known_words
        for word in {*words}.difference(known):
            known[word] = self.whole(" " + word)
        return self.whole(first) + b"".join([known[word] for word in words])


class _Decoder:
    """The bytes of every id, end to end, with where each begins and how long it is."""

    def __init__(self, ranks: list[tuple[bytes, int]]):
        size = max((rank for _, rank in ranks), default=-1) + 1
        self.length = np.zeros(size, np.int64)
        tokens = [b""] * size
        for token, rank in ranks:
            tokens[rank], self.length[rank] = token, len(token)
        self.begin = np.cumsum(self.length) - self.length
        self.flat = np.frombuffer(b"".join(tokens), np.uint8)

    def bytes(self, ids: np.ndarray) -> np.ndarray:
        length = self.length[ids]
        end = np.cumsum(length)
        at = np.repeat(self.begin[ids] - (end - length), length)
        return self.flat[at + np.arange(len(at))]

    def starts(self, ids: np.ndarray) -> np.ndarray:
        """The character in which each token begins.

        A token may begin inside a character whose first bytes are in the
        token before; it then starts at that character.
        """
        data = self.bytes(ids)
        begun = np.cumsum((data & 0xC0) != 0x80)
        length = self.length[ids]
        return (begun[np.cumsum(length) - length] - 1).astype("<u4")


def encode(docs: DataFrame, ranks: list[tuple[bytes, int]], offsets: bool = False) -> DataFrame:
    """Token ids of every whole text, as packed little-endian 32-bit integers.

    Returns doc_id and ids, and with ``offsets`` also starts: for each token the
    number of the character in which it begins, packed alike.  No special tokens
    are added, and their names in a text are ordinary text.  Null and empty texts
    have no ids; repeated rows each get a row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(shared.value)  # freed with the task
        decoder = _Decoder(shared.value) if offsets else None
        for batch in slices(batches):
            ids = [encoder.ids(text or "") for text in batch["text"].to_pylist()]
            columns = {"doc_id": batch["doc_id"].cast(pa.int64()), "ids": pa.array(ids, pa.binary())}
            if decoder:
                starts = [decoder.starts(np.frombuffer(i, "<u4")).tobytes() for i in ids]
                columns["starts"] = pa.array(starts, pa.binary())
            yield pa.RecordBatch.from_pydict(columns)

    schema = OFFSETS_SCHEMA if offsets else "doc_id bigint, ids binary"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def decode(encoded: DataFrame, ranks: list[tuple[bytes, int]]) -> DataFrame:
    """Adds ``decoded``, the bytes that the ids stand for, to rows of doc_id and ids.

    Characters whose bytes are split between tokens come out whole, because
    tokens are joined as bytes.  No ids (null or empty) give no bytes.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = _Decoder(shared.value)
        for batch in slices(batches, column="ids"):
            decoded = [decoder.bytes(np.frombuffer(i or b"", "<u4")).tobytes() for i in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["ids"], pa.array(decoded, pa.binary())], ["doc_id", "ids", "decoded"]
            )

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, ids binary, decoded binary")
