"""Byte-level BPE: exact encoding in linear time, and decoding.

A text is cut by the tokenizer's split pattern; each distinct piece is encoded
once per worker and remembered. A piece's bytes, read as Latin-1, go through an
Aho-Corasick automaton of all tokens, which gives the tokens that start at each
position. The encoder takes the longest one that is compatible with the token
before it and steps back when no token fits. Two neighbours are compatible when
merging their joint bytes by rank gives just these two tokens; a sequence whose
neighbours are all compatible is the one that merging by rank produces.
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The same pattern for the standard library's faster engine, and the characters that the two engines class differently.
_LATIN_PATTERN = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
_NOT_LATIN = re.compile("[\x1c-\x1f\xb2\xb3\xb9\xbc-\xbeɐ-\U0010ffff]")

OUTPUT_BATCH_BYTES = 16 << 20


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and ids from a rank file: one base64 token and its id per line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


def read_vocabulary(content: bytes) -> dict[bytes, int]:
    """Token bytes and ids from a tokenizer description in JSON, without its special tokens."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(visible)]
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    described = json.loads(content)
    special = {t["content"] for t in described.get("added_tokens", [])}
    return {bytes(byte_of[c] for c in token): i for token, i in described["model"]["vocab"].items() if token not in special}


def split_text(text: str) -> list[str]:
    """The pieces that are encoded separately; joined they give the text."""
    if _NOT_LATIN.search(text) is None:
        return _LATIN_PATTERN.findall(text)
    return _unicode_pattern().findall(text)


@lru_cache(1)
def _unicode_pattern():
    import regex

    return regex.compile(SPLIT_PATTERN)


class PairEncoder:
    """Encodes the bytes of one piece by backtracking over longest matches.

    The automaton holds the tokens reversed and reads pieces backwards, so that
    it reports, longest first, the tokens that start at each position.
    """

    MEMO_ENTRIES = 1_000_000

    def __init__(self, ranks: dict[bytes, int]):
        import ahocorasick

        self.ranks = ranks
        self.token_bytes = {i: token for token, i in ranks.items()}
        self.lengths = {i: len(token) for token, i in ranks.items()}
        self.shorter = {i: next((ranks[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in ranks), None)
                        for token, i in ranks.items()}
        self.automaton = ahocorasick.Automaton()
        for token, i in ranks.items():
            self.automaton.add_word(token[::-1].decode("latin-1"), i)
        self.automaton.make_automaton()
        self.memo: dict[tuple[int, int], bool] = {}

    def merge(self, data: bytes) -> list[int]:
        """Plain merging by rank, for the short bytes of two tokens."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            ranked = [self.ranks.get(a + b, 1 << 62) for a, b in zip(parts, parts[1:])]
            best = min(ranked)
            if best == 1 << 62:
                break
            at = ranked.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def compatible(self, left: int, right: int) -> bool:
        known = self.memo.get((left, right))
        if known is None:
            if len(self.memo) >= self.MEMO_ENTRIES:
                self.memo.clear()
            known = self.memo[left, right] = self.merge(self.token_bytes[left] + self.token_bytes[right]) == [left, right]
        return known

    def __call__(self, piece: bytes) -> list[int]:
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        left = len(piece)  # bytes still to encode
        longest = dict(reversed(list(self.automaton.iter(piece[::-1].decode("latin-1")))))  # by bytes left, less one
        ids: list[int] = []
        dead: set[int] = set()  # bytes left where no continuation fits
        token = longest[left - 1]
        while True:
            while token is not None:
                after = left - self.lengths[token]
                if after not in dead and (not ids or self.compatible(ids[-1], token)):
                    break
                token = self.shorter[token]
            if token is None:
                dead.add(left)
                token = ids.pop()
                left += self.lengths[token]
            else:
                ids.append(token)
                left = after
                if not left:
                    break
                token = longest[left - 1]
        return ids


class library_encoder:
    """Encodes the bytes of one piece with the tiktoken library; the same ids as ``PairEncoder``."""

    def __init__(self, ranks: dict[bytes, int]):
        import tiktoken

        self.encoding = tiktoken.Encoding("pieces", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})

    def __call__(self, piece: bytes) -> list[int]:
        return self.encoding.encode_ordinary(piece.decode())


class TextEncoder(dict):
    """Whole texts to ids, as little-endian unsigned 32-bit integers; itself the memory of pieces met before."""

    MEMO_ENTRIES = 600_000
    MEMO_PIECE = 64

    def __init__(self, ranks: dict[bytes, int], piece_encoder: Callable[[dict[bytes, int]], Callable[[bytes], list[int]]]):
        self.ranks = ranks
        self.encode_piece = piece_encoder(ranks)

    def __missing__(self, piece: str) -> bytes:
        packed = b"".join(i.to_bytes(4, "little") for i in self.encode_piece(piece.encode()))
        if len(piece) <= self.MEMO_PIECE:
            if len(self) >= self.MEMO_ENTRIES:
                self.clear()
            self[piece] = packed
        return packed

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, split_text(text))) if text else b""


_ENCODERS: dict[tuple, TextEncoder] = {}


def worker_encoder(vocabulary, read=read_ranks, piece_encoder=PairEncoder) -> TextEncoder:
    """The encoder of this Python worker for a broadcast vocabulary file, made at its first use."""
    content = vocabulary.value
    key = (hash(content), read.__name__, piece_encoder.__name__)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = TextEncoder(read(content), piece_encoder)
    return _ENCODERS[key]


def broadcast_file(spark: SparkSession, path: str):
    """A vocabulary file of a few MB for all workers; only the session's own machine has to see it."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def in_batches(rows: Iterator[tuple], schema: pa.Schema, size: Callable[[tuple], int]) -> Iterator[pa.RecordBatch]:
    """Record batches of about ``OUTPUT_BATCH_BYTES``, however long single rows are."""
    held, weight = [], 0
    for row in rows:
        held.append(row)
        weight += size(row) + 32
        if weight >= OUTPUT_BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, weight = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def encode_texts(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text: (id, ids), ids as packed little-endian unsigned 32-bit integers.

    A null or empty text has no ids (empty binary); a null id stays null, and
    repeated rows each give a row. Other columns are left out. No shuffle.
    """
    ranks = broadcast_file(docs.sparkSession, ranks_path)
    schema = pa.schema([("id", pa.int64()), ("ids", pa.binary())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(ranks)
        rows = ((i.as_py(), encoder.encode(t.as_py())) for b in batches for i, t in zip(b.column(0), b.column(1)))
        return in_batches(rows, schema, lambda row: len(row[1]))

    found = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].cast("string").alias("text"))
    return found.mapInArrow(encode, "id long, ids binary").withColumnRenamed("id", id_col)


def decode_ids(encoded: DataFrame, ranks_path: str, id_col: str = "doc_id") -> DataFrame:
    """Adds ``decoded``, the bytes that a row's ``ids`` stand for; null ids give null."""
    import numpy as np

    ranks = broadcast_file(encoded.sparkSession, ranks_path)
    schema = pa.schema([("id", pa.int64()), ("ids", pa.binary()), ("decoded", pa.binary())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_bytes = worker_encoder(ranks).encode_piece.token_bytes

        def rows():
            for batch in batches:
                for i, ids in zip(batch.column(0), batch.column(1)):
                    packed = ids.as_py()
                    text = None if packed is None else b"".join(map(token_bytes.__getitem__, np.frombuffer(packed, "<u4").tolist()))
                    yield i.as_py(), packed, text

        return in_batches(rows(), schema, lambda row: len(row[1] or b"") * 3)

    found = encoded.select(encoded[id_col].alias("id"), "ids")
    return found.mapInArrow(decode, "id long, ids binary, decoded binary").withColumnRenamed("id", id_col)
