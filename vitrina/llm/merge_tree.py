"""BPE by a tokenizer description's own merge list, with a segment tree over the pairs of a piece.

Each leaf of the tree holds the rank of one pair of neighbouring symbols and
its place; each inner node holds the smallest of its children. The root is then
the leftmost pair of lowest rank, which is what the merge list wants joined
next. Joining it changes three leaves at most: its own, the one to its left and
that of the symbol it swallows. A piece of n symbols is merged in n log n steps,
so a text without any white space costs no more per byte than others.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vitrina.llm.bpe import OUTPUT_BATCH_BYTES, broadcast_file, read_vocabulary, split_text

PLACE_BITS = 40
PLACE = (1 << PLACE_BITS) - 1
NOTHING = 1 << 62  # above every rank: a pair that no merge joins
FANOUT = 16


class MergeTree:
    """Encodes the bytes of one piece by merging pairs in the order of the merge list."""

    def __init__(self, vocabulary: dict[bytes, int], merges: list[tuple[bytes, bytes]]):
        self.byte_ids = [vocabulary.get(bytes([b]), -1) for b in range(256)]
        self.ranks = {(vocabulary[a], vocabulary[b]): rank << PLACE_BITS for rank, (a, b) in enumerate(merges)}
        self.joined = [vocabulary[a + b] for a, b in merges]

    def __call__(self, piece: bytes) -> list[int]:
        ids = list(map(self.byte_ids.__getitem__, piece))
        count = len(ids)
        rank_of, joined = self.ranks.get, self.joined
        leaves = [rank_of(pair, NOTHING) + at for at, pair in enumerate(zip(ids, ids[1:]))]
        levels = [leaves]
        while len(levels) == 1 or len(levels[-1]) > 1:
            below = levels[-1]
            levels.append([min(below[i:i + FANOUT]) for i in range(0, len(below), FANOUT)] or [NOTHING])
        steps, root = list(zip(levels, levels[1:])), levels[-1]

        following, before = list(range(1, count + 1)), list(range(-1, count - 1))
        while (best := root[0]) < NOTHING:
            at = best & PLACE
            swallowed = following[at]
            after = following[at] = following[swallowed]
            merged = ids[at] = joined[best >> PLACE_BITS]
            ids[swallowed] = None
            changed = [at]
            if after < count:
                before[after] = at
                leaves[at] = rank_of((merged, ids[after]), NOTHING) + at
                leaves[swallowed] = NOTHING
                changed.append(swallowed)
            else:
                leaves[at] = NOTHING
            if at:
                left = before[at]
                leaves[left] = rank_of((ids[left], merged), NOTHING) + left
                changed.append(left)
            done = -1
            for place in changed:
                node = place // FANOUT
                if node == done:
                    continue
                done = node
                for below, above in steps:  # up to the first node that stays as it was
                    value = min(below[node * FANOUT:(node + 1) * FANOUT])
                    if above[node] == value:
                        break
                    above[node] = value
                    node //= FANOUT
        return [i for i in ids if i is not None]


class MergedPieces(dict):
    """Packed ids of the pieces met before, for pieces short enough to come up again."""

    MOST = 600_000
    LONGEST = 64

    def __init__(self, tree: MergeTree):
        self.tree = tree

    def __missing__(self, piece: str) -> bytes:
        packed = array("I", self.tree(piece.encode())).tobytes()
        if len(piece) <= self.LONGEST:
            if len(self) >= self.MOST:
                self.clear()
            self[piece] = packed
        return packed


class DescribedTokenizer:
    """Whole texts to ids and back, by a tokenizer description in JSON.

    The description must be a byte-level BPE without normaliser, prefix space or
    post-processing. Its added tokens are found in the text first, the longest
    one where several begin; what lies between them is split and merged.
    """

    def __init__(self, content: bytes):
        described = json.loads(content)
        steps, added = described.get("pre_tokenizer") or {}, described.get("added_tokens") or []
        if (described["model"].get("type") != "BPE" or steps.get("type") != "ByteLevel" or steps.get("add_prefix_space")
                or described.get("normalizer") or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added)):
            raise ValueError("only plain byte-level BPE descriptions can be read")
        vocabulary = read_vocabulary(content)
        by_name = {i: token for token, i in vocabulary.items()}
        named = described["model"]["vocab"]
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in described["model"]["merges"]]
        tree = MergeTree(vocabulary, [(by_name[named[a]], by_name[named[b]]) for a, b in pairs])
        self.pieces = MergedPieces(tree)
        self.added = {t["content"]: t["id"].to_bytes(4, "little") for t in added}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.added_pattern = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if added else None
        token_bytes = by_name | {t["id"]: t["content"].encode() for t in added}
        self.token_bytes = np.full(max(token_bytes, default=-1) + 1, None, object)
        self.token_bytes[list(token_bytes)] = list(token_bytes.values())

    def encode(self, text: str | None) -> bytes:
        """The ids as packed little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        parts = self.added_pattern.split(text) if self.added_pattern else [text]  # every other part is an added token
        pieces = self.pieces.__getitem__
        return b"".join(self.added[part] if n % 2 else b"".join(map(pieces, split_text(part))) for n, part in enumerate(parts))

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(self.token_bytes[ids]).decode(errors="replace")


_TOKENIZERS: dict[int, DescribedTokenizer] = {}


def worker_tokenizer(description) -> DescribedTokenizer:
    """This Python worker's tokenizer for a broadcast description, made at its first use."""
    key = hash(description.value)
    if key not in _TOKENIZERS:
        _TOKENIZERS.clear()
        _TOKENIZERS[key] = DescribedTokenizer(description.value)
    return _TOKENIZERS[key]


def encode_by_merges(docs: DataFrame, description_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text: (id, ids array<int>).

    The ids are those of the tokenizers library for the same description without
    special tokens around the text; an added token that the text spells out gets
    its own id. A null or empty text has no ids (empty array), a null id stays
    null, repeated rows each give a row, and other columns are left out. No
    shuffle.
    """
    description = broadcast_file(docs.sparkSession, description_path)
    kind = pa.list_(pa.int32())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = worker_tokenizer(description)

        def held(keys: list, packed: list[bytes]) -> pa.RecordBatch:
            offsets = np.concatenate([[0], np.cumsum([len(ids) // 4 for ids in packed])]).astype(np.int32)
            values = pa.array(np.frombuffer(b"".join(packed), "<i4"))
            return pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.ListArray.from_arrays(offsets, values).cast(kind)], ["id", "ids"])

        keys, packed, weight = [], [], 0
        for batch in batches:
            for key, text in zip(batch.column(0), batch.column(1)):
                keys.append(key.as_py())
                packed.append(tokenizer.encode(text.as_py()))
                weight += len(packed[-1]) + 16
                if weight >= OUTPUT_BATCH_BYTES:
                    yield held(keys, packed)
                    keys, packed, weight = [], [], 0
        if keys:
            yield held(keys, packed)

    found = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].cast("string").alias("text"))
    return found.mapInArrow(encode, "id long, ids array<int>").withColumnRenamed("id", id_col)


def decode_by_vocabulary(encoded: DataFrame, description_path: str, id_col: str = "doc_id") -> DataFrame:
    """Adds ``decoded``, the text that a row's ``ids`` stand for, added tokens included; null ids give null.

    Bytes that are no valid UTF-8 together become U+FFFD.
    """
    description = broadcast_file(encoded.sparkSession, description_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = worker_tokenizer(description)
        for batch in batches:
            start = 0
            while start < len(batch):  # in slices, so that the texts of one batch never add up to much
                stop, weight = start, 0
                texts = []
                while stop < len(batch) and weight < OUTPUT_BATCH_BYTES:
                    ids = batch.column(1)[stop]
                    texts.append(tokenizer.decode(ids.values.to_numpy()) if ids.is_valid else None)
                    weight += len(texts[-1] or "") + 16
                    stop += 1
                part = batch.slice(start, stop - start)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string())], ["id", "ids", "decoded"])
                start = stop

    found = encoded.select(encoded[id_col].alias("id"), "ids")
    return found.mapInArrow(decode, "id long, ids array<int>, decoded string").withColumnRenamed("id", id_col)
