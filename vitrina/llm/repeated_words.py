"""Removes passages of many words that occur anywhere else, by suffix automata.

Texts meet in segments that share an anchor. The segments of one anchor are
dealt into reference shards; a suffix automaton of each shard knows how often
every word sequence occurs in it. All segments of the anchor are streamed
through the automata, which gives at each word the occurrences of the window
that ends there. Windows of common anchors are counted by their hashes instead.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vitrina.llm.anchors import Windows, mixed, packs_of, without_repeats
from vitrina.llm.bpe import in_batches

GRAM = 8
REFERENCE_WORDS = 100_000  # in one automaton


FACTOR = 0x9E3779B97F4A7C15  # odd, so that it has an inverse among 64-bit numbers
SPACE = re.compile(rb"[\x20\x09-\x0D]")
PIECE = 1 << 18  # bytes hashed at a time, up to the next space


@lru_cache(1)
def byte_values() -> np.ndarray:
    """A random number per byte, and 0 for white space."""
    values = np.random.default_rng(3).integers(1, 1 << 64, 256, np.uint64)
    values[[9, 10, 11, 12, 13, 32]] = 0
    return values


@lru_cache(4)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The factor's powers from 0 on, and their inverses."""
    return tuple(np.cumprod(np.append(np.uint64(1), np.full(size, base, np.uint64)), dtype=np.uint64) for base in (FACTOR, pow(FACTOR, -1, 1 << 64)))


def read_words(text: bytes) -> np.ndarray:
    """Hashes of a text's words, which stand between ASCII white space; the same on every machine."""
    found, low = [np.zeros(0, np.uint64)], 0
    while low < len(text):
        gap = SPACE.search(text, low + PIECE) if low + PIECE < len(text) else None
        high = gap.end() if gap else len(text)
        values = byte_values()[np.frombuffer(text, np.uint8, high - low, low)]
        forth, back = powers(1 << max(high - low, PIECE).bit_length())
        edges = np.flatnonzero(np.diff(values != 0, prepend=False, append=False))
        with np.errstate(over="ignore"):
            sums = np.append(np.uint64(0), np.cumsum(values * forth[:len(values)], dtype=np.uint64))[edges]
            found.append(mixed((sums[1::2] - sums[::2]) * back[edges[::2]]))
        low = high
    return np.concatenate(found)


class SuffixAutomaton:
    """Every sequence in the added texts, with the number of its occurrences."""

    def __init__(self, texts: list[tuple[list[int], int]]):
        self.steps: list[dict[int, int]] = [{}]
        self.link, self.length, self.count = [-1], [0], [0]
        for words, times in texts:
            last = 0
            for word in words:
                last = self._extend(last, word)
                self.count[last] += times
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            self.count[self.link[state]] += self.count[state]

    def _extend(self, last: int, word: int) -> int:
        steps, link, length = self.steps, self.link, self.length
        known = steps[last].get(word)
        if known is not None:
            return known if length[known] == length[last] + 1 else self._split(last, word, known)
        new = self._add({}, 0, length[last] + 1)
        while last >= 0 and word not in steps[last]:
            steps[last][word] = new
            last = link[last]
        if last >= 0:
            known = steps[last][word]
            link[new] = known if length[known] == length[last] + 1 else self._split(last, word, known)
        return new

    def _split(self, last: int, word: int, known: int) -> int:
        """A state of its own for the shorter sequences of ``known``."""
        new = self._add(self.steps[known].copy(), self.link[known], self.length[last] + 1)
        self.link[known] = new
        while last >= 0 and self.steps[last].get(word) == known:
            self.steps[last][word] = new
            last = self.link[last]
        return new

    def _add(self, steps: dict[int, int], link: int, length: int) -> int:
        self.steps.append(steps)
        self.link.append(link)
        self.length.append(length)
        self.count.append(0)
        return len(self.link) - 1

    def occurrences(self, words: list[int], window: int) -> Iterator[int]:
        """For each window of the words, how often it occurs in the automaton's texts."""
        steps, link, length = self.steps, self.link, self.length
        state = matched = 0
        for at, word in enumerate(words, 1):
            while state and word not in steps[state]:
                state = link[state]
                matched = length[state]
            following = steps[state].get(word)
            if following is not None:
                state, matched = following, matched + 1
                while length[link[state]] >= window:
                    state = link[state]
                matched = min(matched, window)
            if at >= window:
                yield self.count[state] if matched == window else 0


def occurs_again(window: int, units: np.ndarray, size: np.ndarray, anchor: np.ndarray, hashes: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each word of the segments: whether the window from there also starts anywhere else."""
    first = np.cumsum(size) - size
    repeats = np.zeros(len(units), bool)
    by_anchor = np.argsort(hashes, kind="stable")
    bounds = np.flatnonzero(np.append(True, hashes[by_anchor][1:] != hashes[by_anchor][:-1])) if len(size) else np.zeros(0, int)
    for low, high in zip(bounds, np.append(bounds[1:], len(size))):
        if high - low < 2:
            continue
        places: dict[bytes, list[int]] = {}
        for row in by_anchor[low:high].tolist():
            places.setdefault(units[first[row]:first[row] + size[row]].tobytes(), []).append(row)
        texts = [(np.frombuffer(text, np.uint64).tolist(), len(rows)) for text, rows in places.items()]
        counts = [np.full(len(words) - window + 1, times if len(texts) == 1 else 0) for words, times in texts]
        if len(texts) > 1:
            ends = np.cumsum([len(words) for words, _ in texts]) // REFERENCE_WORDS
            for shard in np.unique(ends):
                automaton = SuffixAutomaton([text for text, own in zip(texts, ends) if own == shard])
                for (words, _), count in zip(texts, counts):
                    count += np.fromiter(automaton.occurrences(words, window), np.int64, len(count))
        for rows, count in zip(places.values(), counts):
            again = np.flatnonzero(count > 1)
            for row in rows if len(again) else ():
                repeats[first[row] + again] = True
    return repeats


def remove_repeated_words(docs: DataFrame, window: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, n_removed, kept): each text without the words that repeated windows cover.

    A word goes if a window of ``window`` words over it also starts anywhere
    else, in the same document or another; so all copies go. Windows are judged
    on the texts as given. Words stand between ASCII white space and are compared
    unchanged; ``kept`` joins the rest by single spaces. A null text has no
    words. Repeated rows count as copies of each other.
    """
    packs, _ = packs_of(docs, id_col, text_col)
    schema = pa.schema([("id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())])

    def keep(packs: Iterator[tuple[pa.RecordBatch, list[list[int]]]]) -> Iterator[pa.RecordBatch]:
        def kept():
            for rows, spans in packs:
                for text, i, found in zip(*rows.columns, spans):
                    words = text.as_py().split()
                    edges = [0, *found, len(words)]
                    rest = [word for a, b in zip(edges[::2], edges[1::2]) for word in words[a:b]]
                    yield i.as_py(), len(words), len(words) - len(rest), b" ".join(rest).decode()

        return in_batches(kept(), schema, lambda row: len(row[3]))

    found = without_repeats(packs, Windows(window, GRAM, read_words), lambda *segments: occurs_again(window, *segments), False, keep,
                            "id long, n_words long, n_removed long, kept string")
    return found.withColumnRenamed("id", id_col)
