"""Removes byte strings that an earlier document holds too, by sorted contexts of anchors.

Texts meet in segments that share an anchor, the 16 bytes with the smallest hash
in a string. The bytes up to an anchor's end and those from its beginning are
two dictionaries of fixed width; sorted, each gives the order of its entries and
how much neighbours have in common. A string across an anchor is the end of a
left entry and the beginning of a right one, so equal strings fall together
without being compared byte by byte. Strings at common anchors are compared by
their hashes instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vitrina.llm.anchors import Windows, packs_of, without_repeats

GRAM = 16


def read_bytes(text: bytes) -> np.ndarray:
    return np.frombuffer(text, np.uint8)


def phrase_order(phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's place in the sorted dictionary of phrases, and how many bytes a dictionary entry shares with the one before."""
    width = phrases.shape[1]
    entries, place = np.unique(np.ascontiguousarray(phrases).view(f"V{width}").ravel(), return_inverse=True)
    entries = entries.view(np.uint8).reshape(-1, width)
    differ = entries[1:] != entries[:-1]
    return place, np.append(0, np.where(differ.any(1), differ.argmax(1), width))


def starts_earlier(length: int, units: np.ndarray, size: np.ndarray, anchor: np.ndarray, hashes: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each byte of the segments: whether the string of ``length`` bytes from there also starts in a document before its own."""
    room = length - GRAM  # bytes beside the trigger
    first = np.cumsum(size) - size
    padded = np.concatenate([np.zeros(length, np.uint8), units, np.zeros(length, np.uint8)])
    middle = first + anchor + length
    steps = np.arange(length)
    before, after = np.zeros((len(size), length), np.uint8), np.zeros((len(size), length), np.uint8)
    for low in range(0, len(size), 100_000):
        rows = slice(low, low + 100_000)
        # Bytes beyond the segment are no part of its phrases.
        before[rows] = padded[middle[rows, None] + GRAM - 1 - steps] * (steps < anchor[rows, None] + GRAM)
        after[rows] = padded[middle[rows, None] + steps] * (steps < (size - anchor)[rows, None])
    left, left_shared = phrase_order(before)
    right, right_shared = phrase_order(after)
    repeats = np.zeros(len(units), bool)
    for head in range(room + 1):  # bytes of the string before the trigger
        rows = np.flatnonzero((anchor >= head) & (size - anchor >= length - head))
        if not len(rows):
            continue
        left_class = np.cumsum(left_shared < head + GRAM)[left[rows]]
        right_class = np.cumsum(right_shared < length - head)[right[rows]]
        both = left_class.astype(np.int64) * (len(right_shared) + 1) + right_class
        by = np.lexsort((order[rows], both))
        both, rows = both[by], rows[by]
        opens = np.append(True, both[1:] != both[:-1])
        earliest = order[rows][opens][np.cumsum(opens) - 1]
        late = rows[order[rows] > earliest]
        repeats[first[late] + anchor[late] - head] = True
    return repeats


def to_characters(data: bytes, edges: list[int]) -> list[int]:
    """The edges of removed runs, moved outwards to where characters begin."""
    def inside(at: int) -> bool:
        return at < len(data) and data[at] & 0xC0 == 0x80

    moved = []
    for start, stop in zip(edges[::2], edges[1::2]):
        while inside(start):
            start -= 1
        while inside(stop):
            stop += 1
        moved += [start, stop]
    return moved


def remove_repeated_bytes(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text", carried: tuple[str, ...] = (),
                          characters: bool = False) -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept): each text without the bytes that strings from earlier documents cover.

    A byte goes if a string of ``length`` bytes over it also starts in a document
    with a smaller id. Strings are judged on the texts as given. ``kept`` holds
    the remaining bytes, ``n_spans`` counts the maximal runs removed. A null
    text is empty, a null id comes after all others, and rows with equal ids do
    not count as earlier than each other. Columns named in ``carried`` follow.
    With ``characters`` a character that a string covers in part goes whole, so
    that ``kept`` stays valid text.
    """
    packs, kinds = packs_of(docs, id_col, text_col, carried)

    def keep(packs: Iterator[tuple[pa.RecordBatch, list[list[int]]]]) -> Iterator[pa.RecordBatch]:
        for rows, spans in packs:
            sizes, gone, kept = [], [], []
            for text, found in zip(rows.column(0), spans):
                data = text.as_py()
                edges = [0, *(to_characters(data, found) if characters else found), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
                sizes.append(len(data))
                gone.append(len(data) - len(kept[-1]))
            counts = [pa.array(column, pa.int64()) for column in (sizes, gone, [len(found) // 2 for found in spans])]
            yield pa.RecordBatch.from_arrays([rows.column(1), *counts, pa.array(kept, pa.binary()), *rows.columns[2:]],
                                             names=["id", "n_bytes", "n_removed", "n_spans", "kept", *rows.schema.names[2:]])

    found = without_repeats(packs, Windows(length, GRAM, read_bytes), lambda *segments: starts_earlier(length, *segments), True, keep,
                            "id long, n_bytes long, n_removed long, n_spans long, kept binary" + kinds)
    return found.toDF(id_col, "n_bytes", "n_removed", "n_spans", "kept", *carried)
