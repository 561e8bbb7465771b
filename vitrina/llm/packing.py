"""Packs token sequences into training sequences of a fixed size with little padding.

The number of items of each length is all that the plan needs, and there are no
more lengths than tokens in a sequence. Patterns of a few lengths that fill a
sequence are enumerated, non-negative least squares fits how often to repeat
each one so that together they use the lengths up, the repeats are rounded, and
what is left is packed by best fit. Items of a length then take the places for
that length by their number, so no task ever sees more than its own rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrina.llm.bpe import broadcast_file, in_batches, library_encoder, read_vocabulary, worker_encoder
from vitrina.session import cut_lineage

Pattern = tuple[tuple[int, ...], int]  # lengths that share a sequence, and how many such sequences


def token_pieces(docs: DataFrame, vocabulary_path: str, capacity: int, end_id: int,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text's ids and an end id, cut into pieces of at most ``capacity`` tokens.

    Returns (id, piece, start, length, ids_crc32). Only longer documents are cut;
    their first piece is the short one. A null or empty text is its end id alone,
    repeated rows each give pieces, and other columns are left out.
    """
    vocabulary = broadcast_file(docs.sparkSession, vocabulary_path)
    schema = pa.schema([("id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(vocabulary, read_vocabulary, library_encoder)

        def rows():
            for batch in batches:
                for i, text in zip(batch.column(0), batch.column(1)):
                    key, ids = i.as_py(), memoryview(encoder.encode(text.as_py()) + end)
                    size = len(ids) // 4
                    bounds = [0, *range(size % capacity or capacity, size, capacity), size]
                    for piece, (start, stop) in enumerate(zip(bounds, bounds[1:])):
                        yield key, piece, start, stop - start, zlib.crc32(ids[4 * start:4 * stop])

        return in_batches(rows(), schema, lambda row: 40)

    found = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].cast("string").alias("text"))
    pieces = found.mapInArrow(cut, "id long, piece int, start long, length long, ids_crc32 long")
    return pieces.withColumnRenamed("id", id_col)


def pack(items: DataFrame, capacity: int, length_col: str = "length") -> DataFrame:
    """Adds ``sequence_id`` and ``offset``: each item's sequence and its place there.

    Items of one sequence follow each other without gaps from offset 0. Every
    length must be from 1 to ``capacity``; items with a null length or another
    one get null in both columns. An empty table stays empty, and columns of these
    names in ``items`` are replaced.
    """
    spark = items.sparkSession
    length = F.when(F.col(length_col).between(1, capacity), F.col(length_col)).cast("long")
    numbered = cut_lineage(items.select(
        F.struct("*").alias("row"), length.alias("length"), F.monotonically_increasing_id().alias("item"), F.spark_partition_id().alias("block")), "packing")
    by_block = numbered.where("length is not null").groupBy("block", "length").agg(F.count("*").alias("n"))
    histogram = np.zeros(capacity + 1, np.int64)
    for found in by_block.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most one row per length
        histogram[found["length"]] = found["n"]

    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    earlier = by_block.select("block", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    within = Window.partitionBy("block", "length").orderBy("item")
    ranked = numbered.withColumn("within", F.row_number().over(within) - 1).join(earlier, ["block", "length"], "left")
    ranked = ranked.select("row", "length", (F.col("earlier") + F.col("within")).alias("rank"))
    places = spark.createDataFrame(
        places_of(plan_sequences(histogram, capacity)), "size long, first long, last long, sequence long, place long")
    placed = ranked.join(F.broadcast(places), F.expr("length = size and rank between first and last"), "left")  # a few places per length
    kept = [F.col("row").getField(c).alias(c) for c in items.columns if c not in ("sequence_id", "offset")]
    return placed.select(*kept, F.expr("sequence + rank - first").alias("sequence_id"), F.col("place").alias("offset"))


def places_of(patterns: list[Pattern]) -> list[tuple[int, int, int, int, int]]:
    """(length, first item, last item, sequence of the first, offset) for each place in each pattern."""
    places, used, sequence = [], {}, 0
    for lengths, repeats in patterns:
        offset = 0
        for length in lengths:
            first = used.get(length, 0)
            used[length] = first + repeats
            places.append((int(length), first, first + repeats - 1, sequence, offset))
            offset += int(length)
        sequence += repeats
    return places


def plan_sequences(histogram: np.ndarray, capacity: int) -> list[Pattern]:
    """Patterns and repeats that use up ``histogram`` (items by length, from 0) exactly."""
    left = histogram.astype(np.int64).copy()
    planned: list[Pattern] = []

    def take(lengths: tuple[int, ...], most: int) -> None:
        sizes, times = np.unique(lengths, return_counts=True)
        repeats = min(int(most), int((left[sizes] // times).min()))
        if repeats > 0:
            left[sizes] -= repeats * times
            planned.append((lengths, repeats))

    take((capacity,), left[capacity])
    patterns = full_patterns(left, capacity)
    if len(patterns):
        repeats = fit_repeats(patterns, left)
        for k in np.argsort(-repeats, kind="stable"):
            if repeats[k] < 1:
                break
            take(tuple(int(x) for x in patterns[k] if x), int(repeats[k]))
    while len(present := np.flatnonzero(left)):  # best fit: the largest item, then what fills most of the room
        lengths, room, free = [], capacity, left.copy()
        while len(present) and room:
            at = np.searchsorted(present, room, side="right") - 1
            if at < 0:
                break
            lengths.append(int(present[at]))
            room -= lengths[-1]
            free[lengths[-1]] -= 1
            present = present[:at + 1] if free[lengths[-1]] else present[:at]
        take(tuple(lengths), int(left.max()))
    return planned


def full_patterns(histogram: np.ndarray, capacity: int, per_length: int = 48) -> np.ndarray:
    """Patterns of two to four lengths that fill a sequence, one a row, padded with 0.

    All pairs, and for each length up to ``per_length`` second and third lengths
    spread over those present.
    """
    present = np.flatnonzero(histogram)
    if not len(present):
        return np.zeros((0, 4), np.int64)
    spread = present[np.unique(np.linspace(0, len(present) - 1, per_length).astype(int))]
    singles = np.stack([present], 1)
    pairs = np.stack([a.ravel() for a in np.meshgrid(present, spread)], 1)
    triples = np.stack([a.ravel() for a in np.meshgrid(present, spread[::3], spread[::3])], 1)
    found = []
    for heads in (singles, pairs, triples):
        last = capacity - heads.sum(1)
        heads, last = heads[last > 0], last[last > 0]
        keep = histogram[last] > 0
        rows = np.concatenate([heads[keep], last[keep, None]], 1)
        found.append(np.pad(rows, ((0, 0), (0, 4 - rows.shape[1]))))
    return np.unique(-np.sort(-np.concatenate(found), 1), axis=0)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray, steps: int = 400) -> np.ndarray:
    """Non-negative least squares by accelerated projected gradients: repeats whose lengths add up to ``histogram``."""
    size = len(histogram)
    scale = 1 / np.sqrt(np.maximum(histogram, 1))  # rare lengths count as much as frequent ones
    scale[0] = 0
    goal = histogram * scale

    def use(repeats):
        return sum(np.bincount(column, repeats, size) for column in patterns.T) * scale

    def slope(gap):
        return (gap * scale)[patterns].sum(1)

    probe = np.ones(len(patterns))
    for _ in range(20):  # the largest eigenvalue bounds the step
        probe = slope(use(probe / np.linalg.norm(probe)))
    step = 1 / (1.05 * np.linalg.norm(probe))
    now = ahead = np.zeros(len(patterns))
    pace = 1.0
    for _ in range(steps):
        following = np.maximum(0, ahead - step * slope(use(ahead) - goal))
        quicker = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead = following + (pace - 1) / quicker * (following - now)
        now, pace = following, quicker
    return np.floor(now + 0.5)
