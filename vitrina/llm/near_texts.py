"""Near-duplicate texts by the Jaccard similarity of their word shingles: a parity-sketch join.

A text's set of hashed shingles becomes a sketch of parity blocks: the range of
hashes is split into blocks, and each block is the XOR of the hashes in it. One
shingle more or less changes one block, so two sets differ in at most as many
blocks as their symmetric difference has shingles. Within a band of set sizes
the similarity bounds that difference. With more blocks than it, linked sets
agree in a block at least, and sets that agree in a block are candidates. Their
bit sketches, where each shingle flips one bit, rule most of them out, and the
texts of the rest are compared exactly.

The smallest sets of a block meet all others in it. Only where that leaves a
block in several groups do its other sets meet each other.

Shingles found in many texts, such as those of licences, would make strangers
agree. They are left out of the blocks wherever enough others remain.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.llm.anchors import by_shard, from_planes, gram_hashes, keyed, mixed, planes, ranges, squeezed, whole_text
from vitrina.llm.components import connected_components
from vitrina.llm.repeated_words import read_words
from vitrina.session import cut_lineage

SKETCH_BITS = 1024  # at least; longer sets have more
SHORT_LONGS = 8  # of 64 bits each, in the short form of a sketch that meets others inside a block
SHARD_SHINGLES = 2_500_000
CENTRES = 16  # sets of a block that meet all others in it at once
COMMON_SHARE = 0.001  # of texts that hold a common shingle
SENT_KEYS = 1_000_000  # of texts, 16 bytes each, that may go to every task instead of all texts to the keys
HELD = 2_000_000  # blocks a task keeps before it hands them on


def shingles(text: bytes, words: int) -> np.ndarray:
    """Sorted distinct hashes of each ``words`` words in a row, A-Z lower-cased; a shorter text is one shingle."""
    units = read_words(text.lower())
    if not len(units):
        return units
    with np.errstate(over="ignore"):
        found = gram_hashes(units, min(words, len(units)))
        return np.unique(found if len(units) >= words else mixed(found + np.uint64(len(units))))


@lru_cache(4)
def size_bands(percent: int) -> np.ndarray:
    """Least set size of each band; sets that can link lie in one band or in neighbours."""
    bounds = [1]
    while bounds[-1] < 1 << 40:
        bounds.append(max(bounds[-1] + 1, -(-bounds[-1] * 100 // percent)))
    return np.array(bounds)


def most_apart(band: int, percent: int) -> int:
    """The largest symmetric difference of linked sets of which the smaller lies in the band."""
    small = int(size_bands(percent)[band + 1]) - 1
    return (small + small * 100 // percent) * (100 - percent) // (100 + percent)


def first_blocks(hashes: np.ndarray, common: np.ndarray, count: int, apart: int, salt: int) -> np.ndarray:
    """Keys of ``apart`` + 1 of the sketch's ``count`` blocks, or of all that are not empty.

    Blocks of common shingles alone come last, the others in the order of their
    hashes. Equal blocks so have the same place in the order of all blocks. Two
    sets with at most ``apart`` blocks that differ then share one of these keys,
    unless both have no more blocks than that.
    """
    block = ((hashes >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)  # grows with the hash
    opens = np.flatnonzero(np.append(True, block[1:] != block[:-1]))
    chosen = np.argsort(np.logical_and.reduceat(common, opens), kind="stable")[:apart + 1]
    return mixed(np.bitwise_xor.reduceat(hashes, opens)[chosen] ^ mixed(block[opens[chosen]] + np.uint64(salt << 40)))


def sketch_keys(hashes: np.ndarray, common: np.ndarray, percent: int) -> np.ndarray:
    """Keys such that any two linked sets share one; ``common`` are sorted hashes."""
    usual = common[np.minimum(np.searchsorted(common, hashes), len(common) - 1)] == hashes if len(common) else np.zeros(len(hashes), bool)
    home = int(np.searchsorted(size_bands(percent), len(hashes), side="right")) - 1
    found = []
    with np.errstate(over="ignore"):
        for band in {home, max(home - 1, 0)}:
            apart = most_apart(band, percent)
            found.append(first_blocks(hashes, usual, 2 * apart + 8, apart, band * 2))
            if len(found[-1]) <= apart:  # two such sets may have no block in common, but have a shingle
                found.append(first_blocks(hashes, usual, 1 << 31, apart, band * 2 + 1))
    return np.concatenate(found)


def bit_sketch(hashes: np.ndarray) -> bytes:
    """The parity of the hashes at each place, with one or two places for each hash."""
    bits = max(SKETCH_BITS, 1 << len(hashes).bit_length())
    flips = np.bincount((hashes & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(flips.astype(np.uint8)).tobytes()


def short_sketch(sketch: bytes) -> list[int]:
    """The sketch folded until it has ``SHORT_LONGS`` numbers, which keeps its parities."""
    return np.bitwise_xor.reduce(np.frombuffer(sketch, np.int64).reshape(-1, SHORT_LONGS), 0).tolist()


def sketches_apart(left: list[bytes], right: list[bytes]) -> np.ndarray:
    """Places where each two sketches differ; the longer one is folded, which keeps its parities."""
    found = np.zeros(len(left), np.int64)
    sizes = np.array([[len(a), len(b)] for a, b in zip(left, right)]).reshape(-1, 2)
    for pair in np.unique(sizes, axis=0):
        rows = np.flatnonzero((sizes == pair).all(1))
        for some in np.array_split(rows, 1 + len(rows) * int(pair.max()) // (16 << 20)):
            a, b = (np.frombuffer(b"".join([side[i] for i in some]), np.uint64).reshape(len(some), -1) for side in (left, right))
            while a.shape[1] != b.shape[1]:
                a, b = sorted((a, b), key=lambda side: side.shape[1])
                b = b[:, :b.shape[1] // 2] ^ b[:, b.shape[1] // 2:]
            found[some] = np.bitwise_count(a ^ b).sum(1, dtype=np.int64)
    return found


def text_sets(rows: DataFrame, words: int) -> DataFrame:
    """(key, id, n, set, sketch, short) per text, and per task (n, set) of shingles that many of its texts hold, without a key."""
    schema = pa.schema([("key", pa.int64()), ("id", pa.int64()), ("n", pa.int64()), ("set", pa.int64()), ("sketch", pa.binary()), ("short", pa.list_(pa.int64()))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, sets = [], []
            for text, key, i in zip(*batch.columns):
                hashes = shingles(whole_text(text), words)
                own = int.from_bytes(hashlib.blake2b(hashes.tobytes(), digest_size=8).digest(), "little", signed=True) if len(hashes) else None
                sketch = bit_sketch(hashes) if len(hashes) else None
                found.append((key.as_py(), i.as_py(), len(hashes), own, sketch, sketch and short_sketch(sketch)))
                sets.append(hashes)
            held, times = np.unique(np.concatenate(sets), return_counts=True) if sets else (np.zeros(0, np.uint64), np.zeros(0, int))
            often = times >= max(8, COMMON_SHARE * len(sets))
            found += [(None, None, n, h, None, None) for n, h in zip(times[often].tolist(), held[often].view(np.int64).tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), schema.types)], schema=schema)

    return rows.select("text", "key", "id").mapInArrow(read, "key long, id long, n long, set long, sketch binary, short array<long>")


def agreeing_sets(rows: DataFrame, words: int, percent: int, common: np.ndarray, shards: int) -> DataFrame:
    """(block, a, b): pairs that share a block, without naming it, where one is among the block's ``CENTRES`` smallest; sets beyond these as ``a`` alone."""
    schema = pa.schema([("shard", pa.int32()), ("blocks", pa.binary()), ("sets", pa.binary()), ("sizes", pa.binary())])
    shared = rows.sparkSession.sparkContext.broadcast(common)  # at most a thousand times the shingles of a mean text

    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        seen: set[int] = set()

        def hand_on():
            keys, sets = (np.concatenate(column) for column in zip(*held))
            held.clear()
            for shard, own in by_shard(keys, shards):
                change = np.flatnonzero(np.append(True, sets[own][1:] != sets[own][:-1]))
                fields = [shard], [planes(keys[own] >> np.uint64(16), 6)], [sets[own][change].tobytes()], [planes(np.diff(np.append(change, len(own))), 3)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(fields, schema.types)], schema=schema)

        for batch in batches:
            for text in batch.column(0):
                hashes = shingles(whole_text(text), words)
                own = int.from_bytes(hashlib.blake2b(hashes.tobytes(), digest_size=8).digest(), "little", signed=True)
                if not len(hashes) or own in seen:  # copies within a task count once
                    continue
                seen.add(own)
                keys = sketch_keys(hashes, shared.value, percent)
                held.append((keys, np.full(len(keys), own, np.int64)))
                if sum(len(k) for k, _ in held[-1:]) and len(held) % 512 == 0 and sum(len(k) for k, _ in held) >= HELD:
                    yield from hand_on()
        if held:
            yield from hand_on()

    def meet(table: pa.Table) -> pa.Table:
        told = table.to_pylist()
        keys = np.concatenate([from_planes(row["blocks"], 6) for row in told])
        sets = np.concatenate([np.repeat(np.frombuffer(row["sets"], np.int64), from_planes(row["sizes"], 3).astype(np.int64)) for row in told])
        order = np.lexsort((sets, keys))
        keys, sets = keys[order], sets[order]
        opens = np.append(True, keys[1:] != keys[:-1])
        new = opens | np.append(True, sets[1:] != sets[:-1])
        keys, sets, opens = keys[new], sets[new], np.flatnonzero(opens[new])
        sizes = np.diff(np.append(opens, len(keys)))
        with np.errstate(over="ignore"):
            alike = np.add.reduceat(mixed(sets.view(np.uint64)), opens)
        chosen = np.unique(alike, return_index=True)[1]  # blocks with the same sets tell the same
        opens, sizes = opens[chosen], sizes[chosen]
        names, places = np.unique(sets, return_inverse=True)
        found = [np.zeros(0, np.int64)]
        for centre in range(CENTRES):
            opens, sizes = opens[sizes > 1], sizes[sizes > 1] - 1
            opens += 1
            found.append(np.unique(places[ranges(opens, sizes)] * len(names) + np.repeat(places[opens - 1], sizes)))
        left, right = np.divmod(np.unique(np.concatenate(found)), len(names))
        opens, sizes = opens[sizes > 1], sizes[sizes > 1]
        at = ranges(opens, sizes)
        no_block, no_set = pa.nulls(len(left), pa.int64()), pa.nulls(len(at), pa.int64())
        pairs = pa.table({"block": no_block, "a": names[left], "b": names[right]})
        return pa.concat_tables([pairs, pa.table({"block": np.repeat(keys[opens].view(np.int64), sizes), "a": sets[at], "b": no_set})])

    return rows.select("text").mapInArrow(tell, "shard int, blocks binary, sets binary, sizes binary").groupBy("shard").applyInArrow(meet, "block long, a long, b long")


def may_link(left: str, right: str, percent: int) -> Column:
    """Whether two sets can be similar enough by their sizes and short sketches, fields of ``left`` and ``right``."""
    apart = " + ".join(f"bit_count({left}.short[{i}] ^ {right}.short[{i}])" for i in range(SHORT_LONGS))
    return F.expr(f"100 * ({left}.n + {right}.n - ({apart})) >= {percent} * ({left}.n + {right}.n + ({apart}))")


def linked(pairs: DataFrame, sets: DataFrame, rows: DataFrame, words: int, percent: int) -> DataFrame:
    """The (a, b) pairs whose sets are similar enough: first by bit sketches, then by their shingles."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, n, m = (batch.column(i).to_numpy() for i in range(4))
            apart = sketches_apart(batch.column(4).to_pylist(), batch.column(5).to_pylist())
            # Sets of n and m that are d apart at least have a similarity of (n + m - d) / (n + m + d) at most.
            keep = 100 * (n + m - apart) >= percent * (n + m + apart)
            yield pa.RecordBatch.from_arrays([pa.array(a[keep]), pa.array(b[keep])], schema=schema)

    def same(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep, last, left = [], None, None
            for a, b, x, y in zip(*(column.to_pylist() if i < 2 else column for i, column in enumerate(batch.columns))):
                if b != last:
                    last, left = b, shingles(whole_text(y), words)
                right = shingles(whole_text(x), words)
                both = len(np.intersect1d(left, right, assume_unique=True))
                keep.append(100 * both >= percent * (len(left) + len(right) - both))
            yield pa.RecordBatch.from_arrays([batch.column(i).filter(pa.array(keep, pa.bool_())) for i in (0, 1)], schema=schema)

    def of(table: DataFrame, side: str, *columns: str) -> DataFrame:
        return table.select(F.col("set").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in columns])

    sketched = pairs.join(of(sets, "a", "n", "sketch"), "a").join(of(sets, "b", "n", "sketch"), "b").select("a", "b", "n_a", "n_b", "sketch_a", "sketch_b")
    likely = cut_lineage(sketched.mapInArrow(near, "a long, b long"), "likely")
    asked = likely.select(F.col("a").alias("set")).union(likely.select("b")).distinct().join(sets.select("set", "key"), "set")
    asked = cut_lineage(asked, "asked")
    sent = F.broadcast(asked) if asked.count() <= SENT_KEYS else asked
    texts = squeezed(rows.join(sent, "key").select("text", "set")).groupBy("set").agg(F.first("text").alias("text"))
    read = likely.join(of(texts, "a", "text"), "a").join(of(texts, "b", "text"), "b").select("a", "b", "text_a", "text_b")
    return cut_lineage(read.mapInArrow(same, "a long, b long"), "links")


def blocks_apart(members: DataFrame, reached: DataFrame) -> DataFrame:
    """(block, node, component) of the blocks whose sets are in more than one component."""
    placed = members.join(reached, "node", "left").select("block", "node", F.coalesce("component", "node").alias("component"))
    split = placed.groupBy("block").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return placed.join(split.select("block"), "block")


def near_texts(docs: DataFrame, percent: int = 75, words: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id) for each row.

    Two texts link when their sets of distinct shingles, ``words`` words in a
    row, have a Jaccard similarity of ``percent`` per cent or more; a text with
    fewer words is one shingle. ``component_id`` is the smallest id that links
    reach, the row's own included. Words stand between ASCII white space and are
    compared with A-Z lower-cased. Null texts and texts without words link with
    nothing; equal texts always link. A null id is never a component's id unless
    all its rows lack one.

    All pairs that share a block are settled: first each set against the
    smallest ones of the block, then every pair that the links so far leave apart.
    """
    rows = keyed(docs, id_col, text_col)
    read = cut_lineage(text_sets(rows, words), "sets")
    own = read.where("key is not null")
    total, count = own.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    often = read.where("key is null").groupBy("set").agg(F.sum("n").alias("n")).where(F.col("n") >= COMMON_SHARE * count)
    common = np.array(sorted(row["set"] for row in often.select("set").collect()), np.int64).view(np.uint64)
    met = cut_lineage(agreeing_sets(rows, words, percent, common, 1 + total // SHARD_SHINGLES), "candidates")

    sets = cut_lineage(own.where("set is not null").groupBy("set").agg(F.min("key").alias("key"), F.first("n").alias("n"), F.first("sketch").alias("sketch"), F.first("short").alias("short")), "sets")
    brief = sets.select("set", F.struct("n", "short").alias("sketch"))
    pairs = met.where("b is not null").select("a", "b").distinct()
    pairs = pairs.join(brief.toDF("a", "left"), "a").join(brief.toDF("b", "right"), "b").where(may_link("left", "right", percent))
    links = linked(pairs.select("a", "b"), sets, rows, words, percent)
    reached = cut_lineage(connected_components(links), "components")

    members = met.where("b is null").select("block", F.col("a").alias("node"))
    told = cut_lineage(blocks_apart(members, reached).join(sets.select(F.col("set").alias("node"), "n", "short"), "node"), "apart")
    rest = told.alias("l").join(told.alias("r"), F.expr("l.block = r.block and l.component < r.component") & may_link("l", "r", percent))
    more = linked(rest.select(F.col("l.node").alias("a"), F.col("r.node").alias("b")).distinct(), sets, rows, words, percent)
    joined = reached.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more)
    reached = cut_lineage(connected_components(joined), "components")

    grouped = own.join(reached.withColumnRenamed("node", "set"), "set", "left").withColumn("group", F.coalesce("component", "set"))
    least = grouped.where("group is not null").groupBy("group").agg(F.min("id").alias("component_id"))
    found = grouped.join(least, "group", "left")
    return found.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))
