"""Brings equal windows of many texts together without comparing texts.

A text is a row of units, bytes or hashed words. Of the short grams in a window
of units, the one with the smallest rolling hash is the window's anchor. Equal
windows have equal anchors, and neighbouring windows mostly share theirs, so a
text falls into short segments of windows, one per anchor. Segments whose anchor
occurs once in the whole corpus hold no repeated window. Of the others, those
with one anchor meet in one task, unless the anchor is common: then each of its
windows goes its own way by a hash of its content.

Texts are kept in packs of some megabytes. A pack tells each anchor and each
window of a common anchor once, however many of its texts hold it, so what is
found everywhere costs a task one entry per pack.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.session import cut_lineage

SLICE = 1 << 19  # units hashed or compared at a time
PACK_BYTES = 4 << 20  # of text
MANY = 4096  # segments of one anchor that may meet in a task
SEGMENTS, WINDOWS, PLACES = range(3)  # what a pack tells a shard
SHARD_BYTES = 24 << 20  # of text per shard
ODD = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Windows:
    """What repeats: windows of ``length`` units, anchored by grams of ``gram`` units, in what ``read`` makes of a text."""

    length: int
    gram: int
    read: Callable[[bytes], np.ndarray]


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * ODD
    return values ^ (values >> np.uint64(29))


def gram_hashes(units: np.ndarray, gram: int) -> np.ndarray:
    """A hash of each ``gram`` units in a row, by joining hashes of half the length."""
    found, length = mixed(units.astype(np.uint64) + np.uint64(1)), 1
    factor = ODD
    while length < gram:
        step = min(length, gram - length)
        found = found[:len(found) - step] * factor + found[step:]
        length, factor = length + step, factor * factor + np.uint64(2)
    return mixed(found)


def segments(units: np.ndarray, sizes: np.ndarray, windows: Windows) -> tuple[np.ndarray, ...]:
    """(text, first window, number of windows, anchor, anchor's hash) of each segment; ``units`` holds texts of ``sizes`` in a row."""
    length, gram, choice = windows.length, windows.gram, windows.length - windows.gram + 1
    ends = np.cumsum(sizes)
    starts = ends - sizes
    found = []
    with np.errstate(over="ignore"):
        for low in range(0, max(len(units) - length + 1, 0), SLICE):
            part = units[low:low + SLICE + length - 1]
            least = gram_hashes(part, gram)
            at = np.arange(len(least), dtype=np.int32)
            hashes, span = least, 1
            while span < choice:
                step = min(span, choice - span)
                later = least[step:] < least[:len(least) - step]
                at = np.where(later, at[step:], at[:len(at) - step])
                least = np.minimum(least[step:], least[:len(least) - step])
                span += step
            count = len(at)  # one for each window
            inside = slice(np.searchsorted(starts, low), np.searchsorted(starts, low + count))
            closed = ends - length + 1
            closed = closed[(closed > low) & (closed < low + count)]
            breaks = np.unique(np.concatenate([[0], np.flatnonzero(at[1:] != at[:-1]) + 1, starts[inside] - low, closed - low]))
            breaks = breaks[breaks < count]
            text = np.searchsorted(ends, breaks + low, side="right")
            fits = breaks + low + length <= ends[text]
            runs = np.diff(np.append(breaks, count))[fits]
            breaks, text = breaks[fits], text[fits]
            found.append((text, breaks + low - starts[text], runs, at[breaks].astype(np.int64) + low - starts[text], hashes[at[breaks]]))
    if not found:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.int64, np.uint64))
    return tuple(np.concatenate(column) for column in zip(*found))


def planes(values: np.ndarray, width: int) -> bytes:
    """Whole numbers as all their lowest bytes, then all their second ones, and so on, which compress well."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T).tobytes()


def from_planes(data: bytes, width: int) -> np.ndarray:
    found = np.zeros((len(data) // width, 8), np.uint8)
    found[:, :width] = np.frombuffer(data, np.uint8).reshape(width, -1).T
    return found.view("<u8").ravel()


def by_shard(hashes: np.ndarray, shards: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard that has rows, and these rows in order."""
    shard = (mixed(hashes) & np.uint64(0xFFFFFFFF)) % np.uint64(shards)
    order = np.argsort(shard, kind="stable")
    opens = np.flatnonzero(np.append(True, np.diff(shard[order]) != 0)) if len(order) else []
    for rows in np.split(order, opens[1:]) if len(order) else ():
        yield int(shard[rows[0]]), rows


def squeezed(docs: DataFrame) -> DataFrame:
    """The same rows with their texts, the first column, compressed for a shuffle."""
    def squeeze(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        compress = zstandard.ZstdCompressor(level=3, write_content_size=True).compress
        for batch in batches:
            texts = pa.array([compress(text.as_py().encode()) for text in batch.column(0)], pa.binary())
            yield pa.RecordBatch.from_arrays([texts, *batch.columns[1:]], names=batch.schema.names)

    kinds = ", ".join(f"{name} {kind}" for name, kind in docs.dtypes[1:])
    return docs.mapInArrow(squeeze, f"text binary, {kinds}")


def whole_text(value: pa.Scalar) -> bytes:
    """A text's bytes, compressed or not."""
    import zstandard

    found = value.as_py() or b""
    return found.encode() if isinstance(found, str) else found and zstandard.decompress(found)


def packed_units(units: np.ndarray) -> bytes:
    """Bytes as they are; wider units as their dictionary and each one's place there."""
    if units.itemsize == 1:
        return units.tobytes()
    entries, places = np.unique(units, return_inverse=True)
    return len(entries).to_bytes(8, "little") + entries.astype(np.uint64).tobytes() + planes(places, 4)


def unpacked_units(data: bytes, kind: np.dtype) -> np.ndarray:
    if kind.itemsize == 1:
        return np.frombuffer(data, kind)
    ends = 8 + 8 * int.from_bytes(data[:8], "little")
    return np.frombuffer(data[8:ends], np.uint64).astype(kind)[from_planes(data[ends:], 4)]


def keyed(docs: DataFrame, id_col: str, text_col: str, carried: tuple[str, ...] = ()) -> DataFrame:
    """(text, key, id, carried columns): ``key`` tells rows apart by id and text, so that rows with equal ids keep their own texts."""
    named = docs.select(F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"), F.col(id_col).cast("long").alias("id"),
                        *[F.col(c).alias(f"carried{i}") for i, c in enumerate(carried)])
    return named.select("text", F.xxhash64("id", F.col("id").isNull(), "text").alias("key"), "id", *named.columns[2:])


def packs_of(docs: DataFrame, id_col: str, text_col: str, carried: tuple[str, ...] = ()) -> tuple[DataFrame, str]:
    """(pack, size, rows), written once, and the types of the carried columns.

    ``rows`` holds rows of (text, id, carried columns) as one compressed record
    batch, ``size`` the bytes of their texts.
    """
    named = docs.select(F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary").alias("text"), F.col(id_col).cast("long").alias("id"),
                        *[F.col(c).alias(f"carried{i}") for i, c in enumerate(carried)])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=3))
        for batch in batches:
            sizes = pc.binary_length(batch.column(0)).to_numpy().astype(np.int64)
            part = (np.cumsum(sizes) - sizes) // PACK_BYTES
            for rows in np.split(np.arange(len(part)), np.flatnonzero(np.diff(part)) + 1) if len(part) else ():
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                    writer.write_batch(batch.slice(rows[0], len(rows)))
                yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([int(sizes[rows].sum())]), pa.array([sink.getvalue().to_pybytes()], pa.binary())],
                                                 names=["pack", "size", "rows"])
                number += 1

    return cut_lineage(named.mapInArrow(pack, "pack long, size long, rows binary"), "packs"), "".join(f", {name} {kind}" for name, kind in named.dtypes[2:])


def unpacked(data: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(data).read_next_batch()


def units_of(texts: pa.Array, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """The units of texts in a row, and how many each has."""
    found = [windows.read(text.as_py()) for text in texts]
    return np.concatenate(found), np.array([len(units) for units in found])


def window_hashes(units: np.ndarray, first: np.ndarray, runs: np.ndarray, length: int) -> np.ndarray:
    """128 bits, in two rows, for each window of segments that begin at ``first`` and have ``runs`` windows."""
    size = runs + length - 1
    found = []
    with np.errstate(over="ignore"):
        for rows in np.split(np.arange(len(first)), np.flatnonzero(np.diff(np.cumsum(size) // SLICE)) + 1):
            own = units[ranges(first[rows], size[rows])].astype(np.uint64)
            at = ranges(np.cumsum(size[rows]) - size[rows], runs[rows])
            found.append(np.stack([gram_hashes(own, length)[at], gram_hashes(mixed(own + ODD), length)[at]]))
    return np.concatenate(found, 1)


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different ones of some 128-bit hashes in order, and each one's place among them."""
    by = np.lexsort(hashes[::-1])
    opens = np.append(True, (hashes[:, by[1:]] != hashes[:, by[:-1]]).any(0))
    place = np.empty(len(by), np.int64)
    place[by] = np.cumsum(opens) - 1
    return hashes[:, by[opens]], place


def least_of(values: np.ndarray, group: np.ndarray) -> np.ndarray:
    """The smallest value of each group."""
    found = np.full(group.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(found, group, values)
    return found


def document_order(rows: pa.RecordBatch) -> np.ndarray:
    """Ids, with those that are null after all others."""
    return pc.fill_null(rows.column(1), np.iinfo(np.int64).max).to_numpy()


def anchor_levels(packs: DataFrame, windows: Windows, shards: int) -> DataFrame:
    """(pack, levels): for the different anchors of a pack, by shard, 0 if one occurs once in the corpus, 2 if more than ``MANY`` times, else 1."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pack, rows in zip(*batch.columns):
                anchors, times = np.unique(segments(*units_of(unpacked(rows.as_py()).column(0), windows), windows)[-1], return_counts=True)
                told = [(shard, pack.as_py(), planes(anchors[own] >> np.uint64(24), 5), planes(np.minimum(times[own], (1 << 24) - 1), 3)) for shard, own in by_shard(anchors, shards)]
                if told:
                    kinds = pa.int32(), pa.int64(), pa.binary(), pa.binary()
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*told), kinds)], names=["shard", "pack", "anchors", "times"])

    def answer(table: pa.Table) -> pa.Table:
        anchors = [from_planes(a.as_py(), 5) for a in table["anchors"]]
        times = np.concatenate([from_planes(t.as_py(), 3) for t in table["times"]])
        _, group = np.unique(np.concatenate(anchors), return_inverse=True)
        total = np.bincount(group, times)[group]
        levels = (total > 1).astype(np.uint8) + (total > MANY)
        parts = np.split(levels, np.cumsum([len(a) for a in anchors])[:-1])
        return pa.table({"pack": table["pack"], "shard": table["shard"], "level": pa.array([part.tobytes() for part in parts], pa.binary())})

    asked = packs.select("pack", "rows").mapInArrow(ask, "shard int, pack long, anchors binary, times binary")
    found = asked.groupBy("shard").applyInArrow(answer, "pack long, shard int, level binary")
    return found.groupBy("pack").agg(F.collect_list(F.struct("shard", "level")).alias("levels"))


def without_repeats(packs: DataFrame, windows: Windows, judge: Callable[..., np.ndarray], earlier: bool, keep: Callable[[Iterator], Iterator[pa.RecordBatch]], kinds: str) -> DataFrame:
    """What ``keep`` makes of the packs' rows and the spans that repeated windows cover, as ``covered`` gives them.

    A window repeats if it also starts anywhere else or, with ``earlier``, in a
    document before its own. ``judge`` gets all segments of some anchors that are
    not common (their units in a row, size, anchor, anchor's hash, document
    order) and returns, unit by unit, if a window that starts there repeats.
    """
    shards = 1 + (packs.agg(F.sum("size")).first()[0] or 0) // SHARD_BYTES
    schema = pa.schema([("shard", pa.int32()), ("kind", pa.int32()), ("pack", pa.int64()), ("texts", pa.binary()), ("facts", pa.binary()), ("units", pa.binary())])
    wide = windows.read(b"x").dtype

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pack, data, levels in zip(*batch.columns):
                told = [(shard, kind, pack.as_py(), *parts) for shard, kind, *parts in tell(pack.as_py(), unpacked(data.as_py()), levels.as_py())]
                if told:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*told), schema.types)], schema=schema)

    def tell(pack: int, rows: pa.RecordBatch, levels: list[dict]) -> Iterator[tuple]:
        import zstandard

        squeeze = zstandard.ZstdCompressor(level=3).compress
        units, sizes = units_of(rows.column(0), windows)
        text, start, runs, anchor, hashes = segments(units, sizes, windows)
        anchors, place = np.unique(hashes, return_inverse=True)
        known, level = {found["shard"]: found["level"] for found in levels}, np.zeros(len(anchors), np.uint8)
        for shard, own in by_shard(anchors, shards):
            level[own] = np.frombuffer(known[shard], np.uint8)
        level, order = level[place], document_order(rows)
        first = (np.cumsum(sizes) - sizes)[text] + start
        chosen = np.flatnonzero(level == 1)
        for shard, own in by_shard(hashes[chosen], shards):
            own = chosen[own]
            size = runs[own] + windows.length - 1
            texts, place = np.unique(text[own], return_inverse=True)
            facts = planes(place, 4), planes(start[own], 4), planes(size, 2), planes(anchor[own] - start[own], 2), planes(hashes[own], 6)
            yield shard, SEGMENTS, np.stack([texts, order[texts]]).tobytes(), squeeze(b"".join(facts)), squeeze(packed_units(units[ranges(first[own], size)]))
        common = np.flatnonzero(level == 2)
        if len(common):
            found, place = distinct(window_hashes(units, first[common], runs[common], windows.length))
            least = least_of(np.repeat(order[text[common]], runs[common]), place)
            for shard, own in by_shard(found[0], shards):
                yield shard, WINDOWS, found[:, own].tobytes(), least[own].tobytes() if earlier else b"", b""
            yield pack % shards, PLACES, np.stack([text[common], start[common], runs[common]]).astype(np.int32).tobytes(), b"", b""

    def compare(table: pa.Table) -> pa.Table:
        told = {kind: table.filter(pc.equal(table["kind"], kind)).to_pylist() for kind in (SEGMENTS, WINDOWS, PLACES)}
        found = [(row["pack"], PLACES, row["shard"], row["texts"]) for row in told[PLACES]]
        if told[SEGMENTS]:
            found += [(pack, SEGMENTS, 0, spans) for pack, spans in compare_segments(told[SEGMENTS])]
        if told[WINDOWS]:
            hashes = [np.frombuffer(row["texts"], np.uint64).reshape(2, -1) for row in told[WINDOWS]]
            _, place = distinct(np.concatenate(hashes, 1))
            if earlier:
                order = np.concatenate([np.frombuffer(row["facts"], np.int64) for row in told[WINDOWS]])
                again = order > least_of(order, place)[place]
            else:
                again = np.bincount(place)[place] > 1
            parts = np.split(again, np.cumsum([h.shape[1] for h in hashes])[:-1])
            found += [(row["pack"], WINDOWS, row["shard"], part.tobytes()) for row, part in zip(told[WINDOWS], parts)]
        columns = zip(*found) if found else ((),) * 4
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32(), pa.binary()))], names=["pack", "kind", "shard", "answer"])

    def compare_segments(told: list[dict]) -> Iterator[tuple[int, bytes]]:
        """(pack, spans) with (text, first and next unit) of each span."""
        import zstandard

        open_up = zstandard.ZstdDecompressor().decompress
        facts, units = [], []
        for row in told:
            data, texts = open_up(row["facts"]), np.frombuffer(row["texts"], np.int64).reshape(2, -1)
            bounds = np.cumsum([0, 4, 4, 2, 2, 6]) * (len(data) // 18)
            place, *rest = (from_planes(data[a:b], (b - a) * 18 // len(data)).astype(np.int64) for a, b in zip(bounds, bounds[1:]))
            facts.append(np.stack([np.full(len(place), row["pack"]), *texts[:, place], *rest]))
            units.append(unpacked_units(open_up(row["units"]), wide))
        pack, text, order, start, size, anchor, hashes = np.concatenate(facts, 1)
        units, first = np.concatenate(units), np.cumsum(size) - size
        repeats = np.zeros(len(units), bool)
        for rows in whole_anchors(hashes, size):
            own = ranges(first[rows], size[rows])
            repeats[own] = judge(units[own], size[rows], anchor[rows], hashes[rows], order[rows])
        at = np.flatnonzero(repeats)
        if not len(at):
            return
        segment = np.searchsorted(first, at, side="right") - 1
        opens = np.append(True, (at[1:] != at[:-1] + 1) | (segment[1:] != segment[:-1]))
        closes = np.append(opens[1:], True)
        low = start[segment[opens]] + at[opens] - first[segment[opens]]
        high = start[segment[closes]] + at[closes] - first[segment[closes]] + windows.length
        pack, text = pack[segment[opens]], text[segment[opens]]
        by = np.argsort(pack, kind="stable")
        for own in np.split(by, np.flatnonzero(np.diff(pack[by])) + 1):
            yield int(pack[own[0]]), np.stack([text[own], low[own], high[own]]).astype(np.int32).tobytes()

    asked = packs.join(anchor_levels(packs, windows, shards), "pack").select("pack", "rows", "levels")
    told = asked.mapInArrow(cut, "shard int, kind int, pack long, texts binary, facts binary, units binary")
    found = told.groupBy("shard").applyInArrow(compare, "pack long, kind int, shard int, answer binary")
    found = found.groupBy("pack").agg(F.collect_list(F.struct("kind", "shard", "answer")).alias("found"))
    return packs.join(found, "pack", "left").select("rows", "found").mapInArrow(lambda batches: keep(covered(batches, windows, earlier, shards)), kinds)


def whole_anchors(hashes: np.ndarray, size: np.ndarray) -> list[np.ndarray]:
    """Segments in groups of about ``SLICE`` units; those of one anchor stay together, as only they can be equal."""
    by = np.argsort(hashes, kind="stable")
    opens = np.flatnonzero(np.append(True, hashes[by][1:] != hashes[by][:-1]))
    group = (np.cumsum(size[by]) - size[by])[opens] // SLICE
    return np.split(by, opens[1:][group[1:] != group[:-1]])


def covered(batches: Iterator[pa.RecordBatch], windows: Windows, earlier: bool, shards: int) -> Iterator[tuple[pa.RecordBatch, list[list[int]]]]:
    """The rows of each pack, and for each text the first and next unit of every maximal run that repeated windows cover, in a row."""
    for batch in batches:
        for data, found in zip(*batch.columns):
            rows, answers = unpacked(data.as_py()), found.as_py() or []
            spans = [np.frombuffer(a["answer"], np.int32).reshape(3, -1).astype(np.int64) for a in answers if a["kind"] == SEGMENTS]
            for places in (a["answer"] for a in answers if a["kind"] == PLACES):
                known = {a["shard"]: a["answer"] for a in answers if a["kind"] == WINDOWS}
                spans.append(common_spans(rows, np.frombuffer(places, np.int32).reshape(3, -1).astype(np.int64), known, windows, earlier, shards))
            text, edges = joined_spans(np.concatenate(spans, 1) if spans else np.zeros((3, 0), np.int64))
            bounds = np.searchsorted(text, np.arange(len(rows) + 1)) * 2
            yield rows, [edges[a:b].tolist() for a, b in zip(bounds, bounds[1:])]


def common_spans(rows: pa.RecordBatch, places: np.ndarray, known: dict[int, bytes], windows: Windows, earlier: bool, shards: int) -> np.ndarray:
    """(text, first and next unit) of the repeated windows in a pack's segments with common anchors."""
    text, start, runs = places
    texts, own_text = np.unique(text, return_inverse=True)
    units, sizes = units_of(rows.column(0).take(pa.array(texts)), windows)
    hashes, place = distinct(window_hashes(units, (np.cumsum(sizes) - sizes)[own_text] + start, runs, windows.length))
    elsewhere = np.zeros(hashes.shape[1], bool)
    for shard, own in by_shard(hashes[0], shards):
        elsewhere[own] = np.frombuffer(known[shard], bool)
    if earlier:
        order = np.repeat(document_order(rows)[text], runs)
        here = order > least_of(order, place)[place]
    else:
        here = np.bincount(place)[place] > 1
    again = elsewhere[place] | here
    low = ranges(start, runs)[again]
    return np.stack([np.repeat(text, runs)[again], low, low + windows.length])


def ranges(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """first, first + 1, ... for each row, ``size`` numbers each."""
    ends = np.cumsum(size)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - size - first, size)


def joined_spans(spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text of each maximal covered run, in order, and all runs' first and next units in a row, from (text, first, next) in any order."""
    text, low, high = spans[:, np.lexsort(spans[1::-1])]
    if not len(text):
        return text, low
    ends = np.maximum.accumulate((text << 32) + high)
    opens = np.append(True, ((text << 32) + low)[1:] > ends[:-1])
    closes = np.append(opens[1:], True)
    return text[opens], np.stack([low[opens], ends[closes] & 0xFFFFFFFF], 1).ravel()
