"""Token counts of the sections of a text that is encoded once, as a whole."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.llm.bpe import broadcast_file, in_batches, library_encoder, read_ranks, worker_encoder

RULES = ("first", "last", "most")


def attribute_tokens(token_sizes: np.ndarray, section_sizes: np.ndarray, rule: str) -> np.ndarray:
    """The section of each token, from the lengths of tokens and of sections in bytes of one text.

    A token that crosses a boundary counts for the section of its first byte
    (``first``), of its last (``last``), or for the one that holds most of its
    bytes, the earlier one if two hold as many (``most``).
    """
    ends, bounds = np.cumsum(token_sizes), np.cumsum(section_sizes)
    starts = ends - token_sizes
    first, last = np.searchsorted(bounds, starts, "right"), np.searchsorted(bounds, ends - 1, "right")
    if rule == "first":
        return first
    if rule == "last":
        return last
    for at in np.flatnonzero(first != last):
        sections = np.arange(first[at], last[at] + 1)
        shared = np.minimum(bounds[sections], ends[at]) - np.maximum(bounds[sections] - section_sizes[sections], starts[at])
        first[at] = sections[shared.argmax()]
    return first


def count_tokens(rows: DataFrame, sections: Column, ranks_path: str, rule: str = "first", id_col: str = "doc_id") -> DataFrame:
    """(id, section, n_bytes, n_tokens, n_crossing) for each section of each row's text.

    ``sections`` is an array of strings that, joined, are the text: its lines,
    its chapters, or the fields of a record with what stands between them. The
    text is encoded as one, so the counts of its sections add up to its own.
    ``n_crossing`` counts the tokens given to a section that also reach into
    another. Null and empty sections have no tokens; a null or empty array gives
    no row. Repeated rows each give theirs. No shuffle.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {', '.join(RULES)}, not {rule}")
    ranks = broadcast_file(rows.sparkSession, ranks_path)
    schema = pa.schema([("id", pa.int64()), ("section", pa.int32()), ("n_bytes", pa.int64()), ("n_tokens", pa.int64()), ("n_crossing", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(ranks, read_ranks, library_encoder)
        length_of = np.zeros(max(encoder.ranks.values()) + 1, np.int64)
        length_of[list(encoder.ranks.values())] = [len(token) for token in encoder.ranks]

        def counted():
            for batch in batches:
                for i, parts in zip(batch.column(0), batch.column(1)):
                    parts = [part or "" for part in parts.as_py() or []]
                    if not parts:
                        continue
                    text = "".join(parts)
                    sizes = np.array([len(part) for part in parts] if text.isascii() else [len(part.encode()) for part in parts])
                    tokens = length_of[np.frombuffer(encoder.encode(text), "<u4")]
                    owner = attribute_tokens(tokens, sizes, rule)
                    bounds, ends = np.cumsum(sizes), np.cumsum(tokens)
                    crossing = owner[(ends > bounds[owner]) | (ends - tokens < bounds[owner] - sizes[owner])]
                    totals, crossed = np.bincount(owner, minlength=len(parts)), np.bincount(crossing, minlength=len(parts))
                    key = i.as_py()
                    yield from zip([key] * len(parts), range(len(parts)), sizes.tolist(), totals.tolist(), crossed.tolist())

        return in_batches(counted(), schema, lambda row: 40)

    found = rows.select(F.col(id_col).cast("long").alias("id"), sections.cast("array<string>").alias("sections"))
    return found.mapInArrow(count, "id long, section int, n_bytes long, n_tokens long, n_crossing long").withColumnRenamed("id", id_col)
