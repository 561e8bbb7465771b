"""Spelling variants: words one edit apart, and the common word that a rare one stands for.

Comparing every word with every other is out of the question, and so is
generating all words one edit away over a large alphabet. So letters are first
hashed to a few symbols. Two words one edit apart have reduced words at most one
edit apart; the full one-edit neighbourhood of each reduced word is generated
and joined with the reduced vocabulary, and the words behind a match are
compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.session import cut_lineage

SYMBOLS = 8
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2^64
INVERSE = pow(BASE, -1, 1 << 64)
SLICE_KEYS = 1 << 20

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words_of(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, word) for every maximal run of Latin letters in every text, A-Z in lower case.

    Letters are A-Z, a-z and U+00C0 to U+00FF. A null text has no words.
    """
    text = F.translate(docs[text_col].cast("string"), UPPER, UPPER.lower())
    return docs.select(docs[id_col].alias(id_col), F.explode(F.regexp_extract_all(text, F.lit("[a-zÀ-ÿ]+"), F.lit(0))).alias("word"))


def count_words(words: DataFrame, letters: int = 6, times: int = 5) -> DataFrame:
    """(word, n) of the words with at least ``letters`` letters that occur at least ``times`` times; nulls don't count."""
    return words.where(F.length("word") >= letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= times)


def reduced(word: str) -> np.ndarray:
    """The word's symbols, from 1 up."""
    return np.frombuffer(word.encode("utf-32-le"), "<u4") % SYMBOLS + 1


def powers(count: int) -> np.ndarray:
    """BASE to the power of 0, 1, ... modulo 2^64."""
    return np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(count, BASE, np.uint64))])


def neighbourhood(words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row, key) of all strings at most one edit away from each row of symbols, in slices.

    A string's key is the sum of its symbols times the powers of BASE. An edit
    changes it by a few products of what lies before and after, so a key takes
    the same time however long the string is. Different strings may share a key.
    """
    count, length = words.shape
    power, symbols = powers(length + 1), np.arange(1, SYMBOLS + 1, dtype=np.uint64)
    step = max(1, SLICE_KEYS // (2 * SYMBOLS + 1))
    rows_at_once = max(1, step // (length + 1))
    for top in range(0, count, rows_at_once):
        part = words[top:top + rows_at_once].astype(np.uint64)
        before = np.zeros((len(part), length + 1), np.uint64)
        np.cumsum(part * power[:length], axis=1, out=before[:, 1:])
        whole = before[:, -1:]
        for start in range(0, length + 1, step):
            stop = min(start + step, length + 1)
            here, inner = slice(start, stop), slice(start, min(stop, length))
            gone = before[:, inner] + (whole - before[:, inner.start + 1:inner.stop + 1]) * np.uint64(INVERSE)
            swapped = whole[..., None] + (symbols - part[:, inner, None]) * power[inner, None]
            added = (before[:, here] + (whole - before[:, here]) * np.uint64(BASE))[..., None] + symbols * power[here, None]
            keys = np.concatenate([gone, swapped.reshape(len(part), -1), added.reshape(len(part), -1)], axis=1)
            keys.sort(axis=1)
            new = np.ones(keys.shape, bool)
            new[:, 1:] = keys[:, 1:] != keys[:, :-1]
            yield top + np.nonzero(new)[0], keys[new]


def reduce_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, n) to (word, n, reduced, key)."""
    for batch in batches:
        found = [reduced(word) for word in batch.column(0).to_pylist()]
        power = powers(max(map(len, found), default=0))
        keys = [(symbols.astype(np.uint64) * power[:len(symbols)]).sum(dtype=np.uint64) for symbols in found]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array([(symbols + 96).astype(np.uint8).tobytes().decode() for symbols in found], pa.string()),
             pa.array(np.array(keys, np.uint64).view(np.int64))], ["word", "n", "reduced", "key"])


def near_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(class, reduced) to (class, key) for every string at most one edit from the reduced word."""
    for batch in batches:
        classes = batch.column(0).to_numpy(zero_copy_only=False)
        words = batch.column(1).to_pylist()
        lengths = np.array(list(map(len, words)), int)
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            symbols = np.frombuffer("".join(words[row] for row in rows).encode(), np.uint8).reshape(len(rows), length) - 96
            for row, keys in neighbourhood(symbols):
                yield pa.RecordBatch.from_arrays([pa.array(classes[rows[row]]), pa.array(keys.view(np.int64))], ["class", "key"])


def near_words(counted: DataFrame) -> DataFrame:
    """(word, other, other_n): both orders of each two words that differ by one inserted, deleted or replaced letter."""
    reduced_words = cut_lineage(counted.select("word", F.col("n").cast("long")).mapInArrow(
        reduce_words, "word string, n long, reduced string, key long"), "words")
    classes = cut_lineage(reduced_words.groupBy("reduced").agg(F.first("key").alias("key")).select(
        F.monotonically_increasing_id().alias("class"), "reduced", "key"), "reduced")
    reached = classes.select("class", "reduced").mapInArrow(near_keys, "class long, key long")
    met = reached.join(classes.select("key", F.col("class").alias("other_class")), "key").select("class", "other_class")
    members = cut_lineage(reduced_words.join(classes.select("reduced", "class"), "reduced").select("class", "word", "n"), "words")
    others = members.select(F.col("class").alias("other_class"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    candidates = met.join(members.select("class", "word"), "class").join(others, "other_class")
    return candidates.where(F.levenshtein("word", "other", 1) == 1).select("word", "other", "other_n").distinct()


def follow(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): where following forms ends. Each round doubles the steps taken."""
    reached = cut_lineage(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if not reached.join(further, "root", "left_semi").limit(1).count():
            return reached
        reached = cut_lineage(reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "forms")


def spelling_variants(counted: DataFrame, ratio: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each row of ``counted`` (word, n), whose words are distinct.

    ``form`` is the most frequent of the words one edit away (of equally frequent
    ones the first in code-point order) if it is at least ``ratio`` times as
    frequent as the word, else null; ``form_n`` is its count. ``root`` is where
    following forms ends, the word itself if it has none. ``n_near`` counts the
    words one edit away. Rows with a null word or count are left out; an empty
    table gives an empty one.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 or more, or forms could lead in a circle")
    counted = cut_lineage(counted.select("word", "n").where("word is not null and n is not null"), "counted")
    best = F.min(F.struct((-F.col("other_n")).alias("order"), "other")).alias("best")
    found = near_words(counted).groupBy("word").agg(F.count("*").alias("n_near"), best)
    common = -F.col("best.order") >= ratio * F.col("n")
    judged = cut_lineage(counted.join(found, "word", "left").select(
        "word", F.when(common, F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, -F.col("best.order")).alias("form_n")), "judged")
    roots = follow(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
