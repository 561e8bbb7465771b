"""Text operators against brute force on small rows; all texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from vitrina.llm import anchors, bpe, near_texts, packing, quality, repeated_bytes, repeated_words, token_counts, toxicity

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
DESCRIBED = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ROW = "doc_id long, text string, key string, spans string, id string"  # with names that the operators use themselves


def rows_of(texts):
    return [(i, text, "k", None, "x") for i, text in enumerate(texts)] + [(None, "no id", None, None, None)]


@pytest.fixture(scope="module")
def texts():
    """Random words, with shared passages, copies, near copies and odd texts."""
    draw = random.Random(1)
    word = lambda: "".join(draw.choice("abcdeé") for _ in range(draw.randint(1, 6)))
    passage = [word() for _ in range(60)]
    found = []
    for i in range(40):
        words = [word() for _ in range(draw.randint(1, 150))]
        if i % 3 == 0:
            at = draw.randrange(len(words))
            words[at:at] = passage[draw.randrange(20):]
        found.append(" ".join(words))
    near = found[5].split()
    near[len(near) // 2] = "changed"
    return [*found, found[1], found[1].upper(), " ".join(near), None, "", "  \n\t", "one", "one two", "ab " * 300, "ab " * 400, "x" * 5000]


def test_encoding_equals_the_library_and_decodes_back(spark, texts):
    import tiktoken

    with open(RANKS, "rb") as file:
        known = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.read_ranks(file.read()), special_tokens={})
    texts = [*texts, "It's ½ of 12³ €… 漢字    <|endoftext|>", " \n \n  x"]
    rows = bpe.decode_ids(bpe.encode_texts(spark.createDataFrame(rows_of(texts), ROW), RANKS), RANKS).where("doc_id is not null").collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        assert np.frombuffer(row["ids"], "<u4").tolist() == known.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()


def test_section_tokens_add_up(spark, texts):
    docs = spark.createDataFrame(rows_of(texts), ROW)
    whole = {r["doc_id"]: len(r["ids"]) // 4 for r in bpe.encode_texts(docs, RANKS).collect()}
    for rule in token_counts.RULES:
        counted = token_counts.count_tokens(docs, F.split(F.coalesce("text", F.lit("")), "(?<=c)"), RANKS, rule)
        assert {r["doc_id"]: r["n"] for r in counted.groupBy("doc_id").agg(F.sum("n_tokens").alias("n")).collect()} == whole


def test_crossing_tokens_follow_the_rule():
    tokens, sections = np.array([3, 4, 2]), np.array([4, 5])
    assert token_counts.attribute_tokens(tokens, sections, "first").tolist() == [0, 0, 1]
    assert token_counts.attribute_tokens(tokens, sections, "last").tolist() == [0, 1, 1]
    assert token_counts.attribute_tokens(tokens, sections, "most").tolist() == [0, 1, 1]


def test_packing_places_every_token_once(spark, texts):
    pieces = packing.token_pieces(spark.createDataFrame(rows_of(texts), ROW), DESCRIBED, 64, 2)
    placed = packing.pack(pieces, 64).toPandas()
    assert len(placed) == pieces.count() and not placed["sequence_id"].isna().any()
    for _, sequence in placed.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]] and sequence["length"].sum() <= 64
    assert placed["sequence_id"].nunique() <= 1.1 * placed["length"].sum() / 64 + 2


def test_repeated_words_go_everywhere(spark, texts):
    window = 12
    split = {i: re.findall(r"[^\x20\x09-\x0D]+", text or "") for i, text in enumerate(texts)}
    counts = Counter(tuple(w[k:k + window]) for w in split.values() for k in range(len(w) - window + 1))
    found = repeated_words.remove_repeated_words(spark.createDataFrame(rows_of(texts), ROW), window).where("doc_id is not null").collect()
    assert len(found) == len(texts)
    for row in found:
        words = split[row["doc_id"]]
        gone = {k + j for k in range(len(words) - window + 1) if counts[tuple(words[k:k + window])] > 1 for j in range(window)}
        assert row["kept"] == " ".join(w for k, w in enumerate(words) if k not in gone) and row["n_removed"] == len(gone)


def test_repeated_bytes_stay_in_the_first_document(spark, texts):
    first: dict[bytes, int] = {}
    data = {i: (text or "").encode() for i, text in enumerate(texts)}
    for i, b in data.items():
        for k in range(len(b) - 49):
            first.setdefault(b[k:k + 50], i)
    found = repeated_bytes.remove_repeated_bytes(spark.createDataFrame(rows_of(texts), ROW), 50, carried=("key", "spans")).where("doc_id is not null")
    assert found.columns[-2:] == ["key", "spans"]
    for row in found.collect():
        b = data[row["doc_id"]]
        gone = {k + j for k in range(len(b) - 49) if first[b[k:k + 50]] < row["doc_id"] for j in range(50)}
        assert bytes(row["kept"]) == bytes(c for k, c in enumerate(b) if k not in gone)


def common_passage(spark, monkeypatch, module, judge):
    """6000 texts with one passage, half of them copies and half with words of their own around it; no task may compare them all."""
    whole = getattr(module, judge)

    def bounded(length, units, size, anchor, hashes, order):
        assert np.unique(hashes, return_counts=True)[1].max() < 5000
        return whole(length, units, size, anchor, hashes, order)

    monkeypatch.setattr(module, judge, bounded)
    passage = " ".join(f"w{k}" for k in range(50))
    texts = [passage if i % 2 == 0 else f"<{i}> {passage} <{i}>" for i in range(6000)]
    return texts, spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(7)


def test_common_words_do_not_meet_in_one_task(spark, monkeypatch):
    texts, docs = common_passage(spark, monkeypatch, repeated_words, "occurs_again")
    found = {row["doc_id"]: row["kept"] for row in repeated_words.remove_repeated_words(docs).collect()}
    assert found == {i: f"<{i}> <{i}>" if i % 2 else "" for i in range(len(texts))}


def test_common_bytes_do_not_meet_in_one_task(spark, monkeypatch):
    texts, docs = common_passage(spark, monkeypatch, repeated_bytes, "starts_earlier")
    found = {row["doc_id"]: bytes(row["kept"]) for row in repeated_bytes.remove_repeated_bytes(docs).collect()}
    first: dict[bytes, int] = {}
    for i, b in enumerate(text.encode() for text in texts):
        gone = {k + j for k in range(len(b) - 49) if first.setdefault(b[k:k + 50], i) < i for j in range(50)}
        assert found[i] == bytes(c for k, c in enumerate(b) if k not in gone)


def test_near_texts_find_every_link(spark, texts):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, min(len(words), 1)))}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    found = near_texts.near_texts(spark.createDataFrame(rows_of(texts), ROW)).where("doc_id is not null").collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}


def test_one_row_stays_of_near_duplicates(spark):
    """Repeated rows, and copies without an id."""
    one, two = (" ".join(f"{name}{k}" for k in range(40)) for name in "ab")
    rows = [(None, one), (3, one), (3, one), (5, one + " more"), (None, two), (None, two), (7, "some other text"), (8, None)]
    found = corpus_pipeline.keep_one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert Counter(map(tuple, found.collect())) == Counter([(3, one), (None, two), (7, "some other text"), (8, None)])


def test_linked_sets_share_a_key():
    """Of sets from 1 to 300 shingles, the least similar ones that still link, with some shingles common."""
    draw = np.random.default_rng(4)
    for size in [*range(1, 60), 100, 200, 300] * 5:
        pool = draw.integers(0, 1 << 64, 2 * size + 2, np.uint64)
        gone = draw.integers(0, size // 7 + 1)
        added = (100 * (size - gone) - 75 * size) // 75  # as many as a similarity of 0.75 allows
        left, right = np.unique(pool[:size]), np.unique(pool[gone:size + added])
        common = np.sort(draw.choice(pool, size // 2, replace=False))
        keys = [near_texts.sketch_keys(side, common, 75) for side in (left, right)]
        assert np.isin(*keys).any()


def test_scores_separate_documents_kept_aside(spark):
    """Insults and symbol noise are put into random text for the test."""
    draw = random.Random(2)
    docs, labels = [], []
    for i in range(400):
        words = ["".join(draw.choice("aeioulnrst") for _ in range(draw.randint(2, 5))) for _ in range(60)]
        toxic, poor = i % 4 == 0, i % 5 == 0
        for _ in range(4 * toxic):
            words[draw.randrange(60)] = draw.choice(["blockhead", "nitwit"])
        docs.append((i, " ".join(w + "###" * poor for w in words)))
        labels.append((i, int(toxic), int(not poor)))
    docs = spark.createDataFrame([*docs, (None, None), (1000, "")], "doc_id long, text string")
    labels = spark.createDataFrame(labels, "doc_id long, toxic int, quality int")
    known = F.col("doc_id") % 3 != 1
    scores = docs.select("doc_id", toxicity.toxicity_scorer(docs, labels, known)(F.col("text"))["score"].alias("toxic_score"),
                         quality.quality_scorer(docs, labels, known)(F.col("text")).alias("quality_score"))
    assert scores.where("toxic_score is null or quality_score is null").count() == 0
    judged = scores.join(labels, "doc_id").where(~known).toPandas()
    assert ((judged["toxic_score"] >= 0.5) == (judged["toxic"] == 1)).mean() > 0.95
    assert ((judged["quality_score"] >= 0.5) == (judged["quality"] == 1)).mean() > 0.95


def test_the_quality_vocabulary_counts_all_documents(spark, monkeypatch):
    monkeypatch.setattr(quality, "WORDS", 3)
    monkeypatch.setattr(quality, "WORDS_HELD", 2)
    vocabularies, vectors = [], quality.word_vectors
    monkeypatch.setattr(quality, "word_vectors", lambda docs, tokens, column: vocabularies.append(tokens.words) or vectors(docs, tokens, column))
    docs = spark.createDataFrame([(1, "olive lemon"), (2, "pear fig pear"), (3, "pear plum pear"), (4, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    quality.quality_scorer(docs, labels, F.lit(True))
    assert vocabularies == [["<a1>", "pear", "<a0>"]]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.encode_texts(none, RANKS).count() == 0
    assert packing.pack(packing.token_pieces(none, DESCRIBED, 64, 2), 64).count() == 0
    assert repeated_words.remove_repeated_words(none).count() == 0
    assert repeated_bytes.remove_repeated_bytes(none).count() == 0
    assert near_texts.near_texts(none).count() == 0
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    assert none.select(toxicity.toxicity_scorer(none, labels, F.lit(True))(F.col("text"))).count() == 0
    assert none.select(quality.quality_scorer(none, labels, F.lit(True))(F.col("text"))).count() == 0


def test_segments_of_an_anchor_are_compared_together(monkeypatch):
    monkeypatch.setattr(anchors, "SLICE", 100)
    draw = np.random.default_rng(13)
    hashes, size = draw.integers(0, 40, 500), draw.integers(1, 30, 500)
    groups = anchors.whole_anchors(hashes, size)
    assert sorted(np.concatenate(groups)) == list(range(500)) and len(groups) > 10
    assert sum(len(set(hashes[rows])) for rows in groups) == len(set(hashes))


def test_repeats_in_a_very_long_text(spark):
    """Five million bytes, a stretch of which an earlier and a later document hold."""
    draw = np.random.default_rng(14)
    long = draw.integers(97, 123, 5_000_000).astype(np.uint8).tobytes().decode()
    docs = spark.createDataFrame([(1, long[4_000_000:4_000_200]), (2, long), (3, "<" + long[10:200_010] + ">")], "doc_id long, text string")
    found = {r["doc_id"]: bytes(r["kept"]).decode() for r in repeated_bytes.remove_repeated_bytes(docs).collect()}
    assert found == {1: long[4_000_000:4_000_200], 2: long[:4_000_000] + long[4_000_200:], 3: "<>"}
