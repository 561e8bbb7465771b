"""The merge-tree encoder against the tokenizers library; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random

import pytest

from vitrina.llm import jobs, merge_tree

DESCRIBED = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(DESCRIBED)


def odd_texts():
    draw = random.Random(8)
    word = lambda: "".join(draw.choice("abcdeét' ") for _ in range(draw.randint(1, 40)))
    return [*(word() for _ in range(300)), None, "", " ", "  \n\t", "<|endoftext|>", "a<|endoftext|><|endoftext|> b <|endoftext|", "½ of 12³ €… 漢字",
            "I'll we've 'S", "x" * 300_001, "".join(draw.choice("ab") for _ in range(100_000)), "\x00\x85 ​﻿"]


def test_ids_and_texts_equal_the_library(spark, library):
    texts = odd_texts()
    rows = [(i, text, "k", [1]) for i, text in enumerate(texts)] + [(None, "no id", None, None), (0, texts[0], "k", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string, ids array<int>")
    found = merge_tree.decode_by_vocabulary(merge_tree.encode_by_merges(docs, DESCRIBED), DESCRIBED).collect()
    assert len(found) == len(rows)
    for row in found:
        text = "no id" if row["doc_id"] is None else texts[row["doc_id"]] or ""
        ids = library.encode(text, add_special_tokens=False).ids
        assert row["ids"] == ids and row["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_any_ids_decode_as_in_the_library(spark, library):
    """Tokens in any order, so that characters are cut."""
    draw = random.Random(9)
    listed = [[draw.randrange(50257) for _ in range(8)] for _ in range(300)]
    encoded = spark.createDataFrame([*enumerate(listed), (999, None)], "doc_id long, ids array<int>")
    found = {r["doc_id"]: r["decoded"] for r in merge_tree.decode_by_vocabulary(encoded, DESCRIBED).collect()}
    assert found == {i: library.decode(ids, skip_special_tokens=False) for i, ids in enumerate(listed)} | {999: None}


def test_job_digests(spark, library, tmp_path):
    texts = ["two words", None, ""]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for row in jobs.encode_by_merges(spark, str(tmp_path)).collect():
        text = texts[row["doc_id"]] or ""
        ids = library.encode(text, add_special_tokens=False).ids
        assert row["n_tokens"] == len(ids) and row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        assert row["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert merge_tree.decode_by_vocabulary(merge_tree.encode_by_merges(none, DESCRIBED), DESCRIBED).count() == 0
