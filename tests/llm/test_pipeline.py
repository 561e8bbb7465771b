"""The corpus pipeline on a small corpus; insults, symbol noise and all other texts are made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from vitrina.llm.repeated_bytes import to_characters

COLUMNS = "doc_id long, text string, n_chars long, found string, row string, kept string, column0 int"  # with names that the stages use themselves


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    draw = random.Random(21)
    word = lambda: "".join(draw.choice("aeioulnrstè") for _ in range(draw.randint(2, 6)))
    passage = " ".join(word() for _ in range(30))
    texts, labels = {}, []
    for i in range(400):
        words = [word() for _ in range(60)]
        toxic, poor = i % 4 == 1, i % 5 == 1
        for _ in range(4 * toxic):
            words[draw.randrange(60)] = draw.choice(["blockhead", "nitwit"])
        texts[i] = " ".join(w + "###" * poor for w in words)
        labels.append((i, int(toxic), int(not poor)))
    texts[4] += " � " + passage
    texts[8] = "� " + texts[8] + " " + passage + " � end"
    texts[12] = texts[20] + " more"
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, text, len(text), "f", "r", "k", i) for i, text in texts.items()]
    spark.createDataFrame(rows, COLUMNS).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder, texts, passage


def test_each_stage_does_its_part(spark, corpus):
    folder, texts, passage = corpus
    docs, left = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.cut_lineage(stage(spark, docs, folder), name)
        rows = docs.collect()
        left[name] = {r["doc_id"]: r["text"] for r in rows}
        assert dict(docs.dtypes) == dict(part.split() for part in COLUMNS.replace("long", "bigint").split(", "))
        assert all((r["found"], r["row"], r["kept"], r["column0"], r["n_chars"]) == ("f", "r", "k", r["doc_id"], len(r["text"])) for r in rows)
    toxic, poor = {i for i in texts if i % 4 == 1}, {i for i in texts if i % 5 == 1}
    assert len(toxic & left["toxicity"].keys()) <= 5 and len(left["toxicity"].keys() - toxic) >= 290
    assert len(poor & left["quality"].keys()) <= 5 and len(left["quality"].keys() - poor) >= 230
    assert left["quality"].keys() - left["near_duplicates"].keys() == {20}
    assert left["repeated_passages"][4] == texts[4]
    cut = left["repeated_passages"][8]
    assert cut.startswith("� ") and cut.endswith("� end") and passage not in cut and len(cut) < len(texts[8]) - 100
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {r["doc_id"] for r in packed.select("doc_id").collect()} == left["repeated_passages"].keys()


def test_cuts_move_to_where_characters_begin():
    data = "aè漢b".encode()
    assert to_characters(data, [2, 4]) == [1, 6] and to_characters(data, [0, 1]) == [0, 1] and to_characters(data, [6, 7]) == [6, 7]
