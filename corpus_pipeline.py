"""From raw documents to training sequences.

Toxic and poor documents go, one document of each group of near duplicates
stays, passages that an earlier document holds are cut out, and the rest is
packed into sequences. Each stage takes (spark, docs, folder of the tables) and
reads all that the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm import jobs, near_texts, quality, repeated_bytes, toxicity
from vitrina.session import cut_lineage


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score is below the decision."""
    scorer = toxicity.toxicity_scorer(docs, jobs.table(spark, data_dir, "labels"), F.lit(True))
    return docs.where(scorer(F.col("text"))["score"] < jobs.DECISION)


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose quality score reaches the decision."""
    scorer = quality.quality_scorer(docs, jobs.table(spark, data_dir, "labels"), F.lit(True))
    return docs.where(scorer(F.col("text")) >= jobs.DECISION)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of near duplicates, with the group's smallest id; rows without an id come last.

    Rows are told apart by a number of their own, since ids may repeat or lack.
    """
    rows = cut_lineage(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")), "rows")
    texts = rows.select("row", "document.doc_id", "document.text")
    groups = near_texts.near_texts(texts, 75, 5, id_col="row").join(texts.select("row", "doc_id"), "row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first")
    chosen = groups.groupBy("component_id").agg(first).select("first.row")
    return rows.join(chosen, "row", "left_semi").select("document.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the strings of 50 bytes that an earlier one holds; characters cut in half go whole."""
    others = {c: f"column{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text", "n_chars")}
    plain = docs.select("doc_id", "text", *[docs[c].alias(name) for c, name in others.items()])
    found = repeated_bytes.remove_repeated_bytes(plain, 50, carried=tuple(others.values()), characters=True)
    text = F.col("kept").cast("string")
    columns = {"doc_id": F.col("doc_id"), "text": text, "n_chars": F.length(text).cast("long")}
    return found.select(*[columns.get(c, F.col(others.get(c, c))).alias(c) for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return jobs.pack_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each one's result written before the next begins."""
    docs = jobs.table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, data_dir), name)
    return STAGES[-1][1](spark, docs, data_dir)
