"""A bounded sample of labelled documents, for models that are fitted in one place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.session import cut_lineage


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, usable: Column, most: int,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, text, label) of at most ``most`` documents whose label is 0 or 1 and whose label row is ``usable``.

    They are drawn by a hash of the id, so the same documents come up in every
    run. A document labelled twice counts as 1 if either label is 1.
    """
    known = labels.where(usable & F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
    known = known.groupBy(F.col(id_col).cast("long").alias("id")).agg(F.max(label_col).cast("int").alias("label"))
    drawn = known.orderBy(F.xxhash64("id"), "id").limit(most)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    return cut_lineage(texts.join(F.broadcast(drawn), "id"), "examples")  # at most ``most`` rows are broadcast
