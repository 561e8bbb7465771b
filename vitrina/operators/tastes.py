"""Recommendations from the products somebody already chose."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrina.functions.vectors import NORM_FLOOR, norm
from vitrina.operators.similarity import dense_topk


def recommend_by_taste(chosen: DataFrame, owner: str, index: DataFrame, k: int, unit: bool = False) -> DataFrame:
    """The ``k`` index products nearest to each owner's taste, without those it chose.

    ``chosen`` is (owner, product_id); products outside the index and repeated
    rows don't count. The taste is the mean embedding of an owner's products,
    divided by its norm with ``unit``. Owners left without products get no rows.
    """
    vectors = index.select("product_id", array_to_vector(F.col("embedding").cast("array<double>")).alias("vector"))
    known = chosen.select(owner, "product_id").distinct().join(vectors, "product_id")
    tastes = known.groupBy(owner).agg(Summarizer.mean(F.col("vector")).alias("mean"),
                                      F.collect_list("product_id").alias("chosen"))
    taste = tastes.select(owner, vector_to_array("mean").alias("taste"), "chosen")
    if unit:
        length = F.greatest(norm("taste"), F.lit(NORM_FLOOR))
        taste = taste.withColumn("length", length).withColumn("taste", F.transform("taste", lambda x: x / F.col("length")))
    found = dense_topk(taste, owner, "taste", index, "product_id", "embedding", k, excluded="chosen")
    return found.select(F.col("query_id").alias(owner), "rank", F.col("item_id").alias("product_id"), "score")


def recommend_bestsellers(chosen: DataFrame, owner: str, buyers: DataFrame, k: int) -> DataFrame:
    """The first ``k`` products by number of buyers (ties by id) that each owner hasn't chosen.

    ``chosen`` is (owner, product_ids) with distinct ids, ``buyers``
    (product_id, n_buyers). No owner looks past the ``k`` products that follow
    as many as it chose, so only the head of the list is numbered.
    """
    longest = chosen.agg(F.max(F.size("product_ids"))).first()[0] or 0
    head = buyers.orderBy(F.col("n_buyers").desc(), "product_id").limit(k + longest)
    place = F.row_number().over(Window.orderBy(F.col("n_buyers").desc(), "product_id"))
    ranked = head.select("product_id", "n_buyers", place.alias("place"))
    taken = (chosen.select(owner, F.explode("product_ids").alias("product_id")).join(ranked, "product_id")
             .groupBy(owner).agg(F.collect_list("place").alias("taken")))
    free = F.array_except(F.sequence(F.lit(1), F.size("product_ids") + k),
                          F.coalesce("taken", F.array().cast("array<int>")))
    listed = chosen.join(taken, owner, "left").select(owner, F.posexplode(F.slice(free, 1, k)).alias("before", "place"))
    return listed.join(ranked, "place").select(owner, (F.col("before") + 1).alias("rank"), "product_id",
                                               F.col("n_buyers").alias("score"))

