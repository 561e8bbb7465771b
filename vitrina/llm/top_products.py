"""Exact top-k search by inner product with ball trees over shards of the vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrina.session import cut_lineage

SHARD_ROWS = 50_000
QUERY_BLOCK_ROWS = 20_000
LEAF_ROWS = 128
HIT = "query_id long, vec_id long, score long"


def whole_vectors(vector: Column, scale: int) -> Column:
    """floor(scale * x) of each component, or null if the vector is null or has a null or non-finite component."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


class BallTree:
    """Balanced halves of the vectors, each inside a ball, down to leaves of ``LEAF_ROWS``."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.root = self._grow(np.arange(len(ids)))

    def _grow(self, rows: np.ndarray) -> tuple:
        points = self.vectors[rows]
        centre = points.mean(0)
        gaps = ((points - centre) ** 2).sum(1)
        ball = (centre, float(np.sqrt(gaps.max())), int(self.ids[rows].min()))
        if len(rows) <= LEAF_ROWS:
            return ball, rows, None
        far = points[gaps.argmax()]
        other = points[((points - far) ** 2).sum(1).argmax()]
        order = np.argsort(points @ (far - other), kind="stable")
        half = len(rows) // 2
        return ball, self._grow(rows[order[:half]]), self._grow(rows[order[half:]])

    def search(self, best: Best) -> None:
        """Each query first goes down to its most promising leaf, then to every ball that can still hold a hit."""
        everyone = np.arange(len(best.queries))
        self._descend(self.root, best, everyone)
        self._visit(self.root, best, everyone)

    def _descend(self, node: tuple, best: Best, who: np.ndarray) -> None:
        if not len(who):
            return
        if node[2] is None:
            best.offer(who, self.ids[node[1]], self.vectors[node[1]])
            return
        left = best.bound(node[1][0], who) >= best.bound(node[2][0], who)
        self._descend(node[1], best, who[left])
        self._descend(node[2], best, who[~left])

    def _visit(self, node: tuple, best: Best, who: np.ndarray) -> None:
        who = who[best.open(node[0], who)]
        if not len(who):
            return
        if node[2] is None:
            best.offer(who, self.ids[node[1]], self.vectors[node[1]])
            return
        children = sorted(node[1:], key=lambda child: -float(best.bound(child[0], who).sum()))
        for child in children:
            self._visit(child, best, who)


class Best:
    """The k best hits so far of a block of queries, ties to the smaller id."""

    NONE = np.iinfo(np.int64).max

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, floors: np.ndarray, k: int):
        self.query_ids, self.queries, self.floors, self.k = query_ids, queries, floors, k
        self.lengths = np.sqrt((queries ** 2).sum(1))
        self.scores = np.full((len(queries), k), -np.inf)
        self.ids = np.full((len(queries), k), self.NONE)

    def bound(self, ball: tuple, who: np.ndarray) -> np.ndarray:
        """No vector of the ball scores above this."""
        return self.queries[who] @ ball[0] + self.lengths[who] * ball[1]

    def open(self, ball: tuple, who: np.ndarray) -> np.ndarray:
        most = self.bound(ball, who)
        most = np.floor(most + 1e-9 * np.abs(most) + 1e-3)  # scores are whole numbers
        last = self.scores[who, -1]
        return (most >= self.floors[who]) & ((most > last) | (most == last) & (ball[2] < self.ids[who, -1]))

    def offer(self, who: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        scores = self.queries[who] @ vectors.T
        hit = scores >= np.maximum(self.floors[who], self.scores[who, -1])[:, None]
        some = np.flatnonzero(hit.any(1))
        if not len(some):
            return
        rows = who[some]
        new = np.where(hit[some] & (ids != self.query_ids[rows, None]), scores[some], -np.inf)
        seen = (self.ids[rows][:, :, None] == ids).any(1)  # a leaf can be offered twice
        new[seen] = -np.inf
        scores = np.concatenate([self.scores[rows], new], 1)
        ids = np.concatenate([self.ids[rows], np.where(np.isfinite(new), ids, self.NONE)], 1)
        order = np.lexsort((ids, -scores))[:, :self.k]
        self.scores[rows] = np.take_along_axis(scores, order, 1)
        self.ids[rows] = np.take_along_axis(ids, order, 1)

    def hits(self) -> pd.DataFrame:
        row, at = np.nonzero(np.isfinite(self.scores))
        return pd.DataFrame({"query_id": self.query_ids[row], "vec_id": self.ids[row, at], "score": self.scores[row, at].astype(np.int64)})


def top_products(vectors: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """The k highest inner products of each query with whole-number vectors: (query_id, rank, vec_id, score).

    Ties go to the smaller id. Rows whose id is the query's own are no
    candidates, queries with fewer candidates get all of them, and rows with a
    null id or vector take no part; nor do vectors of another length than the
    query's. Of rows with one id, one takes part. Scores are exact below 2**53.

    The vectors are dealt evenly to shards by id. Each query first searches one
    shard; its k-th best score there is where the search of all others starts,
    so that most of their balls are closed from the outset.
    """
    def ready(df: DataFrame) -> DataFrame:
        named = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        return named.dropna().groupBy("id").agg(F.min("vector").alias("vector")).withColumn("size", F.size("vector"))

    items, asked = cut_lineage(ready(vectors), "vectors"), cut_lineage(ready(queries), "queries")
    shards = max(1, -(-items.count() // SHARD_ROWS))
    blocks = max(1, -(-asked.count() // QUERY_BLOCK_ROWS))
    of_shard = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")
    of_block = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).cast("int")
    items = items.withColumn("shard", of_shard).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = asked.withColumn("home", of_shard).withColumn("block", of_block)

    def search(items_in_shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if not len(items_in_shard) or not len(block):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        tree = BallTree(items_in_shard["id"].to_numpy(), np.stack(items_in_shard["vector"].to_numpy()))
        best = Best(block["id"].to_numpy(), np.stack(block["vector"].to_numpy()), block["floor"].to_numpy(float), k)
        tree.search(best)
        return best.hits()

    def searched(queries_by_shard: DataFrame) -> DataFrame:
        keys = ["shard", "block", "size"]
        return items.groupBy(*keys).cogroup(queries_by_shard.groupBy(*keys)).applyInPandas(search, HIT)

    no_floor = F.lit(float("-inf"))
    first = cut_lineage(searched(asked.withColumn("shard", F.col("home")).withColumn("floor", no_floor)), "hits")
    floors = first.groupBy(F.col("query_id").alias("id")).agg(F.when(F.count("*") >= k, F.min("score")).cast("double").alias("floor"))
    others = (
        asked.join(floors, "id", "left").fillna(float("-inf"), ["floor"])
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).where("shard != home")
    )
    found = first.union(searched(others)) if shards > 1 else first
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
