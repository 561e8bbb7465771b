"""Implicit-feedback factor models for store recommendation: ALS and WARP.

Both learn from (customer_id, store_id, weight) interactions, typically the
recency-weighted visits before the split.

* ALS is MLlib's block-distributed implicit ALS.
* WARP (weighted approximate-rank pairwise loss) is trained as local
  mini-batch SGD on blocks of customers with periodic parameter averaging:
  each round, every block runs a few epochs over its own customers' visits
  with the current store and shared-feature parameters, customer identity
  vectors stay with their block (one row of packed arrays, never shuffled
  after the first time), and the store/feature parameters of all blocks are
  averaged by a Spark aggregation before the next round. A task adds up its
  own blocks first. Stores and side-feature vocabularies are bounded by the
  domain, customers are not, so only the former ever reach the driver.

Recommendations score every store for a customer (stores are bounded), drop
the stores the customer visited and keep the best ``k``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrina.operators.similarity import dense_topk, top_k_per_group
from vitrina.session import cut_lineage


def index_customers(customers: DataFrame) -> DataFrame:
    """Dense integer ids 0..n-1 for customers in id order, written once so that every use sees the same."""
    distinct = customers.select("customer_id").distinct().orderBy("customer_id")
    indexed = distinct.rdd.map(lambda r: r[0]).zipWithIndex().toDF(["customer_id", "user_idx"])
    return cut_lineage(indexed.select("customer_id", F.col("user_idx").cast("int")), "customers")


def index_stores(stores: DataFrame) -> DataFrame:
    """Dense ids for stores in id order (the store count is bounded)."""
    distinct = stores.select("store_id").distinct()
    return distinct.select("store_id", (F.row_number().over(Window.orderBy("store_id")) - 1).cast("int")
                           .alias("item_idx"))


# ALS ---------------------------------------------------------------------------

# Up to so many blocks hold at least LEAST_RATINGS each, to be solved side by side; beyond them blocks have RATINGS_PER_BLOCK.
BLOCKS_AT_ONCE, LEAST_RATINGS, RATINGS_PER_BLOCK = 24, 2500, 50_000


def als_customer_blocks(n_ratings: int) -> int:
    """A task solves a small system for each customer of a block, so there are enough blocks to give all cores work."""
    return max(4, min(BLOCKS_AT_ONCE, n_ratings // LEAST_RATINGS), math.ceil(n_ratings / RATINGS_PER_BLOCK))


@dataclass
class AlsModel:
    user_vectors: DataFrame   # customer_id, vec
    item_vectors: DataFrame   # store_id, vec


def train_als(train: DataFrame, rank: int = 64, reg: float = 0.01, iterations: int = 30, seed: int = 42,
              alpha: float = 1.0) -> AlsModel:
    """Implicit ALS on (customer_id, store_id, weight)."""
    users = index_customers(train)
    items = index_stores(train)
    data = train.join(users, "customer_id").join(items, "store_id").select("user_idx", "item_idx", "weight")
    # Stores are few, and every pair of blocks exchanges vectors, so their blocks follow their own number.
    customer_blocks = als_customer_blocks(data.count())
    store_blocks = max(4, math.ceil(items.count() / 5_000))
    als = ALS(rank=rank, regParam=reg, maxIter=iterations, implicitPrefs=True, alpha=alpha, seed=seed,
              userCol="user_idx", itemCol="item_idx", ratingCol="weight", nonnegative=False,
              coldStartStrategy="drop", checkpointInterval=10, numUserBlocks=customer_blocks, numItemBlocks=store_blocks)
    model = als.fit(data)
    user_vecs = model.userFactors.join(users, F.col("id") == F.col("user_idx")).select(
        "customer_id", F.col("features").alias("vec"))
    item_vecs = model.itemFactors.join(items, F.col("id") == F.col("item_idx")).select(
        "store_id", F.col("features").alias("vec"))
    return AlsModel(user_vecs, item_vecs)


def score_stores(user_vectors: DataFrame, item_vectors: DataFrame, customers: DataFrame, train: DataFrame,
                 k: int) -> DataFrame:
    """Top-k unvisited stores for ``customers`` by dot product of their vectors."""
    queries = user_vectors.join(customers.select("customer_id").distinct(), "customer_id", "left_semi")
    visited = train.groupBy("customer_id").agg(F.collect_set("store_id").alias("visited"))
    found = dense_topk(queries.join(visited, "customer_id", "left"), "customer_id", "vec", item_vectors, "store_id",
                       "vec", k, excluded="visited")
    return found.select(F.col("query_id").alias("customer_id"), "rank", F.col("item_id").alias("store_id"), "score")


# WARP ---------------------------------------------------------------------------

@dataclass
class WarpConfig:
    components: int = 64
    learning_rate: float = 0.05
    epochs: int = 30
    seed: int = 42
    max_sampled: int = 10
    local_epochs: int = 5
    batch_size: int = 256
    users_per_block: int = 20000


# Smaller inputs are cut into up to this many blocks of at least this many customers, to be trained side by side.
SIDE_BY_SIDE, LEAST_USERS = 12, 2500


@dataclass
class WarpModel:
    user_vectors: DataFrame   # customer_id, vec (identity + side features, with a trailing 1 for the bias)
    item_vectors: DataFrame   # store_id, vec (store representation, with the store bias appended)


def _init(rows: int, dim: int, seed: int, last: float) -> np.ndarray:
    """Random vectors with the value ``last`` appended."""
    vectors = (np.random.default_rng(seed).random((rows, dim), dtype=np.float32) - 0.5) / dim
    return np.hstack([vectors, np.full((rows, 1), last, dtype=np.float32)])


def _padded(lists: list, filler: int) -> np.ndarray:
    """One row per list, filled up to the longest."""
    out = np.full((len(lists), max([len(x) for x in lists] + [1])), filler, dtype=np.int64)
    for n, x in enumerate(lists):
        out[n, :len(x)] = x
    return out


def _adagrad(values: np.ndarray, acc: np.ndarray, rows: np.ndarray, grad: np.ndarray, rate: float) -> None:
    """One step on ``rows``; the gradients of a repeated row are summed."""
    order = np.argsort(rows, kind="stable")
    ordered, grad = rows[order], grad[order]
    starts = np.flatnonzero(np.diff(ordered, prepend=-1))
    own = ordered[starts]
    acc[own] += np.add.reduceat(grad * grad, starts, axis=0)
    values[own] -= rate * np.add.reduceat(grad, starts, axis=0) / np.sqrt(acc[own])


def _side_step(values: np.ndarray, acc: np.ndarray, feats: np.ndarray, grad: np.ndarray, rate: float) -> None:
    """The step for side features: row n of ``feats`` lists those that ``grad[n]`` belongs to, with the last one as filler."""
    flat = feats.ravel()
    used = flat < len(values) - 1
    if used.any():
        _adagrad(values, acc, flat[used], np.repeat(grad, feats.shape[1], axis=0)[used], rate)


# What a block holds of its customers, in id order: ids, numbers of visits, the stores and weights of these, side
# features, vectors and AdaGrad's sums.
BLOCK = {"idx": np.int64, "visits": np.int64, "items": np.int64, "weights": np.float32, "side": np.int64, "vec": np.float32, "acc": np.float32}
_BLOCK_SCHEMA = "block int, " + ", ".join(f"{name} binary" for name in BLOCK)
_ROUND_SCHEMA = f"name string, {_BLOCK_SCHEMA}, sums binary, times binary"
SHARED_ROWS = 4096  # of the shared vectors that are averaged together


def _packed(block: dict) -> dict:
    return {name: np.ascontiguousarray(block[name], dtype=kind).tobytes() for name, kind in BLOCK.items()}


def _unpacked(row: dict) -> dict:
    """The arrays of a block; those with several values per customer have a row for each."""
    block = {name: np.frombuffer(row[name], kind) for name, kind in BLOCK.items()}
    return block | {name: block[name].reshape(len(block["idx"]), -1).copy() for name in ("side", "vec", "acc")}


def _blocks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for n in range(batch.num_rows):
            yield batch.slice(n, 1).to_pylist()[0]


def _first_block(cfg: WarpConfig, n_feats: int):
    """Packs the customers of a block, with random vectors."""
    def pack(pdf: pd.DataFrame) -> pd.DataFrame:
        # Rows reach the group in shuffle order; sorting makes the SGD order reproducible.
        pdf = pdf.sort_values("idx", kind="stable")
        number = int(pdf["block"].iloc[0])
        vec = _init(len(pdf), cfg.components, [cfg.seed, number], 1.0)
        block = {"idx": pdf["idx"], "visits": pdf["items"].str.len(), "items": np.concatenate(pdf["items"].to_numpy()),
                 "weights": np.concatenate(pdf["weights"].to_numpy()), "side": _padded([[] if f is None else f for f in pdf["side"]], n_feats),
                 "vec": vec, "acc": np.ones_like(vec)}
        return pd.DataFrame([{"block": number, **_packed(block)}])

    return pack


def _warp_round(params: dict, cfg: WarpConfig, round_no: int):
    """Build the SGD function for one round over the shared parameters.

    All vectors have one more component than the model: the bias of a store or
    of its features, which meets a constant 1 in customers and 0 in their features.
    """
    item_side = params["item_side"]            # (n_items, slots) rows of S, the last of which stays zero
    n_items = len(params["V"])

    def train(block: dict, number: int) -> dict:
        """Changes the block's vectors; returns the shared ones as the block leaves them."""
        rng = np.random.default_rng([cfg.seed, round_no, number])
        shared = {name: params[name].copy() for name in ("V", "AV", "S", "AS", "G", "AG")}
        V, AV, S, AS, G, AG = shared.values()
        P, AP, user_side = block["vec"], block["acc"], block["side"]
        has_item_side, has_user_side = len(S) > 1, len(G) > 1
        uu = np.repeat(np.arange(len(P)), block["visits"])
        ii, ww = block["items"], block["weights"]
        positives = uu * n_items + ii          # ascending
        for _ in range(cfg.local_epochs):
            order = rng.permutation(len(uu))
            for start in range(0, len(order), cfg.batch_size):
                sel = order[start:start + cfg.batch_size]
                u, i = uu[sel], ii[sel]
                p = P[u]
                if has_user_side:
                    p = p + G[user_side[u]].sum(axis=1)
                drawn = np.hstack([i[:, None], rng.integers(0, n_items, size=(len(u), cfg.max_sampled))])
                scores = np.matmul(V[drawn], p[:, :, None])[..., 0]
                if has_item_side:
                    by_side = p @ S.T
                    scores += by_side[np.arange(len(u))[:, None, None], item_side[drawn]].sum(axis=2)
                violates = scores[:, 1:] > scores[:, :1] - 1.0
                row, trial = np.nonzero(violates)
                pair = u[row] * n_items + drawn[row, trial + 1]
                visited = positives[np.minimum(np.searchsorted(positives, pair), len(positives) - 1)] == pair
                violates[row[visited], trial[visited]] = False
                rows = np.flatnonzero(violates.any(axis=1))
                if not len(rows):
                    continue
                first = violates[rows].argmax(axis=1)
                u, i, j, p = u[rows], i[rows], drawn[rows, first + 1], p[rows]
                weight = (np.log(np.maximum(1.0, (n_items - 1) // (first + 1))) * ww[sel[rows]]).astype(np.float32)[:, None]
                difference = V[j] - V[i]
                if has_item_side:
                    difference += S[item_side[j]].sum(axis=1) - S[item_side[i]].sum(axis=1)
                for_user = weight * difference
                for_user[:, -1] = 0.0
                items, for_items = np.concatenate([i, j]), np.concatenate([-weight * p, weight * p])
                _adagrad(P, AP, u, for_user, cfg.learning_rate)
                _adagrad(V, AV, items, for_items, cfg.learning_rate)
                if has_user_side:
                    _side_step(G, AG, user_side[u], for_user, cfg.learning_rate)
                if has_item_side:
                    _side_step(S, AS, item_side[items], for_items, cfg.learning_rate)
        return shared

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("name", pa.string()), ("block", pa.int32()), *[(name, pa.binary()) for name in (*BLOCK, "sums", "times")]])
        sums, times = {}, {}
        for row in _blocks_of(batches):
            block = _unpacked(row)
            shared = train(block, row["block"])
            # Only what a block has changed takes part in the averages.
            for name in ("V", "S", "G"):
                own = np.flatnonzero((shared[f"A{name}"] != params[f"A{name}"]).any(axis=1))
                if name not in sums:
                    sums[name], times[name] = np.zeros((len(shared[name]), 2 * shared[name].shape[1])), np.zeros(len(shared[name]), np.int64)
                sums[name][own] += np.hstack([shared[name][own], shared[f"A{name}"][own]])
                times[name][own] += 1
            yield pa.RecordBatch.from_pylist([{"block": row["block"], **_packed(block)}], schema)
        for name, found in sums.items():
            for part, start in enumerate(range(0, len(found), SHARED_ROWS)):
                own = slice(start, start + SHARED_ROWS)
                if times[name][own].any():
                    yield pa.RecordBatch.from_pylist([{"name": name, "block": part, "sums": found[own].tobytes(), "times": times[name][own].tobytes()}], schema)

    return run


def _average(pdf: pd.DataFrame) -> pd.DataFrame:
    """The means of some shared vectors over all blocks that changed them; ``places`` says which these are."""
    times = sum(np.frombuffer(own, np.int64) for own in pdf["times"])
    sums = sum(np.frombuffer(own).reshape(len(times), -1) for own in pdf["sums"])
    changed = np.flatnonzero(times)
    means = (sums[changed] / times[changed, None]).astype(np.float32)
    places = changed + int(pdf["block"].iloc[0]) * SHARED_ROWS
    return pd.DataFrame([{"name": pdf["name"].iloc[0], "places": places.tobytes(), "means": means.tobytes()}])


def _side_lists(features: DataFrame | None, key: str) -> tuple[DataFrame | None, int]:
    """((key, side): the numbers of each entity's side features, how many there are)."""
    if features is None:
        return None, 0
    rows = features.select(key, F.explode("features").alias("feature")).where("feature is not null")
    number = F.row_number().over(Window.orderBy("feature")) - 1
    vocabulary = cut_lineage(rows.select("feature").distinct().select("feature", number.alias("number")), "features")
    numbered = rows.join(F.broadcast(vocabulary), "feature")
    return numbered.groupBy(key).agg(F.array_sort(F.collect_list("number")).alias("side")), vocabulary.count()


def customer_blocks(n_users: int, cfg: WarpConfig) -> int:
    return max(1, math.ceil(n_users / cfg.users_per_block), min(SIDE_BY_SIDE, n_users // LEAST_USERS))


def train_warp(train: DataFrame, cfg: WarpConfig, store_features: DataFrame | None = None,
               customer_features: DataFrame | None = None) -> WarpModel:
    """Train WARP on (customer_id, store_id, weight), optionally with side features.

    ``store_features``/``customer_features``: (id, features array<string>).
    A customer or store is represented by the sum of its identity vector and
    its feature vectors; stores also carry summed feature biases.
    """
    spark = train.sparkSession
    users = index_customers(train)
    items = cut_lineage(index_stores(train), "stores")
    n_items, n_users, dim = items.count(), users.count(), cfg.components

    store_side, n_store_feats = _side_lists(store_features, "store_id")
    customer_side, n_customer_feats = _side_lists(customer_features, "customer_id")
    side_of = {r["item_idx"]: r["side"] for r in items.join(store_side, "store_id").collect()} if store_side else {}

    def shared(name: str, rows: int, seed: int, fillers: int) -> dict:
        values = np.vstack([_init(rows, dim, seed, 0.0), np.zeros((fillers, dim + 1), dtype=np.float32)])
        return {name: values, f"A{name}": np.ones_like(values)}

    params = {"item_side": _padded([side_of.get(n, []) for n in range(n_items)], n_store_feats),
              **shared("V", n_items, cfg.seed, 0), **shared("S", n_store_feats, cfg.seed + 1, 1),
              **shared("G", n_customer_feats, cfg.seed + 2, 1)}

    n_block = customer_blocks(n_users, cfg)
    visits = (train.join(F.broadcast(items), "store_id").groupBy("customer_id")
              .agg(F.array_sort(F.collect_list(F.struct("item_idx", F.col("weight").cast("float").alias("weight")))).alias("visits")))
    state = visits.join(users, "customer_id")
    state = state.join(customer_side, "customer_id", "left") if customer_side else state.withColumn("side", F.lit(None))
    state = state.select(
        F.pmod("user_idx", F.lit(n_block)).cast("int").alias("block"), F.col("user_idx").cast("long").alias("idx"),
        F.col("visits.item_idx").alias("items"), F.col("visits.weight").alias("weights"), F.col("side").cast("array<int>").alias("side"))
    # Twice as many ranges as blocks, so that hardly two blocks share a file and wait for each other in one task.
    state = cut_lineage(state.repartitionByRange(2 * n_block, "block").groupBy("block")
                        .applyInPandas(_first_block(cfg, n_customer_feats), _BLOCK_SCHEMA), "warp_customers")

    # A task hands on one sum of the shared vectors, so there are no more of these than tasks that run at once.
    tasks = max(SIDE_BY_SIDE, spark.sparkContext.defaultParallelism)
    for round_no in range(max(1, math.ceil(cfg.epochs / cfg.local_epochs))):
        local_cfg = replace(cfg, local_epochs=min(cfg.local_epochs, cfg.epochs - round_no * cfg.local_epochs))
        result = cut_lineage(state.coalesce(tasks).mapInArrow(_warp_round(params, local_cfg, round_no), _ROUND_SCHEMA), "warp_round")
        state = result.where("name is null").select("block", *BLOCK)
        averages = (result.where("name is not null").select("name", "block", "sums", "times").groupBy("name", "block")
                    .applyInPandas(_average, "name string, places binary, means binary"))
        for r in averages.collect():  # one vector per store or feature
            places = np.frombuffer(r["places"], np.int64)
            means = np.frombuffer(r["means"], np.float32).reshape(len(places), -1)
            params[r["name"]][places], params[f"A{r['name']}"][places] = np.split(means, 2, axis=1)

    store_vecs = params["V"] + params["S"][params["item_side"]].sum(axis=1)
    item_vectors = (spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(store_vecs)], "item_idx int, vec array<float>")
                    .join(items, "item_idx").select("store_id", "vec"))

    G = params["G"]

    def customers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _blocks_of(batches):
            block = _unpacked(row)
            for start in range(0, len(block["idx"]), SHARED_ROWS):
                own = slice(start, start + SHARED_ROWS)
                vec = block["vec"][own] + G[block["side"][own]].sum(axis=1)
                ends = np.arange(0, vec.size + 1, vec.shape[1], dtype=np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(block["idx"][own].astype(np.int32)), pa.ListArray.from_arrays(ends, vec.ravel())], ["user_idx", "vec"])

    user_vectors = state.mapInArrow(customers, "user_idx int, vec array<float>").join(users, "user_idx").select("customer_id", "vec")
    return WarpModel(user_vectors, item_vectors)


def normalised_item_vectors(item_vectors: DataFrame, drop_last: bool = False) -> DataFrame:
    """(item_id, vec) unit store vectors, so list diversity can use 1 - dot as 1 - cosine.

    With ``drop_last`` the trailing bias component of WARP store vectors is
    left out.
    """
    from vitrina.functions.vectors import normalise
    vec = F.slice("vec", 1, F.size("vec") - 1) if drop_last else F.col("vec")
    return item_vectors.select(F.col("store_id").alias("item_id"), normalise(vec).alias("vec"))


def min_max_scaled(recs: DataFrame) -> DataFrame:
    """Scale scores per customer to [0, 1]; all equal -> 0.5."""
    w = Window.partitionBy("customer_id")
    lo, hi = F.min("score").over(w), F.max("score").over(w)
    return recs.withColumn("score", F.when(hi > lo, (F.col("score") - lo) / (hi - lo)).otherwise(F.lit(0.5)))
