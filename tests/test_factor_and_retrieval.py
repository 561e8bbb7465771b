"""Learned models on planted structure; approximate search against exact search."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F

from vitrina.operators import factor, similarity


def planted(spark):
    """4 blocks of 10 stores and 60 customers; each customer visits stores of its own block.

    One visited store per customer is held out as the 'new' store of its case.
    """
    rng = np.random.default_rng(11)
    train, cases = [], []
    for b in range(4):
        stores = [f"b{b}s{s}" for s in range(10)]
        for c in range(60):
            cid = f"b{b}c{c:02d}"
            chosen = list(rng.choice(stores, size=4, replace=False))
            held = chosen.pop()
            train += [(cid, s, float(rng.integers(1, 4))) for s in chosen]
            cases.append((cid, sorted(chosen), [held]))
    t = spark.createDataFrame(train, "customer_id string, store_id string, weight double")
    c = spark.createDataFrame(cases, "customer_id string, train_stores array<string>, new_stores array<string>")
    return t, c


def test_factor_lists_exclude_visits_and_rank_contiguously(spark):
    train, cases = planted(spark)
    warp = factor.train_warp(train, factor.WarpConfig(components=8, epochs=3))
    recs = factor.score_stores(warp.user_vectors, warp.item_vectors, cases, train, 5)
    assert recs.join(train, ["customer_id", "store_id"], "left_semi").count() == 0
    per = recs.groupBy("customer_id").agg(F.max("rank").alias("m"), F.count("*").alias("n")).collect()
    assert all(r["m"] == r["n"] <= 5 for r in per)


def test_scores_held_at_once_do_not_grow_with_the_items():
    assert all(similarity.queries_at_once(n) * n <= similarity.SCORES_HELD for n in (1, 5_000, 65_536, 1_000_000))
    assert similarity.queries_at_once(0) == similarity.QUERY_CHUNK and similarity.queries_at_once(10 ** 9) == 1


def test_warp_trains_side_by_side_before_blocks_are_full():
    cfg = factor.WarpConfig(users_per_block=20_000)
    assert [factor.customer_blocks(n, cfg) for n in (0, 2_000, 11_000, 100_000, 1_000_000)] == [1, 1, 4, 12, 50]


def test_a_training_task_hands_on_one_sum_of_the_shared_vectors_for_all_its_blocks():
    cfg = factor.WarpConfig(components=4, local_epochs=1)
    visits = {"items": [[0, 1], [1, 2], [3]], "weights": [[1.0, 2.0], [1.0, 1.0], [3.0]], "side": [None] * 3}
    packed = [factor._first_block(cfg, 0)(pd.DataFrame({"block": n, "idx": [n, n + 2, n + 4], **visits})) for n in (0, 1)]
    stores, nothing = factor._init(6, 4, 1, 0.0), np.zeros((1, 5), np.float32)
    params = {"item_side": np.zeros((6, 1), np.int64), "V": stores, "AV": np.ones_like(stores),
              "S": nothing, "AS": nothing + 1, "G": nothing, "AG": nothing + 1}

    def trained(blocks):
        batch = pa.RecordBatch.from_pandas(pd.concat(blocks), preserve_index=False)
        rows = [row for out in factor._warp_round(params, cfg, 0)(iter([batch])) for row in out.to_pylist()]
        return [r for r in rows if r["name"] is None], pd.DataFrame([r for r in rows if r["name"]])

    customers, together = trained(packed)
    assert [r["block"] for r in customers] == [0, 1] and len(together) == 1
    apart = pd.concat([trained([own])[1] for own in packed])
    assert len(apart) == 2 and factor._average(apart).equals(factor._average(together))


def test_als_gives_all_cores_customers_to_solve():
    assert [factor.als_customer_blocks(n) for n in (0, 10_000, 120_000, 1_200_000, 6_000_000)] == [4, 4, 24, 24, 120]
