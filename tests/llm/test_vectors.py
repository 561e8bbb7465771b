"""Vector operators against brute force on small rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitrina.llm import near_vectors, top_products

ROW = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def vectors():
    draw = np.random.default_rng(3)
    centres = draw.standard_normal((12, 16))
    near = centres[draw.integers(0, 12, 400)] + 0.08 * draw.standard_normal((400, 16))
    near[50:60] = near[0]
    return near / np.linalg.norm(near, axis=1, keepdims=True)


def rows_of(vectors):
    odd = [(900, None, 1), (901, [float("nan")] * 16, 1), (902, [None] * 16, 1), (903, [0.0] * 16, 1), (904, [1.0, 2.0], 1), (905, [], 1), (906, [1.0] * 16, None)]
    return [(i, [float(x) for x in v], i % 3) for i, v in enumerate(vectors)] + odd


def test_top_products_equal_the_full_search(spark, vectors, monkeypatch):
    monkeypatch.setattr(top_products, "SHARD_ROWS", 100)
    monkeypatch.setattr(top_products, "LEAF_ROWS", 8)
    table = spark.createDataFrame(rows_of(vectors)[:-3], ROW).select("vec_id", top_products.whole_vectors(F.col("embedding"), 256).alias("vector"))
    found = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in top_products.top_products(table, table.where("vec_id % 50 = 0"), 5).collect()}
    usable = {i: np.floor(np.array(v, np.float32).astype(float) * 256) for i, v, _ in rows_of(vectors)[:-3] if v and None not in v and np.isfinite(v).all()}
    wanted = {}
    for query in (i for i in usable if i % 50 == 0):
        best = sorted((-int(usable[query] @ v), i) for i, v in usable.items() if i != query)[:5]
        wanted |= {(query, rank): (i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert found == wanted


def test_near_vectors_count_every_link(spark, vectors):
    found = {r["vec_id"]: r for r in near_vectors.near_vectors(spark.createDataFrame(rows_of(vectors), ROW), 0.98).collect()}
    exact = np.array(vectors, np.float32).astype(float)
    exact /= np.linalg.norm(exact, axis=1, keepdims=True)
    label = np.arange(len(exact)) % 3
    linked = (exact @ exact.T >= 0.98) & (label[:, None] == label) & ~np.eye(len(exact), dtype=bool)
    group = np.arange(len(exact))
    while True:
        lower = np.minimum(group, np.where(linked, group, len(exact)).min(1))
        if (lower == group).all():
            break
        group = lower
    assert all((found[i]["n_links"], found[i]["component_id"], found[i]["kept"]) == (linked[i].sum(), group[i], group[i] == i) for i in range(len(exact)))
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in (900, 901, 902, 903, 904, 905, 906))
