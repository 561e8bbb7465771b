"""Recommendations from chosen products, and favourites traced back to searches."""

from __future__ import annotations

import numpy as np
import pytest

from compare import data_dir
from vitrina.operators import similarity
from vitrina.operators.similarity import dense_topk
from vitrina.plans import favourites, retrieval
from vitrina.plans.inputs import Inputs


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_adds_are_traced_to_the_latest_search(spark, tables, tmp_path):
    folder = data_dir(tables)
    inputs = Inputs(spark, folder)
    requests = [r for r in inputs.requests.select("request_id", "session_id", "received_at", "endpoint").distinct().collect()
                if r["endpoint"] in favourites.SEARCHES]
    results = {}
    for job in (retrieval.text_search, retrieval.image_search, retrieval.chat_product_candidates):
        results |= {(r["request_id"], r["product_id"]): (r["rank"], r["score"]) for r in job(spark, folder).collect()}
    expected = {}
    for e in inputs.raw("favorite_actions").collect():
        if (e["action"] or "").strip().lower() == "add":
            earlier = [(r["received_at"], r["request_id"]) for r in requests
                       if e["session_id"] and r["session_id"] == e["session_id"] and e["event_ts"] and r["received_at"] and r["received_at"] <= e["event_ts"]]
            request = max(earlier)[1] if earlier else None
            expected[e["event_id"]] = (e["session_id"], e["product_id"], request, *results.get((request, e["product_id"]), (None, None)))
    found = favourites.favorites_from_search(spark, folder, str(tmp_path / "report"))
    rows = found.collect()
    assert len(rows) == len(expected) and {r[0]: tuple(r)[1:] for r in rows} == expected
    report = spark.read.json(str(tmp_path / "report")).first()
    assert report["after_search"] == sum(v[2] is not None for v in expected.values())
    assert report["found"] == sum(v[3] is not None for v in expected.values())


def test_excluded_items_make_room_for_the_next(spark):
    rng = np.random.default_rng(3)
    items = {f"i{n:03}": rng.normal(size=4).tolist() for n in range(80)}
    skipped = {"i001": ["i002", "i002", "none", None], "i005": None, "i007": sorted(items)[:78], "i009": []}
    queries = spark.createDataFrame([(q, items[q], s) for q, s in skipped.items()], "id string, vec array<double>, skipped array<string>")
    rows = spark.createDataFrame(list(items.items()), "id string, vec array<double>")
    found = dense_topk(queries, "id", "vec", rows, "id", "vec", 5, exclude_self=True, rows_per_block=30, excluded="skipped").collect()
    for query, without in skipped.items():
        left = sorted((-round(float(np.dot(items[query], v)), 12), i) for i, v in items.items() if i != query and i not in (without or []))[:5]
        assert [r["item_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == query] == [i for _, i in left]


def test_no_queries_have_no_results(spark):
    rows = spark.createDataFrame([("a", [1.0, 0.0])], "id string, vec array<double>")
    assert dense_topk(rows.where("id = 'b'"), "id", "vec", rows, "id", "vec", 5).collect() == []


def test_long_lists_are_found_in_smaller_blocks(spark, monkeypatch):
    asked = []
    blocks = similarity.n_blocks
    monkeypatch.setattr(similarity, "n_blocks", lambda df, rows: asked.append(rows) or blocks(df, rows))
    rows = spark.createDataFrame([(f"i{n}", [float(n), 1.0]) for n in range(20)], "id string, vec array<double>")
    found = dense_topk(rows, "id", "vec", rows, "id", "vec", 1000)
    assert asked == [2000, 65536] and found.count() == 400
