"""Recommenders and metrics on small hand-built frames with hand-worked expectations."""

from __future__ import annotations

import math

import numpy as np

from vitrina.operators import store_recs
from vitrina.operators.similarity import blocked_cosine_topk, dense_topk, sparse_cosine

CASES = "customer_id string, train_stores array<string>, new_stores array<string>"


def test_sparse_cosine_matches_numpy(spark):
    rows = [("s1", "p1", 2.0), ("s1", "p2", 1.0), ("s2", "p1", 1.0), ("s3", "p3", 5.0), ("s2", "p2", -1.0)]
    df = spark.createDataFrame(rows, "store_id string, product_id string, value double")
    got = {(r[0], r[1]): r[2] for r in sparse_cosine(df, "store_id", "product_id", "value", "a", "b").collect()}
    s1, s2 = np.array([2.0, 1.0]), np.array([1.0, -1.0])
    assert set(got) == {("s1", "s2"), ("s2", "s1")}
    assert math.isclose(got[("s1", "s2")], s1 @ s2 / np.linalg.norm(s1) / np.linalg.norm(s2), abs_tol=1e-9)


def test_blocked_neighbours_agree_with_the_join_and_do_not_depend_on_block_size(spark):
    rng = np.random.default_rng(3)
    rows = [(f"c{c:03d}", f"s{s}", float(rng.integers(1, 4))) for c in range(60) for s in range(6)
            if rng.random() < 0.4]
    df = spark.createDataFrame(rows, "customer_id string, store_id string, visits double")
    exact = sparse_cosine(df, "customer_id", "store_id", "visits", "customer_id", "neighbour_id") \
        .filter("cosine > 0")
    expected = {}
    for r in exact.collect():
        expected.setdefault(r[0], []).append((-r[2], r[1]))
    expected = {c: [n for _, n in sorted(v)[:5]] for c, v in expected.items()}
    for per_block in (7, 1000):
        got = {}
        for r in blocked_cosine_topk(df, "customer_id", "store_id", "visits", 5, rows_per_block=per_block) \
                .orderBy("customer_id", "rank").collect():
            got.setdefault(r["customer_id"], []).append(r["neighbour_id"])
        assert got == expected


def test_dense_topk_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    items = rng.normal(size=(40, 8))
    queries = rng.normal(size=(9, 8))
    q = spark.createDataFrame([(f"q{i}", [float(x) for x in v]) for i, v in enumerate(queries)], "id string, v array<float>")
    it = spark.createDataFrame([(f"i{i:02d}", [float(x) for x in v]) for i, v in enumerate(items)], "id string, v array<float>")
    got = dense_topk(q, "id", "v", it, "id", "v", 5, rows_per_block=4).orderBy("query_id", "rank").collect()
    scores = queries.astype(np.float32).astype(np.float64) @ items.astype(np.float32).astype(np.float64).T
    for n in range(9):
        best = [f"i{j:02d}" for j in np.argsort(-scores[n], kind="stable")[:5]]
        assert [r["item_id"] for r in got if r["query_id"] == f"q{n}"] == best


def test_item_cf_keeps_zero_and_minus_one_entries(spark):
    cases = spark.createDataFrame([("c1", ["s1"], ["s2"])], CASES)
    universe = spark.createDataFrame([(s,) for s in ("s1", "s2", "s3")], "store_id string")
    sims = spark.createDataFrame([("s1", "s2", 0.5), ("s2", "s1", 0.5)], "store_a string, store_b string, cosine double")
    got = [(r["store_id"], r["score"]) for r in
           store_recs.item_cf_eval_topk(cases, universe, sims, 10).orderBy("rank").collect()]
    assert got == [("s2", 0.5), ("s3", 0.0), ("s1", -1.0)]


def test_cf_searches_work_out_their_cases_once(spark, monkeypatch):
    written, write = {}, store_recs.cut_lineage
    monkeypatch.setattr(store_recs, "cut_lineage", lambda df, purpose: written.setdefault(purpose, write(df, purpose)))
    cases = spark.createDataFrame([("c1", ["s1"], ["s2"]), ("c2", ["s1", "s2"], ["s3", None]), ("c3", ["s1"], []), (None, ["s1"], ["s2"]), ("c5", ["s9"], ["s1"])], CASES)
    visits = spark.createDataFrame([("c1", "s1", 1), ("c2", "s1", 1), ("c2", "s2", 2), ("c3", "s1", 3), (None, "s2", 1)], "customer_id string, store_id string, visits bigint")
    universe = visits.select("store_id")
    sims = spark.createDataFrame([("s1", "s2", 0.5), ("s2", "s1", 0.5)], "store_a string, store_b string, cosine double")
    by_items = store_recs.item_cf_eval_topk(cases, universe, sims, 1).collect()
    by_users = store_recs.user_cf_eval_topk(cases, visits).collect()
    assert [tuple(r) for r in by_items] == [("c1", 1, "s2", 0.5)]
    assert [tuple(r)[:3] for r in by_users] == [("c1", 1, "s2")]
    assert {purpose: [r["customer_id"] for r in df.collect()] for purpose, df in written.items()} == {"item_cf_cases": ["c1"], "user_cf_cases": ["c1"]}


def test_popularity_cut_at_twice_k_before_removing_visits(spark):
    cases = spark.createDataFrame([("c1", ["s1", "s2"], ["s5"]), ("c2", ["s9"], ["s1"])], CASES)
    popularity = spark.createDataFrame([(f"s{i}", 10 - i, i) for i in range(1, 6)],
                                       "store_id string, n_customers bigint, rank int")
    universe = popularity.select("store_id")
    got = store_recs.popularity_topk(cases, popularity, universe, k=1).collect()
    lists = {r["customer_id"]: r["store_id"] for r in got}
    # k = 1 keeps the two most popular stores; c1 visited both, so its list is empty.
    assert lists == {"c2": "s1"}


def test_popularity_lists_of_several_k_equal_each_alone(spark):
    cases = spark.createDataFrame([("c1", ["s1", "s2"], ["s5"]), ("c2", ["s9"], ["s1", None]), ("c3", [], ["s2"]), ("c4", ["s1"], ["s9"]), ("c5", ["s1"], [])], CASES)
    popularity = spark.createDataFrame([*((f"s{i}", 10 - i, i) for i in range(1, 6)), (None, 1, 6)], "store_id string, n_customers bigint, rank int")
    for universe in (popularity.select("store_id"), popularity.select("store_id").limit(0)):
        together = store_recs.popularity_topk(cases, popularity, universe, [1, 2, 10]).collect()
        for k in (1, 2, 10):
            alone = store_recs.popularity_topk(cases, popularity, universe, k)
            assert alone.columns == ["customer_id", "rank", "store_id", "score"]
            assert sorted(map(tuple, alone.collect())) == sorted(tuple(r)[:4] for r in together if r["k"] == k)
    assert together == []


def test_random_lists_are_reproducible_under_any_partitioning(spark):
    cases = spark.createDataFrame([(f"c{i}", ["s0"], ["s1"]) for i in range(30)], CASES)
    universe = spark.createDataFrame([(f"s{i}",) for i in range(12)], "store_id string")
    a = store_recs.random_store_topk(cases, universe, 5, seed=7).collect()
    b = store_recs.random_store_topk(cases.repartition(7), universe.repartition(3), 5, seed=7).collect()
    def key(rows):
        return sorted((r["customer_id"], r["rank"], r["store_id"]) for r in rows)

    assert key(a) == key(b)
    for c in {r["customer_id"] for r in a}:
        picked = [r["store_id"] for r in a if r["customer_id"] == c]
        assert len(picked) == 5 and len(set(picked)) == 5 and "s0" not in picked


def test_dedup_skips_taken_and_repeated_keys(spark):
    profiles = spark.createDataFrame(
        [("s1", "Shop", "Como"), ("s2", "Shop", "Como"), ("s3", None, "Como"), ("s4", "Other", "Lecco"),
         ("s5", "Mine", "Como")], "store_id string, merchant_name string, city string")
    cands = spark.createDataFrame([("q", "s1", 0.9), ("q", "s2", 0.8), ("q", "s3", 0.7), ("q", "s4", 0.6),
                                   ("q", "s6", 0.5)], "q string, store_id string, score double")
    taken = spark.createDataFrame([("q", "Other|Lecco")], "q string, named_key string")
    got = [r["store_id"] for r in store_recs.dedup_by_store_key(cands, "q", profiles, 5, taken).orderBy("rank").collect()]
    assert got == ["s1", "s3", "s6"]


def test_segment_fallback_uses_first_level_with_twenty_customers(spark):
    # 19 customers share the full segment, 20 share the nationality only.
    demo = [(f"a{i}", "CH", "age:26-35", "tourist:cross_border") for i in range(19)]
    demo += [("b0", "CH", "age:65+", "tourist:cross_border")]
    demographics = spark.createDataFrame(demo, "customer_id string, nationality string, age_bin string, "
                                               "tourist_type string")
    visits = spark.createDataFrame([(c[0], "s1" if c[0].startswith("a") else "s2", 1) for c in demo],
                                   "customer_id string, store_id string, visits bigint")
    cases = spark.createDataFrame([("a0", ["s9"], ["s3"])], CASES)
    labels = store_recs.segment_labels(visits, demographics)
    segments = store_recs.segment_store_visits(visits, labels)
    chosen = store_recs._chosen_segment(cases, labels, segments, "|").collect()
    assert chosen[0]["level"] == "nat" and chosen[0]["segment"] == "nat:CH"


def test_partial_top_selection_breaks_ties_by_column():
    from vitrina.operators.similarity import _stable_top
    rng = np.random.default_rng(9)
    scores = rng.integers(0, 5, size=(50, 300)).astype(float)
    for k in (1, 7, 40):
        expected = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        assert (_stable_top(scores, k) == expected).all()


def test_threshold_neighbours_equal_the_full_search(spark):
    from vitrina.operators.similarity import threshold_cosine_topk
    rng = np.random.default_rng(21)
    rows = []
    for c in range(150):
        # A hot store most customers visit, plus a few others with skewed counts.
        stores = {"hot"} if rng.random() < 0.8 else set()
        stores |= {f"s{int(x)}" for x in rng.integers(0, 12, size=int(rng.integers(0, 4)))}
        for s in stores:
            rows.append((f"c{c:03d}", s, float(rng.integers(-1, 4)) or 1.0))
    df = spark.createDataFrame(rows, "customer_id string, store_id string, visits double")
    full = blocked_cosine_topk(df, "customer_id", "store_id", "visits", 5, rows_per_block=40, positive_only=True)
    fast = threshold_cosine_topk(df, "customer_id", "store_id", "visits", 5, start_depth=2, growth=2)
    def key(frame):
        return sorted((r[0], r[1], r[2], round(r[3], 9)) for r in frame.collect())

    assert key(fast) == key(full)


def test_item_based_lists_do_not_depend_on_blocks(spark):
    stores = [f"s{n}" for n in range(9)]
    trains = [["s1"], ["s1"], ["s1", "s4"], ["s8", "x"], ["s0", "s2", "s5"]]
    cases = spark.createDataFrame([(f"c{n}", t, ["s7"]) for n, t in enumerate(trains)], "customer_id string, train_stores array<string>, new_stores array<string>")
    cosine = {(a, b): round(1 / (2 + abs(i - j)), 3) for i, a in enumerate(stores[:7]) for j, b in enumerate(stores[:7]) if i != j}
    similarity = spark.createDataFrame([(*pair, c) for pair, c in cosine.items()], "store_a string, store_b string, cosine double")
    universe = spark.createDataFrame([(s,) for s in stores], "store_id string")
    expected = set()
    for n, train in enumerate(trains):
        scores = {s: -1.0 if s in train else round(sum(cosine.get((t, s), 0.0) for t in train), 12) for s in stores}
        best = sorted(stores, key=lambda s: (-scores[s], s))[:8]
        expected |= {(f"c{n}", rank, s, scores[s]) for rank, s in enumerate(best, 1)}
    for blocks in ({}, {"sets_per_block": 2, "stores_per_block": 4}):
        assert {tuple(r) for r in store_recs.item_cf_eval_topk(cases, universe, similarity, 8, **blocks).collect()} == expected
