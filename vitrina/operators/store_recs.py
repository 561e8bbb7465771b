"""Store recommenders: item- and user-based CF, popularity, demographic, random.

Every recommender returns a ranked list in long form
``(query column, rank, store_id, score)``. Per-case work is bounded: a case
only ever touches about ``k`` plus its own train stores of any global list,
and the CF scorers run as blocked kernels or joins on bounded neighbourhoods.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrina.operators.similarity import (SCORE_DECIMALS, _assign_blocks, _stable_top, n_blocks, profile_cosine_topk,
                                          sparse_cosine, top_k_per_group)
from vitrina.session import cut_lineage

SEGMENT_MIN_CUSTOMERS = 20
SETS_AT_ONCE = 1024  # sets of train stores that are scored together against a block of stores


def cases_with_store_in(cases: DataFrame, universe: DataFrame, column: str = "new_stores") -> DataFrame:
    """Cases having at least one store of ``column`` in the universe (store_id rows)."""
    pairs = cases.select("customer_id", F.explode(column).alias("store_id"))
    hit = pairs.join(universe.select("store_id").distinct(), "store_id", "left_semi").select("customer_id").distinct()
    return cases.join(hit, "customer_id", "left_semi")


def relevant_in_universe(cases: DataFrame, universe: DataFrame) -> DataFrame:
    """(customer_id, store_id) of each case's new stores that lie in the universe."""
    pairs = cases.select("customer_id", F.explode("new_stores").alias("store_id"))
    return pairs.join(universe.select("store_id").distinct(), "store_id", "left_semi")


def item_cf_eval_topk(cases: DataFrame, universe: DataFrame, similarity: DataFrame, k: int = 10,
                      sets_per_block: int = 65536, stores_per_block: int = 4096) -> DataFrame:
    """Rank every universe store by summed similarity to the case's train stores.

    The case's own train stores score -1, stores without any similarity 0;
    both stay in the ranking. Ties by store_id. Cases with no train store or
    no new store in the universe are skipped.

    A list depends on the train stores only, so cases with equal ones share
    it. The similarities are copied once per ``sets_per_block`` different sets.
    """
    stores = universe.select("store_id").distinct()
    kept = cases_with_store_in(cases_with_store_in(cases, stores, "train_stores"), stores, "new_stores")
    # Written once, as the sets are counted, scored and joined back to their cases.
    kept = cut_lineage(kept.select("customer_id", "train_stores", F.sha2(F.to_json("train_stores"), 256).alias("set_id")), "item_cf_cases")
    sets = kept.select("set_id", "train_stores").dropDuplicates(["set_id"])
    sims = similarity.select(F.col("store_a"), F.col("store_b").alias("store_id"), "cosine")
    # Universe stores with their similarity column (stores without pairs keep one null row).
    columns = stores.join(sims, "store_id", "left")
    nq = n_blocks(sets, sets_per_block)
    ns = n_blocks(stores, stores_per_block)
    left = _assign_blocks(sets, "set_id", "qb", "ib", nq, ns)
    right = _assign_blocks(columns, "store_id", "ib", "qb", ns, nq)

    def places(ids: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Positions of the wanted ids among the sorted ``ids``, without those that aren't there."""
        found = np.searchsorted(ids, wanted)
        within = found < len(ids)
        return found[within][ids[found[within]] == wanted[within]]

    def kernel(q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        if q.empty or c.empty:
            return pd.DataFrame({"set_id": [], "store_id": [], "score": []}, dtype=object)
        cand = np.sort(c["store_id"].unique())
        known = c.dropna(subset=["store_a"])
        rows = np.sort(known["store_a"].unique()) if len(known) else np.array([], dtype=object)
        m = np.zeros((len(rows), len(cand)))
        if len(known):
            m[np.searchsorted(rows, known["store_a"].to_numpy()),
              np.searchsorted(cand, known["store_id"].to_numpy())] = known["cosine"].to_numpy()
        parts = []
        for start in range(0, len(q), SETS_AT_ONCE):
            chunk = q.iloc[start:start + SETS_AT_ONCE]
            indicator = np.zeros((len(chunk), len(rows)))
            train_mask = np.zeros((len(chunk), len(cand)), dtype=bool)
            for n, train in enumerate(chunk["train_stores"].to_numpy()):
                train = np.asarray(train, dtype=object)
                indicator[n, places(rows, train)] = 1.0
                train_mask[n, places(cand, train)] = True
            scores = np.round(indicator @ m, SCORE_DECIMALS)
            scores[train_mask] = -1.0
            top = _stable_top(scores, min(k, len(cand)))
            idx = np.repeat(np.arange(len(chunk)), top.shape[1])
            parts.append(pd.DataFrame({"set_id": chunk["set_id"].to_numpy()[idx], "store_id": cand[top.ravel()],
                                       "score": scores[idx, top.ravel()]}))
        return pd.concat(parts, ignore_index=True)

    local = (left.groupBy("qb", "ib").cogroup(right.groupBy("qb", "ib"))
             .applyInPandas(kernel, "set_id string, store_id string, score double"))
    best = top_k_per_group(local, ["set_id"], [F.col("score").desc(), F.col("store_id")], k)
    return kept.select("customer_id", "set_id").join(best, "set_id").select("customer_id", "rank", "store_id", "score")


def user_cf_cases(cases: DataFrame, visits: DataFrame) -> DataFrame:
    """Cases whose customer is in the visit matrix and with a new store in it."""
    in_matrix = cases.join(visits.select("customer_id").distinct(), "customer_id", "left_semi")
    return cases_with_store_in(in_matrix, visits.select("store_id").distinct(), "new_stores")


def customer_neighbours(visits: DataFrame, n: int = 20, queries: DataFrame | None = None) -> DataFrame:
    """The ``n`` most similar other customers with positive cosine (ties by id)."""
    return profile_cosine_topk(visits, "customer_id", "store_id", "visits", n, queries=queries)


def user_cf_eval_topk(cases: DataFrame, visits: DataFrame, k: int = 10, n_neighbours: int = 20) -> DataFrame:
    """Stores visited by the case's nearest customers, scored by summed similarity.

    Only stores outside the case's train stores with a positive score are
    ranked (ties by store id). A kept case may get no rows.
    """
    # Written once, as every round of the neighbour search reads them.
    kept = cut_lineage(user_cf_cases(cases, visits).select("customer_id"), "user_cf_cases")
    neighbours = customer_neighbours(visits, n_neighbours, queries=kept)
    theirs = visits.select(F.col("customer_id").alias("neighbour_id"), "store_id")
    own = visits.select("customer_id", "store_id")
    scored = (neighbours.join(theirs, "neighbour_id")
              .join(own, ["customer_id", "store_id"], "left_anti")
              .groupBy("customer_id", "store_id")
              .agg(F.round(F.sum("similarity"), SCORE_DECIMALS).alias("score"))
              .filter(F.col("score") > 0))
    best = top_k_per_group(scored, ["customer_id"], [F.col("score").desc(), F.col("store_id")], k)
    return best.select("customer_id", "rank", "store_id", "score")


def _ranked_minus_train(cases: DataFrame, ranked: DataFrame, k: int, join_on: list[str]) -> DataFrame:
    """Per case: ``ranked`` rows (with ``pos``) minus its train stores, first ``k``.

    Only the first ``k + |train|`` positions of a list can matter to a case,
    so rows beyond are dropped before the join result grows.
    """
    joined = (cases.join(ranked, join_on)
              .filter(F.col("pos") <= F.size("train_stores") + F.lit(k))
              .filter(~F.array_contains(F.col("train_stores"), F.col("store_id"))))
    return top_k_per_group(joined, ["customer_id"], [F.col("pos")], k)


def popularity_topk(cases: DataFrame, popularity: DataFrame, universe: DataFrame, k: int | list[int] = 10) -> DataFrame:
    """The 2k most popular universe stores, minus the case's train stores, first k.

    The cut at 2k comes before the exclusion, so lists can be shorter than k.
    With several ``k``, the stores are ranked once and each list has its ``k``.
    """
    ks = k if isinstance(k, list) else [k]
    stores = universe.select("store_id").distinct()
    kept = cases_with_store_in(cases, stores, "new_stores").select("customer_id", "train_stores")
    # The cut list has at most 2k entries, so it travels as a literal array
    # and each case filters it on its own row: no join, no shuffle.
    popular = (popularity.join(stores, "store_id", "left_semi").orderBy("rank").limit(2 * max(ks))
               .select("store_id", "n_customers").collect())
    listed = F.array(*[F.struct(F.lit(r["store_id"]).alias("store_id"), F.lit(r["n_customers"]).cast("long")
                                .alias("score")) for r in popular]) if popular else \
        F.array().cast("array<struct<store_id:string,score:bigint>>")

    def remaining(k: int) -> Column:
        return F.filter(F.slice(listed, 1, 2 * k), lambda s: ~F.array_contains(F.col("train_stores"), s["store_id"]))

    lists = F.array(*[F.struct(F.lit(k).alias("k"), F.slice(remaining(k), 1, k).alias("stores")) for k in ks])
    picked = kept.select("customer_id", F.inline(lists)).select("customer_id", "k", F.posexplode("stores").alias("pos", "entry"))
    return picked.select("customer_id", (F.col("pos") + 1).cast("int").alias("rank"),
                         F.col("entry.store_id").alias("store_id"), F.col("entry.score").alias("score"),
                         *(["k"] if isinstance(k, list) else []))


def segment_labels(customers: DataFrame, demographics: DataFrame) -> DataFrame:
    """nat / age / tourist labels per customer, with defaults for missing rows."""
    d = demographics.select("customer_id", "nationality", "age_bin", "tourist_type")
    joined = customers.select("customer_id").distinct().join(d, "customer_id", "left")
    nat = F.when(F.coalesce(F.col("nationality"), F.lit("")) != "",
                 F.concat(F.lit("nat:"), F.col("nationality"))).otherwise(F.lit("nat:unknown"))
    age = F.when(F.coalesce(F.col("age_bin"), F.lit("")) != "", F.col("age_bin")).otherwise(F.lit("age:unknown"))
    tourist = F.when(F.coalesce(F.col("tourist_type"), F.lit("")) != "",
                     F.col("tourist_type")).otherwise(F.lit("tourist:international"))
    return joined.select("customer_id", nat.alias("nat"), age.alias("age"), tourist.alias("tourist"))


def _segment_keys(labels: DataFrame, sep: str) -> DataFrame:
    """One row per (customer, level) with the customer's segment at that level."""
    keys = F.array(
        F.struct(F.lit("full").alias("level"), F.concat_ws(sep, "nat", "age", "tourist").alias("segment"),
                 F.lit(0).alias("level_order")),
        F.struct(F.lit("nat_age").alias("level"), F.concat_ws(sep, "nat", "age").alias("segment"),
                 F.lit(1).alias("level_order")),
        F.struct(F.lit("nat").alias("level"), F.col("nat").alias("segment"), F.lit(2).alias("level_order")),
        F.struct(F.lit("global").alias("level"), F.lit("").alias("segment"), F.lit(3).alias("level_order")))
    return labels.select("customer_id", F.inline(keys))


def segment_store_visits(visits: DataFrame, labels: DataFrame) -> DataFrame:
    """Visits per (level, segment, store) and distinct customers per segment.

    Expressed as one aggregation over the four segment levels of each pair,
    so hot segments (the global one holds everyone) combine map-side.
    """
    keyed = visits.join(_segment_keys(labels, "|"), "customer_id")
    per_store = keyed.groupBy("level", "segment", "store_id").agg(F.sum("visits").alias("visits"))
    sizes = keyed.groupBy("level", "segment").agg(F.countDistinct("customer_id").alias("segment_customers"))
    return per_store.join(sizes, ["level", "segment"])


def _chosen_segment(customers: DataFrame, labels: DataFrame, segments: DataFrame, sep: str) -> DataFrame:
    """First level whose segment of the customer has at least 20 customers, else global."""
    sizes = segments.select("level", "segment", "segment_customers").distinct()
    keys = _segment_keys(labels.join(customers.select("customer_id"), "customer_id", "left_semi"), sep)
    sized = keys.join(sizes.withColumn("segment", F.col("segment")), ["level", "segment"], "left")
    ok = (F.col("level") == "global") | (F.coalesce(F.col("segment_customers"), F.lit(0)) >= SEGMENT_MIN_CUSTOMERS)
    eligible = sized.filter(ok)
    first = Window.partitionBy("customer_id").orderBy("level_order")
    return (eligible.withColumn("_n", F.row_number().over(first)).filter(F.col("_n") == 1)
            .select("customer_id", "level", "segment"))


def _segment_ranked(segments: DataFrame, k_plus: int) -> DataFrame:
    """Per (level, segment): stores by visits descending, ties by id, first ``k_plus``."""
    w = Window.partitionBy("level", "segment").orderBy(F.col("visits").desc(), F.col("store_id"))
    return (segments.withColumn("pos", F.row_number().over(w)).filter(F.col("pos") <= k_plus)
            .select("level", "segment", "store_id", "visits", "pos"))


def demographic_eval_topk(cases: DataFrame, visits: DataFrame, demographics: DataFrame, k: int = 10) -> DataFrame:
    """Most visited train stores of the customer's segment, falling back to coarser ones."""
    universe = visits.select("store_id").distinct()
    kept = cases_with_store_in(cases, universe, "new_stores").select("customer_id", "train_stores")
    labels = segment_labels(visits.select("customer_id").unionByName(kept.select("customer_id")), demographics)
    segments = segment_store_visits(visits, labels)
    chosen = _chosen_segment(kept, labels, segments, "|")
    max_train = kept.agg(F.max(F.size("train_stores"))).first()[0] or 0
    ranked = _segment_ranked(segments, k + int(max_train))
    with_seg = kept.join(chosen, "customer_id")
    best = _ranked_minus_train(with_seg, ranked, k, ["level", "segment"])
    return best.select("customer_id", "rank", "store_id", F.col("visits").alias("score"), "level")


def demographic_live(queries: DataFrame, visits_all: DataFrame, demographics: DataFrame, k: int = 5) -> DataFrame:
    """Unvisited stores of the customer's segment over the full history, rank-decay scored.

    ``queries`` holds customer_id; unknown customers fall back to default
    labels. score at rank r is 1 - (r - 1) / n with n the length of the whole
    ranked list after removing the customer's visited stores.
    """
    q = queries.select("customer_id").distinct()
    labels = segment_labels(visits_all.select("customer_id").unionByName(q), demographics)
    segments = segment_store_visits(visits_all, labels)
    chosen = _chosen_segment(q, labels, segments, "|")
    visited = visits_all.groupBy("customer_id").agg(F.collect_set("store_id").alias("train_stores"))
    with_seg = q.join(chosen, "customer_id").join(visited, "customer_id", "left").withColumn(
        "train_stores", F.coalesce(F.col("train_stores"), F.array().cast("array<string>")))
    seg_sizes = segments.groupBy("level", "segment").agg(F.count("*").alias("seg_len"))
    visited_in_seg = (with_seg.select("customer_id", "level", "segment", F.explode("train_stores").alias("store_id"))
                      .join(segments.select("level", "segment", "store_id"), ["level", "segment", "store_id"],
                            "left_semi")
                      .groupBy("customer_id").agg(F.count("*").alias("seen")))
    max_train = with_seg.agg(F.max(F.size("train_stores"))).first()[0] or 0
    ranked = _segment_ranked(segments, k + int(max_train))
    best = _ranked_minus_train(with_seg, ranked, k, ["level", "segment"])
    n = (with_seg.join(seg_sizes, ["level", "segment"])
         .join(visited_in_seg, "customer_id", "left")
         .select("customer_id", (F.col("seg_len") - F.coalesce(F.col("seen"), F.lit(0))).alias("n_ranked")))
    label = (F.when(F.col("level") == "full", F.regexp_replace("segment", r"\|", "+"))
             .when(F.col("level") == "nat_age", F.regexp_replace("segment", r"\|", "+"))
             .when(F.col("level") == "nat", F.col("segment")).otherwise(F.lit("global")))
    return best.join(n, "customer_id").select(
        "customer_id", "rank", "store_id",
        (F.lit(1.0) - (F.col("rank") - 1) / F.col("n_ranked")).alias("score"), label.alias("segment"))


def random_store_topk(cases: DataFrame, universe: DataFrame, k: int = 10, seed: int = 42) -> DataFrame:
    """k distinct stores per case drawn uniformly from the universe minus its train stores.

    Stores are numbered by id; each case draws ``k + |train|`` distinct
    numbers with a generator seeded by (seed, hash of the customer), drops
    its train stores and keeps the first ``k``. Results depend only on the
    seed and the input, never on partitioning.
    """
    stores = universe.select("store_id").distinct()
    kept = cases_with_store_in(cases, stores, "new_stores").select("customer_id", "train_stores")
    # Stores are bounded by the domain, so one ordered numbering is cheap.
    indexed = stores.withColumn("store_index", (F.row_number().over(Window.orderBy("store_id")) - 1).cast("long"))
    n_stores = indexed.count()
    draws = draw_distinct_indices(
        kept.select("customer_id", F.size("train_stores").alias("n_extra")), "customer_id", n_stores, k, seed)
    picked = (draws.join(indexed, "store_index").join(kept, "customer_id")
              .filter(~F.array_contains("train_stores", F.col("store_id"))))
    best = top_k_per_group(picked, ["customer_id"], [F.col("draw")], k)
    return best.select("customer_id", "rank", "store_id")


def draw_distinct_indices(queries: DataFrame, key: str, population: int, k: int, seed: int) -> DataFrame:
    """Per query row, ``min(population, k + n_extra)`` distinct indices in random order.

    Output: ``key``, ``draw`` (order of drawing), ``store_index``/``item_index``
    named ``store_index``. Deterministic per (seed, key).
    """
    hashed = queries.select(key, "n_extra", F.xxhash64(F.col(key).cast("string")).alias("_h"))
    schema = f"{key} {dict(hashed.dtypes)[key]}, draw int, store_index long"

    def sample(batches):
        for pdf in batches:
            out_keys, out_draw, out_idx = [], [], []
            for key_value, extra, h in zip(pdf[key].to_numpy(), pdf["n_extra"].to_numpy(), pdf["_h"].to_numpy()):
                m = int(min(population, k + int(extra)))
                rng = np.random.Generator(np.random.PCG64([seed, int(h) & 0xFFFFFFFFFFFFFFFF]))
                chosen = rng.choice(population, size=m, replace=False) if m else np.array([], dtype=np.int64)
                out_keys.extend([key_value] * m)
                out_draw.extend(range(m))
                out_idx.extend(chosen.tolist())
            yield pd.DataFrame({key: out_keys, "draw": np.asarray(out_draw, dtype=np.int32),
                                "store_index": np.asarray(out_idx, dtype=np.int64)})

    return hashed.mapInPandas(sample, schema)


def store_keys(profiles: DataFrame) -> DataFrame:
    """Dedup key per profiled store: 'merchant_name|city' when the name is non-empty."""
    named = F.col("merchant_name").isNotNull() & (F.col("merchant_name") != "")
    return profiles.select("store_id", F.when(named, F.concat_ws("|", F.col("merchant_name"),
                                                                  F.coalesce(F.col("city"), F.lit(""))))
                           .alias("named_key"))


def dedup_by_store_key(candidates: DataFrame, query: str, profiles: DataFrame, k: int,
                       taken: DataFrame | None = None) -> DataFrame:
    """Accept candidates in score order, one per dedup key, skipping taken keys.

    ``candidates``: (query, store_id, score); ``taken``: (query, named_key)
    pairs blocked in advance. A store without a named key is its own key.
    Because a skipped candidate never takes its key, accepting greedily is
    the same as keeping the best candidate per key.
    """
    keys = store_keys(profiles)
    keyed = candidates.join(keys, "store_id", "left").withColumn(
        "_key", F.coalesce(F.col("named_key"), F.concat(F.lit("\u0000"), F.col("store_id"))))
    if taken is not None:
        keyed = keyed.join(taken.select(query, F.col("named_key").alias("_key")).distinct(), [query, "_key"],
                           "left_anti")
    first = top_k_per_group(keyed, [query, "_key"], [F.col("score").desc(), F.col("store_id")], 1, "_kr")
    best = top_k_per_group(first, [query], [F.col("score").desc(), F.col("store_id")], k)
    return best.select(query, "rank", "store_id", "score")


def similar_stores(queries: DataFrame, quantities: DataFrame, profiles: DataFrame, k: int = 5) -> DataFrame:
    """Most similar other stores by product mix, one per merchant|city key, with profile fields."""
    q = queries.select(F.col("query_store")).distinct()
    sims = sparse_cosine_for(quantities)
    cands = (sims.join(q.withColumnRenamed("query_store", "store_a"), "store_a", "left_semi")
             .filter(F.col("cosine") > 0)
             .select(F.col("store_a").alias("query_store"), F.col("store_b").alias("store_id"),
                     F.col("cosine").alias("score")))
    own = store_keys(profiles).filter(F.col("named_key").isNotNull()).select(
        F.col("store_id").alias("query_store"), "named_key")
    ranked = dedup_by_store_key(cands, "query_store", profiles, k, taken=own)
    return ranked.join(profiles.select("store_id", "merchant_name", "city"), "store_id", "left").select(
        "query_store", "rank", "store_id", "score", "merchant_name", "city")


def sparse_cosine_for(quantities: DataFrame) -> DataFrame:
    """Store x store cosine over a (store_id, product_id, value) matrix."""
    return sparse_cosine(quantities, "store_id", "product_id", "value", "store_a", "store_b")


def user_cf_live(queries: DataFrame, spend: DataFrame, profiles: DataFrame, k: int = 5,
                 n_neighbours: int = 20) -> DataFrame:
    """Unvisited stores from the 20 nearest customers by spend, normalised, deduplicated.

    Scores are divided by the query's best raw score before deduplication, so
    the first surviving row may score below 1.
    """
    q = queries.select("customer_id").distinct().join(spend.select("customer_id").distinct(), "customer_id",
                                                       "left_semi")
    neighbours = profile_cosine_topk(spend, "customer_id", "store_id", "value", n_neighbours, queries=q)
    theirs = spend.select(F.col("customer_id").alias("neighbour_id"), "store_id")
    own = spend.select("customer_id", "store_id")
    raw = (neighbours.join(theirs, "neighbour_id").join(own, ["customer_id", "store_id"], "left_anti")
           .groupBy("customer_id", "store_id").agg(F.sum("similarity").alias("raw")))
    best_raw = Window.partitionBy("customer_id")
    cands = raw.select("customer_id", "store_id",
                       F.round(F.col("raw") / F.max("raw").over(best_raw), SCORE_DECIMALS).alias("score"))
    taken = own.join(store_keys(profiles).filter(F.col("named_key").isNotNull()), "store_id").select(
        "customer_id", "named_key")
    return dedup_by_store_key(cands, "customer_id", profiles, k, taken=taken)
