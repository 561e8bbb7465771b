"""Similarity between rows of sparse matrices and exact top-k vector search.

Three physical strategies:

* ``sparse_cosine`` joins a long-form matrix with itself on the shared
  column and sums the products per pair. Spark aggregates partially right
  after the join, so each task ships at most one row per pair it saw. It is
  meant for entities whose pair count is bounded, such as stores.
* ``blocked_cosine_topk`` and ``dense_topk`` split queries and items into
  blocks, pair every query block with every item block through a keyed
  cogroup, and let one vectorised NumPy kernel per block pair emit only its
  local top-k. A final ``row_number`` merges the local lists. No task ever
  holds more than two blocks, and no all-pairs table is materialised, which
  matters when one hot store links millions of customers to each other.
* ``threshold_cosine_topk`` finds each row's nearest rows exactly by
  reading only the heads of per-column sorted lists (the threshold
  algorithm), deepening per query until its top-n is provably settled.
* ``profile_cosine_topk`` is what customer neighbours use. Rows of equal
  direction, such as all customers who know one store only, have the same
  similarity to every other row. They are searched for as one profile by the
  threshold algorithm, and the profiles found are then expanded to rows. A
  million customers of one flagship store therefore cost no more pairs than one.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Scores are rounded before ranking so ties do not depend on summation order.
SCORE_DECIMALS = 12


def n_blocks(df: DataFrame, rows_per_block: int) -> int:
    """Number of blocks so that each holds about ``rows_per_block`` rows."""
    return max(1, math.ceil(df.count() / rows_per_block))


def top_k_per_group(df: DataFrame, group: list[str], order: list, k: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows per group under ``order`` and number them 1..k.

    Planned as a map-side group limit followed by one window per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def sparse_cosine(matrix: DataFrame, row: str, col: str, value: str, left: str, right: str) -> DataFrame:
    """Cosine between the rows of a long-form matrix, for pairs sharing a column.

    One row per ordered pair of different rows having at least one column
    where both values are non-zero. Norms run over all of a row's values.
    Rows with a zero norm give no pairs.
    """
    cells = matrix.select(F.col(row).alias("_r"), F.col(col).alias("_c"), F.col(value).cast("double").alias("_v"))
    norms = (cells.groupBy("_r").agg(F.sqrt(F.sum(F.col("_v") * F.col("_v"))).alias("_n"))
             .filter(F.col("_n") > 0))
    nonzero = cells.filter(F.col("_v") != 0)
    a = nonzero.select(F.col("_r").alias("_a"), "_c", F.col("_v").alias("_va"))
    b = nonzero.select(F.col("_r").alias("_b"), "_c", F.col("_v").alias("_vb"))
    dots = (a.join(b, "_c").filter(F.col("_a") != F.col("_b"))
            .groupBy("_a", "_b").agg(F.sum(F.col("_va") * F.col("_vb")).alias("_dot")))
    na = norms.select(F.col("_r").alias("_a"), F.col("_n").alias("_na"))
    nb = norms.select(F.col("_r").alias("_b"), F.col("_n").alias("_nb"))
    cos = F.round(F.col("_dot") / (F.col("_na") * F.col("_nb")), SCORE_DECIMALS)
    return dots.join(na, "_a").join(nb, "_b").select(
        F.col("_a").alias(left), F.col("_b").alias(right), cos.alias("cosine"))


def _assign_blocks(df: DataFrame, key: str, own: str, other: str, n_own: int, n_other: int) -> DataFrame:
    """Tag rows with their block and replicate them once per block of the other side."""
    return (df.withColumn(own, F.pmod(F.xxhash64(F.col(key)), F.lit(n_own)).cast("int"))
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)))))


def _stable_top(scores: np.ndarray, k: int) -> np.ndarray:
    """Column order of the ``k`` best per row: score descending, column index ascending.

    A partial partition finds each row's k-th best score; only columns at or
    above it (ties included) are sorted, so rows cost O(n + k log k).
    """
    n = scores.shape[1]
    if k >= n or n <= 64:
        return np.argsort(-scores, axis=1, kind="stable")[:, :k]
    kth = -np.partition(-scores, k - 1, axis=1)[:, k - 1]
    out = np.empty((scores.shape[0], k), dtype=np.int64)
    for r in range(scores.shape[0]):
        cand = np.nonzero(scores[r] >= kth[r])[0]
        order = np.lexsort((cand, -scores[r, cand]))
        out[r] = cand[order[:k]]
    return out


def blocked_cosine_topk(matrix: DataFrame, row: str, col: str, value: str, n: int,
                        rows_per_block: int = 2048, positive_only: bool = True,
                        queries: DataFrame | None = None) -> DataFrame:
    """For every row, its ``n`` most cosine-similar other rows (ties by id ascending).

    Columns are few (e.g. stores), rows many (e.g. customers). With
    ``queries`` (a frame with the ``row`` column) only those rows are
    searched for. Output columns: ``row``, ``rank``, ``neighbour_id``,
    ``similarity``.
    """
    cells = matrix.select(F.col(row).cast("string").alias("r"), F.col(col).cast("string").alias("c"),
                          F.col(value).cast("double").alias("v"))
    nb = n_blocks(cells.select("r").distinct(), rows_per_block)
    asked = cells
    if queries is not None:
        asked = cells.join(queries.select(F.col(row).cast("string").alias("r")).distinct(), "r", "left_semi")
    left = _assign_blocks(asked, "r", "qb", "ib", nb, nb)
    # Fresh column identities keep the self-cogroup unambiguous.
    right = _assign_blocks(cells.select(*[F.col(c).alias(c) for c in cells.columns]), "r", "ib", "qb", nb, nb)

    def kernel(q: pd.DataFrame, i: pd.DataFrame) -> pd.DataFrame:
        if q.empty or i.empty:
            return pd.DataFrame({"r": [], "neighbour_id": [], "similarity": []}, dtype=object)
        cols = pd.Index(pd.unique(pd.concat([q["c"], i["c"]], ignore_index=True)))
        q_ids = np.sort(q["r"].unique())
        i_ids = np.sort(i["r"].unique())
        qm = np.zeros((len(q_ids), len(cols)))
        im = np.zeros((len(i_ids), len(cols)))
        np.add.at(qm, (np.searchsorted(q_ids, q["r"].to_numpy()), cols.get_indexer(q["c"])), q["v"].to_numpy())
        np.add.at(im, (np.searchsorted(i_ids, i["r"].to_numpy()), cols.get_indexer(i["c"])), i["v"].to_numpy())
        qn = np.linalg.norm(qm, axis=1)
        inn = np.linalg.norm(im, axis=1)
        with np.errstate(divide="ignore", invalid="ignore"):
            sims = (qm @ im.T) / np.outer(qn, inn)
        sims = np.round(np.nan_to_num(sims, nan=-np.inf), SCORE_DECIMALS)
        sims[np.equal.outer(q_ids, i_ids)] = -np.inf
        if positive_only:
            sims[sims <= 0] = -np.inf
        top = _stable_top(sims, min(n, len(i_ids)))
        rows = np.repeat(np.arange(len(q_ids)), top.shape[1])
        picked = sims[rows, top.ravel()]
        keep = np.isfinite(picked)
        return pd.DataFrame({"r": q_ids[rows][keep], "neighbour_id": i_ids[top.ravel()][keep],
                             "similarity": picked[keep]})

    local = (left.groupBy("qb", "ib").cogroup(right.groupBy("qb", "ib"))
             .applyInPandas(kernel, "r string, neighbour_id string, similarity double"))
    best = top_k_per_group(local, ["r"], [F.col("similarity").desc(), F.col("neighbour_id")], n)
    return best.select(F.col("r").alias(row), "rank", "neighbour_id", "similarity")


QUERY_CHUNK = 512
SCORES_HELD = 2_000_000  # that a task computes at once; ranking them takes several copies
ROWS_FOUND = 2_000_000  # that a block of queries may find in a block of items


def _places(ids: np.ndarray, wanted: list) -> tuple[np.ndarray, np.ndarray]:
    """(row of ``wanted``, position in the sorted ``ids``) of every wanted id that is there, repeated ids included."""
    rows = np.repeat(np.arange(len(wanted)), [len(w) for w in wanted])
    flat = np.concatenate([np.asarray(w, dtype=object) for w in wanted])
    first, last = np.searchsorted(ids, flat, "left"), np.searchsorted(ids, flat, "right")
    found = last - first
    within = np.arange(found.sum()) - np.repeat(np.cumsum(found) - found, found)
    return np.repeat(rows, found), np.repeat(first, found) + within


def queries_at_once(n_items: int) -> int:
    """How many queries are scored together against this many items."""
    return max(1, min(QUERY_CHUNK, SCORES_HELD // max(1, n_items)))


def dense_topk(queries: DataFrame, query_id: str, query_vec: str, items: DataFrame, item_id: str,
               item_vec: str, k: int, exclude_self: bool = False, rows_per_block: int = 65536,
               excluded: str | None = None) -> DataFrame:
    """Exact top-``k`` items per query by dot product (ties by item id ascending).

    ``queries`` and ``items`` carry an id and a numeric array each. With
    ``exclude_self`` an item whose id equals the query id is skipped;
    ``excluded`` names a column of ``queries`` with an array of further item
    ids to skip (null skips none).
    Output columns: ``query_id``, ``rank``, ``item_id``, ``score``.

    Large blocks keep the replication of each side (the number of blocks of
    the other side) low; inside a block pair queries are scored in chunks of
    at most ``SCORES_HELD`` scores, whatever the number of items. With a large
    ``k`` fewer queries share a block, as all that they find is held at once.
    """
    own = F.array(F.col(query_id).cast("string")) if exclude_self else F.array().cast("array<string>")
    listed = F.coalesce(F.col(excluded).cast("array<string>"), F.array().cast("array<string>")) if excluded else None
    skipped = F.array_compact(own if listed is None else F.concat(own, listed))
    skips = exclude_self or excluded is not None
    q = queries.select(F.col(query_id).cast("string").alias("qid"), F.col(query_vec).alias("qv"),
                       *([skipped.alias("skipped")] if skips else []))
    i = items.select(F.col(item_id).cast("string").alias("iid"), F.col(item_vec).alias("iv"))
    nq = n_blocks(q, min(rows_per_block, max(QUERY_CHUNK, ROWS_FOUND // max(1, min(k, rows_per_block)))))
    ni = n_blocks(i, rows_per_block)
    left = _assign_blocks(q, "qid", "qb", "ib", nq, ni)
    right = _assign_blocks(i, "iid", "ib", "qb", ni, nq)

    def kernel(qp: pd.DataFrame, ip: pd.DataFrame) -> pd.DataFrame:
        if qp.empty or ip.empty:
            return pd.DataFrame({"qid": [], "iid": [], "score": []}, dtype=object)
        ip = ip.sort_values("iid", kind="stable")
        im = np.stack(ip["iv"].to_numpy()).astype(np.float64)
        i_ids = ip["iid"].to_numpy()
        parts = []
        at_once = queries_at_once(len(i_ids))
        for start in range(0, len(qp), at_once):
            chunk = qp.iloc[start:start + at_once]
            qm = np.stack(chunk["qv"].to_numpy()).astype(np.float64)
            scores = np.round(qm @ im.T, SCORE_DECIMALS)
            q_ids = chunk["qid"].to_numpy()
            if skips:
                scores[_places(i_ids, chunk["skipped"].tolist())] = -np.inf
            top = _stable_top(scores, min(k, len(i_ids)))
            rows = np.repeat(np.arange(len(q_ids)), top.shape[1])
            picked = scores[rows, top.ravel()]
            keep = np.isfinite(picked)
            parts.append(pd.DataFrame({"qid": q_ids[rows][keep], "iid": i_ids[top.ravel()][keep],
                                       "score": picked[keep]}))
        return pd.concat(parts, ignore_index=True)

    local = (left.groupBy("qb", "ib").cogroup(right.groupBy("qb", "ib"))
             .applyInPandas(kernel, "qid string, iid string, score double"))
    best = top_k_per_group(local, ["qid"], [F.col("score").desc(), F.col("iid")], k)
    return best.select(F.col("qid").alias("query_id"), "rank", F.col("iid").alias("item_id"), "score")


def threshold_cosine_topk(matrix: DataFrame, row: str, col: str, value: str, n: int,
                          queries: DataFrame | None = None, start_depth: int = 128, growth: int = 8,
                          tolerance: float = 1e-9) -> DataFrame:
    """Exact top-``n`` cosine neighbours per row with positive similarity (ties by id).

    Threshold algorithm over per-column sorted lists: every column (e.g.
    store) ranks its rows (e.g. customers) by normalised value, once. A
    query reads only the first ``depth`` entries of the lists of its own
    columns, scores those candidates exactly, and is settled when its n-th
    best score exceeds the largest score any unread row could still reach
    (the sum over its columns of its weight times the value at the read
    depth), or when nothing positive is left unread. Unsettled queries read
    deeper (``growth`` times) in the next round. A query with one column is
    settled at depth n + 1, since its list order is its score order.

    The work per query grows with its own columns and the read depth, not
    with the size of a column, so a column shared by millions of rows (a
    flagship store) costs one sort, not a quadratic number of pairs.
    Output columns: ``row``, ``rank``, ``neighbour_id``, ``similarity``.
    """
    spark = matrix.sparkSession
    cells = matrix.select(F.col(row).cast("string").alias("r"), F.col(col).cast("string").alias("c"),
                          F.col(value).cast("double").alias("v"))
    norms = cells.groupBy("r").agg(F.sqrt(F.sum(F.col("v") * F.col("v"))).alias("norm")).filter("norm > 0")
    unit = cells.filter("v != 0").join(norms, "r").select("r", "c", (F.col("v") / F.col("norm")).alias("b"))
    # Lists are ordered by the value rounded like the scores, so rows whose
    # scores tie exactly are listed by id, as the ranking breaks ties.
    rounded = F.round(F.col("b"), SCORE_DECIMALS)
    desc = Window.partitionBy("c").orderBy(rounded.desc(), F.col("r"))
    asc = Window.partitionBy("c").orderBy(rounded, F.col("r"))
    from vitrina.session import cut_lineage
    ranked = cut_lineage(unit.withColumn("pos_desc", F.row_number().over(desc))
                         .withColumn("pos_asc", F.row_number().over(asc)), "column_lists")
    asked = ranked if queries is None else ranked.join(
        queries.select(F.col(row).cast("string").alias("r")).distinct(), "r", "left_semi")
    entries = asked.select(F.col("r").alias("q"), "c", F.col("b").alias("a"))
    n_cols = entries.groupBy("q").agg(F.count("*").alias("n_cols"))
    pending = entries.select("q").distinct()
    longest = ranked.agg(F.max("pos_desc")).first()[0] or 0
    settled = []
    depth = max(start_depth, n + 1)
    while True:
        q_entries = entries.join(pending, "q", "left_semi")
        # Only list heads are read: cut each column's list to the depth before joining.
        lists = (ranked.filter((F.col("pos_desc") <= depth) | (F.col("pos_asc") <= depth))
                 .select("c", F.col("r").alias("d"), "pos_desc", "pos_asc"))
        reached = F.when(F.col("a") >= 0, F.col("pos_desc")).otherwise(F.col("pos_asc")) <= depth
        cand = (q_entries.join(lists, "c").filter(reached).filter(F.col("q") != F.col("d"))
                .select("q", "d").distinct())
        their = ranked.select(F.col("r").alias("d"), "c", F.col("b").alias("bd"))
        scores = (cand.join(their, "d").join(q_entries, ["q", "c"])
                  .groupBy("q", "d").agg(F.round(F.sum(F.col("a") * F.col("bd")), SCORE_DECIMALS).alias("s"))
                  .filter("s > 0"))
        best = top_k_per_group(scores, ["q"], [F.col("s").desc(), F.col("d")], n).cache()
        edge_desc = ranked.filter(F.col("pos_desc") == depth).select("c", F.col("b").alias("edge_desc"))
        edge_asc = ranked.filter(F.col("pos_asc") == depth).select("c", F.col("b").alias("edge_asc"))
        bound = (q_entries.join(edge_desc, "c", "left").join(edge_asc, "c", "left")
                 .select("q", F.greatest(F.lit(0.0), F.coalesce(
                     F.col("a") * F.when(F.col("a") >= 0, F.col("edge_desc")).otherwise(F.col("edge_asc")),
                     F.lit(0.0))).alias("part"))
                 .groupBy("q").agg(F.sum("part").alias("tau")))
        summary = best.groupBy("q").agg(F.count("*").alias("found"), F.min("s").alias("nth"))
        status = (pending.join(bound, "q", "left").join(summary, "q", "left").join(n_cols, "q")
                  .fillna({"tau": 0.0, "found": 0}))
        done_rule = ((F.col("tau") <= tolerance)
                     | ((F.col("found") >= n) & (F.col("nth") > F.col("tau") + tolerance))
                     | (F.col("n_cols") == 1)
                     | F.lit(depth >= longest))
        status = cut_lineage(status.withColumn("done", done_rule).select("q", "done"), "neighbour_status")
        finished = status.filter("done").select("q")
        settled.append(cut_lineage(best.join(finished, "q", "left_semi"), "neighbours"))
        best.unpersist()
        pending = status.filter(~F.col("done")).select("q")
        if pending.limit(1).count() == 0:
            break
        depth *= growth
    out = settled[0]
    for part in settled[1:]:
        out = out.unionByName(part)
    return out.select(F.col("q").alias(row), "rank", F.col("d").alias("neighbour_id"), F.col("s").alias("similarity"))


def profile_cosine_topk(matrix: DataFrame, row: str, col: str, value: str, n: int,
                        queries: DataFrame | None = None) -> DataFrame:
    """The result of ``threshold_cosine_topk``, found between profiles of rows with equal directions.

    A profile goes by its smallest row id. Ranked by similarity and then by that
    id, the first ``n`` other profiles and the row's own hold all of its ``n``
    nearest rows, and of each profile only the first ``n + 1`` rows can be among
    them.
    """
    from vitrina.session import cut_lineage
    cells = matrix.select(F.col(row).cast("string").alias("r"), F.col(col).cast("string").alias("c"),
                          F.col(value).cast("double").alias("v")).filter("v != 0")
    norms = cells.groupBy("r").agg(F.sqrt(F.sum(F.col("v") * F.col("v"))).alias("norm"))
    directed = cells.join(norms, "r").select("r", F.struct("c", F.round(F.col("v") / F.col("norm"), SCORE_DECIMALS)).alias("cell"))
    direction = F.sha2(F.to_json(F.array_sort(F.collect_list("cell"))), 256).alias("direction")  # of one row's few columns
    rows = cut_lineage(directed.groupBy("r").agg(direction), "directions")
    members = cut_lineage(rows.join(rows.groupBy("direction").agg(F.min("r").alias("profile")), "direction").select("r", "profile"), "profiles")

    asked = members if queries is None else members.join(
        queries.select(F.col(row).cast("string").alias("r")).distinct(), "r", "left_semi")
    profiles = members.select("profile").distinct().select(F.col("profile").alias("r"))
    wanted = asked.select("profile").distinct()
    near = threshold_cosine_topk(cells.join(profiles, "r", "left_semi"), "r", "c", "v", n, queries=wanted.select(F.col("profile").alias("r")))
    near = near.select(F.col("r").alias("profile"), F.col("neighbour_id").alias("other"), "similarity").unionByName(
        wanted.select("profile", F.col("profile").alias("other"), F.lit(1.0).alias("similarity")))
    heads = top_k_per_group(members, ["profile"], [F.col("r")], n + 1).select(
        F.col("profile").alias("other"), F.col("r").alias("neighbour_id"))
    nearest = [F.col("similarity").desc(), F.col("neighbour_id")]
    listed = cut_lineage(top_k_per_group(near.join(heads, "other"), ["profile"], nearest, n + 1).select(
        "profile", "neighbour_id", "similarity"), "profile_neighbours")
    best = top_k_per_group(asked.join(listed, "profile").filter("r != neighbour_id"), ["r"], nearest, n)
    return best.select(F.col("r").alias(row), "rank", "neighbour_id", "similarity")
