"""Nearest rows by cosine, with many rows of one direction."""

from __future__ import annotations

import numpy as np

from vitrina.operators import similarity


def test_profiles_find_the_same_rows_as_a_full_comparison(spark):
    draw = np.random.default_rng(17)
    matrix = np.zeros((400, 8))
    matrix[:250, 0] = draw.integers(1, 4, 250)  # most rows know the first column only
    matrix[250:] = draw.integers(0, 3, (150, 8)) * (draw.random((150, 8)) < 0.4)
    names = [f"r{i:03d}" for i in draw.permutation(400)]
    cells = [(names[i], f"c{j}", float(v)) for (i, j), v in np.ndenumerate(matrix) if v or j == 7]
    found = {}
    for r in similarity.profile_cosine_topk(spark.createDataFrame(cells, "row string, col string, value double"), "row", "col", "value", 6).collect():
        found.setdefault(r["row"], {})[r["rank"]] = (r["neighbour_id"], r["similarity"])
    norms = np.linalg.norm(matrix, axis=1)
    cosine = np.round(matrix @ matrix.T / np.maximum(np.outer(norms, norms), 1e-12), 12)
    for i, name in enumerate(names):
        best = sorted((-cosine[i, j], names[j]) for j in range(400) if j != i and cosine[i, j] > 0)[:6]
        assert found.get(name, {}) == {rank: (other, -s) for rank, (s, other) in enumerate(best, 1)}


def test_one_column_rows_add_no_scored_pairs(spark, monkeypatch):
    searched = []
    whole = similarity.threshold_cosine_topk

    def counted(matrix, *args, **options):
        searched.append(matrix.select("r").distinct().count())
        return whole(matrix, *args, **options)

    monkeypatch.setattr(similarity, "threshold_cosine_topk", counted)
    for copies in (50, 100):
        cells = [(f"one{i}", "a", 1.0 + i % 3) for i in range(copies)] + [(f"two{i}", c, float(i)) for i in range(1, 9) for c in "ab"] + [("two1", "c", 1.0)]
        similarity.profile_cosine_topk(spark.createDataFrame(cells, "row string, col string, value double"), "row", "col", "value", 5).collect()
    assert searched == [3, 3]
