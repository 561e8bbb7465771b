"""Independent pieces of work run at the same time and keep their order."""

from __future__ import annotations

from threading import Barrier

import pytest

from vitrina.plans import factor_models
from vitrina.session import side_by_side


def test_work_runs_at_the_same_time_and_in_order(spark):
    together = Barrier(3, timeout=60)

    def count(n: int) -> int:
        together.wait()  # breaks if one waits for another to end
        return spark.range(n).count()

    assert side_by_side(spark, [lambda n=n: count(n) for n in (5, 3, 4)]) == [5, 3, 4]


def test_an_error_is_not_lost(spark):
    with pytest.raises(ZeroDivisionError):
        side_by_side(spark, [lambda: 1, lambda: 1 // 0])


def test_configurations_of_a_grid_train_at_the_same_time(spark, sf0001, monkeypatch):
    together = Barrier(4, timeout=60)

    def quality(data, family, size, rate, epochs):
        together.wait()
        return {"hit_rate": 1.0, "ndcg": size * rate, "precision": 0.1, "recall": 0.1}

    monkeypatch.setattr(factor_models, "quality_of", quality)
    monkeypatch.setattr(factor_models, "GRID", {"als": [(32, 0.5), (64, 0.25)], "warp": [(32, 0.5), (64, 0.5)]})
    rows = factor_models.hyperparameter_grid(spark, sf0001).collect()
    assert [(r["family"], r["factors"]) for r in rows if r["is_best"]] == [("als", 32), ("warp", 64)] and len(rows) == 4
