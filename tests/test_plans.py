"""Physical plans keep the shape that scales: pushed filters, map-side limits, no all-pairs joins."""

from __future__ import annotations

import pytest

from vitrina.plans import retrieval, store_evaluation, stores
from vitrina.plans.inputs import Inputs


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_key_deduplication_limits_groups_before_the_shuffle(spark, sf0001):
    plan = physical(Inputs(spark, sf0001).lines)
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_request_filters_reach_the_parquet_scan(spark, sf0001):
    plan = physical(Inputs(spark, sf0001).requests_for("nearest_stores").select("request_id", "lat"))
    assert "PushedFilters: [IsNotNull(endpoint), EqualTo(endpoint,nearest_stores)]" in plan
    assert "ReadSchema: struct<request_id:bigint,endpoint:string,lat:double>" in plan


def test_no_cartesian_or_nested_loop_joins_in_store_and_vector_plans(spark, sf0001):
    frames = [store_evaluation.store_cosine(spark, sf0001), store_evaluation.user_cf_eval_topk(spark, sf0001),
              store_evaluation.item_cf_eval_topk(spark, sf0001), retrieval.vector_topk(spark, sf0001),
              store_evaluation.demographic_popularity_eval(spark, sf0001)]
    for frame in frames:
        plan = physical(frame)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, plan[:2000]


@pytest.mark.parametrize("job", [
    store_evaluation.user_cf_eval_topk,
    store_evaluation.ranking_metrics,
    store_evaluation.list_diversity,
    store_evaluation.item_cf_eval_topk,
    stores.user_cf_live,
    stores.store_recs_in_city,
])
def test_jobs_with_many_reads_of_the_lines_do_not_clean_them_each_time(spark, sf0001, job):
    assert not [path for path in job(spark, sf0001).inputFiles() if "invoice_lines" in path]


def test_coverage_reads_the_universes_it_wrote_once(spark, sf0001, monkeypatch):
    read, lists = [], store_evaluation.model_lists
    monkeypatch.setattr(store_evaluation, "model_lists", lambda inputs, model, k: read.append(store_evaluation.model_universe(inputs, model)) or lists(inputs, model, k))
    rows = {r["model"]: r for r in store_evaluation.catalogue_coverage(spark, sf0001).collect()}
    assert set(rows) == set(store_evaluation.STORE_MODELS) and all(0 < r["recommended"] <= r["universe"] for r in rows.values() if r["model"] != "user_cf")
    assert len(read) == 4 and all("_universe-" in path for universe in read for path in universe.inputFiles())
