"""The stored index takes in newly crawled products, and searches are answered from it."""

from __future__ import annotations

import numpy as np
import pytest

from vitrina.operators import catalogue as operators
from vitrina.plans import catalogue, retrieval
from vitrina.plans.inputs import Inputs


@pytest.fixture(scope="module")
def refreshed(spark, sf0001, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("index"))
    found = catalogue.refresh_catalogue_and_search(spark, sf0001, path).toPandas()
    return path, found, catalogue.StoredTable(spark, path).read().toPandas()


def test_crawled_products_join_the_index(spark, sf0001, refreshed):
    index = refreshed[2].set_index("product_id")
    before = Inputs(spark, sf0001).catalogue.toPandas().set_index("product_id")
    assert index.index.is_unique and set(before.index) < set(index.index)
    assert index.loc[before.index].drop(columns="embedding").equals(before.drop(columns="embedding"))
    assert refreshed[1]["is_new"].any() and set(refreshed[1].loc[refreshed[1]["is_new"], "product_id"]) <= set(index.index) - set(before.index)


def test_a_second_refresh_changes_nothing(spark, sf0001, refreshed):
    again = catalogue.refresh_catalogue_and_search(spark, sf0001, refreshed[0]).toPandas()
    order = ["request_id", "rank"]
    assert again.sort_values(order).reset_index(drop=True).equals(refreshed[1].sort_values(order).reset_index(drop=True))
    assert catalogue.StoredTable(spark, refreshed[0]).read().count() == len(refreshed[2])


def test_answers_equal_a_full_comparison(spark, sf0001, refreshed):
    _, found, index = refreshed
    index = index.sort_values("product_id").reset_index(drop=True)
    vectors = np.stack(index["embedding"]).astype(float)
    place = {product: n for n, product in enumerate(index["product_id"])}
    answers = {key: rows.sort_values("rank")["product_id"].tolist() for key, rows in found.groupby("request_id")}
    wanted = {}
    for request in Inputs(spark, sf0001).requests.collect():
        viewed = request["product_id"] if request["endpoint"] == "similar_products" else None
        if request["endpoint"] not in ("search_text", "search_image", "similar_products"):
            continue
        query = vectors[place[viewed]] if viewed in place else request["query_vector"]
        if query is None:
            continue
        scores = np.round(vectors @ np.asarray(query, float), 12)
        ranked = np.argsort(-scores, kind="stable")[:request["top_k"] + 50]
        listed = [index["product_id"][n] for n in ranked if index["product_id"][n] != viewed and request["merchant"] in (None, index["merchant"][n])]
        if listed[:request["top_k"]]:
            wanted[request["request_id"]] = listed[:request["top_k"]]
    assert answers == wanted


def test_searches_do_not_build_a_stored_index_again(spark, sf0001, monkeypatch):
    count = retrieval.text_search(spark, sf0001).count()

    def no_building(*_):
        raise AssertionError("built again")

    monkeypatch.setattr(operators, "index_rows", no_building)
    found = retrieval.text_search(spark, sf0001)
    assert count > 0 and found.count() == count
    assert not any("product_vectors" in file for file in found.inputFiles())
