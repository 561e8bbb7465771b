"""Models evaluated at every k, and look-ups of what was stored."""

from __future__ import annotations

import pytest
from vitrina.plans import store_evaluation
from vitrina.plans.inputs import Inputs

STORE_MODELS = ["item_cf", "popularity", "random", "als", "warp_demographic"]  # one of each kind, to save time


def test_cases_are_written_once_for_their_relevant_stores(spark, sf0001):
    inputs = Inputs(spark, sf0001)
    inputs = store_evaluation.write_universes(inputs.materialise("cases", "store_product_train", "customer_store_train"))
    for model in store_evaluation.STORE_MODELS:
        for frame in store_evaluation.model_cases(inputs, model):
            assert {path.rsplit("/", 2)[1].rsplit("-", 1)[0] for path in frame.inputFiles()} <= {"evaluated_cases", "store_universe", "visit_universe"}
