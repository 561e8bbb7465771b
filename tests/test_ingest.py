"""Loads and matrices on hand-made rows: dedup order, demographics, recency weights."""

from __future__ import annotations

import datetime as dt
import math

from vitrina.operators import ingest, interactions
from vitrina.sources.tables import SCHEMAS

T = dt.datetime


def lines_frame(spark, rows):
    full = []
    for n, (invoice, product, line, customer, store, qty, when) in enumerate(rows):
        full.append((n, invoice, product, line, customer, store, "m", "d", qty, 2.0, 0.22, when, None, None))
    return spark.createDataFrame(full, SCHEMAS["invoice_lines"])


def test_first_export_wins_and_missing_line_numbers_collide(spark):
    raw = lines_frame(spark, [("i1", "p1", None, " AB ", "s1", 1.0, T(2025, 1, 1)),
                              ("i1", "p1", 0, "ab", "s1", 5.0, T(2025, 1, 1)),
                              ("i1", "p1", 2, "ab", "s1", 7.0, T(2025, 1, 1))])
    got = sorted((r["line_num"], r["qty"], r["customer_id"]) for r in ingest.clean_invoice_lines(raw).collect())
    assert got == [(0, 1.0, "ab"), (2, 7.0, "ab")]


def test_recency_weight_clamps_future_visits_and_decays_by_e_per_180_days(spark):
    ref = T(2025, 12, 1)
    rows = [("i1", "p", 1, "c1", "s1", 1.0, ref - dt.timedelta(days=180)),
            ("i2", "p", 1, "c1", "s1", 1.0, ref - dt.timedelta(days=200)),
            ("i3", "p", 1, "c2", "s1", 1.0, ref - dt.timedelta(days=1)),
            ("i4", "p", 1, "c3", "s1", 1.0, ref + dt.timedelta(days=3))]
    clean = ingest.clean_invoice_lines(lines_frame(spark, rows))
    got = {r["customer_id"]: r for r in interactions.recency_weighted_visits(clean, "2025-12-01 00:00:00").collect()}
    assert got["c1"]["visits"] == 2 and math.isclose(got["c1"]["weight"], 2 * math.exp(-1))
    assert "c3" not in got
    everything = {r["customer_id"]: r for r in interactions.recency_weighted_visits(clean).collect()}
    # Without a cut-off the latest line (c3's) is the reference, so c3 weighs its full visit count.
    assert everything["c3"]["weight"] == 1.0


def test_demographics_take_first_rows_and_first_non_null_countries(spark):
    # Customer rows below are made up for the test.
    info = spark.createDataFrame(
        [(1, " Ann ", "1990-03-12", T(2024, 1, 1)), (2, "ann", "1950-01-01", T(2024, 1, 1)),
         (3, "bob", "12/05/1980", T(2024, 1, 1)), (4, "cy", "2020-01-01", T(2024, 1, 1)),
         (5, "dee", "n/d", T(2024, 1, 1))], SCHEMAS["customer_info"])
    raw = spark.createDataFrame(
        [(1, "i1", "p", 1, "ANN", "s", "m", None, 1.0, 1.0, 0.1, T(2025, 1, 1), None, " it "),
         (2, "i2", "p", 1, "ann", "s", "m", None, 1.0, 1.0, 0.1, T(2025, 1, 1), "ch", "FR"),
         (3, "i3", "p", 1, "bob", "s", "m", None, 1.0, 1.0, 0.1, T(2025, 1, 1), "DE", "  "),
         (4, "i4", "p", 1, "cy", "s", "m", None, 1.0, 1.0, 0.1, T(2025, 1, 1), None, None)],
        SCHEMAS["invoice_lines"])
    got = {r["customer_id"]: r for r in ingest.customer_demographics(info, raw).collect()}
    assert set(got) == {"ann", "bob", "cy"}
    ann, bob, cy = got["ann"], got["bob"], got["cy"]
    assert (ann["age"], ann["age_bin"], ann["nationality"], ann["residency"], ann["tourist_type"]) == \
        (36, "age:36-50", "CH", "IT", "tourist:domestic")
    assert (bob["age"], bob["age_bin"], bob["residency"], bob["tourist_type"]) == \
        (None, "age:unknown", "", "tourist:international")
    assert (cy["age"], cy["age_bin"], cy["nationality"]) == (16, "age:18-25", "")
