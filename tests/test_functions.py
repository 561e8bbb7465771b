"""Column functions on small hand-made rows with expectations worked out by hand."""

from __future__ import annotations

import hashlib
import math

from pyspark.sql import functions as F

from vitrina.functions import geo, labels, text, vectors


def one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_title_case_capitalises_after_any_non_letter(spark):
    got = one_column(spark, ["COMO", " como ", "L'AQUILA", "reggio-emilia", "   ", "cortina d'ampezzo"],
                     text.title_case)
    assert got == ["Como", "Como", "L'Aquila", "Reggio-Emilia", "", "Cortina D'Ampezzo"]


def test_price_value_parses_displayed_prices(spark):
    got = one_column(spark, ["9,29", "12.50 EUR", "1.299,00", "€ 8.80", "", None, " 7 "], text.price_value)
    assert got == [9.29, 12.5, None, None, None, None, 7.0]


def test_stable_product_id_is_sha256_prefix(spark):
    df = spark.createDataFrame([("velluto", "https://x.example/a")], "m string, u string")
    got = df.select(text.stable_product_id("m", "u")).first()[0]
    assert got == hashlib.sha256(b"velluto::https://x.example/a").hexdigest()[:24]


def test_normalised_description_and_units(spark):
    df = spark.createDataFrame([("Crocchette  CANE, 500 g - Pollo!",), ("Snack 2kg e 10 ML",), ("x500g",)],
                               "d string")
    rows = df.select(text.normalise_description("d").alias("n")).select(
        "n", text.unit_tokens(F.col("n")).alias("u")).collect()
    assert rows[0]["n"] == "crocchette cane 500 g pollo" and rows[0]["u"] == ["500g"]
    assert rows[1]["u"] == ["2kg", "10ml"]
    assert rows[2]["u"] == []


def test_coordinates_from_json(spark):
    values = ['{"points":[{"lat":45.8,"lng":9.08}]}', '{"points":[{"x":45.1,"y":9.2}]}',
              '{"points":[]}', '{"points":[{"lat":45.8', '{"points":[{"lat":0,"x":44.0,"lng":9.0}]}',
              '{"points":[{"lat":45.0}]}', None]
    got = one_column(spark, values, geo.parse_coordinates)
    assert [tuple(g) if g else None for g in got] == [(45.8, 9.08), (45.1, 9.2), None, None, (44.0, 9.0), None,
                                                     None]


def test_haversine_known_pair(spark):
    df = spark.createDataFrame([(45.4642, 9.19, 45.8081, 9.0852), (45.0, 9.0, 45.0, 9.0)],
                               "a double, b double, c double, d double")
    got = [r[0] for r in df.select(geo.haversine_km("a", "b", "c", "d")).collect()]
    assert abs(got[0] - 39.1) < 0.5 and got[1] == 0.0


def test_age_bins_and_tourist_types(spark):
    df = spark.createDataFrame([("2010-01-01", "it"), ("1990-03-12", " CH "), ("1900-01-01", ""),
                                ("2030-01-01", "US"), (None, None)], "b string, r string")
    rows = df.select(labels.age_from_birth(F.to_date("b")).alias("age"), labels.tourist_type("r").alias("t")) \
        .select("age", labels.age_bin("age").alias("bin"), "t").collect()
    assert [r["age"] for r in rows] == [16, 36, 100, 16, None]
    assert [r["bin"] for r in rows] == ["age:18-25", "age:36-50", "age:65+", "age:18-25", "age:unknown"]
    assert [r["t"] for r in rows] == ["tourist:domestic", "tourist:cross_border", "tourist:international",
                                      "tourist:international", "tourist:international"]


def test_normalise_floors_tiny_norms(spark):
    df = spark.createDataFrame([([3.0, 4.0],), ([0.0, 0.0],)], "v array<float>")
    got = [r[0] for r in df.select(vectors.normalise("v")).collect()]
    assert math.isclose(got[0][0], 0.6, rel_tol=1e-6) and got[1] == [0.0, 0.0]
