"""Laws of the catalogue jobs: batch-split upserts, idempotent index builds and image registration."""

from __future__ import annotations

from pyspark.sql import functions as F

from vitrina.operators import catalogue, ingest
from vitrina.plans.inputs import Inputs


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_in_time_ordered_batches_equals_one_batch(spark, sf0001):
    records = Inputs(spark, sf0001).raw("product_records").cache()
    cut = records.agg(F.percentile_approx("scraped_at", 0.5)).first()[0]
    first = ingest.upsert_products(records.filter(F.col("scraped_at") <= cut))
    merged = ingest.upsert_products(records.filter(F.col("scraped_at") > cut), existing=first)
    once = ingest.upsert_products(records)
    assert rows(merged) == rows(once)
    again = ingest.upsert_products(records, existing=once)
    assert rows(again) == rows(once)


def test_index_build_skips_indexed_products_and_rebuilds_when_forced(spark, sf0001):
    inputs = Inputs(spark, sf0001)
    valid = catalogue.valid_products(inputs.products, inputs.images)
    full = catalogue.build_catalogue_index(valid, inputs.fused).cache()
    partial = full.limit(5)
    grown = catalogue.build_catalogue_index(valid, inputs.fused, existing=partial)
    assert grown.count() == full.count()
    assert rows(grown.select("product_id")) == rows(full.select("product_id"))
    twice = catalogue.build_catalogue_index(valid, inputs.fused, existing=full)
    assert twice.count() == full.count()
    forced = catalogue.build_catalogue_index(valid, inputs.fused, existing=partial, force=True)
    assert rows(forced.select("product_id")) == rows(full.select("product_id"))


def test_registering_images_again_adds_nothing(spark, sf0001):
    images = Inputs(spark, sf0001).images.cache()
    fresh = ingest.register_new_images(images, registered=images)
    assert fresh.count() == 0
    some = images.limit(3)
    rest = ingest.register_new_images(images, registered=some)
    assert rest.count() == images.count() - 3


def test_text_representation_cuts_descriptions_at_200_characters(spark):
    df = spark.createDataFrame([("Name", "x" * 250), ("Other", None)], "name string, description string")
    got = [r[0] for r in df.select(catalogue.text_representation(F.col("name"), F.col("description"))).collect()]
    assert got == ["Name. " + "x" * 200, "Other. "]
