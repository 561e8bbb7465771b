"""Catalogue jobs: product tables, the vector index, browsing and QA reports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions.text import price_value
from vitrina.operators import catalogue, ingest
from vitrina.plans import pages, retrieval
from vitrina.plans.inputs import Inputs
from vitrina.session import scratch_path
from vitrina.sources.stored import StoredTable, stored_for


def valid_catalogue_products(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return catalogue.valid_products(inputs.products, inputs.images)


def embedding_fusion(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).fused


def embedding_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.embedding_variants(Inputs(spark, data_dir).raw("product_vectors"))


def build_catalogue_index(spark: SparkSession, data_dir: str, index_path: str | None = None,
                          force: bool = False) -> DataFrame:
    """Append valid, not yet indexed products with fused vectors to the index.

    ``index_path`` names the index table; without it a fresh one is made. Only
    new rows are written, unless ``force`` builds the index anew.
    """
    table = StoredTable(spark, index_path or scratch_path(spark, "catalogue_index"))
    add_to_index(table, Inputs(spark, data_dir).index_candidates, force)
    return table.read()


def add_to_index(table: StoredTable, candidates: DataFrame, force: bool = False) -> None:
    """Stores the candidates that the index lacks; with ``force`` they become the whole index."""
    if force or not table.exists():
        table.replace(candidates)
    else:
        table.append(catalogue.not_indexed(candidates, table.read()))


def refresh_index(spark: SparkSession, data_dir: str, index_path: str | None = None, force: bool = False) -> StoredTable:
    """The stored index with all products of the scrape records and of newly crawled pages.

    New pages are parsed, merged into the products table and their images
    registered on the way. Rows already indexed stay as they are. Without
    ``index_path`` the jobs over the same input tables share one index.
    """
    inputs = Inputs(spark, data_dir)
    table = StoredTable(spark, index_path) if index_path else stored_for(
        spark, data_dir, "refreshed_index", ["product_records", "product_vectors", "crawled_pages"])
    add_to_index(table, inputs.index_candidates, force)
    crawled = pages.scrape_products_from_pages(spark, data_dir).withColumn("record_id", F.lit(None).cast("long"))
    valid = catalogue.valid_products(ingest.upsert_products(crawled), ingest.product_images(crawled))
    add_to_index(table, catalogue.index_rows(valid, inputs.fused))
    return table


def refresh_catalogue_and_search(spark: SparkSession, data_dir: str, index_path: str | None = None) -> DataFrame:
    """Refresh the stored index, then answer all text, image and similar-product requests from it."""
    inputs = Inputs(spark, data_dir)
    index = refresh_index(spark, data_dir, index_path).read()
    found = retrieval.answer_requests(inputs.requests, index)
    known = inputs.raw("product_records").select("product_id", F.lit(False).alias("is_new")).distinct()
    return found.join(known, "product_id", "left").select(
        "request_id", "endpoint", "rank", "product_id", "merchant", "name", "score", F.coalesce("is_new", F.lit(True)).alias("is_new"))


def catalogue_page(spark: SparkSession, data_dir: str, merchant: str | None = None, offset: int = 0,
                   limit: int = 20) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return catalogue.catalogue_page(inputs.catalogue, inputs.images, merchant, offset, limit)


def product_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    requested = inputs.requests_for("similar_products").filter(F.col("product_id").isNotNull())
    return catalogue.product_detail(requested, inputs.catalogue, inputs.products, inputs.images)


def catalogue_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.catalogue_completeness(Inputs(spark, data_dir).products)


def image_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return catalogue.image_statistics(inputs.products, inputs.images)


def products_most_images(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return catalogue.products_most_images(inputs.products, inputs.images)


def merchant_sample(spark: SparkSession, data_dir: str, n: int = 10, seed: int = 42) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return catalogue.merchant_sample(inputs.products, inputs.images, n, seed)


def catalogue_qa_report(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write completeness, image statistics and one sample per merchant as CSV files.

    Returns one row per written report with its data row count.
    """
    inputs = Inputs(spark, data_dir)
    root = output or scratch_path(spark, "catalogue_qa")
    reports = {"merchant_summary": catalogue.catalogue_completeness(inputs.products).orderBy(F.col("products").desc()),
               "image_stats": catalogue.image_statistics(inputs.products, inputs.images)}
    sample = catalogue.merchant_sample(inputs.products, inputs.images).cache()
    for row in sample.select("merchant").distinct().collect():
        reports[f"samples_{row['merchant']}"] = sample.filter(F.col("merchant") == row["merchant"])
    rows = []
    for name, frame in reports.items():
        path = os.path.join(root, name)
        frame.coalesce(1).write.mode("overwrite").option("header", True).csv(path)
        rows.append((name, spark.read.option("header", True).csv(path).count()))
    sample.unpersist()
    return spark.createDataFrame(rows, "report string, rows bigint")


def product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.product_category(Inputs(spark, data_dir).products)


def category_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return catalogue.category_coverage(inputs.catalogue, catalogue.product_category(inputs.products))


def product_relevance_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return catalogue.relevance_sets(inputs.catalogue, catalogue.product_category(inputs.products))


def filter_by_price(products: DataFrame, min_price: float | None = None, max_price: float | None = None) -> DataFrame:
    """Products with parsed price inside the inclusive range; all pass without bounds."""
    parsed = products.withColumn("price_value", price_value("price"))
    if min_price is None and max_price is None:
        return parsed
    cond = F.col("price_value").isNotNull()
    if min_price is not None:
        cond = cond & (F.col("price_value") >= F.lit(float(min_price)))
    if max_price is not None:
        cond = cond & (F.col("price_value") <= F.lit(float(max_price)))
    return parsed.filter(cond)


def price_filter(spark: SparkSession, data_dir: str, min_price: float | None = None,
                 max_price: float | None = None) -> DataFrame:
    products = Inputs(spark, data_dir).products
    return filter_by_price(products, min_price, max_price).select("product_id", "price", "price_value")


def merchant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return catalogue.merchant_counts(inputs.stores, inputs.products)
