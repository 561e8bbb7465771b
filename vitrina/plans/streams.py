"""Streaming jobs over the raw tables, each run until the available input is done."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.plans.inputs import Inputs
from vitrina.session import scratch_path
from vitrina.sources.tables import stream_table
from vitrina.streaming import jobs


def invoice_lines_stream(spark: SparkSession, data_dir: str, output: str | None = None,
                         checkpoint: str | None = None) -> DataFrame:
    """Clean lines built by the streaming ingest; rerunning with the same folders resumes."""
    output = output or scratch_path(spark, "clean_lines_stream")
    checkpoint = checkpoint or scratch_path(spark, "clean_lines_stream_checkpoint")
    jobs.ingest_invoice_lines(spark, stream_table(spark, data_dir, "invoice_lines"), output, checkpoint)
    return jobs.clean_lines_table(spark, output)


def incremental_page_import(spark: SparkSession, data_dir: str, output: str | None = None,
                            checkpoint: str | None = None) -> DataFrame:
    """New product pages (not in the scrape log) with their stable product ids."""
    inputs = Inputs(spark, data_dir)
    known = inputs.raw("product_records").select("merchant", "url")
    output = output or scratch_path(spark, "page_import")
    checkpoint = checkpoint or scratch_path(spark, "page_import_checkpoint")
    jobs.import_new_pages(spark, stream_table(spark, data_dir, "crawled_pages"), known, output, checkpoint)
    return jobs.imported_pages(spark, output)


def favorites_state(spark: SparkSession, data_dir: str, output: str | None = None,
                    checkpoint: str | None = None) -> DataFrame:
    """Current favourites per session from the add/delete event stream."""
    output = output or scratch_path(spark, "favourites")
    checkpoint = checkpoint or scratch_path(spark, "favourites_checkpoint")
    jobs.maintain_favourites(spark, stream_table(spark, data_dir, "favorite_actions"), output, checkpoint)
    return jobs.current_favourites(spark, output)


def favorites_listing(spark: SparkSession, data_dir: str, merchant: str | None = None) -> DataFrame:
    """Each session's favourites with product details, newest first."""
    inputs = Inputs(spark, data_dir)
    favourites = jobs.favourites_batch(inputs.raw("favorite_actions"))
    products = inputs.products.select("product_id", "merchant", "name", "price")
    if merchant is not None:
        products = products.filter(F.col("merchant") == merchant)
    joined = favourites.join(products, "product_id")
    w = Window.partitionBy("session_id").orderBy(F.col("added_at").desc(), F.col("product_id"))
    return joined.select("session_id", F.row_number().over(w).cast("int").alias("position"), "product_id",
                         "merchant", "name", "price", "added_at")
