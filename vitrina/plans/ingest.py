"""Load jobs: raw exports to the clean tables other jobs read.

Each job takes the folder holding the raw tables and, optionally, where to
write; without an output folder a fresh one under the session's checkpoint
root is used. The returned DataFrame reads back what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.operators import ingest
from vitrina.plans.inputs import Inputs, write_parquet, write_report
from vitrina.session import path_exists


def load_invoice_lines(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Clean invoice lines: one row per (invoice, product, line), first export wins."""
    inputs = Inputs(spark, data_dir)
    path = write_parquet(spark, inputs.lines, output, "clean_lines")
    write_report(spark, {"rows_read": inputs.raw("invoice_lines").count()}, path + "_report")
    return spark.read.parquet(path)


def load_store_profiles(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Store profiles: one row per store, last export row wins."""
    inputs = Inputs(spark, data_dir)
    path = write_parquet(spark, inputs.profiles, output, "store_profiles")
    write_report(spark, {"rows_read": inputs.raw("store_profile_rows").count()}, path + "_report")
    return spark.read.parquet(path)


def load_store_registry(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Stores table from the master file, with skip counts written beside it."""
    inputs = Inputs(spark, data_dir)
    path = write_parquet(spark, inputs.stores, output, "stores")
    counts = ingest.registry_skip_counts(inputs.raw("store_registry")).first().asDict()
    write_report(spark, counts, path + "_report")
    return spark.read.parquet(path)


def registry_skip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the store registry load drops: first for lacking a merchant, then for lacking coordinates."""
    return ingest.registry_skip_counts(Inputs(spark, data_dir).raw("store_registry"))


def build_customer_demographics(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Full refresh of the customer demographics table."""
    inputs = Inputs(spark, data_dir)
    path = write_parquet(spark, inputs.demographics, output, "customer_demographics", mode="overwrite")
    return spark.read.parquet(path)


def import_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read, lines kept, invoices, customers and store profiles of an import."""
    inputs = Inputs(spark, data_dir)
    rows_read = inputs.raw("invoice_lines").count()
    kept = inputs.lines.agg(F.count("*").alias("lines_kept"), F.countDistinct("invoice_id").alias("invoices"),
                            F.countDistinct("customer_id").alias("customers")).first()
    store_profiles = inputs.profiles.count()
    return spark.createDataFrame(
        [(rows_read, kept["lines_kept"], kept["invoices"], kept["customers"], store_profiles)],
        "rows_read bigint, lines_kept bigint, invoices bigint, customers bigint, store_profiles bigint")


def upsert_products(spark: SparkSession, data_dir: str, output: str | None = None,
                    existing: DataFrame | None = None) -> DataFrame:
    """Products table after merging all scrape records (last write wins)."""
    inputs = Inputs(spark, data_dir)
    merged = ingest.upsert_products(inputs.raw("product_records"), existing)
    path = write_parquet(spark, merged, output, "products")
    return spark.read.parquet(path)


def register_product_images(spark: SparkSession, data_dir: str, output: str | None = None,
                            registered: DataFrame | None = None) -> DataFrame:
    """Image rows with local paths; already registered rows stay untouched."""
    inputs = Inputs(spark, data_dir)
    if registered is None and output is not None and path_exists(spark, output):
        registered = spark.read.parquet(output)
    fresh = ingest.register_new_images(inputs.images, registered)
    path = write_parquet(spark, fresh, output, "product_images", mode="append")
    return spark.read.parquet(path)
