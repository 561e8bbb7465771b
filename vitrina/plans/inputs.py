"""Lazily derived inputs shared by the jobs of one run.

``Inputs(spark, data_dir)`` reads the raw tables of ``data_dir`` on demand
and derives the clean tables from them. Nothing is computed until a job
acts; Catalyst sees one plan from the raw scans to the result, so filters
and column pruning reach the Parquet readers.
"""

from __future__ import annotations

import json
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.operators import catalogue, ingest, interactions, similarity
from vitrina.session import cut_lineage, scratch_path
from vitrina.sources.stored import stored_for
from vitrina.sources.tables import read_table


class Inputs:
    def __init__(self, spark: SparkSession, data_dir: str, split: str = interactions.DEFAULT_SPLIT):
        self.spark = spark
        self.data_dir = data_dir
        self.split = split

    def materialise(self, *names: str) -> "Inputs":
        """Write the clean tables and the split's small derived tables once.

        Jobs that evaluate many models read these many times; checkpointing
        them to the shared checkpoint folder replaces a deep re-derivation
        from the raw export (and its long lineage) with a plain scan, and
        survives the loss of executors, unlike a cache. ``names`` limits the
        tables written (all by default); they are written in dependency order.
        """
        everything = ("lines", "profiles", "demographics", "products", "images", "cases",
                      "store_product_train", "customer_store_train", "store_cosine", "store_cosine_customers")
        for name in everything:
            if not names or name in names:
                self.__dict__[name] = cut_lineage(getattr(self, name), name)
        return self

    def write_lines(self, *columns: str) -> "Inputs":
        """Write only these columns of the clean lines, for a job that reads no others but reads them several times."""
        self.lines = cut_lineage(self.lines.select(*columns), "lines")
        return self

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    # Clean domain tables -------------------------------------------------
    @cached_property
    def lines(self) -> DataFrame:
        return ingest.clean_invoice_lines(self.raw("invoice_lines"))

    @cached_property
    def profiles(self) -> DataFrame:
        return ingest.store_profiles(self.raw("store_profile_rows"))

    @cached_property
    def stores(self) -> DataFrame:
        return ingest.store_registry(self.raw("store_registry"))

    @cached_property
    def demographics(self) -> DataFrame:
        return ingest.customer_demographics(self.raw("customer_info"), self.raw("invoice_lines"))

    @cached_property
    def products(self) -> DataFrame:
        return ingest.upsert_products(self.raw("product_records"))

    @cached_property
    def images(self) -> DataFrame:
        return ingest.product_images(self.raw("product_records"))

    @cached_property
    def requests(self) -> DataFrame:
        return self.raw("request_log")

    def requests_for(self, endpoint: str) -> DataFrame:
        return self.requests.filter(F.col("endpoint") == endpoint)

    # Evaluation inputs ----------------------------------------------------
    @cached_property
    def cases(self) -> DataFrame:
        return interactions.temporal_test_cases(self.lines, self.split)

    @cached_property
    def store_product_train(self) -> DataFrame:
        return interactions.store_product_quantity_train(self.lines, self.split)

    @cached_property
    def customer_store_train(self) -> DataFrame:
        return interactions.customer_store_visits_train(self.lines, self.split)

    @cached_property
    def store_universe(self) -> DataFrame:
        """Stores of the train store x product matrix."""
        return self.store_product_train.select("store_id").distinct()

    @cached_property
    def visit_universe(self) -> DataFrame:
        """Stores of the train customer x store matrix."""
        return self.customer_store_train.select("store_id").distinct()

    @cached_property
    def store_cosine(self) -> DataFrame:
        """Store x store cosine by train product quantities."""
        return similarity.sparse_cosine(self.store_product_train, "store_id", "product_id", "value",
                                        "store_a", "store_b")

    @cached_property
    def store_cosine_customers(self) -> DataFrame:
        """Store x store cosine by train customer visits."""
        return similarity.sparse_cosine(self.customer_store_train, "store_id", "customer_id", "visits",
                                        "store_a", "store_b")

    # Catalogue -------------------------------------------------------------
    @cached_property
    def fused(self) -> DataFrame:
        return catalogue.embedding_fusion(self.raw("product_vectors"))

    @cached_property
    def catalogue(self) -> DataFrame:
        """The vector index: valid products with a fused vector, stored by the first job that needs it."""
        table = stored_for(self.spark, self.data_dir, "catalogue_index", ["product_records", "product_vectors"])
        if not table.exists():
            table.replace(self.index_candidates)
        return table.read()

    @property
    def index_candidates(self) -> DataFrame:
        return catalogue.index_rows(catalogue.valid_products(self.products, self.images), self.fused)


def write_json_document(spark: SparkSession, df: DataFrame, output: str | None, purpose: str) -> str:
    """Write ``df`` as JSON lines to ``output`` (a fresh scratch folder when None)."""
    path = output or scratch_path(spark, purpose)
    df.coalesce(1).write.mode("overwrite").json(path)
    return path


def write_parquet(spark: SparkSession, df: DataFrame, output: str | None, purpose: str,
                  mode: str = "overwrite") -> str:
    path = output or scratch_path(spark, purpose)
    df.write.mode(mode).parquet(path)
    return path


def write_report(spark: SparkSession, values: dict, output: str) -> None:
    """A one-row JSON report next to a written table."""
    spark.createDataFrame([json.loads(json.dumps(values))]).coalesce(1).write.mode("overwrite").json(output)
