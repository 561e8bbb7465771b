"""Raw input tables: explicit schemas and readers.

Every raw table is read with a declared schema so a drifting export fails
loudly instead of being silently re-typed, and so Catalyst can prune columns
and push filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from vitrina.session import is_folder

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_D = T.DoubleType()
_TS = T.TimestampNTZType()
_VEC = T.ArrayType(T.FloatType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "invoice_lines": _schema(
        ("export_row", _L), ("invoice_id", _S), ("product_id", _S), ("line_num", _I),
        ("customer_ref", _S), ("store_ref", _S), ("merchant_ref", _S), ("desc_clean", _S),
        ("qty", _D), ("unit_price_with_vat", _D), ("vat_rate", _D), ("issued_on", _TS),
        ("passport_country", _S), ("residency_country", _S)),
    "store_profile_rows": _schema(
        ("load_seq", _L), ("store_ref", _S), ("merchant_ref", _S), ("merchant_name", _S),
        ("merchant_city", _S), ("revenue_items_sum", _D), ("num_invoices", _I),
        ("num_distinct_products", _I), ("median_unit_price", _D)),
    "store_registry": _schema(
        ("load_seq", _L), ("store_ref", _S), ("company_name", _S), ("display_name", _S),
        ("coordinates", _S), ("street_name", _S), ("street_number", _S), ("zip_code", _S),
        ("place_ref", _S)),
    "customer_info": _schema(
        ("info_row", _L), ("customer_ref", _S), ("date_of_birth", _S), ("registered_at", _TS)),
    "product_records": _schema(
        ("record_id", _L), ("product_id", _S), ("merchant", _S), ("url", _S), ("name", _S),
        ("description", _S), ("price", _S), ("currency", _S), ("image_urls", T.ArrayType(_S)),
        ("scraped_at", _TS)),
    "crawled_pages": _schema(
        ("page_id", _L), ("merchant", _S), ("url", _S), ("page_type", _S), ("fetched_at", _TS),
        ("html", _S)),
    "product_vectors": _schema(
        ("vector_id", _L), ("product_id", _S), ("kind", _S), ("image_url", _S), ("embedding", _VEC)),
    "favorite_actions": _schema(
        ("event_id", _L), ("session_id", _S), ("product_id", _S), ("action", _S),
        ("event_ts", _TS), ("received_at", _TS)),
    "request_log": _schema(
        ("request_id", _L), ("received_at", _TS), ("session_id", _S), ("endpoint", _S),
        ("customer_ref", _S), ("product_id", _S), ("store_ref", _S), ("query_text", _S),
        ("query_vector", _VEC), ("merchant", _S), ("city", _S), ("min_price", _D),
        ("max_price", _D), ("lat", _D), ("lng", _D), ("top_k", _I), ("expected_merchant", _S),
        ("expected_category", _S)),
    "chat_runs": _schema(
        ("run_id", _L), ("category", _S), ("clarification_acceptable", T.BooleanType()),
        ("criteria", T.StructType([
            T.StructField("products_returned", T.BooleanType()),
            T.StructField("stores_returned", T.BooleanType()),
            T.StructField("correct_merchant", _S),
            T.StructField("multi_merchant", T.BooleanType())])),
        ("products", T.ArrayType(T.StructType([
            T.StructField("product_id", _S), T.StructField("merchant", _S)]))),
        ("stores", T.ArrayType(_S)), ("follow_ups", T.ArrayType(_S)), ("run_at", _TS)),
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None,
                 file_glob: str | None = None):
    """Read one raw table as a file stream with its declared schema.

    A table that is a folder is watched itself: new files in it are picked up by
    later micro-batches. Otherwise the stream watches ``data_dir`` for files
    named like the table (``name.parquet`` by default); new files dropped there,
    e.g. ``name-0002.parquet`` with ``file_glob='name*.parquet'``, are picked up.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob is None and is_folder(spark, table_path(data_dir, name)):
        return reader.parquet(table_path(data_dir, name))
    return reader.option("pathGlobFilter", file_glob or f"{name}.parquet").parquet(data_dir)
