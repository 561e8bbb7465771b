"""Streaming ingestion: invoice lines, new product pages and favourites state.

Every job reads its source as a file stream, processes whatever is
available (``trigger(availableNow=True)``), keeps progress in a checkpoint
folder and writes through the exactly-once batch-folder sink. Run it again
with the same checkpoint and it resumes; run it on replayed input and the
result does not change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.functions.text import strip_ws
from vitrina.operators.ingest import CLEAN_LINE_COLUMNS, clean_invoice_lines
from vitrina.operators.pages import new_product_pages
from vitrina.streaming.sinks import read_batches, run_of, run_to_completion, write_batch

CLEAN_LINES_SCHEMA = ("invoice_id string, product_id string, line_num int, customer_id string, store_id string, "
                      "merchant_id string, description string, qty double, unit_price double, vat_rate double, "
                      "issued_on timestamp_ntz")
KEY = ["invoice_id", "product_id", "line_num"]


# Invoice lines ------------------------------------------------------------------

def ingest_invoice_lines(spark: SparkSession, stream: DataFrame, output: str, checkpoint: str) -> None:
    """Append first-seen invoice line keys to ``output``; later re-exports are ignored.

    Within a batch the smallest export_row wins; across batches a key already
    written by an earlier batch is skipped. Rows written by the batch being
    replayed are not consulted, so a replay reproduces the same folder.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        run = run_of(spark, output, checkpoint)
        first = clean_invoice_lines(batch)
        earlier = read_batches(spark, output, CLEAN_LINES_SCHEMA, before=(run, batch_id))
        if earlier is not None:
            first = first.join(earlier.select(*KEY), KEY, "left_anti")
        write_batch(first.select(*CLEAN_LINE_COLUMNS), output, run, batch_id)

    query = (stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    run_to_completion(query)


def clean_lines_table(spark: SparkSession, output: str) -> DataFrame:
    rows = read_batches(spark, output, CLEAN_LINES_SCHEMA)
    if rows is None:
        return spark.createDataFrame([], CLEAN_LINES_SCHEMA)
    return rows.select(*CLEAN_LINE_COLUMNS)


# New product pages ------------------------------------------------------------------

PAGE_IMPORT_SCHEMA = "merchant string, url string, product_id string, page_id bigint, fetched_at timestamp_ntz"


def import_new_pages(spark: SparkSession, stream: DataFrame, known: DataFrame, output: str, checkpoint: str) -> None:
    """Record, per batch, the latest fetch of each product page not yet in the catalogue."""
    def process(batch: DataFrame, batch_id: int) -> None:
        run = run_of(spark, output, checkpoint)
        fresh = new_product_pages(batch, known).select("merchant", "url", "product_id", "page_id", "fetched_at")
        write_batch(fresh, output, run, batch_id)

    query = (stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    run_to_completion(query)


def imported_pages(spark: SparkSession, output: str) -> DataFrame:
    """One row per new (merchant, url): the latest fetch over all batches."""
    rows = read_batches(spark, output, PAGE_IMPORT_SCHEMA)
    if rows is None:
        return spark.createDataFrame([], PAGE_IMPORT_SCHEMA)
    w = Window.partitionBy("merchant", "url").orderBy(F.col("fetched_at").desc(), F.col("page_id").desc())
    return (rows.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
            .select("merchant", "url", "product_id", "page_id", "fetched_at"))


# Favourites ------------------------------------------------------------------

FAVORITE_OUTPUT_SCHEMA = "session_id string, product_id string, is_favourite boolean, added_at timestamp_ntz"


def favourite_events(events: DataFrame) -> DataFrame:
    """Add and delete events only, action normalised; other actions are dropped."""
    action = F.lower(strip_ws("action"))
    return (events.withColumn("action", action).filter(F.col("action").isin("add", "delete"))
            .select("event_id", "session_id", "product_id", "action", "event_ts"))


def favourites_batch(events: DataFrame) -> DataFrame:
    """Current favourites from the whole event log (the definition the stream must meet).

    Per (session, product), ordered by (event_ts, event_id): a favourite iff
    the last add/delete is an add; added_at is the first add after the last
    delete. Only partial-aggregatable aggregates are used, so a very busy key
    is combined map-side.
    """
    ev = favourite_events(events).dropDuplicates(["event_id"])
    order = F.struct("event_ts", "event_id")
    key = ["session_id", "product_id"]
    last = ev.groupBy(*key).agg(
        F.max_by("action", order).alias("last_action"),
        F.max(F.when(F.col("action") == "delete", order)).alias("last_delete"))
    adds = ev.filter(F.col("action") == "add").join(last.filter(F.col("last_action") == "add"), key)
    after = adds.filter(F.col("last_delete").isNull() | (order > F.col("last_delete")))
    return after.groupBy(*key).agg(F.min("event_ts").alias("added_at"))


def maintain_favourites(spark: SparkSession, stream: DataFrame, output: str, checkpoint: str) -> None:
    """Keep each (session, product) favourite status in streaming state.

    The state of a key is its latest delete and the set of its adds, so exact
    copies of an event need no separate deduplication state, and events may
    arrive in any order. Each batch writes the status of the keys it touched.
    """
    order = F.struct("event_ts", "event_id")
    state = favourite_events(stream).groupBy("session_id", "product_id").agg(
        F.max(F.when(F.col("action") == "delete", order)).alias("last_delete"),
        F.collect_set(F.when(F.col("action") == "add", order)).alias("adds"))
    after = F.filter("adds", lambda add: F.col("last_delete").isNull() | (add > F.col("last_delete")))
    updates = state.select("session_id", "product_id", (F.size(after) > 0).alias("is_favourite"),
                           F.array_min(after)["event_ts"].alias("added_at"))

    def process(batch: DataFrame, batch_id: int) -> None:
        run = run_of(spark, output, checkpoint)
        write_batch(batch, output, run, batch_id)

    query = (updates.writeStream.outputMode("update").foreachBatch(process)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_to_completion(query)


def current_favourites(spark: SparkSession, output: str) -> DataFrame:
    """Latest status per key over all batches, favourites only."""
    rows = read_batches(spark, output, FAVORITE_OUTPUT_SCHEMA)
    if rows is None:
        return spark.createDataFrame([], "session_id string, product_id string, added_at timestamp_ntz")
    w = Window.partitionBy("session_id", "product_id").orderBy(F.col("run").desc(), F.col("batch_id").desc())
    latest = rows.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
    return latest.filter("is_favourite").select("session_id", "product_id", "added_at")
