"""Interaction matrices in long form and the temporal evaluation split.

A sparse matrix is a DataFrame of (row id, column id, value); no positional
index is needed. All aggregates are hash aggregates with a map-side partial
step, so a hot store or customer is combined before the shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SPLIT = "2025-12-01 00:00:00"


def ts(value) -> Column:
    """A timestamp_ntz literal from a string or datetime."""
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    return F.to_timestamp_ntz(F.lit(str(value)))


def before(lines: DataFrame, split) -> DataFrame:
    return lines.filter(F.col("issued_on") < ts(split))


def after(lines: DataFrame, split) -> DataFrame:
    return lines.filter(F.col("issued_on") >= ts(split))


def _ones_for_empty(total: Column) -> Column:
    return F.when(total.isNull() | (total == 0), F.lit(1.0)).otherwise(total)


def store_product_quantity(lines: DataFrame) -> DataFrame:
    """Live store x product quantities over the full history; empty or zero cells are 1."""
    return (lines.groupBy("store_id", "product_id")
            .agg(_ones_for_empty(F.sum("qty")).alias("value")))


def store_product_quantity_train(lines: DataFrame, split=DEFAULT_SPLIT) -> DataFrame:
    """Store x product quantities before the split; zero sums stay as present cells."""
    return (before(lines, split).groupBy("store_id", "product_id")
            .agg(F.coalesce(F.sum("qty"), F.lit(0.0)).alias("value")))


def line_spend(lines: DataFrame) -> Column:
    return F.col("unit_price") * F.col("qty")


def customer_store_spend(lines: DataFrame) -> DataFrame:
    """Live customer x store spend over the full history; empty or zero cells are 1."""
    return (lines.groupBy("customer_id", "store_id")
            .agg(_ones_for_empty(F.sum(line_spend(lines))).alias("value")))


def customer_store_visits_train(lines: DataFrame, split=DEFAULT_SPLIT) -> DataFrame:
    """Customer x store distinct invoices before the split."""
    return (before(lines, split).groupBy("customer_id", "store_id")
            .agg(F.countDistinct("invoice_id").alias("visits")))


def customer_store_visits(lines: DataFrame) -> DataFrame:
    """Customer x store distinct invoices over the full history."""
    return lines.groupBy("customer_id", "store_id").agg(F.countDistinct("invoice_id").alias("visits"))


def recency_weighted_visits(lines: DataFrame, before_ts=None, decay_days: float = 180.0) -> DataFrame:
    """Visits weighted by exp(-days since the pair's last visit / decay).

    The reference time is ``before_ts`` when given (and only earlier lines
    count), else the latest issue time of all lines. 180 days give e^-1.
    """
    if before_ts is not None:
        used = before(lines, before_ts)
        reference = ts(before_ts)
        pairs = used.groupBy("customer_id", "store_id").agg(
            F.countDistinct("invoice_id").alias("visits"), F.max("issued_on").alias("last_visit"))
    else:
        used = lines.filter(F.col("issued_on").isNotNull())
        pairs = used.groupBy("customer_id", "store_id").agg(
            F.countDistinct("invoice_id").alias("visits"), F.max("issued_on").alias("last_visit"))
        latest = lines.agg(F.max("issued_on")).first()[0]
        reference = ts(latest) if latest is not None else F.lit(None).cast("timestamp_ntz")
    # Difference of zone-less timestamps, independent of the session time zone.
    micros = F.timestamp_diff("MICROSECOND", F.col("last_visit"), reference)
    days = F.greatest(micros / 86_400_000_000.0, F.lit(0.0))
    return pairs.select("customer_id", "store_id", "visits", "last_visit",
                        (F.col("visits") * F.exp(-days / F.lit(float(decay_days)))).alias("weight"))


def customer_behaviour(lines: DataFrame, before_ts=None) -> DataFrame:
    """Distinct stores and total spend per customer."""
    used = before(lines, before_ts) if before_ts is not None else lines
    return used.groupBy("customer_id").agg(
        F.countDistinct("store_id").alias("n_stores"),
        F.coalesce(F.sum(line_spend(used)), F.lit(0.0)).alias("total_spend"))


def store_popularity(lines: DataFrame, split=DEFAULT_SPLIT) -> DataFrame:
    """Stores ranked by distinct customers before the split (ties by store id)."""
    counts = before(lines, split).groupBy("store_id").agg(F.countDistinct("customer_id").alias("n_customers"))
    # The store count is bounded by the domain, so a global order is cheap.
    w = F.row_number().over(Window.orderBy(F.col("n_customers").desc(), F.col("store_id")))
    return counts.select("store_id", "n_customers", w.alias("rank"))


def temporal_test_cases(lines: DataFrame, split=DEFAULT_SPLIT) -> DataFrame:
    """Customers with stores on both sides of the split and at least one new store.

    One row per customer: sorted train stores and sorted new stores (test
    stores not among its train stores). Null issue times fall on neither side.
    """
    train = before(lines, split).select("customer_id", "store_id").distinct()
    test = after(lines, split).select("customer_id", "store_id").distinct()
    new = test.join(train, ["customer_id", "store_id"], "left_anti")
    train_sets = train.groupBy("customer_id").agg(F.array_sort(F.collect_list("store_id")).alias("train_stores"))
    new_sets = new.groupBy("customer_id").agg(F.array_sort(F.collect_list("store_id")).alias("new_stores"))
    return train_sets.join(new_sets, "customer_id", "inner")


def exact_median(df: DataFrame, group: str, value: str) -> DataFrame:
    """Exact median of ``value`` per ``group`` without gathering a group's rows.

    Values are first counted per (group, value) with a map-side partial
    aggregate, so a hot group reaches the final step as its distinct values
    only; a running count over them finds the middle one or two values.
    """
    counts = (df.filter(F.col(value).isNotNull()).groupBy(group, value).agg(F.count("*").alias("_c")))
    w = Window.partitionBy(group).orderBy(value)
    total = Window.partitionBy(group)
    running = counts.select(group, value, "_c",
                            F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_upto"),
                            F.sum("_c").over(total).alias("_n"))
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.floor(F.col("_n") / 2) + 1
    def covers(pos):
        return (F.col("_upto") - F.col("_c") < pos) & (F.col("_upto") >= pos)

    return running.groupBy(group).agg(
        ((F.max(F.when(covers(lo), F.col(value))) + F.max(F.when(covers(hi), F.col(value)))) / 2)
        .alias("median"))


def store_profiles_from_lines(lines: DataFrame) -> DataFrame:
    """Revenue, invoices, distinct products and exact median unit price per store."""
    base = lines.groupBy("store_id").agg(
        F.coalesce(F.sum(line_spend(lines)), F.lit(0.0)).alias("revenue"),
        F.countDistinct("invoice_id").alias("num_invoices"),
        F.countDistinct("product_id").alias("num_distinct_products"))
    median = exact_median(lines, "store_id", "unit_price").withColumnRenamed("median", "median_unit_price")
    return base.join(median, "store_id", "left")
