"""Events in order of time: what came last before an event, and where a customer goes next.

A key's events are cut by time before they are sorted, so that no task has to
order the whole history of a busy session or customer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrina.operators.interactions import ts
from vitrina.operators.similarity import top_k_per_group


def with_latest_before(events: DataFrame, others: DataFrame, key: str, time: str, latest: Column, other_time: str,
                       name: str) -> DataFrame:
    """Each event with the greatest ``latest`` of the rows of ``others`` with its key and no later time, or null.

    ``latest`` is a struct that begins with ``other_time``. Within a day a
    running maximum finds it; a second one runs over each day's last. Events
    without a key or time have none.
    """
    known = others.where(F.col(key).isNotNull() & F.col(other_time).isNotNull()).select(
        key, F.col(other_time).alias("_time"), latest.alias("_other"))
    rows = events.select(key, F.col(time).alias("_time"), F.struct(*events.columns).alias("_event")).unionByName(
        known, allowMissingColumns=True).withColumn("_day", F.to_date("_time"))
    by_day = Window.partitionBy(key, "_day").orderBy("_time")  # rows of equal time count as no later
    today = rows.withColumn("_today", F.max("_other").over(by_day)).where("_event is not null")
    earlier_days = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(key, "_day").agg(F.max("_other").alias("_last")).select(
        F.col(key).alias("_key"), F.col("_day").alias("_date"), F.max("_last").over(earlier_days).alias("_before"))
    joined = today.join(days, (F.col(key) == F.col("_key")) & (F.col("_day") == F.col("_date")), "left")
    return joined.select("_event.*", F.coalesce("_today", "_before").alias(name))


def next_stores(lines: DataFrame, gap_days: int = 7) -> DataFrame:
    """How often customers go from each store straight to another one on the same trip.

    A visit is a distinct (customer, store, time); undated lines are none. It
    continues the trip of the visit before it if at most ``gap_days`` lie
    between them. Visits are cut into spans of that length, so the one before
    is in the same span or is the last of the span before, which is added to it.
    """
    visits = lines.where("issued_on is not null").select("customer_id", "store_id", "issued_on").distinct()
    gap = gap_days * 86_400_000_000
    micros = F.timestamp_diff("MICROSECOND", ts("1970-01-01 00:00:00"), F.col("issued_on"))
    timed = visits.select("customer_id", "store_id", micros.alias("at"), F.floor(micros / F.lit(gap)).alias("span"))
    last = timed.groupBy("customer_id", "span").agg(F.max(F.struct("at", "store_id")).alias("visit"))
    carried = last.select("customer_id", "visit.store_id", "visit.at", (F.col("span") + 1).alias("span"))
    in_order = Window.partitionBy("customer_id", "span").orderBy("at", "store_id")
    steps = timed.unionByName(carried).select(
        "customer_id", F.lag("store_id").over(in_order).alias("store_id"), F.col("store_id").alias("next_store_id"),
        (F.col("at") - F.lag("at").over(in_order)).alias("after"))
    moves = steps.where((F.col("after") <= gap) & (F.col("store_id") != F.col("next_store_id")))
    pairs = (moves.groupBy("store_id", "next_store_id", "customer_id").count()
             .groupBy("store_id", "next_store_id").agg(F.sum("count").alias("moves"), F.count("*").alias("customers")))
    shared = pairs.withColumn("share", F.col("moves") / F.sum("moves").over(Window.partitionBy("store_id")))
    ranked = top_k_per_group(shared, ["store_id"], [F.col("moves").desc(), F.col("next_store_id")], 2**31 - 1)
    return ranked.select("store_id", "next_store_id", "moves", "customers", "share", "rank")
