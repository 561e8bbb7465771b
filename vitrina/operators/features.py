"""Store and customer descriptors: cities, regions, bins, demographic labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrina.functions.labels import DEFAULT_REGIONS, frequency_bin, price_bin, size_bin, spend_bin
from vitrina.functions.text import title_case
from vitrina.operators import interactions
from vitrina.operators.store_recs import segment_labels


def primary_city(lines: DataFrame, profiles: DataFrame, before_ts=None) -> DataFrame:
    """Each customer's profile city with most lines (ties by city, null last).

    'unknown' (with 0 lines) when the customer has no line at a profiled
    store or the winning city is null.
    """
    used = interactions.before(lines, before_ts) if before_ts is not None else lines
    customers = used.select("customer_id").distinct()
    per_city = (used.select("customer_id", "store_id")
                .join(profiles.select("store_id", "city"), "store_id")
                .groupBy("customer_id", "city").agg(F.count("*").alias("lines")))
    w = Window.partitionBy("customer_id").orderBy(F.col("lines").desc(), F.col("city").asc_nulls_last())
    best = per_city.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
    joined = customers.join(best, "customer_id", "left")
    known = F.col("city").isNotNull()
    primary = F.when(known, F.col("city")).otherwise(F.lit("unknown"))
    return joined.select("customer_id", primary.alias("primary_city"), title_case(primary).alias("city_title"),
                         F.when(known, F.col("lines")).otherwise(F.lit(0)).cast("long").alias("lines"))


def region_table(spark, regions: dict[str, str] | None = None) -> DataFrame:
    mapping = regions or DEFAULT_REGIONS
    return spark.createDataFrame(sorted(mapping.items()), "city_title string, region string")


def store_features(lines: DataFrame, profiles: DataFrame, regions: dict[str, str] | None = None) -> DataFrame:
    """Region, size bin and price bin per store of the invoice lines."""
    stores = lines.select("store_id").distinct()
    table = F.broadcast(region_table(lines.sparkSession, regions))  # a fixed handful of cities
    joined = (stores.join(profiles.select("store_id", "city", "num_distinct_products", "median_unit_price"),
                          "store_id", "left")
              .withColumn("city_title", title_case("city"))
              .join(table, "city_title", "left"))
    p = F.coalesce(F.col("num_distinct_products"), F.lit(0))
    m = F.coalesce(F.col("median_unit_price"), F.lit(0.0))
    return joined.select("store_id", F.coalesce(F.col("region"), F.lit("region:other")).alias("region"),
                         size_bin(p).alias("size_bin"), price_bin(m).alias("price_bin"))


def behaviour_labels(lines: DataFrame, profiles: DataFrame, before_ts=None) -> DataFrame:
    """freq and spend labels plus raw and title-cased primary city per customer."""
    behaviour = interactions.customer_behaviour(lines, before_ts)
    cities = primary_city(lines, profiles, before_ts)
    return behaviour.join(cities, "customer_id", "left").select(
        "customer_id", frequency_bin(F.col("n_stores")).alias("freq"), spend_bin(F.col("total_spend")).alias("spend"),
        F.coalesce(F.col("primary_city"), F.lit("unknown")).alias("primary_city"),
        F.coalesce(F.col("city_title"), F.lit("Unknown")).alias("city_title"))


def behaviour_features(lines: DataFrame, profiles: DataFrame, before_ts=None) -> DataFrame:
    labels = behaviour_labels(lines, profiles, before_ts)
    return labels.select("customer_id", F.array("freq", "spend", F.concat(F.lit("ucity:"), F.col("primary_city")))
                         .alias("features"))


def demographic_features(lines: DataFrame, demographics: DataFrame) -> DataFrame:
    labels = segment_labels(lines.select("customer_id").distinct(), demographics)
    return labels.select("customer_id", F.array("nat", "age", "tourist").alias("features"))


def full_hybrid_features(lines: DataFrame, profiles: DataFrame, demographics: DataFrame, before_ts=None) -> DataFrame:
    b = behaviour_labels(lines, profiles, before_ts)
    d = segment_labels(b.select("customer_id"), demographics)
    return b.join(d, "customer_id").select(
        "customer_id", F.array("freq", "spend", F.concat(F.lit("ucity:"), F.col("city_title")), "nat", "age",
                               "tourist").alias("features"))


def product_cities(lines: DataFrame, profiles: DataFrame) -> DataFrame:
    """Distinct (product, title-cased city) over lines at profiled stores with a city."""
    cities = profiles.filter(F.col("city").isNotNull()).select("store_id", title_case("city").alias("city"))
    # Profiles hold one row per store, a table bounded by the store count.
    return (lines.select("product_id", "store_id").join(F.broadcast(cities), "store_id")
            .select("product_id", "city").distinct())


def city_list(profiles: DataFrame) -> DataFrame:
    """Distinct non-empty profile cities, trimmed and title-cased, numbered in order."""
    cities = (profiles.filter(F.col("city").isNotNull() & (F.col("city") != ""))
              .select(title_case("city").alias("city")).distinct())
    return cities.select(F.row_number().over(Window.orderBy(F.col("city").cast("binary"))).cast("int")
                         .alias("position"), "city")


def user_top_store(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Each customer's store with most lines (ties by store id)."""
    per = (lines.join(customers.select("customer_id").distinct(), "customer_id", "left_semi")
           .groupBy("customer_id", "store_id").agg(F.count("*").alias("lines")))
    w = Window.partitionBy("customer_id").orderBy(F.col("lines").desc(), F.col("store_id"))
    best = per.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
    return best.select("customer_id", F.col("store_id").alias("top_store"), "lines")
