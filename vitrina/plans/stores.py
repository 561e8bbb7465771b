"""Store and customer lookup jobs: profiles, features, cities, live store recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.functions.geo import haversine_km
from vitrina.functions.text import normalise_customer, title_case
from vitrina.operators import features, interactions, sequences, store_recs
from vitrina.operators.similarity import top_k_per_group
from vitrina.plans.inputs import Inputs
from vitrina.session import cut_lineage

LIVE_K = 5


def store_profiles_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return interactions.store_profiles_from_lines(Inputs(spark, data_dir).lines)


def city_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.city_list(Inputs(spark, data_dir).profiles)


def product_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return features.product_cities(inputs.lines, inputs.profiles)


def primary_city(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return features.primary_city(inputs.lines, inputs.profiles)


def store_features(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return features.store_features(inputs.lines, inputs.profiles)


def behaviour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return features.behaviour_features(inputs.lines, inputs.profiles)


def demographic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return features.demographic_features(inputs.lines, inputs.demographics)


def full_hybrid_features(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return features.full_hybrid_features(inputs.lines, inputs.profiles, inputs.demographics)


def demographic_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by age bin, by tourist type, and the ten commonest nationalities."""
    demo = Inputs(spark, data_dir).demographics
    parts = []
    for dim, limit in (("age_bin", None), ("tourist_type", None), ("nationality", 10)):
        counts = demo.groupBy(F.col(dim).alias("value")).agg(F.count("*").alias("n"))
        w = Window.orderBy(F.col("n").desc(), F.col("value"))
        ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
        if limit:
            ranked = ranked.filter(F.col("rank") <= limit)
        parts.append(ranked.select(F.lit(dim).alias("dimension"), "value", "n", "rank"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def requesting_customers(inputs: Inputs, *endpoints: str) -> DataFrame:
    reqs = inputs.requests.filter(F.col("endpoint").isin(*endpoints) & F.col("customer_ref").isNotNull())
    return reqs.select(normalise_customer("customer_ref").alias("customer_id")).distinct()


def user_top_store(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return features.user_top_store(inputs.lines, requesting_customers(inputs, "profile_panel"))


def similar_stores_for(inputs: Inputs, queries: DataFrame, k: int = LIVE_K) -> DataFrame:
    quantities = interactions.store_product_quantity(inputs.lines)
    return store_recs.similar_stores(queries, quantities, inputs.profiles, k)


def similar_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most similar stores by product mix for 'similar_stores' requests."""
    inputs = Inputs(spark, data_dir)
    q = inputs.requests_for("similar_stores").filter(F.col("store_ref").isNotNull()).select(
        F.col("store_ref").alias("query_store")).distinct()
    return similar_stores_for(inputs, q)


def user_cf_live_for(inputs: Inputs, customers: DataFrame, k: int = LIVE_K) -> DataFrame:
    spend = cut_lineage(interactions.customer_store_spend(inputs.lines), "spend")  # read many times
    return store_recs.user_cf_live(customers, spend, inputs.profiles, k)


def user_cf_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live user-based CF for customers of 'recommend_stores' requests."""
    inputs = Inputs(spark, data_dir)
    return user_cf_live_for(inputs, requesting_customers(inputs, "recommend_stores"))


def store_recs_in_city(spark: SparkSession, data_dir: str, k: int = LIVE_K) -> DataFrame:
    """User-based CF restricted to a requested city, filtered after ranking 5k results."""
    inputs = Inputs(spark, data_dir)
    reqs = (inputs.requests_for("recommend_stores").filter(F.col("city").isNotNull() & F.col("customer_ref").isNotNull())
            .select(normalise_customer("customer_ref").alias("customer_id"), "city").distinct())
    ranked = user_cf_live_for(inputs, reqs.select("customer_id").distinct(), 5 * k)
    cities = inputs.profiles.filter(F.col("city").isNotNull()).select("store_id",
                                                                      title_case("city").alias("_store_city"))
    joined = (reqs.withColumn("_want", title_case("city")).join(ranked, "customer_id")
              .join(cities, "store_id").filter(F.col("_store_city") == F.col("_want")))
    best = top_k_per_group(joined.withColumnRenamed("rank", "_orig"), ["customer_id", "city"], [F.col("_orig")], k)
    return best.select("customer_id", "city", "rank", "store_id", "score")


def demographic_popularity_live(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    visits = interactions.customer_store_visits(inputs.lines)
    return store_recs.demographic_live(requesting_customers(inputs, "profile_panel"), visits, inputs.demographics,
                                       LIVE_K)


def store_list(spark: SparkSession, data_dir: str, merchant: str | None = None) -> DataFrame:
    """Store locations in merchant, display-name order, optionally for one merchant."""
    stores = Inputs(spark, data_dir).stores
    if merchant is not None:
        stores = stores.filter(F.col("merchant") == merchant)
    # The stores table is bounded by the store count; one ordered window is cheap.
    w = Window.orderBy(F.col("merchant").asc_nulls_first(), F.col("display_name").asc_nulls_first(),
                       F.col("store_id"))
    return stores.select(F.row_number().over(w).cast("int").alias("position"), "store_id", "merchant",
                         "display_name", "lat", "lng", "street", "street_number", "zip_code", "place_ref")


def store_address(street, number, zip_code):
    """'{street} {number}, {zip}' with nulls as '' and outer spaces and commas removed."""
    text = F.concat(F.coalesce(street, F.lit("")), F.lit(" "), F.coalesce(number, F.lit("")), F.lit(", "),
                    F.coalesce(zip_code, F.lit("")))
    return F.regexp_replace(text, r"^[\s,]+|[\s,]+$", "")


def nearest_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten closest stores per positioned request, or the first twenty by id without a position."""
    inputs = Inputs(spark, data_dir)
    reqs = inputs.requests_for("nearest_stores").select("request_id", "merchant", "lat", "lng")
    # Stores are bounded by the domain's store count, so they are broadcast to the requests.
    stores = F.broadcast(inputs.stores.select(
        "store_id", F.col("merchant").alias("store_merchant"), "display_name",
        F.col("lat").alias("s_lat"), F.col("lng").alias("s_lng"),
        store_address(F.col("street"), F.col("street_number"), F.col("zip_code")).alias("address")))
    # A request without a merchant filter asks for every merchant's stores;
    # spelling that out keeps the match an equi-join on merchant.
    merchants = [r[0] for r in inputs.stores.select("merchant").distinct().collect()]
    wanted = F.when(F.col("merchant").isNull(), F.array(*[F.lit(m) for m in merchants]) if merchants
                    else F.array().cast("array<string>")).otherwise(F.array(F.col("merchant")))
    asked = reqs.select("request_id", "lat", "lng", F.explode(wanted).alias("store_merchant"))
    matched = asked.join(stores, "store_merchant")
    positioned = F.col("lat").isNotNull() & F.col("lng").isNotNull()
    with_dist = matched.withColumn(
        "distance_km", F.when(positioned, F.round(haversine_km("lat", "lng", "s_lat", "s_lng"), 1)))
    near = top_k_per_group(with_dist.filter(positioned), ["request_id"], [F.col("distance_km"), F.col("store_id")],
                           10)
    first = top_k_per_group(with_dist.filter(~positioned), ["request_id"], [F.col("store_id")], 20)
    cols = ["request_id", F.col("rank").cast("int").alias("rank"), "store_id",
            F.col("store_merchant").alias("merchant"), "display_name", "address", "distance_km"]
    return near.select(*cols).unionByName(first.select(*cols))


def trip_next_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where customers go next on a shopping trip, for every store."""
    return sequences.next_stores(Inputs(spark, data_dir).lines)
