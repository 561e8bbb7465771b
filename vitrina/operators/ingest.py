"""Raw exports to clean tables: invoice lines, store files, customers, products.

Each function is a pure DataFrame transformation; writing is left to the
caller (see ``vitrina.plans.ingest``). Key-level deduplication uses
``row_number() == 1`` over the key, which Spark plans with a map-side
group limit before the shuffle, so repeated keys are thinned out early.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrina.functions.geo import parse_coordinates
from vitrina.functions.labels import age_bin, age_from_birth, tourist_type
from vitrina.functions.text import normalise_customer, strip_ws

CLEAN_LINE_COLUMNS = ["invoice_id", "product_id", "line_num", "customer_id", "store_id", "merchant_id",
                      "description", "qty", "unit_price", "vat_rate", "issued_on"]

# Store names -> merchant: the first pattern found as a substring (lower-cased) decides.
MERCHANT_NAME_RULES = [
    ("pawsome", "pawsome"),
    ("zampa felice", "pawsome"),
    ("velluto", "velluto"),
    ("cartaverde", "cartaverde"),
]


def first_per_key(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """Keep the first row per key under ``order`` (ties must be broken by the caller)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def clean_invoice_lines(raw: DataFrame) -> DataFrame:
    """One row per (invoice_id, product_id, line_num); the earliest export wins.

    A missing line number becomes 0, the customer key is lower-cased and
    trimmed, everything else is copied as given.
    """
    lines = raw.select(
        "export_row", "invoice_id", "product_id",
        F.coalesce(F.col("line_num"), F.lit(0)).alias("line_num"),
        normalise_customer("customer_ref").alias("customer_id"),
        F.col("store_ref").alias("store_id"),
        F.col("merchant_ref").alias("merchant_id"),
        F.col("desc_clean").alias("description"),
        "qty",
        F.col("unit_price_with_vat").alias("unit_price"),
        "vat_rate", "issued_on")
    first = first_per_key(lines, ["invoice_id", "product_id", "line_num"], [F.col("export_row")])
    return first.select(*CLEAN_LINE_COLUMNS)


def store_profiles(raw: DataFrame) -> DataFrame:
    """One profile per store; the row with the greatest load_seq wins, copied as given."""
    last = first_per_key(raw, ["store_ref"], [F.col("load_seq").desc()])
    return last.select(
        F.col("store_ref").alias("store_id"), F.col("merchant_ref").alias("merchant_id"),
        "merchant_name", F.col("merchant_city").alias("city"),
        F.col("revenue_items_sum").alias("revenue"), "num_invoices", "num_distinct_products",
        "median_unit_price")


def merchant_from_name(name) -> F.Column:
    """Merchant of a store name by the first matching substring rule, else null."""
    lowered = F.lower(name)
    expr = None
    for pattern, merchant in MERCHANT_NAME_RULES:
        cond = lowered.contains(pattern)
        expr = F.when(cond, merchant) if expr is None else expr.when(cond, merchant)
    return F.when((name.isNotNull()) & (name != ""), expr)


def registry_with_checks(raw: DataFrame) -> DataFrame:
    """Registry rows with their resolved merchant and parsed coordinates."""
    merchant = F.coalesce(merchant_from_name(F.col("company_name")), merchant_from_name(F.col("display_name")))
    return raw.withColumn("merchant", merchant).withColumn("_coords", parse_coordinates("coordinates"))


def store_registry(raw: DataFrame) -> DataFrame:
    """Usable store rows: merchant resolved, coordinates parsed, last row per store."""
    checked = registry_with_checks(raw)
    usable = checked.filter(F.col("merchant").isNotNull()).filter(F.col("_coords").isNotNull())
    last = first_per_key(usable, ["store_ref"], [F.col("load_seq").desc()])
    return last.select(
        F.col("store_ref").alias("store_id"), "merchant", "display_name", "company_name",
        F.col("_coords.lat").alias("lat"), F.col("_coords.lng").alias("lng"),
        F.col("street_name").alias("street"), "street_number", "zip_code", "place_ref")


def registry_skip_counts(raw: DataFrame) -> DataFrame:
    """One row: rows dropped for lacking a merchant, then for lacking coordinates."""
    checked = registry_with_checks(raw)
    return checked.agg(
        F.count_if(F.col("merchant").isNull()).alias("skipped_no_merchant"),
        F.count_if(F.col("merchant").isNotNull() & F.col("_coords").isNull()).alias("skipped_no_coordinates"))


def customer_demographics(customer_info: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """Demographics per customer: age, age bin, nationality, residency, tourist type.

    The birth date comes from the customer's first file row (smallest
    info_row) when it is a valid yyyy-mm-dd date; the countries are the first
    non-null values over the invoice export in export_row order.
    """
    info = customer_info.select(
        normalise_customer("customer_ref").alias("customer_id"), "info_row", "date_of_birth")
    first_info = first_per_key(info, ["customer_id"], [F.col("info_row")])
    dob = F.col("date_of_birth")
    birth = F.when(dob.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(dob, "yyyy-MM-dd"))
    people = first_info.select("customer_id", birth.alias("birth_date"))

    countries = (raw_lines
                 .select(normalise_customer("customer_ref").alias("customer_id"), "export_row",
                         "passport_country", "residency_country")
                 .groupBy("customer_id")
                 .agg(F.expr("min_by(passport_country, export_row) FILTER (WHERE passport_country IS NOT NULL)")
                      .alias("passport"),
                      F.expr("min_by(residency_country, export_row) FILTER (WHERE residency_country IS NOT NULL)")
                      .alias("residency_raw")))
    joined = people.join(countries, "customer_id", "inner")
    age = age_from_birth(F.col("birth_date"))
    return joined.select(
        "customer_id",
        age.alias("age"),
        age_bin(age).alias("age_bin"),
        F.coalesce(F.upper(strip_ws("passport")), F.lit("")).alias("nationality"),
        F.coalesce(F.upper(strip_ws("residency_raw")), F.lit("")).alias("residency"),
        tourist_type(F.col("residency_raw")).alias("tourist_type"))


PRODUCT_COLUMNS = ["product_id", "merchant", "url", "name", "description", "price", "currency", "scraped_at"]


def current_product_records(records: DataFrame) -> DataFrame:
    """The winning scrape record per product: latest scraped_at, then greatest record_id."""
    return first_per_key(records, ["product_id"], [F.col("scraped_at").desc(), F.col("record_id").desc()])


def upsert_products(records: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Products table after merging scrape records, last write wins.

    With an existing table the merge keeps its rows unless a record is newer,
    so applying batches in time order gives the same result as one batch.
    """
    candidates = records.select(*PRODUCT_COLUMNS, "record_id")
    if existing is not None:
        candidates = candidates.unionByName(
            existing.select(*PRODUCT_COLUMNS).withColumn("record_id", F.lit(None).cast("long")))
    return current_product_records(candidates).select(*PRODUCT_COLUMNS)


def product_images(records: DataFrame) -> DataFrame:
    """Image rows of each product's current record with stable local paths.

    Null and empty URLs are dropped, repeats keep their first position, and
    the remaining URLs are numbered 0, 1, 2, ... in list order. The work
    stays inside each record (no shuffle beyond choosing the record).
    """
    current = current_product_records(records)
    urls = F.array_distinct(F.filter("image_urls", lambda u: u.isNotNull() & (u != "")))
    exploded = current.select("product_id", "merchant", F.posexplode(urls).alias("position", "image_url"))
    return exploded.select(
        "product_id", "image_url", F.col("position").cast("int").alias("position"),
        F.concat(F.lit("data/images/"), F.col("merchant"), F.lit("/"), F.col("product_id"), F.lit("/"),
                 F.col("position").cast("string"), F.lit(".jpg")).alias("local_path"))


def register_new_images(new_rows: DataFrame, registered: DataFrame | None) -> DataFrame:
    """Image rows not registered yet; rows already present are left unchanged."""
    if registered is None:
        return new_rows
    return new_rows.join(registered.select("product_id", "image_url"), ["product_id", "image_url"], "left_anti")
