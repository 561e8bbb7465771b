"""Scoring of scripted conversation runs against their criteria."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MERCHANT_SHARE_TO_PASS = 0.80


def score_runs(runs: DataFrame) -> DataFrame:
    """One row per run: success over the evaluated checks, merchant share, check count.

    A null criterion is absent. Null products count as empty and a null
    product merchant as ''. Without any evaluated check a run fails.
    """
    c = F.col("criteria")
    products = F.coalesce(F.col("products"), F.array().cast("array<struct<product_id:string,merchant:string>>"))
    has_products = F.size(products) > 0
    stores = F.coalesce(F.col("stores"), F.array().cast("array<string>"))
    follow_ups = F.coalesce(F.col("follow_ups"), F.array().cast("array<string>"))
    merchants = F.transform(products, lambda p: F.coalesce(p["merchant"], F.lit("")))

    products_check = F.when(c["products_returned"].isNotNull(),
                            has_products | ((F.size(follow_ups) > 0) & F.col("clarification_acceptable")))
    stores_check = F.when(c["stores_returned"].isNotNull(), (F.size(stores) > 0) == c["stores_returned"])
    wanted = c["correct_merchant"]
    ratio = F.when(wanted.isNotNull() & has_products,
                   F.size(F.filter(merchants, lambda m: m == wanted)) / F.size(merchants))
    merchant_check = F.when(ratio.isNotNull(), ratio >= MERCHANT_SHARE_TO_PASS)
    multi_check = F.when(c["multi_merchant"].isNotNull() & has_products, F.size(F.array_distinct(merchants)) >= 2)
    checks = F.filter(F.array(products_check, stores_check, merchant_check, multi_check), lambda x: x.isNotNull())
    n_checks = F.size(checks)
    success = (n_checks > 0) & F.forall(checks, lambda x: x)
    return runs.select("run_id", "category", success.alias("success"), ratio.cast("double").alias("merchant_ratio"),
                       n_checks.cast("int").alias("n_checks"))


def success_by_category(runs: DataFrame) -> DataFrame:
    """Success and strict success rates per category and overall ('all')."""
    scored = score_runs(runs).join(runs.select("run_id", "products", "stores"), "run_id")
    strict = (F.size(F.coalesce(F.col("products"), F.array())) > 0) | \
             (F.size(F.coalesce(F.col("stores"), F.array().cast("array<string>"))) > 0)
    marked = scored.withColumn("_strict", strict)

    def summary(df: DataFrame) -> DataFrame:
        return df.agg(F.count("*").alias("n"), F.count_if("success").alias("n_success"),
                      F.count_if("_strict").alias("strict_success"))

    per = marked.groupBy("category").agg(F.count("*").alias("n"), F.count_if("success").alias("n_success"),
                                         F.count_if("_strict").alias("strict_success"))
    overall = summary(marked).select(F.lit("all").alias("category"), "n", "n_success", "strict_success")
    both = per.unionByName(overall)
    return both.select("category", "n", "n_success", (F.col("n_success") / F.col("n")).alias("success_rate"),
                       "strict_success", (F.col("strict_success") / F.col("n")).alias("strict_rate"))
