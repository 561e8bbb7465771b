"""Whether product recommendations predict what customers buy later."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.operators import metrics, tastes
from vitrina.operators.interactions import DEFAULT_SPLIT, ts
from vitrina.plans.inputs import Inputs
from vitrina.session import cut_lineage


def product_purchase_evaluation(spark: SparkSession, data_dir: str, split: str = DEFAULT_SPLIT, k: int = 10) -> DataFrame:
    """Content-based lists and bestsellers against the new products that customers buy after the split.

    Cases are customers who bought catalogue products before the split and
    others after it. No list holds products that its customer had bought.
    """
    inputs = Inputs(spark, data_dir)
    index = inputs.catalogue.select("product_id", "embedding")
    dated = inputs.lines.where("issued_on is not null").join(index, "product_id", "left_semi")
    first = dated.groupBy("customer_id", "product_id").agg(F.min("issued_on").alias("first"))
    bought = cut_lineage(first.select("customer_id", "product_id", (F.col("first") < ts(split)).alias("before")), "purchases")

    both = bought.groupBy("customer_id").agg(F.collect_list(F.when(F.col("before"), F.col("product_id"))).alias("product_ids"),
                                             F.bool_or(~F.col("before")).alias("more_later"))
    cases = both.where(F.col("more_later") & (F.size("product_ids") > 0)).select("customer_id", "product_ids").cache()
    known, relevant = (bought.where(side).join(cases, "customer_id", "left_semi") for side in ("before", "not before"))
    sold = bought.where("before").groupBy("product_id").agg(F.count("*").alias("n_buyers"))
    buyers = index.select("product_id").join(sold, "product_id", "left").fillna({"n_buyers": 0})
    lists = {"content": tastes.recommend_by_taste(known, "customer_id", index, k),
             "popularity": tastes.recommend_bestsellers(cases, "customer_id", buyers, k)}

    n_cases, n_products = cases.count(), index.count()
    rows = []
    for model, found in lists.items():
        found = found.cache()
        per_case = metrics.ranking_metrics(found, relevant, cases, "customer_id", "product_id", k)
        means = per_case.agg(*[F.avg(c) for c in ("precision", "recall", "ndcg", "hit_rate")]).first()
        rows.append((model, n_cases, *[float(m or 0.0) for m in means], float(metrics.coverage(found, "product_id", n_products))))
        found.unpersist()
    cases.unpersist()
    return spark.createDataFrame(rows, "model string, n_cases bigint, precision double, recall double, ndcg double, "
                                       "hit_rate double, coverage double")
