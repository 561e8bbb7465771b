"""Product search and content-based evaluation jobs over the vector index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.operators import catalogue, features, metrics, retrieval
from vitrina.operators.similarity import dense_topk, top_k_per_group
from vitrina.operators.store_recs import draw_distinct_indices
from vitrina.plans.inputs import Inputs, write_json_document

CONTENT_K = 10
VECTOR_K = 50


def vector_queries(inputs: Inputs, endpoint: str | None = None) -> DataFrame:
    reqs = inputs.requests if endpoint is None else inputs.requests_for(endpoint)
    return reqs.filter(F.col("query_vector").isNotNull())


def vector_topk(spark: SparkSession, data_dir: str, k: int = VECTOR_K) -> DataFrame:
    """Exact top-k catalogue products for every query vector of the request log."""
    inputs = Inputs(spark, data_dir)
    return retrieval.exact_topk(vector_queries(inputs), inputs.catalogue, k)


def approximate_vector_search(spark: SparkSession, data_dir: str, k: int = VECTOR_K) -> DataFrame:
    """Approximate top-k by probing the nearest k-means clusters of the index."""
    inputs = Inputs(spark, data_dir)
    return retrieval.approximate_topk(vector_queries(inputs), inputs.catalogue, k)


def self_retrieval(index_vectors: DataFrame, k: int = CONTENT_K) -> DataFrame:
    """(query_id, rank, product_id, score): k most similar other products."""
    found = dense_topk(index_vectors, "product_id", "embedding", index_vectors, "product_id", "embedding", k,
                       exclude_self=True)
    return found.select("query_id", "rank", F.col("item_id").alias("product_id"), "score")


def content_self_retrieval(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return self_retrieval(inputs.catalogue.select("product_id", "embedding"))


def answer_vector_requests(requests: DataFrame, index: DataFrame) -> DataFrame:
    """Top products of each request by its own query vector, optionally within one merchant."""
    queries = requests.where("query_vector is not null").select("request_id", "query_vector", "top_k", "merchant")
    found = retrieval.search_with_merchant(queries, index)
    return found.join(index.select("product_id", "merchant", "name"), "product_id").select(
        "request_id", "rank", "product_id", "merchant", "name", "score")


def answer_similar_requests(requests: DataFrame, index: DataFrame) -> DataFrame:
    """Similar products to the viewed one, over-fetched, self dropped, merchant-filtered."""
    viewed = requests.where("product_id is not null").select("request_id", "product_id", "merchant", "top_k")
    queries = viewed.join(index.select("product_id", F.col("embedding").alias("query_vector")), "product_id")
    return retrieval.search_with_merchant(queries, index, drop_product=True)


def answer_requests(requests: DataFrame, index: DataFrame) -> DataFrame:
    """Every text, image and similar-product request answered from one index, with its endpoint."""
    searches = answer_vector_requests(requests.where(F.col("endpoint").isin("search_text", "search_image")), index)
    similar = answer_similar_requests(requests.where(F.col("endpoint") == "similar_products"), index)
    similar = similar.join(index.select("product_id", "merchant", "name"), "product_id")
    return searches.unionByName(similar).join(requests.select("request_id", "endpoint"), "request_id")


def text_search(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return answer_vector_requests(inputs.requests_for("search_text"), inputs.catalogue)


def image_search(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return answer_vector_requests(inputs.requests_for("search_image"), inputs.catalogue)


def more_like_this(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return answer_similar_requests(inputs.requests_for("similar_products"), inputs.catalogue)


def answer_chat_requests(inputs: Inputs, requests: DataFrame) -> DataFrame:
    """Product candidates of each conversational request."""
    queries = requests.where("query_vector is not null").select("request_id", "query_vector", "merchant", "min_price",
                                                                "max_price", "city")
    cities = features.product_cities(inputs.lines, inputs.profiles)
    return retrieval.chat_candidates(queries, inputs.catalogue, cities)


def chat_product_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return answer_chat_requests(inputs, inputs.requests_for("chat_search"))


def chat_answers(inputs: Inputs, picks: DataFrame) -> DataFrame:
    """Product cards of the products (request_id, product_id) that an assistant picked for its answers."""
    candidates = answer_chat_requests(inputs, inputs.requests_for("chat_search"))
    return retrieval.product_cards(picks, candidates, inputs.catalogue, inputs.images)


def random_product_topk(spark: SparkSession, data_dir: str, k: int = CONTENT_K, seed: int = 42) -> DataFrame:
    """k other catalogue products per product, drawn uniformly and reproducibly."""
    return random_products(Inputs(spark, data_dir).catalogue, k, seed)


def random_products(catalogue_index: DataFrame, k: int = CONTENT_K, seed: int = 42) -> DataFrame:
    numbered = number_in_order(catalogue_index, "product_id").withColumnRenamed("index", "store_index")
    n = numbered.count()
    draws = draw_distinct_indices(numbered.select(F.col("product_id").alias("query_id"), F.lit(1).alias("n_extra")),
                                  "query_id", n, k, seed)
    picked = (draws.join(numbered, "store_index").filter(F.col("product_id") != F.col("query_id")))
    best = top_k_per_group(picked, ["query_id"], [F.col("draw")], k)
    return best.select("query_id", "rank", "product_id")


def number_in_order(df: DataFrame, key: str) -> DataFrame:
    """(key, index 0..n-1) in key order, numbered by a distributed sort, not a one-task window."""
    ordered = df.select(key).distinct().orderBy(key)
    return ordered.rdd.map(lambda r: r[0]).zipWithIndex().toDF([key, "index"]).select(
        key, F.col("index").cast("long"))


def product_popularity_topk(spark: SparkSession, data_dir: str, k: int = CONTENT_K) -> DataFrame:
    """First k products of the merchant with most products, minus the query itself."""
    return popular_products(Inputs(spark, data_dir).catalogue, k)


def popular_products(catalogue_index: DataFrame, k: int = CONTENT_K) -> DataFrame:
    index = catalogue_index.select("product_id", "merchant")
    top = index.groupBy("merchant").count().orderBy(F.col("count").desc(), F.col("merchant")).first()
    if top is None:
        return index.sparkSession.createDataFrame([], "query_id string, rank int, product_id string")
    # Only the first k + 1 products of that merchant can reach any list.
    head = [r[0] for r in index.filter(F.col("merchant") == top["merchant"]).orderBy("product_id")
            .limit(k + 1).select("product_id").collect()]
    listed = F.array(*[F.lit(p) for p in head])
    picks = F.slice(F.filter(listed, lambda p: p != F.col("product_id")), 1, k)
    return index.select(F.col("product_id").alias("query_id"), F.posexplode(picks).alias("pos", "product_id")).select(
        "query_id", (F.col("pos") + 1).cast("int").alias("rank"), "product_id")


def list_novelty(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    index = inputs.catalogue.select("product_id", "embedding").cache()
    lists = self_retrieval(index)
    n = index.count()
    return metrics.list_novelty(lists, index.select(F.col("product_id").alias("query_id")), "query_id", "product_id",
                                n)


def content_metrics(lists: DataFrame, queries: DataFrame, relevance: tuple[DataFrame, DataFrame], vectors: DataFrame,
                    k: int) -> dict:
    """Means over all queries of the ranking metrics, plus coverage, diversity, novelty."""
    n = queries.count()
    items, n_rel = relevance
    per = metrics.metrics_from_hits(catalogue.mark_relevant(lists, items), n_rel, queries, "query_id", k)
    means = per.agg(*[F.avg(c).alias(c) for c in ("hit_rate", "ndcg", "precision", "recall")]).first()
    cov = metrics.coverage(lists, "product_id", n)
    div = metrics.vector_list_diversity(lists, vectors.select(F.col("product_id").alias("item_id"),
                                                              F.col("embedding").alias("vec")),
                                        "query_id", "product_id").agg(F.avg("diversity")).first()[0]
    nov = metrics.list_novelty(lists, queries, "query_id", "product_id", n).agg(F.avg("novelty")).first()[0]
    return {"hit_rate": float(means["hit_rate"] or 0.0), "ndcg": float(means["ndcg"] or 0.0),
            "precision": float(means["precision"] or 0.0), "recall": float(means["recall"] or 0.0),
            "coverage": float(cov), "diversity": float(div or 0.0), "novelty": float(nov or 0.0), "n_cases": n}


def embedding_ablation(spark: SparkSession, data_dir: str, output: str | None = None,
                       k: int = CONTENT_K) -> DataFrame:
    """Self-retrieval quality of fused, image-only and text-only vectors at k = 10."""
    inputs = Inputs(spark, data_dir)
    index = inputs.catalogue.select("product_id").cache()
    relevance = catalogue.relevance_rule(inputs.catalogue, catalogue.product_category(inputs.products))
    variants = catalogue.embedding_variants(inputs.raw("product_vectors")).join(index, "product_id").cache()
    queries = index.select(F.col("product_id").alias("query_id"))
    rows = []
    for variant in ("fused", "image_only", "text_only"):
        vecs = variants.filter(F.col("variant") == variant).select("product_id", "embedding")
        lists = self_retrieval(vecs, k).cache()
        m = content_metrics(lists, queries, relevance, vecs, k)
        rows.append((variant, m["hit_rate"], m["ndcg"], m["precision"], m["recall"], m["coverage"],
                     m["diversity"], m["novelty"]))
        lists.unpersist()
    result = spark.createDataFrame(rows, "variant string, hit_rate double, ndcg double, precision double, "
                                         "recall double, coverage double, diversity double, novelty double")
    write_json_document(spark, result, output, "embedding_ablation")
    return result


def text_query_evaluation(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Merchant and category hits at 5 and 10 for curated text queries."""
    inputs = Inputs(spark, data_dir)
    queries = (vector_queries(inputs, "search_text").filter(F.col("expected_merchant").isNotNull())
               .select("request_id", "query_vector", "expected_merchant", "expected_category"))
    found = retrieval.exact_topk(queries, inputs.catalogue, 10)
    cats = catalogue.product_category(inputs.products).select("product_id", "category")
    items = inputs.catalogue.select("product_id", "merchant", "name").join(cats, "product_id", "left")
    joined = found.join(items, "product_id").join(queries.select("request_id", "expected_merchant",
                                                                 "expected_category"), "request_id")
    m_hit = F.col("merchant") == F.col("expected_merchant")
    c_hit = F.coalesce(F.col("category") == F.col("expected_category"), F.lit(False))
    per = joined.groupBy("request_id").agg(
        F.bool_or(m_hit & (F.col("rank") <= 5)).alias("merchant_hit_5"),
        F.bool_or(m_hit).alias("merchant_hit_10"),
        F.bool_or(c_hit & (F.col("rank") <= 5)).alias("category_hit_5"),
        F.bool_or(c_hit).alias("category_hit_10"),
        F.transform(F.array_sort(F.collect_list(F.when(F.col("rank") <= 3, F.struct("rank", "name")))),
                    lambda s: s["name"]).alias("top3"))
    result = queries.select("request_id").join(per, "request_id", "left").select(
        "request_id", *[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in
                        ("merchant_hit_5", "merchant_hit_10", "category_hit_5", "category_hit_10")],
        F.coalesce(F.col("top3"), F.array().cast("array<string>")).alias("top3"))
    summary = result.agg(F.count("*").alias("n_queries"),
                         *[F.avg(F.col(c).cast("double")).alias(c) for c in
                           ("merchant_hit_5", "merchant_hit_10", "category_hit_5", "category_hit_10")])
    write_json_document(spark, summary, output, "text_query_summary")
    return result
