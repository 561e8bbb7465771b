"""Store-model evaluation jobs on a temporal split.

Cases are customers with stores on both sides of the split; a model ranks
stores from the train side and is scored against the customer's new stores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.operators import interactions, metrics, store_recs
from vitrina.plans.inputs import Inputs, write_json_document
from vitrina.session import cut_lineage

DEFAULT_K = 10
STORE_MODELS = ["item_cf", "user_cf", "popularity", "demographic"]
MATERIALISED_FOR_STORE_MODELS = ("lines", "demographics", "cases", "store_product_train", "customer_store_train",
                                 "store_cosine", "store_cosine_customers")


# Matrices and cases -----------------------------------------------------------

def temporal_test_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).cases


def store_product_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    return interactions.store_product_quantity(Inputs(spark, data_dir).lines)


def store_product_quantity_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).store_product_train


def customer_store_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return interactions.customer_store_spend(Inputs(spark, data_dir).lines)


def customer_store_visits_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).customer_store_train


def recency_weighted_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency-weighted visits over the full history (reference = latest line)."""
    return interactions.recency_weighted_visits(Inputs(spark, data_dir).lines)


def customer_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    return interactions.customer_behaviour(Inputs(spark, data_dir).lines)


def store_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return interactions.store_popularity(inputs.lines, inputs.split)


def segment_store_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    visits = inputs.customer_store_train
    labels = store_recs.segment_labels(visits, inputs.demographics)
    return store_recs.segment_store_visits(visits, labels)


# Similarities -------------------------------------------------------------------

def store_cosine_frame(inputs: Inputs) -> DataFrame:
    return inputs.store_cosine


def store_cosine_from_customers_frame(inputs: Inputs) -> DataFrame:
    return inputs.store_cosine_customers


def store_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_cosine_frame(Inputs(spark, data_dir))


def store_cosine_from_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_cosine_from_customers_frame(Inputs(spark, data_dir))


def customer_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_recs.customer_neighbours(Inputs(spark, data_dir).customer_store_train, 20)


# Ranked lists per test case ----------------------------------------------------

def item_cf_lists(inputs: Inputs, k: int = DEFAULT_K) -> DataFrame:
    return store_recs.item_cf_eval_topk(inputs.cases, inputs.store_universe, store_cosine_frame(inputs), k)


def user_cf_lists(inputs: Inputs, k: int = DEFAULT_K) -> DataFrame:
    return store_recs.user_cf_eval_topk(inputs.cases, inputs.customer_store_train, k)


def user_cf_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    """Inputs whose cases and visits are written once, as the neighbour search reads them many times."""
    inputs = Inputs(spark, data_dir).write_lines("customer_id", "store_id", "invoice_id", "issued_on")
    return inputs.materialise("cases", "customer_store_train")


def popularity_lists(inputs: Inputs, k: int | list[int] = DEFAULT_K) -> DataFrame:
    popularity = interactions.store_popularity(inputs.lines, inputs.split)
    return store_recs.popularity_topk(inputs.cases, popularity, inputs.store_universe, k)


def demographic_lists(inputs: Inputs, k: int = DEFAULT_K) -> DataFrame:
    return store_recs.demographic_eval_topk(inputs.cases, inputs.customer_store_train, inputs.demographics, k)


def item_cf_eval_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir).write_lines("customer_id", "store_id", "product_id", "qty", "issued_on")
    return item_cf_lists(inputs.materialise("cases", "store_product_train"))


def user_cf_eval_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_cf_lists(user_cf_inputs(spark, data_dir))


def store_popularity_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    return popularity_lists(Inputs(spark, data_dir))


def demographic_popularity_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    return demographic_lists(Inputs(spark, data_dir))


def random_store_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return store_recs.random_store_topk(inputs.cases, inputs.store_universe, DEFAULT_K, seed=42)


# Evaluated cases, relevance and metrics ----------------------------------------

def model_cases(inputs: Inputs, model: str) -> tuple[DataFrame, DataFrame]:
    """(kept cases, relevant pairs) of a store model, as each model defines them; the cases are written once for both."""
    if model == "item_cf":
        universe = inputs.store_universe
        kept = store_recs.cases_with_store_in(
            store_recs.cases_with_store_in(inputs.cases, universe, "train_stores"), universe, "new_stores")
    elif model == "user_cf":
        universe = inputs.visit_universe
        kept = store_recs.user_cf_cases(inputs.cases, inputs.customer_store_train)
    elif model == "popularity":
        universe = inputs.store_universe
        kept = store_recs.cases_with_store_in(inputs.cases, universe, "new_stores")
    elif model == "demographic":
        universe = inputs.visit_universe
        kept = store_recs.cases_with_store_in(inputs.cases, universe, "new_stores")
    else:
        raise ValueError(f"unknown store model {model}")
    kept = cut_lineage(kept.select("customer_id", "new_stores"), "evaluated_cases")
    return kept, store_recs.relevant_in_universe(kept, universe)


def model_lists(inputs: Inputs, model: str, k: int | list[int]) -> DataFrame:
    return {"item_cf": item_cf_lists, "user_cf": user_cf_lists, "popularity": popularity_lists,
            "demographic": demographic_lists}[model](inputs, k)


def write_universes(inputs: Inputs) -> Inputs:
    """Write the stores of both train matrices once, for a job whose models each read them several times."""
    inputs.store_universe = cut_lineage(inputs.store_universe, "store_universe")
    inputs.visit_universe = cut_lineage(inputs.visit_universe, "visit_universe")
    return inputs


def model_universe(inputs: Inputs, model: str) -> DataFrame:
    return inputs.store_universe if model in ("item_cf", "popularity") else inputs.visit_universe


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-case metrics of the user-based CF lists at k = 10."""
    inputs = user_cf_inputs(spark, data_dir)
    kept, relevant = model_cases(inputs, "user_cf")
    lists = user_cf_lists(inputs)
    return metrics.ranking_metrics(lists, relevant, kept, "customer_id", "store_id", DEFAULT_K)


def _similarity_pairs(sims: DataFrame) -> DataFrame:
    return sims.select(F.col("store_a").alias("item_a"), F.col("store_b").alias("item_b"),
                       F.col("cosine").alias("sim"))


def list_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diversity of user-based CF lists under customer-based store cosine."""
    inputs = user_cf_inputs(spark, data_dir)
    lists = user_cf_lists(inputs)
    sims = _similarity_pairs(store_cosine_from_customers_frame(inputs))
    return metrics.list_diversity(lists, sims, "customer_id", "store_id")


def model_diversity_source(inputs: Inputs, model: str) -> DataFrame | None:
    if model == "item_cf":
        return _similarity_pairs(store_cosine_frame(inputs))
    if model == "user_cf":
        return _similarity_pairs(store_cosine_from_customers_frame(inputs))
    return None


def evaluate_store_model(inputs: Inputs, model: str, ks: list[int]) -> DataFrame:
    """One metrics row per k for a deterministic store model, ranked once at max k.

    Popularity cuts its list at 2k, so it is ranked per k.
    """
    kept, relevant = model_cases(inputs, model)
    kept = kept.cache()
    n_cases = kept.count()
    universe_size = model_universe(inputs, model).count()
    sims = model_diversity_source(inputs, model)
    if sims is not None:
        sims = sims.cache()
    rows = []
    shared = None if model == "popularity" else model_lists(inputs, model, max(ks)).cache()
    for k in ks:
        lists = model_lists(inputs, model, k) if shared is None else shared.filter(F.col("rank") <= k)
        if n_cases == 0:
            rows.append((model, k, 0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0))
            continue
        m = metrics.ranking_metrics(lists, relevant, kept, "customer_id", "store_id", k)
        means = m.agg(*[F.avg(c).alias(c) for c in ("precision", "recall", "ndcg", "hit_rate")]).first()
        cov = metrics.coverage(lists, "store_id", universe_size)
        if sims is None:
            diversity = 0.0
        else:
            div = metrics.list_diversity(lists, sims, "customer_id", "store_id").agg(F.avg("diversity")).first()[0]
            diversity = float(div) if div is not None else 0.0
        rows.append((model, k, n_cases, float(means["precision"]), float(means["recall"]), float(means["ndcg"]),
                     float(means["hit_rate"]), float(cov), diversity))
    for frame in (kept, shared, sims):
        if frame is not None:
            frame.unpersist()
    return inputs.spark.createDataFrame(
        rows, "model string, k int, n_cases bigint, precision double, recall double, ndcg double, "
              "hit_rate double, coverage double, diversity double")


def item_cf_evaluation(spark: SparkSession, data_dir: str, output: str | None = None,
                       k: int = DEFAULT_K) -> DataFrame:
    """How well item-based CF predicts new store visits after the split: one metrics row."""
    inputs = Inputs(spark, data_dir).materialise("lines", "cases", "store_product_train", "store_cosine")
    row = evaluate_store_model(inputs, "item_cf", [k])
    write_json_document(spark, row, output, "item_cf_evaluation")
    return row


def catalogue_coverage(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Share of each store model's universe appearing in any of its lists."""
    inputs = write_universes(Inputs(spark, data_dir).materialise(*MATERIALISED_FOR_STORE_MODELS))
    rows = []
    for model in STORE_MODELS:
        recommended = model_lists(inputs, model, k).select("store_id").distinct().count()
        rows.append((model, recommended, model_universe(inputs, model).count()))
    out = spark.createDataFrame(rows, "model string, recommended bigint, universe bigint")
    return out.select("model", "recommended", "universe",
                      F.when(F.col("universe") > 0, F.col("recommended") / F.col("universe"))
                      .otherwise(0.0).alias("coverage"))


def recommendation_frequency(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """How many lists of each store model contain each store, and the share of cases."""
    inputs = Inputs(spark, data_dir).materialise(*MATERIALISED_FOR_STORE_MODELS)
    frames = []
    for model in STORE_MODELS:
        kept, _ = model_cases(inputs, model)
        n = kept.count()
        freq = metrics.item_frequency(model_lists(inputs, model, k), "customer_id", "store_id")
        frames.append(freq.select(F.lit(model).alias("model"), "store_id", "lists",
                                  (F.col("lists") / F.lit(float(n))).alias("share")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def same_city_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often new stores after the split lie in the customer's primary city before it."""
    from vitrina.operators.features import primary_city
    from vitrina.functions.text import title_case
    inputs = Inputs(spark, data_dir)
    pairs = inputs.cases.select("customer_id", F.explode("new_stores").alias("store_id"))
    primary = primary_city(inputs.lines, inputs.profiles, inputs.split).filter(F.col("primary_city") != "unknown")
    cities = inputs.profiles.filter(F.col("city").isNotNull() & (F.col("city") != "")).select(
        "store_id", title_case("city").alias("store_city"))
    counted = pairs.join(cities, "store_id").join(primary.select("customer_id", "city_title"), "customer_id")
    return counted.agg(F.count("*").alias("pairs"),
                       F.count_if(F.col("store_city") == F.col("city_title")).alias("same_city")).select(
        "pairs", "same_city",
        F.when(F.col("pairs") > 0, F.col("same_city") / F.col("pairs")).alias("share"))
