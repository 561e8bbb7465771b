"""Factor-model jobs: ALS and WARP recommenders, their grid search and tuning."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.operators import factor, features, interactions, metrics, store_recs
from vitrina.plans.inputs import Inputs, write_json_document
from vitrina.session import side_by_side

DEFAULT_K = 10
VALIDATION_SPLIT = "2025-10-01 00:00:00"
TEST_SPLIT = "2025-12-01 00:00:00"

# Family defaults: (components, learning rate, epochs) for WARP, (rank, reg, iterations) for ALS.
ALS_DEFAULT = (64, 0.01, 30)
WARP_DEFAULTS = {"warp": (64, 0.05, 30), "warp_hybrid": (128, 0.01, 50), "warp_demographic": (64, 0.05, 30),
                 "warp_full_hybrid": (128, 0.01, 50)}
GRID = {"als": [(f, r) for f in (32, 64, 128) for r in (0.01, 0.1)],
        "warp": [(f, r) for f in (32, 64, 128) for r in (0.01, 0.05)]}


class TrainingData:
    """Interactions and side features of the lines before ``split``, or of the full history without one."""

    def __init__(self, inputs: Inputs, split: str | None = None, lines: DataFrame | None = None):
        self.inputs = inputs
        self.split = split
        self.lines = lines if lines is not None else inputs.lines
        self.train = interactions.recency_weighted_visits(self.lines, split).select(
            "customer_id", "store_id", "weight").cache()

    def side_features(self, family: str):
        lines, profiles = self.lines, self.inputs.profiles
        stores = features.store_features(lines, profiles).select(
            "store_id", F.array("region", "size_bin", "price_bin").alias("features"))
        if family == "warp_hybrid":
            return stores, features.behaviour_features(lines, profiles, self.split)
        if family == "warp_demographic":
            return stores, features.demographic_features(lines, self.inputs.demographics)
        if family == "warp_full_hybrid":
            return stores, features.full_hybrid_features(lines, profiles, self.inputs.demographics, self.split)
        return None, None


class SplitData(TrainingData):
    """Training data and evaluation cases of one temporal split."""

    def __init__(self, inputs: Inputs, split: str, lines: DataFrame | None = None):
        super().__init__(inputs, split, lines)
        cases = interactions.temporal_test_cases(self.lines, split)
        known = self.train.select("customer_id").distinct()
        in_train = cases.join(known, "customer_id", "left_semi")
        self.cases = store_recs.cases_with_store_in(in_train, self.train.select("store_id").distinct(),
                                                    "new_stores").cache()
        self.relevant = store_recs.relevant_in_universe(self.cases, self.train.select("store_id").distinct())


def train_family(data: TrainingData, family: str, size: int, rate: float, epochs: int):
    """(user vectors, item vectors, vectors carry a bias) for one trained model."""
    if family == "als":
        model = factor.train_als(data.train, rank=size, reg=rate, iterations=epochs)
        return model.user_vectors, model.item_vectors, False
    store_feats, customer_feats = data.side_features(family)
    cfg = factor.WarpConfig(components=size, learning_rate=rate, epochs=epochs)
    model = factor.train_warp(data.train, cfg, store_feats, customer_feats)
    return model.user_vectors, model.item_vectors, True


def recommend(data: SplitData, family: str, size: int, rate: float, epochs: int, k: int = DEFAULT_K):
    users, items, has_bias = train_family(data, family, size, rate, epochs)
    recs = factor.score_stores(users, items, data.cases, data.train, k)
    return recs, items, has_bias


def family_recs(spark: SparkSession, data_dir: str, family: str) -> DataFrame:
    inputs = Inputs(spark, data_dir).materialise("lines", "profiles")
    data = SplitData(inputs, TEST_SPLIT)
    if family == "warp_demographic" and inputs.demographics.limit(1).count() == 0:
        return spark.createDataFrame([], "customer_id string, rank int, store_id string, score double")
    size, rate, epochs = ALS_DEFAULT if family == "als" else WARP_DEFAULTS[family]
    recs, _, _ = recommend(data, family, size, rate, epochs)
    return recs


def als_store_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Implicit ALS on recency-weighted visits before the split; unvisited stores per case."""
    return family_recs(spark, data_dir, "als")


def warp_store_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    return family_recs(spark, data_dir, "warp")


def warp_hybrid_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    return family_recs(spark, data_dir, "warp_hybrid")


def warp_demographic_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    return family_recs(spark, data_dir, "warp_demographic")


def warp_full_hybrid_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    return family_recs(spark, data_dir, "warp_full_hybrid")


def evaluate_recs(data: SplitData, recs: DataFrame, k: int = DEFAULT_K) -> dict:
    per = metrics.ranking_metrics(recs, data.relevant, data.cases, "customer_id", "store_id", k)
    row = per.agg(*[F.avg(c).alias(c) for c in ("hit_rate", "ndcg", "precision", "recall")]).first()
    return {c: float(row[c] or 0.0) for c in ("hit_rate", "ndcg", "precision", "recall")}


def quality_of(data: SplitData, family: str, size: int, rate: float, epochs: int) -> dict:
    """Mean quality of the lists of one configuration, trained anew."""
    recs, _, _ = recommend(data, family, size, rate, epochs)
    return evaluate_recs(data, recs)


def hyperparameter_grid(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Twelve ALS/WARP configurations on the temporal split; best by nDCG per family."""
    inputs = Inputs(spark, data_dir).materialise("lines")
    data = SplitData(inputs, TEST_SPLIT)
    epochs = {"als": ALS_DEFAULT[2], "warp": WARP_DEFAULTS["warp"][2]}
    tried = [(family, size, rate) for family, grid in GRID.items() for size, rate in grid]
    found = side_by_side(spark, [partial(quality_of, data, *own, epochs[own[0]]) for own in tried])
    rows = [(family, size, float(rate), m["hit_rate"], m["ndcg"], m["precision"], m["recall"])
            for (family, size, rate), m in zip(tried, found)]
    best = {}
    for r in rows:
        key = (-r[4], r[1], r[2])
        if r[0] not in best or key < best[r[0]][0]:
            best[r[0]] = (key, r)
    out = [r + ((best[r[0]][1] is r),) for r in rows]
    result = spark.createDataFrame(out, "family string, factors int, rate double, hit_rate double, ndcg double, "
                                        "precision double, recall double, is_best boolean")
    write_json_document(spark, result, output, "hyperparameter_grid")
    return result


TUNING_GRID = {"als": [(16, 0.1, 30), (32, 0.01, 30), (64, 0.01, 30)],
               "warp": [(32, 0.05, 30), (64, 0.05, 30), (128, 0.01, 30)],
               "warp_hybrid": [(64, 0.05, 30), (128, 0.01, 50)]}


def tuned_results(inputs: Inputs, test: SplitData) -> list[tuple]:
    """Choose parameters per family on the validation split, then test at the test split."""
    before_test = interactions.before(inputs.lines, TEST_SPLIT)
    validation = SplitData(inputs, VALIDATION_SPLIT, lines=before_test)
    tried = [(family, *own) for family, grid in TUNING_GRID.items() for own in grid]
    tried.sort(key=lambda own: -own[1] * own[3])  # the longest trainings start first
    scored = list(zip(side_by_side(inputs.spark, [partial(quality_of, validation, *own) for own in tried]), tried))
    best = [max((s for s in scored if s[1][0] == family), key=lambda s: (s[0]["ndcg"], -s[1][1], -s[1][2]))
            for family in TUNING_GRID]
    tested = side_by_side(inputs.spark, [partial(quality_of, test, *own) for _, own in best])
    return [(family, size, float(rate), epochs, val["hit_rate"], val["ndcg"], m["hit_rate"], m["ndcg"], m["precision"], m["recall"])
            for (val, (family, size, rate, epochs)), m in zip(best, tested)]


def nested_temporal_tuning(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Parameters chosen at the validation split (2025-10-01), quality at the test split (2025-12-01)."""
    inputs = Inputs(spark, data_dir).materialise("lines", "profiles")
    rows = tuned_results(inputs, SplitData(inputs, TEST_SPLIT))
    result = spark.createDataFrame(rows, "family string, factors int, rate double, epochs int, val_hit_rate double, "
                                         "val_ndcg double, test_hit_rate double, test_ndcg double, "
                                         "test_precision double, test_recall double")
    write_json_document(spark, result, output, "nested_temporal_tuning")
    return result


def tuned_vs_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default against tuned hit rate per factor-model family."""
    inputs = Inputs(spark, data_dir).materialise("lines", "profiles")
    test = SplitData(inputs, TEST_SPLIT)
    families = {"als": ALS_DEFAULT, "warp": WARP_DEFAULTS["warp"], "warp_hybrid": WARP_DEFAULTS["warp_hybrid"]}
    untuned, tuned_rows = side_by_side(spark, [
        lambda: side_by_side(spark, [partial(quality_of, test, family, *own) for family, own in families.items()]),
        lambda: tuned_results(inputs, test)])
    defaults = {family: m["hit_rate"] for family, m in zip(families, untuned)}
    tuned = {r[0]: r[6] for r in tuned_rows}
    rows = [(f, defaults[f], tuned[f], tuned[f] - defaults[f]) for f in defaults if f in tuned]
    return spark.createDataFrame(rows, "family string, default_hit_rate double, tuned_hit_rate double, delta double")
