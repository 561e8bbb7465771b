"""What favourites say: products to recommend, and whether searches lead to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.operators import sequences, tastes
from vitrina.plans import retrieval, streams
from vitrina.plans.inputs import Inputs, write_json_document
from vitrina.session import cut_lineage
from vitrina.streaming.jobs import favourite_events

SEARCHES = ("search_text", "search_image", "chat_search")


def favorites_recommendations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Catalogue products nearest to the mean of each session's current favourites."""
    chosen = streams.favorites_state(spark, data_dir)
    return tastes.recommend_by_taste(chosen, "session_id", Inputs(spark, data_dir).catalogue, k, unit=True)


def favorites_from_search(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Each added favourite with its session's latest search and the product's place in that search's results.

    The share of adds after a search that the search had found is written as a
    one-row report. Only searches that came last before some add are answered.
    """
    inputs = Inputs(spark, data_dir)
    adds = favourite_events(inputs.raw("favorite_actions")).where("action = 'add'").dropDuplicates(["event_id"])
    searches = inputs.requests.where(F.col("endpoint").isin(*SEARCHES))
    linked = cut_lineage(sequences.with_latest_before(
        adds, searches, "session_id", "event_ts", F.struct("received_at", "request_id"), "received_at", "search")
        .select("event_id", "session_id", "product_id", "search.request_id"), "adds_with_search")
    asked = searches.join(linked.select("request_id"), "request_id", "left_semi").dropDuplicates(["request_id"])
    columns = ["request_id", "product_id", "rank", "score"]
    by_vector = retrieval.answer_vector_requests(asked.where("endpoint != 'chat_search'"), inputs.catalogue)
    by_chat = retrieval.answer_chat_requests(inputs, asked.where("endpoint = 'chat_search'"))
    results = by_vector.select(*columns).unionByName(by_chat.select(*columns))
    judged = cut_lineage(linked.join(results, ["request_id", "product_id"], "left").select(
        "event_id", "session_id", "product_id", "request_id", F.col("rank").cast("int").alias("rank"), "score"), "adds_from_search")
    after_search, found = F.count("request_id"), F.count("rank")
    report = judged.agg(F.count("*").alias("adds"), after_search.alias("after_search"), found.alias("found"),
                        F.when(after_search > 0, found / after_search).alias("found_share"))
    write_json_document(spark, report, output, "favourites_from_search")
    return judged
