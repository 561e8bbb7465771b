"""Jobs that keep a table give the same rows when they run again; factor models do not depend on how rows are dealt."""

from __future__ import annotations

import shutil

import pytest

from vitrina.functions.text import normalise_description
from vitrina.operators import factor
from vitrina.plans import catalogue, ingest
from vitrina.sources.stored import StoredTable
from vitrina.streaming import jobs


def test_images_are_registered_once(spark, sf0001, tmp_path):
    output = str(tmp_path / "images")
    first = ingest.register_product_images(spark, sf0001, output).count()
    assert first > 0 and ingest.register_product_images(spark, sf0001, output).count() == first


def test_index_is_kept_and_rebuilt(spark, sf0001, tmp_path):
    path = str(tmp_path / "index")
    first = catalogue.build_catalogue_index(spark, sf0001, path).count()
    assert first > 0 and StoredTable(spark, path).read().count() == first
    assert catalogue.build_catalogue_index(spark, sf0001, path).count() == first
    assert catalogue.build_catalogue_index(spark, sf0001, path, force=True).count() == first


def test_no_break_space_separates_words(spark):
    rows = spark.createDataFrame([("Pane\u00a0bianco",), ("PANE  bianco.",)], "text string")
    assert {r[0] for r in rows.select(normalise_description("text")).collect()} == {"pane bianco"}


@pytest.mark.parametrize("checkpoints", [("a", "b"), ("a", "a")])
def test_replay_with_a_new_checkpoint_changes_nothing(spark, sf0001, tmp_path, checkpoints):
    """The new checkpoint has a path of its own, or that of the old one, which is gone."""
    source, output = str(tmp_path / "in"), str(tmp_path / "out")
    spark.read.parquet(f"{sf0001}/invoice_lines.parquet").write.parquet(source)
    counts = []
    for run in checkpoints:
        shutil.rmtree(tmp_path / run, ignore_errors=True)
        stream = spark.readStream.schema(spark.read.parquet(source).schema).parquet(source)
        jobs.ingest_invoice_lines(spark, stream, output, str(tmp_path / run))
        counts.append(jobs.clean_lines_table(spark, output).count())
    assert counts[0] > 0 and counts[0] == counts[1]


def test_als_does_not_depend_on_partitions(spark):
    visits = [(f"c{i}", f"s{(i * j) % 9}", 1.0) for i in range(60) for j in range(1, 4)]
    rows = spark.createDataFrame(sorted(set(visits)), "customer_id string, store_id string, weight double")
    scores = []
    for parts in (3, 7):
        model = factor.train_als(rows.repartition(parts), rank=4, iterations=5)
        found = factor.score_stores(model.user_vectors, model.item_vectors, rows, rows, 3).collect()
        scores.append({(r["customer_id"], r["store_id"]): r["score"] for r in found})
    same = scores[0].keys() & scores[1].keys()
    assert len(same) > 0.95 * len(scores[0])
    assert all(scores[0][key] == pytest.approx(scores[1][key], abs=1e-3) for key in same)
