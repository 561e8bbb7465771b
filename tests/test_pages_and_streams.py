"""Page parsers, scenario scoring and streaming jobs against their batch definitions."""

from __future__ import annotations

import datetime as dt
import os

from vitrina.operators.catalogue import product_category
from vitrina.operators import scenarios
from vitrina.plans import streams
from vitrina.sources.tables import SCHEMAS
from vitrina.streaming import jobs

PAGE = "page_id bigint, merchant string, url string, page_type string, fetched_at timestamp_ntz, html string"
T0 = dt.datetime(2025, 1, 1)


def page_frame(spark, rows):
    return spark.createDataFrame([(i, m, u, t, T0, h) for i, (m, u, t, h) in enumerate(rows)], PAGE)


def test_scenario_scoring_thresholds(spark):
    schema = SCHEMAS["chat_runs"]
    def p(merchant):
        return {"product_id": "x", "merchant": merchant}

    rows = [
        (1, "shop", False, (True, None, "velluto", None), [p("velluto")] * 4 + [p("pawsome")], [], [], T0),
        (2, "shop", False, (True, None, "velluto", None), [p("velluto")] * 3 + [p(None)] * 1, [], [], T0),
        (3, "vague", True, (True, None, None, None), None, [], ["Which size?"], T0),
        (4, "vague", False, (True, None, None, None), [], [], ["Which size?"], T0),
        (5, "none", False, (None, None, None, None), [], ["s1"], [], T0),
    ]
    got = {r["run_id"]: r for r in scenarios.score_runs(spark.createDataFrame(rows, schema)).collect()}
    assert got[1]["success"] and got[1]["merchant_ratio"] == 0.8
    assert not got[2]["success"] and got[2]["merchant_ratio"] == 0.75
    assert got[3]["success"] and not got[4]["success"]
    assert not got[5]["success"] and got[5]["n_checks"] == 0


def _write_parts(spark, df, folder, name, parts):
    """Split ``df`` into ``parts`` files named like the table, in the given row order."""
    rows = df.collect()
    size = -(-len(rows) // parts)
    for n in range(parts):
        chunk = rows[n * size:(n + 1) * size]
        spark.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}-{n:04d}"))


def test_invoice_stream_equals_batch_load_across_restarts(spark, sf0001, tmp_path):
    from vitrina.operators.ingest import clean_invoice_lines
    from vitrina.sources.tables import read_table
    raw = read_table(spark, sf0001, "invoice_lines").orderBy("export_row")
    staged = tmp_path / "in"
    staged.mkdir()
    _write_parts(spark, raw, str(staged), "invoice_lines", 3)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")

    def run(max_files):
        stream = (spark.readStream.schema(SCHEMAS["invoice_lines"]).option("maxFilesPerTrigger", max_files)
                  .parquet(str(staged) + "/invoice_lines-*"))
        jobs.ingest_invoice_lines(spark, stream, out, ckpt)

    run(1)
    run(1)  # a restart with nothing new changes nothing
    got = jobs.clean_lines_table(spark, out)
    want = clean_invoice_lines(raw)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_favourites_stream_equals_batch_with_late_and_repeated_events(spark, tmp_path):
    # Sessions and events below are made up for the test.
    def t(hours):
        return T0 + dt.timedelta(hours=hours)

    events = [
        (1, "s1", "p1", "add", t(1), t(1)), (2, "s1", "p1", "add", t(2), t(2)),            # add-add keeps first
        (3, "s1", "p2", "add", t(1), t(1)), (4, "s1", "p2", "delete", t(2), t(2)),
        (5, "s1", "p2", "ADD ", t(3), t(9)),                                               # re-add, late
        (6, "s2", "p1", "delete", t(1), t(1)),                                             # delete without add
        (7, "s2", "p2", "add", t(5), t(5)), (8, "s2", "p2", "delete", t(4), t(6)),         # delete older than add
        (7, "s2", "p2", "add", t(5), t(5)),                                                # exact copy
        (9, "s3", "p3", "add", t(1), t(1)), (10, "s3", "p3", "delete", t(3), t(8)),        # late delete wins
        (11, "s3", "p4", "view", t(1), t(1)),
    ]
    df = spark.createDataFrame(events, SCHEMAS["favorite_actions"])
    staged = tmp_path / "in"
    staged.mkdir()
    _write_parts(spark, df.orderBy("received_at"), str(staged), "favorite_actions", 4)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    stream = (spark.readStream.schema(SCHEMAS["favorite_actions"]).option("maxFilesPerTrigger", 1)
              .parquet(str(staged) + "/favorite_actions-*"))
    jobs.maintain_favourites(spark, stream, out, ckpt)
    got = sorted(tuple(r) for r in jobs.current_favourites(spark, out).collect())
    want = sorted(tuple(r) for r in jobs.favourites_batch(df).collect())
    assert got == want == [("s1", "p1", t(1)), ("s1", "p2", t(3)), ("s2", "p2", t(5))]


def test_streams_read_tables_that_are_folders(spark, tmp_path):
    at = T0 + dt.timedelta(hours=1)
    events = spark.createDataFrame([(n, f"s{n}", "p1", "add", at, at) for n in range(6)], SCHEMAS["favorite_actions"])  # made up for the test
    events.repartition(3).write.parquet(str(tmp_path / "favorite_actions.parquet"))
    assert sorted(r["session_id"] for r in streams.favorites_state(spark, str(tmp_path)).collect()) == [f"s{n}" for n in range(6)]


def test_numeric_ids_after_a_slug_are_passed_over(spark):
    rows = [("a", "cartaverde", "https://shop.example/p/penna-blu/12345?x=1", "Blue"), ("b", "cartaverde", "https://shop.example/p/99", "Una matita")]
    found = product_category(spark.createDataFrame(rows, "product_id string, merchant string, url string, name string"))
    assert {tuple(r)[2:] for r in found.collect()} == {("penna", "slug"), ("matita", "name")}
