"""Events in order of time, against plain loops over small made-up rows."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from vitrina.operators.sequences import next_stores, with_latest_before

START = datetime(2025, 3, 1)


def test_latest_search_before_each_event(spark):
    pick = random.Random(1)

    def rows(n):
        return [(i, pick.choice(["a", "b", None]), pick.choice([None] + [START + timedelta(hours=6 * pick.randrange(40)) for _ in range(9)]))
                for i in range(n)]

    events, searches = rows(120), rows(60)
    found = with_latest_before(
        spark.createDataFrame(events, "event_id long, session string, at timestamp_ntz"),
        spark.createDataFrame(searches, "request_id long, session string, received timestamp_ntz"),
        "session", "at", F.struct("received", "request_id"), "received", "search").collect()
    assert len(found) == len(events)
    for event_id, session, at, search in found:
        earlier = [(t, i) for i, s, t in searches if session and at and t and s == session and t <= at]
        assert (search and tuple(search)) == max(earlier, default=None), event_id


def test_moves_between_stores(spark):
    day = timedelta(days=1)
    visits = [("a", "x", START), ("a", "y", START + 7 * day), ("a", "y", START + 8 * day), ("a", "x", START + 8 * day),
              ("a", "z", START + 15 * day + timedelta(microseconds=1)), ("b", "x", START), ("b", "y", START), ("b", "y", START),
              ("b", "z", None), ("c", "x", datetime(1969, 12, 31, 23)), ("c", "z", datetime(1970, 1, 1, 1))]
    lines = spark.createDataFrame(visits, "customer_id string, store_id string, issued_on timestamp_ntz")
    found = {tuple(r) for r in next_stores(lines).collect()}
    # a: x to y after exactly seven days, then x before y at one time; the last visit starts a new trip.
    assert found == {("x", "y", 3, 2, 0.75, 1), ("x", "z", 1, 1, 0.25, 2), ("y", "x", 1, 1, 1.0, 1)}
    assert next_stores(lines.limit(0)).count() == 0
