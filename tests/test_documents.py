"""Invoice documents made up for the tests."""

from __future__ import annotations

import datetime as dt
import hashlib
import json

from vitrina.operators.documents import flatten_documents, unreadable_documents

TIME = dt.datetime(2025, 5, 1, 12)


def test_every_item_keeps_a_row_and_its_text(spark):
    odd = 'He said "tè";\n\ttwo  lines \\ 漢'
    item = {"description": odd, "qty": 1.5, "unit_price": 0.1, "vat_rate": 22.0}
    documents = [("a", json.dumps([item, item, {"description": None, "qty": -2}, {"description": "he SAID tè two lines 漢"}])), ("b", "[]"), ("c", "[{]"), ("d", None),
                 ("e", json.dumps([{"description": "x"}])), ("f", '"text"')]
    headers = [(i, "c1", "s1", None, TIME) for i in "abcdf"]
    documents = spark.createDataFrame(documents, "invoice_id string, items string")
    headers = spark.createDataFrame(headers, "invoice_id string, customer_id string, store_id string, merchant_id string, issued_on timestamp_ntz")
    found = [tuple(r) for r in flatten_documents(documents, headers).orderBy("invoice_id", "line_num").collect()]
    known, x = hashlib.sha256("he said tè two lines 漢".encode()).hexdigest(), hashlib.sha256(b"x").hexdigest()
    header = ("c1", "s1", None, TIME)
    assert found == [("a", 0, known, *header, odd, 1.5, 0.1, 22.0), ("a", 1, known, *header, odd, 1.5, 0.1, 22.0), ("a", 2, None, *header, None, -2.0, None, None),
                     ("a", 3, known, *header, "he SAID tè two lines 漢", None, None, None), ("e", 0, x, None, None, None, None, "x", None, None, None)]
    assert {r["invoice_id"] for r in unreadable_documents(documents).collect()} == {"c", "d", "f"}
