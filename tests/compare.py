"""Helpers to compare a Spark result with DuckDB over the same raw tables."""

from __future__ import annotations

import math
import os

import duckdb

RAW_TABLES = ["invoice_lines", "store_profile_rows", "store_registry", "customer_info", "product_records",
              "crawled_pages", "product_vectors", "favorite_actions", "request_log", "chat_runs"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in RAW_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6) + 0.0
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    return value


def normalised(rows) -> list:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=repr)


def diff(spark_df, data_dir: str, sql: str) -> str | None:
    """None when the Spark frame and the SQL agree on columns and rows."""
    cols, expected = duckdb_rows(data_dir, sql)
    if list(spark_df.columns) != cols:
        return f"columns differ: spark {spark_df.columns} vs sql {cols}"
    got = normalised(spark_df.collect())
    want = normalised(expected)
    if got == want:
        return None
    missing = [r for r in want if r not in set(got)][:3]
    extra = [r for r in got if r not in set(want)][:3]
    return f"{len(got)} vs {len(want)} rows; missing {missing}; extra {extra}"
