"""Reference SQL of the jobs, for checking them against an independent engine.

Each ``sql/<name>.sql`` file states in plain SQL (DuckDB dialect, raw tables
as views under their own names) what the job of that name returns.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def reference_sql(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))
