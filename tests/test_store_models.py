"""Stored store models: what is stored, and jobs that use it without training."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from vitrina.sources.stored import StoredTable, stored_for


def no_training(*_):
    raise AssertionError("trained again")


def test_a_failed_write_leaves_the_table_as_it_was(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "table"))
    assert not table.exists()
    table.replace(spark.range(3))
    table.append(spark.range(3, 5))
    broken = spark.range(9).select(F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error(F.lit("made to fail"))).alias("id"))
    for write in (table.append, table.replace):
        with pytest.raises(Exception, match="made to fail"):
            write(broken)
        assert sorted(r[0] for r in table.read().collect()) == [0, 1, 2, 3, 4]
    table.append(spark.range(5, 6))
    assert table.read().count() == 6
    table.replace(spark.range(2))
    assert table.read().count() == 2


def test_changed_inputs_lead_to_another_table(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/t.parquet")
    before = stored_for(spark, str(tmp_path), "x", ["t"]).path
    assert stored_for(spark, str(tmp_path), "x", ["t"]).path == before
    spark.range(4).write.mode("append").parquet(f"{tmp_path}/t.parquet")
    assert stored_for(spark, str(tmp_path), "x", ["t"]).path != before
