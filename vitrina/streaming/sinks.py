"""Exactly-once file sinks for micro-batch streams.

Each micro-batch is written to its own folder ``run=R/batch_id=N`` with
overwrite. A run is all that one checkpoint has seen; a new checkpoint over the
same output, even at the path of an old one, gets the next run, so its batches, which count from 0 again, never
meet older ones.
Spark re-runs a batch with the same id after a failure or restart, so a
replay rewrites the same folder instead of adding rows: together with the
offsets kept in the checkpoint this gives exactly-once output on plain
files, without a transactional table format.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def run_of(spark: SparkSession, output: str, checkpoint: str) -> str:
    """The name of the stream's run in ``output``: its number, then the id that its checkpoint gave it.

    The id is in the checkpoint as soon as the stream has started, and a
    checkpoint that is deleted and made anew has another one.
    """
    stream_id = spark.read.json(os.path.join(checkpoint, "metadata")).first()["id"]
    runs = _runs(spark, output)
    return next((run for run in runs if run.endswith(stream_id)), f"{len(runs) + 1:06d}-{stream_id}")


def write_batch(df: DataFrame, output: str, run: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(os.path.join(output, f"run={run}", f"batch_id={batch_id}"))


def read_batches(spark: SparkSession, output: str, schema: str | None = None, before: tuple[str, int] | None = None):
    """All rows written so far; with ``before`` (run, batch) without that run's rows from that batch on."""
    if not _runs(spark, output):
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema + ", run string, batch_id bigint")
    df = reader.parquet(output)
    if before is not None:
        df = df.filter((F.col("run") != before[0]) | (F.col("batch_id") < before[1]))
    return df


def _runs(spark: SparkSession, output: str) -> list[str]:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(output)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
    return sorted(name.removeprefix("run=") for name in names if name.startswith("run="))


def run_to_completion(query) -> None:
    """Wait for an available-now query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
