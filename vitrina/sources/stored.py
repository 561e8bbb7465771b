"""Tables that jobs keep for later jobs: replaced as a whole, or appended to, and never read half written."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from vitrina.session import checkpoint_root


class StoredTable:
    """Parquet parts in one folder, each named by its version and its place in it.

    A part counts once Spark has marked it as complete, so a job that fails
    leaves the table as it was. The newest version that has a complete first
    part is the current one; older versions stay, for readers that still use
    them. One job at a time may write.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _parts(self) -> list[tuple[int, int, bool]]:
        """(version, place, complete) of every part, in order."""
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        files = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = [s.getPath().getName() for s in files.listStatus(folder)] if files.exists(folder) else []
        new_path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        return sorted((*map(int, name.split("-")[1:]), files.exists(new_path(f"{self.path}/{name}/_SUCCESS")))
                      for name in names if name.startswith("part-"))

    def _current(self) -> int:
        return max((version for version, place, complete in self._parts() if place == 1 and complete), default=0)

    def _write(self, rows: DataFrame, version: int, place: int) -> None:
        rows.write.parquet(f"{self.path}/part-{version:06d}-{place:06d}")

    def exists(self) -> bool:
        return self._current() > 0

    def replace(self, rows: DataFrame) -> None:
        """Makes the rows the table's whole content, as its next version."""
        self._write(rows, max((version for version, *_ in self._parts()), default=0) + 1, 1)

    def append(self, rows: DataFrame) -> None:
        """Adds the rows to the current version; the parts written before stay untouched."""
        version = self._current()
        self._write(rows, version, max(place for v, place, _ in self._parts() if v == version) + 1)

    def read(self) -> DataFrame:
        version = self._current()
        if not version:
            raise FileNotFoundError(f"no complete table in {self.path}")
        return self.spark.read.parquet(*[f"{self.path}/part-{v:06d}-{place:06d}" for v, place, complete in self._parts() if v == version and complete])


def stored_for(spark: SparkSession, data_dir: str, name: str, inputs: list[str]) -> StoredTable:
    """The table that jobs share under this name for these input tables as they are now.

    It lies in the shared checkpoint folder. Input files that are added,
    replaced or removed lead to another table, so nothing outdated is reused.
    """
    state = [data_dir]
    for table in inputs:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{data_dir}/{table}.parquet")
        files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        summary = files.getContentSummary(path)
        state += [table, str(summary.getLength()), str(summary.getFileCount()), str(files.getFileStatus(path).getModificationTime())]
    digest = hashlib.sha256("\n".join(state).encode()).hexdigest()[:16]
    return StoredTable(spark, os.path.join(checkpoint_root(spark), f"{name}-{digest}"))
