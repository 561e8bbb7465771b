"""Session helpers: sensible defaults and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
AT_ONCE = 6  # independent pieces of work that submit Spark jobs side by side

Result = TypeVar("Result")


def build_session(master: str = "local[*]", app_name: str = "vitrina", shuffle_partitions: int = 8,
                  extra: dict | None = None, driver_memory: str = "8g") -> SparkSession:
    """Create (or reuse) a session with adaptive execution and UTC time."""
    builder = (
        SparkSession.builder.master(master)
        .config("spark.driver.memory", driver_memory)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder from ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage. Only a local-mode
    session without the setting gets a fresh private folder, which is then
    recorded in the session so later calls agree.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at shared storage visible to all executors")
        root = tempfile.mkdtemp(prefix="vitrina-checkpoints-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name under the checkpoint root for one run."""
    return os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists in whichever file system it names."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is an existing folder in whichever file system it names."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(found) and files.getFileStatus(found).isDirectory()


def cut_lineage(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    The result has no lineage beyond the scan, is computed exactly once (an
    RDD checkpoint would compute an unpersisted plan twice) and survives the
    loss of executors, unlike a cache or a local checkpoint.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)


def side_by_side(spark: SparkSession, work: list[Callable[[], Result]], at_once: int = AT_ONCE) -> list[Result]:
    """The results of independent functions that run Spark jobs, in their order.

    Training a model takes hundreds of short stages, each of which leaves most
    cores idle; the stages of other models fill them.
    """
    with ThreadPoolExecutor(at_once) as pool:
        return list(pool.map(lambda own: own(), map(inheritable_thread_target(spark), work)))


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers of an existing session.

    Zips the installed package once per session and hands it to
    ``SparkContext.addPyFile``, which distributes it to every executor.
    """
    import shutil
    import vitrina

    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(vitrina.__file__))
    staging = tempfile.mkdtemp(prefix="vitrina-pyfiles-")
    archive = shutil.make_archive(os.path.join(staging, "vitrina"), "zip", os.path.dirname(package_dir), "vitrina")
    sc.addPyFile(archive)
    _SHIPPED.add(id(sc))
