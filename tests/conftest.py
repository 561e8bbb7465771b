"""Shared Spark session and test-data location for the test suite."""

from __future__ import annotations

import os
import sys

import pytest

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, os.path.join(REPO, "tests"))
os.environ["PYTHONPATH"] = os.pathsep.join(p for p in (REPO, os.environ.get("PYTHONPATH")) if p)

from compare import data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from vitrina.session import build_session
    checkpoints = tmp_path_factory.mktemp("checkpoints")
    session = build_session("local[4]", app_name="vitrina-tests", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": str(checkpoints)})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return data_dir("sf0.001")
