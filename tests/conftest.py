"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from salesmart.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        app_name="salesmart-tests",
        master="local[8]",
        shuffle_partitions=8,
        conf={
            "spark.driver.memory": "8g",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "100000",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    # Tests run on one machine, so a scratch folder stands in for the shared checkpoint storage.
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")
