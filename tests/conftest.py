"""Shared fixtures: one local Spark session and the folder of landed test tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from the TEST_DATA_DIR environment
variable; there is no default.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[8]")
        .appName("matchday-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="matchday-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root: str) -> str:
    """The smallest scale of the landed tables."""
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def medium(data_root: str) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture()
def scratch() -> str:
    """A fresh folder for one test's output."""
    return tempfile.mkdtemp(prefix="matchday-test-")
