"""Fixtures shared by all tests."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyhouse.session import build_session, session_settings
from tests.support import LARGE_DATA_CONFIG


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Provide a local SparkSession that rejects implicit cross joins."""
    config = {
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.crossJoin.enabled": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    """Configure the session so that small tables exercise the large-data code paths."""
    with session_settings(spark, LARGE_DATA_CONFIG):
        yield


@pytest.fixture(scope="session")
def data_folder() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_folder) -> str:
    """Return the path to the medium-sized sample tables."""
    return str(data_folder / "sf0.01")


@pytest.fixture
def output(tmp_path) -> str:
    """Return the path to an output directory that does not exist yet."""
    return str(tmp_path / "output")
