"""Shared pytest fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from reviewloom.session import build_session
from tests import odd_data
from tests.builders import LARGE_TABLE_CONF, settings, write_data_folder

_FAST_JIT_OPTIONS = ["-XX:TieredStopAtLevel=1", "-XX:ReservedCodeCacheSize=512m"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            # Tests run many query plans on small inputs, so compilation dominates the runtime.
            "spark.driver.extraJavaOptions": " ".join(_FAST_JIT_OPTIONS),
            "spark.sql.codegen.cache.maxEntries": "3000",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("default-database")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def without_broadcast(spark) -> Iterator[None]:
    with settings(spark, LARGE_TABLE_CONF):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _sample_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return _sample_path("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    tables = (
        odd_data.reviews(),
        odd_data.generate_listings(),
        odd_data.REVIEW_LINES,
        odd_data.PRODUCT_LINES,
    )
    return write_data_folder(tmp_path_factory.mktemp("odd"), *tables)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    """Parametrise over the data directories. Edge-case data runs with `LARGE_TABLE_CONF`."""
    if request.param == "odd_dir":
        request.getfixturevalue("without_broadcast")
    return request.getfixturevalue(request.param)


def _sample_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)
