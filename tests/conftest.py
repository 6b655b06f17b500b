"""Fixtures shared by all tests."""

import contextlib
import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import conditions, worlds
from trailmart.operators.gazetteer import Gazetteer
from trailmart.sources import scratch


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        # The tests run thousands of tiny jobs, for which the optimizing JIT compiler costs more time than it saves.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    with scratch.scope(session):
        yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the generated tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return worlds.write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def two_cities(spark) -> Gazetteer:
    """Return a gazetteer with city A at (0, 0) in UTC and city B at (0, 1) in Adelaide's time zone."""
    return worlds.gazetteer(spark, worlds.TWO_CITIES)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session settings until the test ends."""
    with contextlib.ExitStack() as stack:
        yield lambda values: stack.enter_context(
            conditions.session_settings(spark, values)
        )


@pytest.fixture
def as_if_huge(spark):
    with conditions.as_if_huge(spark):
        yield
