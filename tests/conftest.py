"""Shared fixtures for the Spark session and input tables."""

import os
from pathlib import Path

import pytest

from marginbook import build_session
from tests.awkward import generate_edge_case_rows
from tests.support import LARGE_DATA_SETTINGS, settings, write_tables

# Tests run many short queries, which do not benefit from the JVM's optimising JIT compiler.
JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -XX:+UseTransparentHugePages"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.ui.explainMode": "simple",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(params=[{}, LARGE_DATA_SETTINGS], ids=["small", "large"])
def at_both_sizes(request, spark):
    with settings(spark, request.param):
        yield


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_tables(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_rows(seed=7)
    )


@pytest.fixture
def make_tables(tmp_path_factory):
    """Return a factory that writes input tables from rows given as dicts; omitted tables are empty."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("tables"), **rows_by_table
    )


@pytest.fixture
def location(tmp_path):
    return str(tmp_path / "table")
