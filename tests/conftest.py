"""Shared fixtures: a small Spark session and the test data directories."""

import os

import pytest

from shelfcast.operators import gathering
from shelfcast.session import build_session
from tests.builders import make_edge_case_tables, write_tables

JVM_OPTIONS = (
    # The tables are too small for the optimising JIT compiler to pay off.
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
    # Keep the embedded Derby log out of the working directory.
    "-Dderby.stream.error.field=java.lang.System.err",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # Small DataFrames need few tasks, and the tests often reuse the same generated code.
        "spark.sql.leafNodeDefaultParallelism": "3",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with daylight saving time to expose zone-dependent expressions.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_large(monkeypatch):
    """Force small inputs to use the query plans meant for large datasets."""
    monkeypatch.setattr(gathering, "SMALL_BYTES", 0)


@pytest.fixture(scope="session")
def small_folder() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_folder() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
