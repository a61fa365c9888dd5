"""Shared fixtures for the Spark session, input tables and an empty warehouse."""

import os

import pytest

from tests.odd_tables import write_empty_tables, write_edge_case_tables
from volmill.session import build_session
from volmill.sources import file_sets
from volmill.sources.warehouse import Warehouse

pytest.register_assert_rewrite("tests.support")

# The tests run thousands of tiny jobs whose generated code is too short-lived to benefit from the C2 JIT compiler.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark():
    # Use a time zone other than UTC or the exchange's to catch any dependence on the session time zone.
    settings = {
        "spark.sql.session.timeZone": "Asia/Kolkata",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
    }
    session = build_session("volmill-tests", local_cores=8, settings=settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "root"))


@pytest.fixture(params=["arrow", "hadoop"])
def either_file_access(request, monkeypatch):
    """Run a test twice: once with Arrow file access and once forcing the fallback to Spark's own readers."""
    if request.param == "hadoop":
        monkeypatch.setattr(file_sets, "_arrow_reaches", lambda uri: False)
