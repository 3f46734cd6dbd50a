"""Shared pytest fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from ampcast.operators.slicing import SLICE_ROWS_SETTING
from ampcast.runtime.session import build_session
from tests.builders import make_edge_case_tables, write_fleet


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.sql.shuffle.partitions": "8",
        # A half-hour UTC offset and a March DST change expose any dependence on the time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        # The tests run thousands of tiny stages, so favor low startup overhead over throughput.
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.buffer.pageSize": "1m",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    session = build_session("ampcast tests", "local[*]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_fleet(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_fleet(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture
def slice_rows(spark):
    """Yield a function that sets the slice size for one test, so even small groups are split."""
    yield lambda num_rows: spark.conf.set(SLICE_ROWS_SETTING, str(num_rows))
    spark.conf.unset(SLICE_ROWS_SETTING)


@pytest.fixture(scope="session")
def awkward_fleet(tmp_path_factory):
    return write_fleet(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_fleet(tmp_path_factory):
    return write_fleet(tmp_path_factory.mktemp("empty"))
