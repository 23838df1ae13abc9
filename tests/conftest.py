from __future__ import annotations

import os

import pytest

from starload.operators import joins
from starload.session import build_session
from starload.storage.warehouse import Warehouse
from tests.awkward_tables import make_edge_case_tables
from tests.building import write_tables
from tests.watching import WriteTracker


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the time zone, so test with one that observes DST.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def large_tables(configure, monkeypatch):
    """Simulate large tables: no auto-broadcast, no partition coalescing, low skew threshold."""
    monkeypatch.setattr(joins, "PART_ROWS", 25)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


def sample_tables(scale: str) -> str:
    data_dir = os.environ.get("TEST_DATA_DIR") or pytest.skip(
        "TEST_DATA_DIR is not set"
    )
    return os.path.join(data_dir, scale)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sample_tables("sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return sample_tables("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return sample_tables("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), make_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def land(tmp_path_factory):
    """Return a function that writes landing tables (empty if omitted) and returns their path."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("landed"), tables)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def writes(monkeypatch) -> WriteTracker:
    return WriteTracker(monkeypatch)
