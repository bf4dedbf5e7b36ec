"""Shared fixtures for the Spark session, input tables and per-test config overrides."""

import os
from pathlib import Path

import pytest

from flowtable.session import build_session
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[*]",
        "spark.default.parallelism": "8",
        "spark.driver.memory": "4g",
        # The suite runs hundreds of queries that are too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # An unusual UTC offset with daylight saving exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.explainMode": "simple",
    }
    session = build_session("flowtable-tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample tables at each scale factor."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory) -> str:
    return str(write_edge_case_tables(tmp_path_factory.mktemp("odd")))


@pytest.fixture(scope="session", params=["sample", "odd"])
def tables(request) -> str:
    """Parametrize a test over the smallest sample tables and the edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def setting(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def no_broadcast(setting):
    """Disable automatic broadcast joins and partition coalescing so small tables are planned like large ones."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
