"""Shared fixtures: a local Spark session and a folder of input tables."""

import os
from pathlib import Path

import pytest

from slabworks.runtime import build_session
from tests.support.data import Data
from tests.support.odd_rows import make_edge_case_tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="check the queries on this subfolder of TEST_DATA_DIR as it is, "
        "instead of on the smallest tables with made-up odd rows added",
    )
    parser.addoption(
        "--no-broadcast",
        action="store_true",
        help="make every join shuffle, as on large tables",
    )


def pytest_collection_modifyitems(config, items):
    if config.getoption("--tables"):
        items[:] = [item for item in items if "data" in item.fixturenames]


@pytest.fixture(scope="session")
def spark(request, tmp_path_factory):
    settings = {
        # Use four cores and retry failed tasks once.
        "spark.master": "local[4,2]",
        "spark.buffer.pageSize": "2m",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Results must not depend on the time zone, so test in one with daylight saving time.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.codegen.cache.maxEntries": "2000",
        # The status listeners would otherwise retain a thousand plans in a small heap.
        "spark.sql.ui.retainedExecutions": "10",
        "spark.ui.retainedStages": "100",
        "spark.ui.liveUpdate.period": "0",
    }
    if request.config.getoption("--no-broadcast"):
        settings["spark.sql.autoBroadcastJoinThreshold"] = "-1"
    session = build_session("slabworks-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data(request, data_root, tmp_path_factory) -> Data:
    if subfolder := request.config.getoption("--tables"):
        return Data(data_root / subfolder)
    base_data = Data(data_root / "sf0.001")
    tables = {
        name: base_data.rows(name) + rows
        for name, rows in make_edge_case_tables().items()
    }
    return Data.write(tmp_path_factory.mktemp("tables"), tables)


@pytest.fixture
def shuffled_joins(spark):
    """Disable broadcast joins and partition coalescing to simulate large inputs."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_settings.items():
        spark.conf.set(name, value)
