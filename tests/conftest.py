"""Fixtures for the shared Spark session and the two query test datasets: sample and edge-case."""

from __future__ import annotations

import os

import pytest

from concordex.operators.joins import BROADCAST_LIMIT_SETTING
from concordex.session import build_session
from concordex.sources.store import Store
from tests.support.frames import settings
from tests.support.odd_tables import build_edge_case_tables, write_tables

NO_BROADCAST_CONFIG = {
    BROADCAST_LIMIT_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[4]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn512m -XX:ReservedCodeCacheSize=512m",
            "spark.buffer.pageSize": "2m",
            "spark.sql.shuffle.partitions": "4",
            # Results must not depend on the time zone, so use one with an unusual UTC offset.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **build_edge_case_tables())


@pytest.fixture(params=["sample", "odd"])
def data_dir(request):
    """Return each dataset directory. The edge-case run disables broadcasts to exercise the large-table join paths."""
    if request.param == "odd":
        request.getfixturevalue("no_broadcasts")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def no_broadcasts(spark):
    with settings(spark, NO_BROADCAST_CONFIG):
        yield


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))
