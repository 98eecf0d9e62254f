"""Shared Spark session and dataset fixtures."""

from __future__ import annotations

import os

import pytest

from tagtide import scratch
from tagtide.jobs.workspace import Workspace
from tagtide.session import build_session, default_settings
from tests.awkward import generate_edge_case_tables
from tests.building import write_dataset


@pytest.fixture(scope="session")
def spark():
    """Provide a session in a time zone with DST. Results must not depend on the time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_data", "awkward_data", "empty_data"])
def any_data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force large-table query plans by disabling broadcasts and lowering the skew thresholds."""
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", -1)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with default_settings(spark, settings):
        yield


@pytest.fixture(params=["small", "large"])
def any_plan(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def work(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "work"))
