"""Shared fixtures for the Spark session and input table directories."""

import os
from pathlib import Path

import pytest

from floorstats.session import build_session
from floorstats.sources.inputs import Inputs
from floorstats.sources.state import State
from tests.support.awkward import generate_edge_case_tables
from tests.support.example import example_tables
from tests.support.tables import write_inputs


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with daylight saving to expose any dependence on the session time zone.
    settings = {
        "spark.sql.session.timeZone": "America/Santiago",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("local[*]", settings)


@pytest.fixture
def settings(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to six months of sample data for a small warehouse."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def example(spark, tmp_path_factory) -> Inputs:
    return Inputs(
        spark, write_inputs(tmp_path_factory.mktemp("example"), **example_tables())
    )


@pytest.fixture
def state(spark, tmp_path) -> State:
    return State(spark, str(tmp_path / "state"))
