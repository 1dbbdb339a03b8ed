"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from lakegauge import build_session
from tests.awkward import write_edge_case_tables
from tests.brute_force import raw
from tests.brute_force.data import load
from tests.helpers import write_tree

TASK_ATTEMPTS = 2


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "2",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a time zone with daylight saving time to expose time-zone-dependent results.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "8g",
        "spark.log.level": "ERROR",
    }
    return build_session(f"local[*, {TASK_ATTEMPTS}]", conf)


@pytest.fixture(scope="session")
def small_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def awkward_tree(awkward_tables, tmp_path_factory):
    return write_tree(
        tmp_path_factory.mktemp("tree"), raw.contents(load(awkward_tables))
    )


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")
