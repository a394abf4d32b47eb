"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os

import pytest

from shelftrail.session import build_session
from tests.messy import generate_messy_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone with daylight saving time, since results must not depend on the time zone.

    Failed tasks are retried, as on a cluster.
    """
    spark_configs = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "6g",
        # Some tests read row counts from completed stages, and Spark retains only 1,000 stages by default.
        "spark.ui.retainedStages": "100000",
    }
    session = build_session("local[*, 2]", spark_configs)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def messy_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("messy"), **generate_messy_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "messy_dir", "empty_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the sample tables, small tables with ties and edge cases, and empty tables."""
    return request.getfixturevalue(request.param)
