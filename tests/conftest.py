"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from scoresheet.session import create_session
from tests.samples import edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "2g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = create_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def folders(data_root, tmp_path_factory):
    """Map dataset names to directories: generated scale factors, edge cases and empty tables."""
    return {
        **{scale: str(data_root / scale) for scale in ("sf0.001", "sf0.01", "sf0.1")},
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), **edge_case_tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }
