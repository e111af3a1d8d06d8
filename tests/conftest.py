"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from tenderlens.session import create_local_session
from tenderlens.storage.folders import Folder
from tests.support.awkward import generate_edge_case_tables
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark():
    session = create_local_session(cores=4)
    session.sparkContext.setLogLevel("OFF")
    # Use a large UTC offset to expose results that depend on the session time zone.
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Generated tables with the portal's typical data quality issues."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Small tables in which nearly every row is an edge case."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def data_dir(request) -> str:
    """Parametrize a test over the sample, edge-case and empty data directories."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def out(tmp_path) -> Path:
    """An output folder that does not exist yet, with a space in its name."""
    return tmp_path / "job output"


@pytest.fixture
def root(spark, out) -> Folder:
    return Folder(spark, str(out))


@pytest.fixture
def session_settings(spark):
    """Yield a function that overrides Spark settings, and restore them on teardown."""
    original_settings = {}

    def override_settings(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
