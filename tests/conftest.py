"""Shared fixtures. ``TEST_DATA_DIR`` points to the folder of sample tables: sf0.001, sf0.01 and sf0.1."""

import os
from pathlib import Path

import pytest

from kinseg.session import build_session
from kinseg.sources.schemas import TABLE_ROLES, SCHEMAS
from tests.awkward import write_edge_case_tables
from tests.support import write_table

TABLES = [name for name in SCHEMAS if name not in TABLE_ROLES]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone with daylight saving time, which must not affect any result.
        "spark.sql.session.timeZone": "America/New_York",
    }
    os.environ.setdefault("KINSEG_LOCAL_FOLDER", str(tmp_path_factory.mktemp("shared")))
    session = build_session("kinseg tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tiny_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder, TABLES)
    return str(folder)


@pytest.fixture(scope="session")
def empty_logs(tmp_path_factory) -> str:
    """Return a source folder in which every table is empty except the labelled training sets."""
    folder = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        write_table(folder, name, [])
    write_edge_case_tables(folder, ["parent_training", "child_training"])
    return str(folder)


@pytest.fixture(params=["sample_tables", "awkward_tables"])
def tables(request) -> str:
    """Run a test against both the realistic sample tables and the edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)
