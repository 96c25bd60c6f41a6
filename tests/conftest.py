"""Shared fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest

from paxdesk.operators import skew
from paxdesk.session import build_session
from paxdesk.sources.schemas import SCHEMAS_BY_TABLE
from tests.awkward_data import build_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone with daylight saving, since results must be time zone independent."""
    project_root = str(Path(__file__).resolve().parents[1])
    os.environ["PYTHONPATH"] = os.pathsep.join(
        filter(None, [project_root, os.environ.get("PYTHONPATH")])
    )
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), build_edge_case_tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), {name: [] for name in SCHEMAS_BY_TABLE}
    )


@pytest.fixture
def as_if_large(monkeypatch):
    """Lower the thresholds so that small inputs exercise the hot-key and non-broadcast join paths."""
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 12)
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
