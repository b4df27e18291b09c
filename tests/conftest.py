"""Fixtures shared by all tests."""

import pytest

from creditloom.session import build_session
from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(4, {"spark.driver.memory": "6g"})
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def out(tmp_path):
    """Return the path of an output directory that does not exist yet."""
    return str(tmp_path / "out")
