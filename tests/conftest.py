import os
from pathlib import Path

import pytest

from demarca.session import build_session
from tests import awkward
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        # Use a non-UTC time zone to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.ui.showConsoleProgress": "false",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session", params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the sample dataset and the small edge-case dataset."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def make_tables(tmp_path_factory):
    """Provide a factory that writes input tables (empty if omitted) and returns their directory."""
    return lambda **table_rows: write_tables(
        tmp_path_factory.mktemp("tables"), **table_rows
    )


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")
