import os
from pathlib import Path

import pytest

from geoterms import build_session
from tests.awkward_data import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "2g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.maxMetadataStringLength": "10000",
        # A fractional-hour UTC offset with daylight saving exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder with the sample data")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def table(tmp_path) -> str:
    """Return a temporary path for a new table."""
    return str(tmp_path / "table")
