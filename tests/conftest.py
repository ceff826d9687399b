import os
from pathlib import Path

import pytest

from haulstats.session import get_session
from haulstats.storage.folders import Folder
from tests.awkward_tables import generate_edge_case_rows
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    session = get_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    """Directory containing a year of realistic sample data."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Directory of small tables with many malformed records, nulls, duplicates and extreme values."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), files=3, **generate_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def output(spark, tmp_path) -> Folder:
    """Output folder that does not exist yet."""
    return Folder(spark, tmp_path / "output")
