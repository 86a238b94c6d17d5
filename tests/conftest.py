import os

import pytest

from eltkit.session import build_session


def _data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        "eltkit-tests",
        {"spark.sql.shuffle.partitions": "8", "spark.sql.session.timeZone": "UTC", "spark.driver.memory": "4g",
         "spark.sql.sources.parallelPartitionDiscovery.threshold": "100000", "spark.ui.showConsoleProgress": "false"},
    )
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{_data_dir()}/sf0.01"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{_data_dir()}/sf0.001"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{_data_dir()}/odd"
