from __future__ import annotations

import os

import pytest

from nextbuy.session import build_session
from tests import small_bank


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the folder containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def bank(tmp_path_factory) -> str:
    """Create a data folder of small tables that cover edge cases."""
    return small_bank.write(tmp_path_factory.mktemp("bank"), small_bank.tables())


@pytest.fixture
def many_partitions(spark):
    """Disable AQE coalescing so that small shuffles span several partitions, like large ones."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)
