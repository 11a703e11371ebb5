"""Shared fixtures: one local Spark session and the folders of the sample tables."""

import tempfile

import pytest
from sample_tables import data_root

from myolake.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="myolake-tests-")
    session = build_session(
        "local[8]",
        "myolake-tests",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": f"{scratch}/checkpoints",
            "spark.sql.warehouse.dir": f"{scratch}/warehouse",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "8g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_sf001() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def tables_odd() -> str:
    return str(data_root() / "odd")
