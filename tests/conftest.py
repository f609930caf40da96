"""Shared fixtures: one local Spark session and the folder of test tables.

The tables live below ``$TEST_DATA_DIR`` (folders ``sf0.001``, ``sf0.01``, ``sf0.1`` and
``odd``); there is deliberately no default.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from isobar.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root: str) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root: str) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="isobar-test-")
    session = build_session(
        "local[8]",
        app_name="isobar-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
            "spark.driver.memory": "8g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
