"""Shared fixtures: one local Spark session and the test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from trialscope.session import build_session

def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[8]", app_name="trialscope-tests", shuffle_partitions=8,
                            extra={"spark.ui.enabled": "false", "spark.driver.memory": "8g",
                                   "spark.ui.showConsoleProgress": "false"})
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="trialscope-ckpt-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")
