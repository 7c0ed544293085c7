"""Shared fixtures: one local session for the whole run, with its own
scratch folder as the shared (checkpoint) folder, and the test tables.

The folder that holds sf0.001, sf0.01 and sf0.1 comes from the
TEST_DATA_DIR environment variable."""

from __future__ import annotations

import os
import tempfile

import pytest

from reelgraph.session import build_session, use_checkpoint_dir


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf01(data_root: str) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf001(data_root: str) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root: str) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch: str):
    session = build_session(
        "local[4]",
        app_name="reelgraph-tests",
        shuffle_partitions=4,
        conf={
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": os.path.join(scratch, "shared"),
            "spark.local.dir": scratch,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    use_checkpoint_dir(session, os.path.join(scratch, "shared"))
    yield session
    session.stop()
