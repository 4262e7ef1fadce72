"""Shared fixtures: one local Spark session, the test tables, and a DuckDB oracle."""

from __future__ import annotations

import os
import tempfile

import pytest

from ledgerloom.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app_name="ledgerloom-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerloom-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf_odd() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture
def scratch():
    """A fresh folder per test; nothing is deleted afterwards."""
    return tempfile.mkdtemp(prefix="ledgerloom-test-")
