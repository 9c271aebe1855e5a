"""Shared fixtures: one local Spark session and the test-data folder."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from meteolake.config import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session("meteolake-tests", cores="*", partitions=8)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="meteolake-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture()
def scratch() -> str:
    """A new folder for one test's outputs."""
    return tempfile.mkdtemp(prefix="meteolake-test-")
