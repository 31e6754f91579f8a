"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from tidewater.session import local_session


@pytest.fixture(scope="session")
def spark():
    warehouse = tempfile.mkdtemp(prefix="tidewater-warehouse-")
    session = local_session("tidewater-tests", cores=8, shuffle_partitions=8, warehouse_dir=warehouse)
    yield session
    session.stop()


def data_dir(scale: str) -> str:
    """Folder of one scale under TEST_DATA_DIR (which holds sf0.001, sf0.01 and sf0.1)."""
    root = os.environ["TEST_DATA_DIR"]
    return str(Path(root) / scale)


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    root = Path(os.environ["TEST_DATA_DIR"])
    return str(root / "odd")
