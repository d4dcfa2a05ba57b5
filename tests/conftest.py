"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from storepulse.session import build_session


def data_dir(name: str) -> str:
    """Folder ``name`` (e.g. 'sf0.01') under the folder named by TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="storepulse-tests-", dir="/tmp")
    session = build_session(
        app_name="storepulse-tests", master="local[8]",
        conf={"spark.sql.shuffle.partitions": "8",
              "spark.ui.showConsoleProgress": "false",
              "spark.sql.warehouse.dir": f"{scratch}/warehouse"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="storepulse-case-", dir="/tmp")
