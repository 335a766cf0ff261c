"""Shared fixtures: one local Spark session and the test table folders.

The folder that holds the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table sets
(and the small ``odd`` set with nulls and repeated keys) comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from shelfsort.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise pytest.UsageError("set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="shelfsort-tests-")
    session = build_session("local[8]", "shelfsort-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": f"{scratch}/checkpoints",
        "spark.sql.warehouse.dir": f"{scratch}/warehouse",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_root()}/odd"
