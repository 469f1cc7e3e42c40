"""Shared fixtures: one local Spark session and the folder of test tables.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01`` and
``sf0.1``; tests that read those tables need it to be set.
"""

from __future__ import annotations

import os

import pytest

from bomwise.schemas import STORED, UPLOADS
from bomwise.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="bomwise-tests", shuffle_partitions=8)
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def table(spark):
    """Build a stored or upload table from rows, with the declared schema."""
    def make(name, rows, schema=None):
        schema = schema or STORED.get(name) or UPLOADS[name]
        return spark.createDataFrame(rows, schema)
    return make
