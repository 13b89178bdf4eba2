"""Shared fixtures: one local Spark session and the test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from radarline.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4, app_name="radarline-tests")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="radarline-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


@pytest.fixture(scope="session")
def edge_dir(spark):
    from edge_tables import write_edge_tables
    return write_edge_tables(spark, tempfile.mkdtemp(prefix="radarline-edge-"))


@pytest.fixture()
def out_dir():
    return tempfile.mkdtemp(prefix="radarline-out-")
