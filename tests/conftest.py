"""Shared fixtures: one local Spark session and the test-data folder."""

from __future__ import annotations

import os
import tempfile

import pytest

from feedwork.session import build_session


def data_root() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd (no default)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    extra = {"spark.driver.memory": "8g"}
    session = build_session("local[4]", "feedwork-tests", shuffle_partitions=8, extra=extra)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="feedwork-tests-"))
    yield session


@pytest.fixture()
def scratch():
    """A fresh folder for one test's outputs and checkpoints."""
    return tempfile.mkdtemp(prefix="feedwork-test-")


def rows(df, *cols):
    """Collected rows as plain tuples, sorted."""
    selected = df.select(*cols) if cols else df

    def key(row):
        return tuple((v is None, type(v).__name__, v if v is not None else 0) for v in row)

    return sorted((tuple(r) for r in selected.collect()), key=key)
