"""Shared fixtures: one local Spark session and a fresh store folder per test."""

from __future__ import annotations

import os
import tempfile
import time

import pytest

from fieldscan.session import build_session


@pytest.fixture(scope="session")
def spark():
    # Collected timestamps are converted in the process time zone; pin it to UTC.
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = build_session(
        "local[*]",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "8g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fieldscan-test-ckpt-"))
    session.conf.set("fieldscan.store.dir", tempfile.mkdtemp(prefix="fieldscan-test-store-"))
    yield session


@pytest.fixture
def fresh_store(spark):
    """A new store folder for one test, so stored tables start empty."""
    path = tempfile.mkdtemp(prefix="fieldscan-test-store-")
    spark.conf.set("fieldscan.store.dir", path)
    return path
