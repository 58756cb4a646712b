"""Shared fixtures for Spark sessions and input directories."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallybridge.operators import joins
from tallybridge.session import build_session, map_concurrently
from tests import awkward
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def shuffling(spark) -> SparkSession:
    """Return a session without auto-broadcast or partition coalescing, to mimic large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1.", False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_rows() -> dict:
    return awkward.generate_tables(seed=5)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, awkward_rows) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward_rows, files=2)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def shuffled_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("shuffled"), awkward.generate_tables(seed=6), files=3
    )


@pytest.fixture
def on_every_input(
    spark, shuffling, sample_dir, awkward_dir, empty_dir, shuffled_dir, monkeypatch
):
    """Run a check on sample, edge-case and empty tables, and again with sort-merge joins."""
    monkeypatch.setattr(joins, "HASH_TABLE_BYTES", 0)
    session_by_dir = {
        sample_dir: spark,
        awkward_dir: spark,
        empty_dir: spark,
        shuffled_dir: shuffling,
    }

    def run(verify: Callable[[SparkSession, str], None]) -> None:
        def verify_input(data_dir: str) -> None:
            try:
                verify(session_by_dir[data_dir], data_dir)
            except Exception as error:
                error.add_note(f"Input: {data_dir}")
                raise

        map_concurrently(spark, verify_input, session_by_dir)

    return run
