"""Shared fixtures for the Spark session and sample datasets."""

import os
from pathlib import Path

import pytest

from shelfcast.operators.joins import BROADCAST_LIMIT_CONF_KEY
from shelfcast.session import build_session
from tests import awkward_chain


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    overrides = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The suite runs thousands of tiny queries, so compilation time dominates execution time.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", overrides)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample datasets for each scale factor."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Write the edge-case retail dataset to a temporary directory and return its path."""
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward_chain.write(data_dir)
    return str(data_dir)


@pytest.fixture
def many_tasks(spark):
    """Disable automatic broadcast joins and AQE partition coalescing to mimic query plans for large tables."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key in overrides:
        spark.conf.unset(key)


@pytest.fixture
def limit_broadcasts(spark):
    """Yield a function that sets the broadcast threshold, in bytes, for measured join inputs during one test."""
    yield lambda max_bytes: spark.conf.set(BROADCAST_LIMIT_CONF_KEY, str(max_bytes))
    spark.conf.unset(BROADCAST_LIMIT_CONF_KEY)
