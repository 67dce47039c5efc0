"""Fixtures for the shared Spark session and the sample snapshots under ``TEST_DATA_DIR``."""

import os
from pathlib import Path

import pytest

from tests.support import LARGE_INPUT_CONF, settings
from wardflow.session import start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalogue")),
            # Use a zone with daylight saving to expose any dependency on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            # Test inputs are too small to benefit from the JVM's optimising JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC"
            ),
            "spark.sql.ui.explainMode": "simple",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_INPUT_CONF):
        yield


@pytest.fixture(params=[{}, LARGE_INPUT_CONF], ids=["small", "as_if_large"])
def at_either_size(spark, request):
    with settings(spark, request.param):
        yield
