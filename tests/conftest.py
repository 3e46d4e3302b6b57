"""Shared Spark session and input data fixtures."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from crashlake.lake import Lake
from crashlake.operators.skew import ROWS_PER_SALT_BUCKET_SETTING
from crashlake.session import build_session
from tests.support import worked_example
from tests.support.awkward import write_edge_case_tables
from tests.support.tables import write_tables

REPOSITORY = Path(__file__).resolve().parents[1]

# The tests run many tiny plans, so the JVM is tuned for fast startup rather than for throughput.
JVM_OPTIONS = (
    "-Xms2g",
    "-XX:+UseParallelGC",
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": " ".join(
                [*JVM_OPTIONS, f"-Dderby.system.home={temp_dir}"]
            ),
            "spark.executorEnv.PYTHONPATH": str(REPOSITORY),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            # A time zone with daylight saving exposes unintended conversions through the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def large_scale(spark: SparkSession) -> SparkSession:
    """Return a session that simulates large tables: auto-broadcast is disabled and the hot key threshold is ten rows."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(ROWS_PER_SALT_BUCKET_SETTING, "10")
    return session


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    return Lake.at(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def small_sample() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def large_sample() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def example(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("example"), **worked_example.TABLES)


@pytest.fixture(params=["awkward", "large_sample"])
def any_tables(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the small edge-case dataset and the large realistic sample."""
    return request.getfixturevalue(request.param)
