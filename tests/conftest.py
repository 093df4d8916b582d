"""Shared fixtures for the Spark session and test tables."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from lessonlake.session import build_session, session_options
from lessonlake.sources.warehouse import Schema, Warehouse
from tests.awkward import generate_edge_case_tables, write_tables
from tests.exports import write_exports

# Low thresholds force small inputs onto the large-data code paths: non-broadcast joins, hot keys, buckets, split CSVs.
LARGE_DATA_OPTIONS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.files.maxPartitionBytes": "16000",
    "spark.lessonlake.hotKeyRows": "8",
    "spark.lessonlake.bucketBytes": "1500",
    "spark.lessonlake.wholeCsvBytes": "10",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session in a time zone with daylight saving to expose any time zone dependence."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with session_options(spark, LARGE_DATA_OPTIONS):
        yield


@pytest.fixture(params=["small", "as_if_large"])
def any_size(request: pytest.FixtureRequest) -> None:
    """Run a test on both the small-data and large-data code paths."""
    if request.param == "as_if_large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def restart(spark: SparkSession, tmp_path: Path) -> Callable[[], Warehouse]:
    """Return a factory that opens the test warehouse with no catalog entries, simulating an application restart."""
    return lambda: Warehouse(
        spark, str(tmp_path / "warehouse"), f"test_{uuid.uuid4().hex[:12]}_"
    )


@pytest.fixture
def warehouse(restart: Callable[[], Warehouse]) -> Warehouse:
    return restart()


@pytest.fixture
def schema(warehouse: Warehouse) -> Schema:
    return warehouse.schema("main").create()


@pytest.fixture
def csv_root(tmp_path: Path) -> Path:
    return write_exports(tmp_path / "exports")
