"""Shared fixtures for the Spark session and the source table directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from pennant.session import create_local_session, preferring
from tests.odd_tables import write_tables

# The tests run thousands of tiny jobs, which don't benefit from the optimizing JIT compiler
# and allocate many short-lived objects.
JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions",
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:MetaspaceSize=1g",
    "-XX:+UseParallelGC",
    "-XX:+UseTransparentHugePages",
    "-Xms4g",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a session in a time zone with daylight saving time, to expose time-zone-dependent results."""
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
    }
    session = create_local_session(min(os.cpu_count(), 8), spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def unmerged_tasks(spark: SparkSession) -> Iterator[None]:
    """Prevent AQE from coalescing partitions, so small shuffles run as multiple tasks like large ones."""
    conf_keys = ("advisoryPartitionSizeInBytes", "coalescePartitions.minPartitionSize")
    with preferring(spark, {f"spark.sql.adaptive.{key}": "1" for key in conf_keys}):
        yield


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory, data_root: Path) -> str:
    return str(
        write_tables(tmp_path_factory.mktemp("odd"), like=data_root / "sf0.001", seed=1)
    )


@pytest.fixture(scope="session")
def extreme_dir(tmp_path_factory: pytest.TempPathFactory, data_root: Path) -> str:
    return str(
        write_tables(
            tmp_path_factory.mktemp("extreme"),
            like=data_root / "sf0.001",
            seed=2,
            extreme=True,
        )
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory, data_root: Path) -> str:
    return str(
        write_tables(
            tmp_path_factory.mktemp("empty"), like=data_root / "sf0.001", seed=None
        )
    )
