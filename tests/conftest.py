from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pytest

from tests.support import LandingZone
from tidemark.runtime import CHECKPOINT_DIR_SETTING, session_builder
from tidemark.sources.landing import LANDED_SCHEMAS

# The suite runs thousands of tiny tasks, which are fastest with the C1 JIT compiler and a pre-touched heap.
_JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=512m "
    "-XX:+UseParallelGC -Xms1g -Xmn500m -XX:+UseTransparentHugePages -XX:+AlwaysPreTouch"
)
_CHECKPOINT_FILE_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


def pytest_addoption(parser):
    parser.addoption(
        "--data-set",
        default="sf0.01",
        help="the folder below TEST_DATA_DIR that the jobs are checked on",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": _JVM_OPTIONS,
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        "spark.buffer.pageSize": "1m",
        # Skip checksum files: without Hadoop's native library, writing each one forks a process.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.streaming.checkpointFileManagerClass": _CHECKPOINT_FILE_MANAGER,
        CHECKPOINT_DIR_SETTING: str(temp_dir / "shared"),
        # Use a large UTC offset with a DST transition in March to verify that results are time zone independent.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    # Retry failed tasks once to mimic a cluster.
    session = (
        session_builder("tests").master("local[*,2]").config(map=settings).getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(request) -> str:
    return str(
        Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--data-set")
    )


@pytest.fixture(scope="session")
def duck(data_dir):
    """Yield a DuckDB connection with a view for every landed table."""
    with duckdb.connect() as connection:
        for name in LANDED_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        yield connection


@pytest.fixture(scope="session")
def known_results() -> dict[Callable, Future]:
    return {}


@pytest.fixture(scope="module")
def job_results(request, spark, data_dir, known_results) -> dict[Callable, Future]:
    """Run the ``job`` parameters of the module's selected tests concurrently, caching each result for the session."""
    tests = [item for item in request.session.items if item.module is request.module]
    jobs = [
        item.callspec.params["job"]
        for item in tests
        if "job_results" in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        for job in (job for job in jobs if job not in known_results):
            known_results[job] = pool.submit(
                lambda job_fn: job_fn(spark, data_dir).toArrow(), job
            )
    return known_results


@pytest.fixture
def zone(spark, tmp_path) -> LandingZone:
    return LandingZone(spark, tmp_path)


@pytest.fixture
def session_settings(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)
