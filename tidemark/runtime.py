"""Spark session utilities: shared storage, lineage truncation and concurrent job submission."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tidemark.files import Files

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

MAX_CONCURRENT_JOBS = 8

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def session_builder(app_name: str = "tidemark") -> SparkSession.Builder:
    """Return a session builder with the recommended settings. They affect performance, not results."""
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # The default, INT96, has no column statistics, so time filters could not skip row groups.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        # Lets a task write valid and rejected rows concurrently instead of sorting them first.
        "spark.sql.maxConcurrentOutputFileWriters": "3",
        # Syncing many tables generates more classes than the default cache size of 100.
        "spark.sql.codegen.cache.maxEntries": "2000",
        # State without a watermark grows unbounded, so store it on disk rather than on the heap.
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
    }
    return SparkSession.builder.appName(app_name).config(map=settings)


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Return a new session with the config of ``spark`` plus ``overrides``, which do not affect concurrent jobs."""
    session = spark.newSession()
    initial_conf = session.conf.getAll
    for key, value in {**spark.conf.getAll, **overrides}.items():
        if initial_conf.get(key) != value:
            # Spark rejects changes to application-wide settings.
            with suppress(AnalysisException):
                session.conf.set(key, value)
    return session


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str = "workspace") -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/tidemark/{prefix}-{uuid.uuid4().hex}"


class ScratchTable:
    """A DataFrame materialized under the checkpoint directory. Iterative jobs should call `remove` when done."""

    def __init__(self, rows: DataFrame):
        spark = rows.sparkSession
        path = new_scratch_path(rows.sparkSession, "scratch")
        self.remove = Files(spark, path).create_scratch(path, rows)
        self.rows = spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the checkpoint directory and read them back.

    Unlike caching, this truncates the lineage, survives executor loss and lets each reader prune columns.
    The files are retained until the application ends.
    """
    return ScratchTable(rows).rows


@contextmanager
def cached(rows: DataFrame) -> Iterator[None]:
    """Persist ``rows`` for the duration of a block that reuses them. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()


def run_in_parallel[Item, Result](
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Submit independent Spark jobs concurrently, so that small tables do not leave the cluster idle.

    Every item is attempted. Once all have finished, the first failure is raised with the others attached as notes.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    if failures := [future.exception() for future in futures if future.exception()]:
        for error in failures[1:]:
            failures[0].add_note(f"another job failed too: {error!r}")
        raise failures[0]
    return [future.result() for future in futures]
