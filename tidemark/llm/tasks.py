"""Helpers for running NumPy code on bounded Arrow batches in Spark tasks and materializing the results."""

from __future__ import annotations

import functools
import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tidemark
from tidemark.files import Files
from tidemark.runtime import materialize, new_scratch_path

type Columns = Sequence[np.ndarray | pa.Array | list]

# Standard operator input columns: the id cast to BIGINT, and the text as non-null, valid UTF-8.
DOC_ID_EXPR = "CAST(doc_id AS BIGINT) AS doc_id"
TEXT = "make_valid_utf8(coalesce(text, '')) AS text"

# Small enough that arrays derived from this much text fit in the CPU cache.
SLICE_BYTES = 1 << 20

_LOW_FOOTPRINT_SETTINGS = {
    # Without this, unused shuffle files stay on disk until garbage collection triggers their cleanup.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}
_settings_lock = threading.Lock()


@contextmanager
def lean_execution(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark to send small Arrow batches to Python and delete shuffle files after each action.

    Neither setting affects results, so it is safe for queries on other threads to pick them up.
    """
    with _settings_lock:
        previous_conf = {
            name: old
            for name, new in _LOW_FOOTPRINT_SETTINGS.items()
            if (old := spark.conf.get(name)) != new
        }
        for name in previous_conf:
            spark.conf.set(name, _LOW_FOOTPRINT_SETTINGS[name])
    try:
        yield
    finally:
        with _settings_lock:
            for name, old in previous_conf.items():
                spark.conf.set(name, old)


def written(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage, where it survives executor loss, and read it back."""
    with lean_execution(df.sparkSession):
        return materialize(df)


@functools.cache
def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, whether or not it is installed there."""
    package_dir = Path(tidemark.__file__).parent
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{new_scratch_path(spark, 'library')}.zip"
    Files(spark, path).create_bytes(path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(Files(spark, path).qualified(path))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's non-empty batches. It must yield columns matching the DDL ``schema``."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if len(batch)):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each batch of ``df`` produced by `rebatch_by_text_size`."""
    return map_batches(
        df,
        lambda batches: map(func, rebatch_by_text_size(batches, slice_bytes)),
        schema,
    )


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    order: Sequence[str] = (),
    pool_bytes: int = 0,
) -> DataFrame:
    """Group rows by the integer column ``key`` and apply ``func`` to each group, sorted by ``order``.

    The caller must bound the group size. Small groups are combined into batches of about ``pool_bytes``.
    """
    partitioned_df = df.repartition(key).sortWithinPartitions(key, *order)
    return map_batches(
        partitioned_df,
        lambda batches: map(func, _rebatch_by_group(batches, key, pool_bytes)),
        schema,
    )


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so each batch holds about ``slice_bytes`` of ``text``, exceeding that by at most one row."""
    pending, remaining_bytes = [], slice_bytes
    for batch in batches:
        # Add a fixed per-row overhead so that batches of empty texts are bounded too.
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy() + np.int64(256)
        )
        start = consumed_bytes = 0
        while (
            stop := int(
                np.searchsorted(cumulative_bytes, consumed_bytes + remaining_bytes)
            )
            + 1
        ) <= len(batch):
            yield pa.concat_batches([*pending, batch[start:stop]])
            pending = []
            remaining_bytes = slice_bytes
            start = stop
            consumed_bytes = cumulative_bytes[stop - 1]
        if start < len(batch):
            pending.append(batch[start:])
            remaining_bytes -= cumulative_bytes[-1] - consumed_bytes
    if pending:
        yield pa.concat_batches(pending)


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, pool_bytes: int
) -> Iterator[pa.RecordBatch]:
    pending, pending_bytes, last_key = [], 0, None
    for batch in batches:
        keys = batch[key].to_numpy()
        boundaries = [
            0,
            *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(),
            len(keys),
        ]
        for start, stop in zip(boundaries, boundaries[1:], strict=False):
            if pending and keys[start] != last_key and pending_bytes >= pool_bytes:
                combined = pa.concat_batches(pending)
                pending = []
                pending_bytes = 0
                yield combined
            pending.append(batch[start:stop])
            pending_bytes = pending_bytes + pending[-1].nbytes
            last_key = keys[start]
    if pending:
        yield pa.concat_batches(pending)
