"""Split backfill ranges into independent slices and fetch them in parallel on the executors."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tidemark.functions.sql import quoted
from tidemark.functions.times import (
    SECONDS_PER_DAY,
    micros_between,
    period_start,
    add_seconds,
)
from tidemark.runtime import materialize

FetchFn = Callable[[dict[str, Any]], Iterable[dict[str, Any] | pa.RecordBatch]]

MAX_RECORDS_PER_CALL = 200_000

_RECORDS_PER_BATCH = 2_000


def split_into_day_slices(
    df: DataFrame, start: str, end: str, days: int = 7
) -> DataFrame:
    """Split the UTC dates from ``start`` through ``end`` into inclusive slices, truncating the last one.

    ``start`` and ``end`` are timestamp expressions. ``slice_start`` and ``slice_end`` are midnight at the
    start of a slice's first and last date. If ``start`` is after ``end``, only the end date is returned.
    """
    last_day = period_start(end, SECONDS_PER_DAY)
    first_day = f"least({period_start(start, SECONDS_PER_DAY)}, {last_day})"
    slices_df = split_into_time_slices(
        df, first_day, add_seconds(last_day, SECONDS_PER_DAY), days * SECONDS_PER_DAY
    )
    return slices_df.selectExpr(
        "* EXCEPT (slice_end)",
        f"{add_seconds('slice_end', -SECONDS_PER_DAY)} AS slice_end",
    )


def split_into_time_slices(
    df: DataFrame, start: str, end: str, seconds: int = 3600
) -> DataFrame:
    """Split exactly ``start`` to ``end`` into contiguous, non-empty, half-open slices, truncating the last one.

    Adds ``slice_no`` (1-based), ``slice_start`` and ``slice_end``.
    """
    num_slices = (
        f"int(({micros_between(start, end)} - 1) div {seconds * 1_000_000} + 1)"
    )
    return (
        df.where(f"{start} < {end}")
        .selectExpr("*", f"explode(sequence(1, {num_slices})) AS slice_no")
        .selectExpr(
            "*",
            f"{add_seconds(start, f'(slice_no - 1) * {seconds}L')} AS slice_start",
            f"least({add_seconds(start, f'slice_no * {seconds}L')}, {end}) AS slice_end",
        )
    )


def extract_partitioned(
    slices_df: DataFrame,
    fetch: FetchFn,
    schema_ddl: str,
    shards: int = 1,
    tasks: int | None = None,
) -> DataFrame:
    """Call ``fetch`` on the executors for every row of ``slices_df`` and return the records as a DataFrame.

    ``fetch`` receives the slice (a time range or a parent id) as a dict and yields dicts or Arrow batches
    matching ``schema_ddl``. The slice's columns are added to each record. Records are streamed in small
    batches, so a slice may be far larger than memory. An exception fails the task, and eventually the
    job: a slice is retried but never skipped.

    shards: the number of calls per slice, for a source that can serve a slice in disjoint parts, so that a
        large slice is not left to a single task. The dict includes the ``shard`` index and the ``shards`` count.
    tasks: the maximum number of concurrent calls to the source; defaults to one per core.
    """
    record_type = StructType.fromDDL(schema_ddl)
    schema = StructType([*slices_df.schema, *record_type])
    slice_cols = slices_df.columns
    record_schema = to_arrow_schema(record_type)
    arrow_schema = to_arrow_schema(schema)

    def to_record_batches(
        items: Iterable[dict[str, Any] | pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for is_batch, group in itertools.groupby(
            items, lambda item: isinstance(item, pa.RecordBatch)
        ):
            for chunk in (
                group if is_batch else itertools.batched(group, _RECORDS_PER_BATCH)
            ):
                yield (
                    chunk.select(record_schema.names)
                    if is_batch
                    else pa.RecordBatch.from_pylist(chunk, record_schema)
                )

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, request in enumerate(batch.to_pylist()):
                for records in to_record_batches(fetch({**request, "shards": shards})):
                    slice_arrays = [
                        pa.repeat(batch[name][row_index], len(records))
                        for name in slice_cols
                    ]
                    yield pa.record_batch(
                        [*slice_arrays, *records.columns], schema=arrow_schema
                    )

    requests_df = slices_df.selectExpr(
        "*", f"explode(sequence(0, {shards - 1})) AS shard"
    )
    return requests_df.repartition(
        tasks or slices_df.sparkSession.sparkContext.defaultParallelism
    ).mapInArrow(fetch_partition, schema)


def extract_with_bisection(
    slices_df: DataFrame,
    fetch: FetchFn,
    schema_ddl: str,
    max_records: int = MAX_RECORDS_PER_CALL,
    shards: int = 1,
) -> DataFrame:
    """Run `extract_partitioned` on half-open time slices of unknown size; ``fetch`` only needs to filter by time.

    A call that yields more than ``max_records`` is aborted, and both halves of its time range are fetched instead, by
    any task, until all are within the limit. So a task buffers at most that many records, and each split discards as
    many. Splits fall on whole seconds from the start, and a one-second range is fetched in full regardless of size.
    Records keep the originally requested ``slice_start`` and ``slice_end``.
    """

    def fetch_with_limit(
        request: dict[str, Any],
    ) -> Iterator[dict[str, Any] | pa.RecordBatch]:
        overrides = {
            "slice_start": request["_from"],
            "slice_end": request["_to"],
            "shard": request["_shard"],
            "shards": shards,
        }
        items = iter(fetch(request | overrides))
        buffer = []
        record_count = 0
        for item in items if request["_middle"] else ():
            buffer.append(item)
            record_count += len(item) if isinstance(item, pa.RecordBatch) else 1
            if record_count > max_records:
                yield {"_heavy": True}
                return
        for item in itertools.chain(buffer, items):
            is_batch = isinstance(item, pa.RecordBatch)
            yield (
                item.append_column("_heavy", pa.nulls(len(item), pa.bool_()))
                if is_batch
                else item
            )

    slice_cols = list(map(quoted, slices_df.columns))
    result_dfs = []
    midpoint_expr = add_seconds(
        "_from", f"nullif({micros_between('_from', '_to')} DIV 2000000, 0)"
    )
    pending_df = slices_df.selectExpr(
        "*", f"explode(sequence(0, {shards - 1})) AS _shard"
    )
    pending_df = pending_df.selectExpr("*", "slice_start AS _from", "slice_end AS _to")
    while not result_dfs or not pending_df.isEmpty():
        requests_df = pending_df.selectExpr("*", f"{midpoint_expr} AS _middle")
        fetched_df = materialize(
            extract_partitioned(
                requests_df, fetch_with_limit, f"{schema_ddl}, _heavy BOOLEAN"
            )
        )
        result_dfs.append(
            fetched_df.where("_heavy IS NULL").drop(
                "_shard", "_from", "_to", "_middle", "_heavy"
            )
        )
        bisect_expr = "stack(2, _from, _middle, _middle, _to) AS (_from, _to)"
        pending_df = fetched_df.where("_heavy").selectExpr(
            *slice_cols, "_shard", bisect_expr
        )
    return reduce(DataFrame.union, result_dfs)
