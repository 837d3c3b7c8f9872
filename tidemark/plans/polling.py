"""Poll a source that uses opaque offsets, across many connections in parallel.

Reads within a connection are sequential, since each call needs the offset returned by the previous one.
Parallelism is across connections (accounts, repositories or shards), each polled on an executor.
"""

from __future__ import annotations

import itertools
import json
from collections.abc import Callable, Iterable, Iterator
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.joins import lookup
from tidemark.operators.slices import FetchFn, extract_partitioned
from tidemark.plans.spec import TableEntry
from tidemark.plans.sync import open_destination
from tidemark.sinks.destination import Destination
from tidemark.sinks.folder import TableFolder

Offset = dict[str, Any]

# Takes a connection and an offset (initially {}) and returns a batch of records and the next offset.
# An unchanged offset means the reader has caught up. If the returned offset is None, every poll is a full read.
Reader = Callable[[dict[str, Any], Offset], tuple[Iterable[Any], Offset | None]]

_RECORDS, _OFFSETS = "records", "offsets"


class PolledFeed:
    """Stores raw polled records and their end offsets in a single atomic commit."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = TableFolder(spark, path)

    @property
    def position(self) -> int:
        """The end position of the stored records, to pass to `records` as ``after``."""
        return len(self._folder.paths(_RECORDS))

    def records(self, after: int = 0) -> DataFrame:
        """Return records with their connection columns, poll ``sync_no``, ``position`` in the poll and ``payload``."""
        return self._folder.read(_RECORDS, slice(after, None)).drop(
            "offset", "next_offset"
        )

    def poll(self, connections: DataFrame, read: Reader) -> None:
        """Poll each row of ``connections`` from its stored offset until it has caught up."""
        store = self._folder
        key_columns = connections.columns
        stored_offsets = connections.limit(0).selectExpr(
            "*", "string(NULL) AS next_offset"
        )
        if store.paths(_OFFSETS):
            stored_offsets = store.read(_OFFSETS).select(*key_columns, "next_offset")
        start_offsets = lookup(
            connections.distinct(), stored_offsets, key_columns, "left"
        ).withColumnRenamed("next_offset", "offset")
        fetched_df = extract_partitioned(
            start_offsets.selectExpr("*", f"{store.version + 1} AS sync_no"),
            _make_polling_fetch(read, key_columns),
            "position BIGINT, payload STRING, next_offset STRING",
        )
        unpolled_offsets = lookup(stored_offsets, connections, key_columns, "left_anti")
        with store.commit():
            for name in (_RECORDS, _OFFSETS):
                store.declare(name, fetched_df.schema)
            store.drop(_OFFSETS)
            route_expr = f"IF(next_offset IS NULL, '{_RECORDS}', '{_OFFSETS}')"
            store.distribute(
                fetched_df.unionByName(unpolled_offsets, allowMissingColumns=True),
                route_expr,
            )


def sync_by_polling(
    connections: DataFrame,
    entry: TableEntry,
    workspace: str,
    read: Reader,
    read_deletes: Reader | None = None,
) -> Destination:
    """Poll every connection, then load the new records into the entry's destination.

    The entry's table must be a `LineTable` with ``payload`` as its text column and ``sync_no`` and ``position``
    as its lineage columns. Mode ``cdc_with_deletes`` also requires ``read_deletes``, which tracks its own offsets.
    Raw records are persisted before parsing, so retrying a failed load does not fetch them again.
    """
    spark = connections.sparkSession
    table = entry.source
    readers = dict(zip(table.feeds, (read, read_deletes), strict=False))
    if None in readers.values():
        raise ValueError(f"{table.full_name} needs read_deletes in mode {table.mode}")
    destination = open_destination(spark, entry, workspace, progress_by="poll")
    destination.check_settings()

    feeds = {name: PolledFeed(spark, f"{workspace}/landed/{name}") for name in readers}
    for name, feed in feeds.items():
        feed.poll(connections, readers[name])
    new_records = [
        feed.records(after=destination.progress.get(name, 0))
        for name, feed in feeds.items()
    ]
    destination.apply(
        entry.prepare(table.check(*new_records)),
        {name: feed.position for name, feed in feeds.items()},
    )
    return destination


def _make_polling_fetch(read: Reader, key_columns: list[str]) -> FetchFn:
    """Build a fetch function that yields a connection's records, followed by one row with its end offset."""

    def fetch(row: dict[str, Any]) -> Iterator[dict[str, Any]]:
        connection = {name: row[name] for name in key_columns}
        positions = itertools.count(1)
        previous_offset = None
        offset = row["offset"] or "{}"
        while offset != previous_offset:
            records, next_offset = read(connection, json.loads(offset))
            for record in records:
                yield {
                    "position": next(positions),
                    "payload": json.dumps(record, default=str),
                }
            previous_offset = offset
            offset = json.dumps(next_offset, sort_keys=True) if next_offset else offset
        yield {"next_offset": offset}

    return fetch
