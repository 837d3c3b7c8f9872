"""Sync a table from a custom offset-based connector.

Only offsets pass through the driver. Each call returns a DataFrame, so records are fetched, cast and merged
on the cluster regardless of volume. For a large number of connections that each yield plain Python records,
see `tidemark.plans.polling`.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from contextlib import nullcontext
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from tidemark.plans.polling import Offset
from tidemark.plans.spec import TableEntry
from tidemark.plans.sync import open_destination
from tidemark.runtime import run_in_parallel
from tidemark.sinks.destination import Destination
from tidemark.sources.lines import LineTable
from tidemark.sources.table import Mode

# Takes a start offset (any JSON mapping, initially {}) and returns the next records and their end offset.
# An unchanged offset means the reader has caught up. None means it has no offsets and returned all its data.
OffsetReader = Callable[[Offset], tuple[DataFrame, Offset | None]]

# Lineage fields that identify the reader call that returned a row. Offsets are JSON-encoded.
CALL_COLUMNS = ("call_no", "start_offset", "end_offset")
_EMPTY_OFFSET = "{}"


@dataclass(frozen=True)
class Connector:
    """A source table definition and its readers.

    table: defines the fields, keys, cursor and mode. Readers return its ``text`` and ``origin`` columns. If
        they omit ``sync_no``, it defaults to the poll number.
    read_deletes: the reader for deletes in ``cdc_with_deletes`` mode. Its offsets are tracked separately.
    """

    table: LineTable
    read: OffsetReader
    read_deletes: OffsetReader | None = None


def sync_connector(
    spark: SparkSession, connector: Connector, workspace: str, **entry_options
) -> Destination:
    """Poll each feed from its saved offset until it has caught up. ``entry_options`` are `TableEntry` fields.

    Each call's records and end offset are committed atomically, so an interrupted run repeats at most one call
    and writes no duplicates. A snapshot is reread in full on every poll and becomes visible only once complete.
    """
    base_table = connector.table
    lineage_cols = {
        "origin": base_table.origin,
        "delete_origin": base_table.delete_origin or base_table.origin,
    }
    entry = TableEntry(
        replace(
            base_table,
            **{name: [*cols, *CALL_COLUMNS] for name, cols in lineage_cols.items()},
        ),
        **entry_options,
    )
    table = entry.source
    readers = dict(
        zip(table.feeds, (connector.read, connector.read_deletes), strict=False)
    )
    if None in readers.values():
        raise ValueError(f"{table.full_name} needs read_deletes in mode {table.mode}")
    destination = open_destination(spark, entry, workspace, progress_by="offset")
    destination.check_settings()

    folder = destination.folder
    is_snapshot = table.mode is Mode.SNAPSHOT
    saved_offsets = {} if is_snapshot else folder.notes.get("offsets", {})
    poll_no = folder.notes.get("polls", 0) + 1
    states = {
        name: _ReaderState(reader, poll_no, *saved_offsets.get(name, ()))
        for name, reader in readers.items()
    }
    with folder.commit() if is_snapshot else nullcontext(), destination.catching_up():
        while (
            any(run_in_parallel(spark, _ReaderState.call, states.values()))
            or not destination.is_loaded
        ):
            with folder.commit():
                destination.apply(
                    entry.prepare(
                        table.check(*(state.records for state in states.values()))
                    )
                )
                folder.notes["offsets"] = {
                    name: [state.calls, state.offset] for name, state in states.items()
                }
                folder.notes["polls"] = poll_no
    return destination


class _ReaderState:
    """A reader's state during a poll: the count of ``calls`` with new data, its ``offset`` and latest ``records``."""

    def __init__(
        self,
        reader: OffsetReader,
        poll_no: int,
        calls: int = 0,
        offset: str = _EMPTY_OFFSET,
    ):
        self._read = reader
        self._poll = poll_no
        self._is_done = False
        self.calls, self.offset = calls, offset

    def call(self) -> bool:
        """Fetch the next batch into ``records``. If the feed has caught up, leave it empty and return False."""
        if self._is_done:
            self.records = self.records.limit(0)
            return False
        start_offset = self.offset
        batch_df, end_offset = self._read(json.loads(start_offset))
        self.offset = (
            json.dumps(end_offset, sort_keys=True) if end_offset else start_offset
        )
        self._is_done = self.offset == start_offset
        # Records returned with an unchanged offset will be redelivered, so writing them now would create duplicates.
        has_new_data = not self._is_done or (not end_offset and not batch_df.isEmpty())
        self.calls += has_new_data
        lineage = dict(
            zip(CALL_COLUMNS, (self.calls, start_offset, self.offset), strict=True)
        )
        if "sync_no" not in batch_df.columns:
            lineage["sync_no"] = self._poll
        self.records = (batch_df if has_new_data else batch_df.limit(0)).withColumns(
            {n: lit(v) for n, v in lineage.items()}
        )
        return has_new_data


def make_timestamp_reader(
    df: DataFrame, timestamp_col: str, span_seconds: int
) -> OffsetReader:
    """Create a reader for a table whose rows are appended in timestamp order, such as a database change log.

    Each call returns the pending rows less than ``span_seconds`` after the earliest one. The offset is the latest
    timestamp returned, as ``micros`` since the epoch. Both bounds are pushed down to the table scan.
    """

    def read(offset: Offset) -> tuple[DataFrame, Offset]:
        pending_df = (
            df.filter(col(timestamp_col) > timestamp_micros(lit(offset["micros"])))
            if offset
            else df
        )
        (min_micros,) = pending_df.select(unix_micros(F.min(timestamp_col))).first()
        if min_micros is None:
            return pending_df.limit(0), offset
        window_df = pending_df.filter(
            col(timestamp_col)
            < timestamp_micros(lit(min_micros + span_seconds * 1_000_000))
        )
        (max_micros,) = window_df.select(unix_micros(F.max(timestamp_col))).first()
        return pending_df.filter(
            col(timestamp_col) <= timestamp_micros(lit(max_micros))
        ), {"micros": max_micros}

    return read
