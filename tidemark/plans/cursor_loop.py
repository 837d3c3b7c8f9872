"""Incremental sync for a cursor-based feed, with one cursor per connection."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.cursors import (
    LOOKBACK,
    NEXT_CURSOR,
    READ_FROM,
    compute_next_cursors,
    filter_since_cursor,
)
from tidemark.operators.snapshots import count_rows_by_version
from tidemark.sinks.cursors import CursorTable
from tidemark.sinks.destination import KeyedDestination, build_sync_progress


def get_current_bounds(config_df: DataFrame, cursors: CursorTable) -> DataFrame:
    """Return each connection's configuration, with ``read_from`` advanced to its saved cursor."""
    if cursors.last_run is None:
        return config_df
    saved_df = cursors.read().withColumnRenamed(NEXT_CURSOR, READ_FROM)
    # Avoid a join: Spark would estimate its size as the product of both sides, and then shuffle the feed
    # instead of broadcasting this result.
    combined_df = config_df.unionByName(saved_df, allowMissingColumns=True)
    return combined_df.groupBy(cursors.scope).agg(
        *(F.max(name).alias(name) for name in (READ_FROM, LOOKBACK))
    )


def run_all_syncs(
    changes_df: DataFrame,
    sync_col: str,
    config_df: DataFrame,
    destination: KeyedDestination,
    cursors: CursorTable,
    row_counts: Mapping[int, int] | None = None,
) -> None:
    """Call `run_cursor_sync` for each ``sync_col`` value in ascending order. ``changes_df`` holds all landed changes.

    Late-arriving rows for a completed run would have changed its cursors and the input of every later run, so
    they trigger a replay of all runs. Pass ``row_counts`` from a `RowCountIndex` to skip counting rows per run.
    """
    row_counts = row_counts or count_rows_by_version(changes_df, sync_col)
    if (
        destination.progress.keys()
        & build_sync_progress(destination.pending_syncs(row_counts)).keys()
    ):
        destination.check_still_landed(row_counts)
        cursors.reset()
        destination.reset()
    for run_no, row_count in row_counts.items():
        available_df = changes_df.filter(changes_df[sync_col] == run_no)
        run_cursor_sync(
            available_df,
            run_no,
            config_df,
            destination,
            cursors,
            build_sync_progress({run_no: row_count}),
        )


def run_cursor_sync(
    available_df: DataFrame,
    run_no: int,
    config_df: DataFrame,
    destination: KeyedDestination,
    cursors: CursorTable,
    progress: Mapping[str, int] | None = None,
) -> None:
    """Execute run ``run_no``: read from each cursor, merge the new rows, and advance the cursors.

    ``available_df`` holds the source rows available to this run. ``config_df`` has the initial
    ``read_from`` and the ``lookback_seconds`` of each connection. Cursors are saved only after the rows
    are written. Retrying a run that failed between those steps skips the merge, and retrying a
    completed run is a no-op.
    """
    if cursors.last_run is not None and cursors.last_run >= run_no:
        return
    bounds_df = get_current_bounds(config_df, cursors)
    sequence_by = destination.rules.sequence_by
    incremental_df = filter_since_cursor(
        available_df, bounds_df, cursors.scope, sequence_by
    ).drop(READ_FROM)
    destination.apply(incremental_df, progress or {"run": run_no})
    cursors.save(
        compute_next_cursors(incremental_df, bounds_df, cursors.scope, sequence_by),
        run_no,
    )
