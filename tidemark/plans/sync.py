"""Incrementally load landed data into a set of destinations."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.sql import literal
from tidemark.plans.backlog import Backlog
from tidemark.plans.spec import TableEntry, entries_from_spec
from tidemark.runtime import run_in_parallel
from tidemark.sinks.appends import AppendTable, ChildTable
from tidemark.sinks.catalog import CatalogIdentifier
from tidemark.sinks.changes import Scd2Table, Scd1Table
from tidemark.sinks.destination import WAITING, Destination
from tidemark.sinks.snapshots import PagedSnapshotScd2Table, PagedSnapshotScd1Table
from tidemark.sources.catalog import SourceCatalog
from tidemark.sources.landing import Landing
from tidemark.sources.metrics import (
    QUERY_KEY_COLUMNS,
    RESULTS,
    DataPointTable,
    find_unmatched_results,
)
from tidemark.sources.pages import LinkedTable
from tidemark.sources.table import Mode, SourceTable
from tidemark.streaming.feed import DEFAULT_FEED_NAME, catch_up, empty_like
from tidemark.streaming.row_ranges import apply_landed_batches, process_landed_batches


def sync_spec(
    landing: Landing,
    spec: Mapping[str, Any],
    workspace: str,
    declared: Iterable[SourceTable] = (),
    full_refresh: Collection[str] = (),
    publish: bool = False,
) -> dict[str, Destination]:
    """Run `sync_tables` from a specification mapping. ``declared`` adds custom source tables to the catalog."""
    entries = entries_from_spec(spec, SourceCatalog(landing, declared))
    return sync_tables(landing, entries, workspace, full_refresh, publish)


def sync_tables(
    landing: Landing,
    entries: Iterable[TableEntry | SourceTable],
    workspace: str,
    full_refresh: Collection[str] = (),
    publish: bool = False,
) -> dict[str, Destination]:
    """Load each entry's new data into its destination under ``workspace`` and return the destinations by name.

    All entries are validated before anything is written. Tables then load in parallel with independent
    checkpoints, so a failed table does not block the others and resumes on the next run. A run without new
    input is a no-op. Destinations named in ``full_refresh`` are rebuilt from scratch. With ``publish``,
    each destination can be queried by name through the Spark catalog; see `CatalogIdentifier`.
    """
    entries = [
        entry if isinstance(entry, TableEntry) else TableEntry(entry)
        for entry in entries
    ]
    destinations = open_destinations(landing, entries, workspace, full_refresh, publish)
    run_in_parallel(
        landing.spark,
        lambda entry: load(landing, entry, destinations[entry.name]),
        entries,
    )
    return destinations


def open_destinations(
    landing: Landing,
    entries: Sequence[TableEntry],
    workspace: str,
    full_refresh: Collection[str] = (),
    publish: bool = False,
    **settings: str,
) -> dict[str, Destination]:
    """Validate all entries first, then prepare their destinations for loading."""
    names = [entry.name for entry in entries]
    if duplicate_names := sorted(
        name for name, count in Counter(names).items() if count > 1
    ):
        raise ValueError(f"several entries write to {duplicate_names}")
    if unknown_names := sorted(set(full_refresh) - set(names)):
        raise ValueError(f"cannot refresh {unknown_names}: no entry writes there")

    def validate_and_open(entry: TableEntry) -> Destination:
        entry.source.check_fields(landing)
        destination = open_destination(landing.spark, entry, workspace, **settings)
        if entry.name not in full_refresh:
            destination.check_settings()
        return destination

    destinations = dict(
        zip(
            names,
            run_in_parallel(landing.spark, validate_and_open, entries),
            strict=True,
        )
    )
    for identifier in [
        CatalogIdentifier(destinations[entry.name], entry.name_parts)
        for entry in entries
        if publish
    ]:
        identifier.follow()
    for name in full_refresh:
        destinations[name].reset()
    return destinations


def load(
    landing: Landing,
    entry: TableEntry,
    destination: Destination,
    feed: str = DEFAULT_FEED_NAME,
) -> None:
    """Stream unprocessed landed rows into the destination, checkpointing under the name ``feed``.

    Each batch is parsed and committed separately, so a failure reprocesses at most one batch. If there is no
    new data, newly declared fields are still added to the destination schema.
    """
    table = entry.source
    initial_version = destination.folder.version
    if entry.batch_records:
        Backlog(entry, destination).catch_up(landing, feed)
    elif Backlog.is_pending(destination):
        raise ValueError(
            f"{entry.name} has batches left to store; keep its per_page option until they are done"
        )
    elif isinstance(table, DataPointTable):
        _load_points(landing, entry, destination, feed)
    else:
        with destination.catching_up():
            _load_rows(landing, entry, destination, feed)
    if destination.folder.version == initial_version:
        evolve_schema(landing, entry, destination)


def evolve_schema(
    landing: Landing, entry: TableEntry, destination: Destination
) -> None:
    """Add any missing declared fields to the destination schema without reading source rows."""
    source_df = entry.prepare(entry.source.checked(landing))
    if not destination.holds(source_df.schema):
        destination.apply(empty_like(source_df))


def build_sync_report(
    entries: Iterable[TableEntry], destinations: Mapping[str, Destination]
) -> DataFrame:
    """Return one row per entry with its ``destination``, effective ``mode`` and ``scd_type``, and ``stored_rows``."""

    def summarize_entry(entry: TableEntry) -> DataFrame:
        mode = entry.source.mode
        scd_type = None if mode is Mode.APPEND else 2 if entry.keeps_history else 1
        df = destinations[entry.name].read()
        return df.selectExpr(
            f"{literal(entry.name_parts[-1])} AS destination",
            f"{literal(mode)} AS mode",
            f"int({literal(scd_type)}) AS scd_type",
            "count(*) AS stored_rows",
        )

    return reduce(DataFrame.union, map(summarize_entry, entries))


def open_destination(
    spark: SparkSession, entry: TableEntry, workspace: str, **settings: str
) -> Destination:
    """Open an entry's destination, selecting the implementation by mode and SCD type."""
    table = entry.source
    path = f"{workspace}/tables/{entry.name}"
    settings |= {
        "source": table.full_name,
        "mode": table.mode,
        "scope": dict(entry.scope),
    }
    options = {"strict": entry.strict, "settings": settings}
    if table.mode is Mode.APPEND:
        if isinstance(table, LinkedTable):
            return ChildTable(spark, path, table.link, **options)
        return AppendTable(spark, path, **options)
    if table.mode is Mode.SNAPSHOT:
        if entry.keeps_history:
            return PagedSnapshotScd2Table(spark, path, table.rules, table, **options)
        return PagedSnapshotScd1Table(
            spark,
            path,
            table.rules,
            table,
            max_deleted_share=entry.max_deleted_share,
            **options,
        )
    options["range_bytes"] = entry.range_bytes
    if entry.keeps_history:
        return Scd2Table(
            spark, path, table.rules, merge_each_batch=entry.merge_each_batch, **options
        )
    return Scd1Table(spark, path, table.rules, **options)


def _load_rows(
    landing: Landing, entry: TableEntry, destination: Destination, feed: str
) -> None:
    table = entry.source
    if table.landed_feeds:
        apply_landed_batches(
            landing,
            table.landed_feeds,
            destination,
            lambda batch: entry.prepare(table.checked(batch)),
            feed,
        )
    else:
        catch_up(
            entry.prepare(table.checked(landing, streaming=True)), destination, feed
        )


def _load_points(
    landing: Landing, entry: TableEntry, destination: Destination, feed: str
) -> None:
    """Load metric data points, buffering unmatched results in the destination until a batch finds their series."""
    table, store = entry.source, destination.folder

    def process_batch(batch: Landing, progress: Mapping[str, int]) -> None:
        new_results = batch.read(RESULTS)
        queries = table.queries(landing)
        with store.commit():
            released_results = destination.release(queries.select(QUERY_KEY_COLUMNS))
            store.append(WAITING, find_unmatched_results(new_results, queries))
            results = (
                new_results
                if released_results is None
                else new_results.unionByName(released_results)
            )
            destination.apply(entry.prepare(table.check(results, queries)), progress)

    process_landed_batches(
        landing, table.landed_feeds, destination, process_batch, feed
    )
