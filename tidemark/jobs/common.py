"""Helpers shared across jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.sql import field_path, literal
from tidemark.plans.spec import ScdType, TableEntry
from tidemark.plans.sync import sync_tables
from tidemark.runtime import new_scratch_path
from tidemark.sinks.destination import Destination
from tidemark.sources.landing import Landing
from tidemark.sources.table import SourceTable

_SCD_TABLE_SUFFIXES = {
    ScdType.LATEST: "",
    ScdType.HISTORY: "_history",
    ScdType.APPEND_ONLY: "_log",
}


def named_entry(
    table: SourceTable, scd_type: ScdType = ScdType.LATEST, **choices
) -> TableEntry:
    """Build an entry whose destination is named by service, table and SCD type, so jobs can share a workspace."""
    choices.setdefault(
        "destination_table",
        f"{table.service}_{table.name}{_SCD_TABLE_SUFFIXES[scd_type]}",
    )
    return TableEntry(table, scd_type=scd_type, **choices)


def sync_entries(
    landing: Landing, entries: Iterable[TableEntry], workspace: str | None
) -> list[Destination]:
    """Sync the entries and return their destinations in the same order."""
    return list(
        sync_tables(
            landing, entries, workspace or new_scratch_path(landing.spark)
        ).values()
    )


def sync_single_table(
    landing: Landing, table: SourceTable, workspace: str | None, **choices
) -> Destination:
    """Sync one table and return its destination. ``choices`` are passed to `TableEntry` as keyword arguments."""
    return sync_entries(landing, [named_entry(table, **choices)], workspace)[0]


def sync_and_union(
    landing: Landing,
    tables: Sequence[SourceTable],
    workspace: str | None,
    get_columns: Callable[[SourceTable], Iterable[str]],
) -> DataFrame:
    """Sync the tables and return the union of their rows, with ``source_table`` and the selected columns."""
    destinations = sync_entries(landing, map(named_entry, tables), workspace)
    return union_all(
        destination.read().selectExpr(
            f"{literal(table.name)} AS source_table", *get_columns(table)
        )
        for table, destination in zip(tables, destinations, strict=True)
    )


def make_batched_landing(
    spark: SparkSession, data_dir: str, workspace: str | None
) -> tuple[Landing, str]:
    """Return a landing that streams tables in at least three micro-batches, and a workspace subdirectory for it."""
    return (
        Landing(spark, data_dir, min_batches=3),
        f"{workspace or new_scratch_path(spark)}/batched",
    )


def record_key(table: SourceTable) -> str:
    """Return a SQL expression that concatenates a row's key values into a slash-separated string."""
    return f"concat_ws('/', {', '.join(f'string({field_path(key)})' for key in table.keys)}) AS record_key"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, dfs)


def reference_sql(job_name: str) -> str:
    """Load the DuckDB query that computes a job's expected result from the landed tables."""
    return (resources.files(__package__) / "sql" / f"{job_name}.sql").read_text(
        encoding="utf-8"
    )
