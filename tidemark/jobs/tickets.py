"""Batch and streaming jobs over the typed ticket feed: latest state (SCD1), history (SCD2) and reports."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.faults import missing
from tidemark.jobs.common import make_batched_landing, sync_single_table
from tidemark.operators.changes import (
    INTERVAL,
    IS_DELETE,
    ChangeRules,
    compute_field_changes,
    history,
    latest_state,
    union_feeds,
)
from tidemark.operators.conform import add_validation_errors
from tidemark.operators.over_time import (
    count_daily_live_keys,
    get_state_as_of,
    compute_time_in_state,
)
from tidemark.plans.spec import ScdType, TableEntry
from tidemark.plans.sync import sync_tables
from tidemark.runtime import new_scratch_path
from tidemark.sinks.appends import AppendTable, DeduplicatedTable
from tidemark.sinks.census import RowCountIndex
from tidemark.sinks.changes import AuditedScd1Table
from tidemark.sinks.destination import REJECTED
from tidemark.sinks.folder import TableFolder
from tidemark.sources.helpdesk import TICKET_FEED
from tidemark.sources.landing import Landing
from tidemark.sources.table import Mode
from tidemark.streaming.keyed_state import append_deduplicated
from tidemark.streaming.row_ranges import apply_landed_batches

CHANGES = TICKET_FEED.name
DELETES = TICKET_FEED.deletes
RULES = ChangeRules(
    TICKET_FEED.keys,
    TICKET_FEED.cursor,
    TICKET_FEED.tie_breakers,
    TICKET_FEED.uncompared,
)

PAYLOAD_COLUMNS = (
    "subdomain",
    "organization_id",
    "assignee_id",
    "status",
    "priority",
    "subject",
    "tags",
    "via",
)
_LATEST_COLUMNS = ("ticket_id", "updated_at", "delivery_id", *PAYLOAD_COLUMNS)
_HISTORY_COLUMNS = ("ticket_id", *INTERVAL, *PAYLOAD_COLUMNS)


def cdc_latest_state(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    rules: ChangeRules = RULES,
) -> DataFrame:
    """Return the latest row for each ticket, regardless of the order in which its changes arrived."""
    changes = _quarantine_null_keys(
        Landing(spark, data_dir).read(CHANGES), rules, workspace
    )
    return latest_state(changes, rules).selectExpr(*_LATEST_COLUMNS)


def cdc_latest_with_deletes(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    rules: ChangeRules = RULES,
) -> DataFrame:
    """Return the latest row for each ticket, excluding tickets whose latest change is a delete."""
    changes = _quarantine_null_keys(
        _read_changes_and_deletes(Landing(spark, data_dir)), rules, workspace
    )
    return latest_state(changes, rules).selectExpr(*_LATEST_COLUMNS)


def cdc_history(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    rules: ChangeRules = RULES,
) -> DataFrame:
    """Return every version of each ticket with its validity interval."""
    changes = _quarantine_null_keys(
        Landing(spark, data_dir).read(CHANGES), rules, workspace
    )
    return history(changes, rules).selectExpr(*_HISTORY_COLUMNS)


def cdc_history_with_deletes(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    rules: ChangeRules = RULES,
) -> DataFrame:
    """Return ticket history in which a delete closes the current version and a later upsert opens a new one."""
    changes = _quarantine_null_keys(
        _read_changes_and_deletes(Landing(spark, data_dir)), rules, workspace
    )
    return history(changes, rules).selectExpr(*_HISTORY_COLUMNS)


def cdc_merge_by_sync(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Merge the syncs into a stored table in order, and return the merge metrics for each sync."""
    landing = Landing(spark, data_dir)
    workspace = workspace or new_scratch_path(spark)
    feeds = {name: landing.read(name) for name in (CHANGES, DELETES)}
    row_counts = Counter()
    for name, feed_df in feeds.items():
        row_counts.update(
            RowCountIndex(
                feed_df, "sync_no", f"{workspace}/census/tickets_by_sync/{name}"
            ).sizes()
        )
    tickets_table = AuditedScd1Table(
        spark, f"{workspace}/tables/tickets_by_sync", RULES
    )
    tickets_table.merge_syncs(
        union_feeds(*feeds.values()), "sync_no", dict(sorted(row_counts.items()))
    )
    return tickets_table.merges().selectExpr(
        "int(sync) AS sync_no", "inserted", "updated", "deleted", "live_rows"
    )


def full_refresh_table(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Load the tickets sequenced by source time, then switch to landing time with a full refresh."""
    landing = Landing(spark, data_dir)
    workspace = workspace or new_scratch_path(spark)
    source_time_entry = TableEntry(
        replace(TICKET_FEED, mode=Mode.CDC), destination_table="refreshed_tickets"
    )
    for entry in (
        source_time_entry,
        replace(source_time_entry, sequence_by="landed_at"),
    ):
        tickets_table = sync_tables(
            landing, [entry], workspace, full_refresh=[entry.name]
        )[entry.name]
    return tickets_table.read().selectExpr(
        "ticket_id", "delivery_id", "landed_at", "updated_at", *PAYLOAD_COLUMNS
    )


def stream_latest_state(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Incrementally maintain the latest state of each ticket from the upsert and delete streams."""
    landing, workspace = make_batched_landing(spark, data_dir, workspace)
    return (
        sync_single_table(landing, TICKET_FEED, workspace)
        .read()
        .selectExpr(*_LATEST_COLUMNS)
    )


def stream_history(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Maintain ticket history from both streams; a late-arriving change splits the interval it falls into."""
    landing, workspace = make_batched_landing(spark, data_dir, workspace)
    return (
        sync_single_table(landing, TICKET_FEED, workspace, scd_type=ScdType.HISTORY)
        .read()
        .selectExpr(*_HISTORY_COLUMNS)
    )


def stream_append_only(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Append every row of the upsert feed to a raw log exactly once, including duplicates and null keys."""
    landing, workspace = make_batched_landing(spark, data_dir, workspace)
    return sync_single_table(
        landing, TICKET_FEED, workspace, scd_type=ScdType.APPEND_ONLY
    ).read()


def stream_change_log(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Append the upsert stream and the narrower delete stream to one table, flagged by ``is_delete``."""
    landing, workspace = make_batched_landing(spark, data_dir, workspace)
    change_log = AppendTable(spark, f"{workspace}/tables/ticket_change_log")
    apply_landed_batches(
        landing, [CHANGES, DELETES], change_log, _read_changes_and_deletes
    )
    return change_log.read().selectExpr(
        IS_DELETE,
        "ticket_id",
        "updated_at",
        "subdomain",
        "landed_at",
        "delivery_id",
        "status",
        "assignee_id",
        "tags",
    )


def stream_dedupe_overlap(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Deduplicate and append changes, regardless of how often or how late overlapping reads redeliver them."""
    landing, workspace = make_batched_landing(spark, data_dir, workspace)
    changes_table = DeduplicatedTable(
        spark, f"{workspace}/tables/distinct_ticket_changes", RULES
    )
    apply_landed_batches(
        landing, [CHANGES], changes_table, lambda batch: batch.read(CHANGES)
    )
    return changes_table.read().selectExpr("ticket_id", "updated_at", *PAYLOAD_COLUMNS)


def stream_first_deliveries(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Return the same rows as `stream_dedupe_overlap`, deduplicating in Spark's state store instead of the table."""
    landing, workspace = make_batched_landing(spark, data_dir, workspace)
    changes_table = append_deduplicated(
        landing.stream(CHANGES), RULES, f"{workspace}/tables/first_ticket_deliveries"
    )
    return changes_table.read().selectExpr("ticket_id", "updated_at", *PAYLOAD_COLUMNS)


def deleted_ticket_histories(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Return the stored history of every ticket that was ever deleted, for an erasure request.

    The full history is updated in a single merge, then only the key ranges of those tickets are read.
    """
    landing = Landing(spark, data_dir)
    history_table = sync_single_table(
        landing,
        TICKET_FEED,
        workspace,
        scd_type=ScdType.HISTORY,
        merge_each_batch=False,
    )
    return history_table.read_keys(landing.read(DELETES)).selectExpr(*_HISTORY_COLUMNS)


def tickets_as_of(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2025, 3, 16, tzinfo=UTC),
) -> DataFrame:
    """Return a point-in-time snapshot of the tickets; ``known_then`` is false for versions that landed later."""
    changes = _read_change_columns(
        Landing(spark, data_dir), "status", "priority", "assignee_id", "landed_at"
    )
    return get_state_as_of(changes, RULES, as_of, "landed_at").drop(
        "delivery_id", "landed_at"
    )


def ticket_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new value of every change to a ticket's main fields, derived from its after-images."""
    fields = ["status", "priority", "subject", "assignee_id", "organization_id"]
    return compute_field_changes(
        _read_change_columns(Landing(spark, data_dir), *fields), RULES, fields
    )


def ticket_daily_backlog(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 3, 1),
    days: int = 30,
) -> DataFrame:
    """Count the live tickets per connection and status at the end of each UTC day."""
    group_columns = ["subdomain", "status"]
    counts = count_daily_live_keys(
        _read_change_columns(Landing(spark, data_dir), *group_columns),
        RULES,
        group_columns,
        first_day,
        days,
    )
    return counts.withColumnRenamed("live", "tickets")


def ticket_time_in_status(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2025, 3, 31, tzinfo=UTC),
) -> DataFrame:
    """Compute the total duration in microseconds and the interval count per ticket and status before the cutoff."""
    return compute_time_in_state(
        _read_change_columns(Landing(spark, data_dir), "status"),
        RULES,
        "status",
        cutoff,
    )


def _read_change_columns(landing: Landing, *columns: str) -> DataFrame:
    """Read both feeds, selecting only the key, the ordering columns, the delete flag and ``columns``."""
    return _read_changes_and_deletes(landing).selectExpr(
        "ticket_id", "updated_at", "delivery_id", IS_DELETE, *columns
    )


def _read_changes_and_deletes(landing: Landing) -> DataFrame:
    return union_feeds(landing.read(CHANGES), landing.read(DELETES))


def _quarantine_null_keys(
    changes: DataFrame, rules: ChangeRules, workspace: str | None
) -> DataFrame:
    """Write rows with a null key to the workspace's quarantine and return the remaining rows."""
    spark = changes.sparkSession
    quarantine = TableFolder(
        spark, f"{workspace or new_scratch_path(spark)}/quarantine/{CHANGES}"
    )
    with quarantine.commit():
        quarantine.replace(
            REJECTED,
            add_validation_errors(
                changes.filter(f"NOT {rules.has_key}"), missing(rules.keys)
            ),
        )
    return changes.filter(rules.has_key)
