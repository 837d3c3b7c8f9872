"""Jobs that plan incremental reads: cursors, batches and backfill slices."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tidemark.functions.sql import literal
from tidemark.functions.times import SECONDS_PER_DAY
from tidemark.jobs.metrics import SAMPLES_TABLE
from tidemark.jobs.tickets import CHANGES, RULES
from tidemark.operators.changes import IS_DELETE
from tidemark.operators.cursors import (
    NEXT_CURSOR,
    READ_FROM,
    paginate_backlog,
    count_lookback_misses,
    get_next_batch,
    compute_next_cursors,
    with_next_start_dates,
    push_down_cursor_filter,
    filter_recent_days,
    filter_recent_span,
    filter_since_cursor,
)
from tidemark.operators.slices import split_into_day_slices, split_into_time_slices
from tidemark.plans.cursor_loop import run_all_syncs
from tidemark.plans.resume import compute_request_cursors
from tidemark.runtime import materialize, new_scratch_path
from tidemark.sinks.census import RowCountIndex
from tidemark.sinks.changes import Scd1Table
from tidemark.sinks.cursors import CursorTable
from tidemark.sources.catalog import SourceCatalog
from tidemark.sources.landing import Landing
from tidemark.sources.table import LINEAGE
from tidemark.sources.usage import EVENTS

# Initial load windows for daily exports and for metrics.
EVENT_HORIZON = timedelta(days=10)
METRIC_HORIZON = timedelta(minutes=60)

# Jobs take the current time as an argument so that reruns are deterministic.
AS_OF = datetime(2025, 3, 30, 23, 30, tzinfo=UTC)

_CURSOR_ORDER = ("updated_at", "ticket_id", "delivery_id")


def sync_by_cursor(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Run each sync in order: read from each connection's cursor, merge, and advance the cursor.

    Late-arriving changes older than their connection's cursor are never read; `lookback_miss_report` counts them.
    """
    landing = Landing(spark, data_dir)
    workspace = workspace or new_scratch_path(spark)
    target = Scd1Table(spark, f"{workspace}/tables/polled_tickets", RULES)
    changes_df = landing.read(CHANGES)
    cursor_table = CursorTable(
        spark, f"{workspace}/cursors/polled_tickets", "subdomain"
    )
    row_counts = RowCountIndex(
        changes_df, "sync_no", f"{workspace}/census/polled_tickets"
    ).sizes()
    run_all_syncs(
        changes_df,
        "sync_no",
        _read_configured_bounds(landing),
        target,
        cursor_table,
        row_counts,
    )
    tickets_df = target.read() if target.is_loaded else changes_df
    return tickets_df.selectExpr(
        "ticket_id",
        "updated_at",
        "delivery_id",
        "sync_no",
        "subdomain",
        "status",
        "assignee_id",
    )


def changes_since_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each connection's changes since its stored cursor or configured start, or all if it has neither."""
    landing = Landing(spark, data_dir)
    cursor_args = _read_configured_bounds(landing), "subdomain", "updated_at"
    incremental_df = filter_since_cursor(
        push_down_cursor_filter(landing.read(CHANGES), *cursor_args), *cursor_args
    )
    return incremental_df.selectExpr(
        "delivery_id", "subdomain", "ticket_id", "updated_at", "status", READ_FROM
    )


def advance_cursors(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Compute and save each connection's next cursor: the latest ``updated_at`` read, minus its lookback."""
    bounds_df = _read_configured_bounds(Landing(spark, data_dir))
    next_cursors_df = materialize(
        compute_next_cursors(
            changes_since_cursor(spark, data_dir), bounds_df, "subdomain", "updated_at"
        )
    )
    cursor_table = CursorTable(
        spark, f"{workspace or new_scratch_path(spark)}/cursors/{CHANGES}", "subdomain"
    )
    cursor_table.save(next_cursors_df, (cursor_table.last_run or 0) + 1)
    return next_cursors_df.withColumnRenamed("newest", "max_updated_at")


def next_request_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cursor each fetcher should resume from, so that data which failed to land is not skipped.

    Paginated tables, including commits, use `compute_request_cursors`. The event export resumes at midnight
    on the first date not covered by any of its files.
    """
    landing = Landing(spark, data_dir)
    files_df = (
        landing.read(EVENTS.landed)
        .select("chunk_id", "from_date", "to_date")
        .distinct()
    )
    first_missing_day = (
        f"unix_date(max_by(next_start_date, struct({', '.join(files_df.columns)})))"
    )
    export_cursor_df = (
        with_next_start_dates(files_df, files_df.columns)
        .groupBy(
            lit(EVENTS.service).alias("service"), lit(EVENTS.name).alias("source_table")
        )
        .agg(
            expr(
                f"timestamp_seconds({first_missing_day} * {SECONDS_PER_DAY}L) AS {NEXT_CURSOR}"
            )
        )
        .withColumn(IS_DELETE, lit(False))
    )
    return compute_request_cursors(
        landing, SourceCatalog(landing).all_tables()
    ).unionByName(export_cursor_df, allowMissingColumns=True)


def initial_load_horizon(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the initial load: events from today and the last ten full UTC days, plus the last hour of metrics."""
    landing = Landing(spark, data_dir)
    events_df = EVENTS.read(landing).selectExpr(
        "'events' AS source_table",
        f"{LINEAGE}.line_id AS row_id",
        "try_cast(properties.time AS TIMESTAMP_LTZ) AS occurred_at",
    )
    samples_df = (
        landing.read(SAMPLES_TABLE)
        .selectExpr("'metrics'", "sample_id", "sampled_at")
        .distinct()
    )
    return filter_recent_days(events_df, "occurred_at", as_of, EVENT_HORIZON).union(
        filter_recent_span(samples_df, "sampled_at", as_of, METRIC_HORIZON)
    )


def next_change_batch(
    spark: SparkSession,
    data_dir: str,
    cursor: datetime = datetime(2025, 3, 11, tzinfo=UTC),
) -> DataFrame:
    """Return the oldest changes at or after the cursor, up to the batch size limit, in a total order."""
    pending_df = (
        Landing(spark, data_dir)
        .read(CHANGES)
        .filter(f"{RULES.has_key} AND updated_at >= {literal(cursor)}")
    )
    return get_next_batch(
        pending_df.selectExpr(
            "delivery_id", "ticket_id", "updated_at", "subdomain", "status"
        ),
        _CURSOR_ORDER,
    )


def catch_up_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each connection's entire backlog into pages and batches, with the resume position after each."""
    backlog_df = changes_since_cursor(spark, data_dir).filter(
        f"{RULES.has_key} AND updated_at IS NOT NULL"
    )
    return paginate_backlog(backlog_df, "subdomain", _CURSOR_ORDER)


def backfill_time_slices(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Split each connection's backfill range into seven-day slices (kind ``days``) and one-hour slices (``hours``)."""
    bounds_df = _read_configured_bounds(Landing(spark, data_dir))
    end_expr = literal(as_of)
    day_slices_df = split_into_day_slices(
        bounds_df,
        f"coalesce({READ_FROM}, {literal(as_of - EVENT_HORIZON)})",
        end_expr,
        days=7,
    )
    hour_slices_df = split_into_time_slices(
        bounds_df,
        f"coalesce({READ_FROM}, {literal(as_of - METRIC_HORIZON)})",
        end_expr,
        seconds=3600,
    )
    columns = ("slice_no", "slice_start", "slice_end")
    return day_slices_df.selectExpr("subdomain", "'days' AS kind", *columns).union(
        hour_slices_df.selectExpr("subdomain", "'hours'", *columns)
    )


def lookback_miss_report(
    spark: SparkSession, data_dir: str, lookbacks: Sequence[int] = (0, 300, 3600, 86400)
) -> DataFrame:
    """Count the late-arriving versions that each connection would miss with each lookback window."""
    changes_df = (
        Landing(spark, data_dir)
        .read(CHANGES)
        .filter(f"{RULES.has_key} AND updated_at IS NOT NULL")
    )
    versions_df = changes_df.groupBy("subdomain", "ticket_id", "updated_at").agg(
        expr("min(landed_at) AS arrived_at")
    )
    return count_lookback_misses(
        materialize(versions_df), "subdomain", "updated_at", "arrived_at", lookbacks
    )


def _read_configured_bounds(landing: Landing) -> DataFrame:
    return landing.read("sync_cursors").selectExpr(
        "subdomain", f"coalesce(cursor_at, start_at) AS {READ_FROM}", "lookback_seconds"
    )
