"""Compare jobs over typed tables with their reference SQL queries, run in DuckDB."""

from __future__ import annotations

import pytest

from tests.support import assert_same_rows
from tidemark.jobs import audits, collaborators, cursors, custom, metrics, tickets
from tidemark.jobs.common import reference_sql
from tidemark.operators.timeline import HOT_KEY_ROWS_SETTING

WINDOWED_JOBS = [
    tickets.cdc_history_with_deletes,
    tickets.ticket_time_in_status,
    cursors.catch_up_batches,
    cursors.lookback_miss_report,
]
JOBS = [
    *WINDOWED_JOBS,
    tickets.cdc_history,
    tickets.cdc_latest_state,
    tickets.cdc_latest_with_deletes,
    tickets.cdc_merge_by_sync,
    tickets.deleted_ticket_histories,
    tickets.full_refresh_table,
    tickets.stream_append_only,
    tickets.stream_change_log,
    tickets.stream_dedupe_overlap,
    tickets.stream_first_deliveries,
    tickets.stream_history,
    tickets.stream_latest_state,
    tickets.ticket_daily_backlog,
    tickets.ticket_field_changes,
    tickets.tickets_as_of,
    collaborators.snapshot_apply_changes,
    collaborators.snapshot_history,
    collaborators.stream_snapshot_history,
    collaborators.stream_snapshot_state,
    cursors.advance_cursors,
    cursors.backfill_time_slices,
    cursors.changes_since_cursor,
    cursors.next_change_batch,
    audits.audit_keys_and_cursors,
    custom.backfill_partitioned_extract,
    metrics.metric_filtered_queries,
    metrics.metric_gaps,
    metrics.metric_hourly_rollup,
    metrics.metric_period_statistics,
    metrics.metric_series_discovery,
    metrics.stream_distinct_samples,
    metrics.stream_metric_upsert,
    metrics.stream_period_statistics,
    metrics.stream_windowed_statistics,
    metrics.sync_metrics_source,
]

# Streaming jobs that must produce the same result as another job, usually their batch counterpart.
EQUIVALENT_JOBS = {
    "stream_first_deliveries": "stream_dedupe_overlap",
    "stream_history": "cdc_history_with_deletes",
    "stream_latest_state": "cdc_latest_with_deletes",
    "stream_snapshot_history": "snapshot_history",
}


def check(job, result, duck):
    expected = duck.sql(
        reference_sql(EQUIVALENT_JOBS.get(job.__name__, job.__name__))
    ).to_arrow_table()
    assert result.column_names == expected.column_names
    assert_same_rows(result, expected)


@pytest.mark.parametrize("job", WINDOWED_JOBS, ids=lambda job: job.__name__)
def test_hot_key_splitting_preserves_results(
    job, spark, data_dir, duck, session_settings
):
    session_settings({HOT_KEY_ROWS_SETTING: "40", "spark.sql.shuffle.partitions": "40"})
    check(job, job(spark, data_dir).toArrow(), duck)
