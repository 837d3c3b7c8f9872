"""Edge cases with hand-computed results for jobs that are otherwise checked against reference SQL."""

from __future__ import annotations

from datetime import date

import pytest

from tests.support import at, collect_rows
from tidemark.jobs import audits, cursors, metrics, tickets
from tidemark.sinks.cursors import CursorTable
from tidemark.sinks.destination import REJECTED
from tidemark.sinks.folder import TableFolder

MINUTES_PER_DAY = 24 * 60
MICROS_PER_MINUTE = 60_000_000


def change(
    delivery_id, ticket_id, minute, status="open", landed=None, **overrides
) -> dict:
    timestamps = {
        "updated_at": None if minute is None else at(minute),
        "landed_at": at(landed or minute or 0),
    }
    row = {
        "delivery_id": delivery_id,
        "ticket_id": ticket_id,
        "status": status,
        "subdomain": "a",
        "sync_no": 1,
    }
    return row | timestamps | overrides


def delete(ticket_id, minute) -> dict:
    return {
        "ticket_id": ticket_id,
        "updated_at": at(minute),
        "subdomain": "a",
        "sync_no": 1,
        "landed_at": at(minute),
    }


def result(query_no, minutes, values, fetched=0) -> tuple:
    return (
        query_no,
        1,
        f"m{query_no}",
        at(fetched),
        None,
        [None if m is None else at(m) for m in minutes],
        values,
    )


@pytest.mark.parametrize(
    ("job", "set_aside"),
    [
        (tickets.cdc_latest_state, 1),
        (tickets.cdc_history, 1),
        (tickets.cdc_latest_with_deletes, 2),
        (tickets.cdc_history_with_deletes, 2),
    ],
)
def test_batch_jobs_quarantine_rows_with_null_key(spark, zone, job, set_aside):
    zone.land(tickets.CHANGES, [change(1, 7, 0), change(2, None, 0)])
    zone.land(tickets.DELETES, [delete(None, 1)])
    assert job(spark, zone.root, zone.workspace).count() == 1
    rejected_df = TableFolder(
        spark, f"{zone.workspace}/quarantine/{tickets.CHANGES}"
    ).read(REJECTED)
    assert (
        collect_rows(rejected_df, "inline(_faults)")
        == [("ticket_id", "missing")] * set_aside
    )


def test_advanced_cursors_are_saved(spark, zone):
    zone.land(
        "sync_cursors",
        [
            ("a", at(10), None, 60),
            ("idle", None, at(5), None),
            ("ahead", at(99), None, None),
        ],
    )
    other_subdomain_changes = [
        change(2, 8, 30, subdomain="new"),
        change(3, 9, 100, subdomain="ahead"),
    ]
    zone.land(tickets.CHANGES, [change(1, 7, 20), *other_subdomain_changes])
    cursors.advance_cursors(spark, zone.root, zone.workspace)
    saved_df = CursorTable(
        spark, f"{zone.workspace}/cursors/{tickets.CHANGES}", "subdomain"
    ).read()
    assert collect_rows(saved_df) == [
        ("a", at(19)),
        ("ahead", at(99)),
        ("idle", at(5)),
        ("new", at(25)),
    ]


def test_as_of_read_is_inclusive_and_flags_late_arrivals(spark, zone):
    boundary_changes = [change(1, 1, 10), change(2, 1, 10.01, "too late")]
    redelivery = change(3, 1, 10, landed=50)
    zone.land(
        tickets.CHANGES,
        [
            *boundary_changes,
            redelivery,
            change(4, 2, 9, landed=11),
            change(5, 3, 5),
            change(6, 4, None),
        ],
    )
    zone.land(tickets.DELETES, [delete(3, 5), delete(2, 11)])
    actual = collect_rows(
        tickets.tickets_as_of(spark, zone.root, at(10)),
        "ticket_id",
        "status",
        "known_then",
    )
    assert actual == [(1, "open", True), (2, "open", False), (4, "open", True)]


def test_midnight_change_counts_toward_next_day_backlog(spark, zone):
    zone.land(
        tickets.CHANGES,
        [
            change(1, 1, -MINUTES_PER_DAY),
            change(2, 1, MINUTES_PER_DAY, "Open"),
            change(3, 2, None, None),
        ],
    )
    zone.land(tickets.DELETES, [delete(2, 2 * MINUTES_PER_DAY - 1)])
    backlog_df = tickets.ticket_daily_backlog(spark, zone.root, date(2025, 3, 1), 3)
    actual = collect_rows(backlog_df, "day(day)", "status", "tickets")
    assert actual == [(1, None, 1), (1, "open", 1), (2, "Open", 1), (3, "Open", 1)]


def test_time_in_status_excludes_deleted_time_and_starts_new_interval_on_reinsert(
    spark, zone
):
    zone.land(
        tickets.CHANGES,
        [change(1, 1, 0), change(2, 1, 2), change(3, 1, 10), change(4, 1, 11, None)],
    )
    zone.land(
        tickets.CHANGES,
        [
            change(5, 1, 20, "at cutoff"),
            change(6, 1, 5, "loses tie"),
            change(7, 2, None),
        ],
    )
    zone.land(tickets.DELETES, [delete(1, 5)])
    actual = collect_rows(
        tickets.ticket_time_in_status(spark, zone.root, cutoff=at(20))
    )
    assert actual == [
        (1, None, 9 * MICROS_PER_MINUTE, 1),
        (1, "open", 6 * MICROS_PER_MINUTE, 2),
    ]


def test_version_is_missed_only_if_strictly_before_watermark_of_earlier_arrivals(
    spark, zone
):
    first_batch = [change(1, 1, 20, landed=30), change(2, 2, 1, landed=30)]
    second_batch = [
        change(3, 2, 1, landed=40),
        change(4, 3, 15, landed=40),
        change(5, 4, 20, landed=40),
    ]
    zone.land(tickets.CHANGES, first_batch + second_batch)
    actual = collect_rows(
        cursors.lookback_miss_report(spark, zone.root, lookbacks=[0, 299, 300])
    )
    assert actual == [("a", 0, 4, 1), ("a", 299, 4, 1), ("a", 300, 4, 0)]


def test_metric_gaps_are_bounded_by_non_null_averages_from_any_fetch(spark, zone):
    zone.land("metric_series", [{"listing_id": 1, "list_position": 1}])
    averages = [
        result(1, [0, 5, 10, 21, 99], [1.0, None, None, 1.0]),
        result(1, [5], [2.0]),
    ]
    zone.land("metric_results", [*averages, result(2, [15], [1.0])])
    assert collect_rows(metrics.metric_gaps(spark, zone.root)) == [
        (1, 1, at(10), at(21), 3)
    ]


def test_hourly_rollup_aggregates_latest_fetch_of_complete_periods(spark, zone):
    zone.land("metric_series", [{"listing_id": 1, "list_position": 1}])
    sums = [
        result(2, [0, 5, 55, 60], [9.0, 4.0, 100.0, 0.0]),
        result(2, [0, 5], [6.0, float("nan")], fetched=1),
    ]
    other_statistics = [
        result(3, [0, 5, 60], [1.0, 4.0, 0.0]),
        result(4, [55, 120], [7.0, 8.0]),
    ]
    zone.land("metric_results", [*sums, *other_statistics])
    actual = collect_rows(metrics.metric_hourly_rollup(spark, zone.root))
    assert actual == [
        (1, 1, at(0), 2, 10.0, 5.0, 2.0, 7.0, None),
        (1, 1, at(60), 1, 0.0, 0.0, None, None, None),
    ]


def test_query_ids_are_assigned_only_to_exactly_matching_series(spark, zone):
    filters = [("Stage", "prod"), ("Zone", "a")]
    series_dimensions = [
        [("Stage", "Prod"), filters[1]],
        [("Zone", "b"), *filters, ("More", "x")],
        [*filters, ("Zone", "b")],
        filters,
    ]
    zone.land(
        "metric_series",
        [
            (1, n, "r", "Cloud/Compute", "cpu", pairs)
            for n, pairs in enumerate(series_dimensions, 1)
        ],
    )
    actual = collect_rows(
        metrics.metric_filtered_queries(spark, zone.root),
        "query_id",
        "list_position",
        "statistic",
    )
    assert actual == [
        ("m1", 2, "Average"),
        ("m2", 2, "Maximum"),
        ("m3", 4, "Average"),
        ("m4", 4, "Maximum"),
    ]


def test_series_discovery_normalizes_dimensions(spark, zone):
    dimension_variants = [
        [("b", "1"), ("a", "2")],
        [("a", "0"), ("a", "2"), None, ("b", "1")],
        None,
        [("a", "")],
        [("a", "2 ")],
    ]
    samples = [
        (n, "space", "cpu", pairs, at(n) if n < 2 else None, at(9), None)
        for n, pairs in enumerate(dimension_variants)
    ]
    zone.land(metrics.SAMPLES_TABLE, [*samples, samples[0]])
    actual = collect_rows(
        metrics.metric_series_discovery(spark, zone.root),
        "dimensions.value",
        "samples",
        "last_sampled_at",
    )
    assert actual == [([], 2, None), (["2", "1"], 2, at(1)), (["2 "], 1, None)]


def test_duplicates_fail_snapshot_audit_but_not_change_feed_audit(spark, zone):
    zone.land(
        tickets.CHANGES,
        [
            change(1, 1, None),
            change(2, 1, None),
            change(3, None, 0),
            change(3, None, 0),
        ],
    )
    zone.land(tickets.DELETES, [delete(1, 0), delete(1, 0), delete(1, 1)])
    collaborator = {
        "sync_no": 1,
        "repository_owner": "a",
        "repository_name": "b",
        "user_id": 1,
    }
    zone.land("collaborator_snapshots", [collaborator, collaborator])
    assert collect_rows(audits.audit_keys_and_cursors(spark, zone.root)) == [
        ("collaborator_snapshots", 1, 2, 0, 0, 1, 1, False),
        ("ticket_changes", 1, 4, 2, 2, 1, 1, False),
        ("ticket_deletes", 1, 3, 0, 0, 1, 1, True),
    ]
