"""Tests that monitoring estimates stay within their documented error bounds."""

from __future__ import annotations

import bisect
from collections import Counter
from datetime import date

import pytest

from tests.support import make_df, collect_rows
from tidemark.jobs import monitoring
from tidemark.operators.monitoring import (
    forecast_volume,
    estimate_hot_keys,
    estimate_key_growth,
)


def test_lag_quantiles_are_observed_values_within_rank_error(spark, data_dir, duck):
    exact_lags = dict(
        duck.sql(
            """
            SELECT sync_no, list_sort(list((epoch_us(landed_at) - epoch_us(updated_at)) / 1e6))
            FROM (SELECT DISTINCT * FROM ticket_changes WHERE updated_at IS NOT NULL) GROUP BY ALL"""
        ).fetchall()
    )
    result = collect_rows(monitoring.delivery_lag_quantiles(spark, data_dir))
    assert [row[:3] for row in result] == [
        (sync_no, len(lags), lags[-1]) for sync_no, lags in sorted(exact_lags.items())
    ]
    for sync_no, count, _, *estimates in result:
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            ranks = range(
                bisect.bisect_left(exact_lags[sync_no], estimate) + 1,
                bisect.bisect_right(exact_lags[sync_no], estimate) + 1,
            )
            assert any(
                abs(rank - quantile * count) <= 0.002 * count + 1 for rank in ranks
            )


def test_key_growth_is_within_five_percent(spark, data_dir, duck):
    keys_by_sync = duck.sql(
        "SELECT sync_no, list(ticket_id) FROM ticket_changes GROUP BY ALL ORDER BY sync_no"
    ).fetchall()
    seen_keys = set()
    for (sync_no, keys), row in zip(
        keys_by_sync,
        collect_rows(monitoring.approx_key_growth(spark, data_dir)),
        strict=True,
    ):
        distinct_keys = set(keys) - {None}
        seen_keys |= distinct_keys
        assert row[:2] == (sync_no, len(keys))
        for estimate, exact in zip(
            row[2:], (len(distinct_keys), len(seen_keys)), strict=True
        ):
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_detects_hot_ticket_keys(spark, data_dir, duck):
    exact_counts = Counter(
        duck.sql(
            "SELECT sync_no, ticket_id FROM ticket_changes WHERE ticket_id IS NOT NULL"
        ).fetchall()
    )
    totals = Counter(sync_no for sync_no, _ in exact_counts.elements())
    result = collect_rows(monitoring.approx_hot_keys(spark, data_dir))
    assert {row[:2] for row in result} >= {
        key for key, count in exact_counts.items() if count >= 0.02 * totals[key[0]]
    }
    for sync_no, ticket_id, total, estimate in result:
        assert (
            total == totals[sync_no]
            and exact_counts[sync_no, ticket_id] >= 0.01 * total
        )
        assert abs(estimate - exact_counts[sync_no, ticket_id]) <= 0.01 * total


def test_sketch_is_sized_to_retain_all_keys_for_small_min_share(spark):
    changes_df = spark.range(100_000).selectExpr("1 AS load", "id % 5000 AS key")
    assert estimate_hot_keys(changes_df, "load", "key", 0.0001).count() == 5000
    with pytest.raises(ValueError, match="min_share"):
        estimate_hot_keys(changes_df, "load", "key", 1e-6)


def test_sketches_stay_accurate_when_cardinality_exceeds_capacity(spark):
    key_expr = (
        "CASE WHEN id % 50 = 0 THEN -1 WHEN id % 125 = 1 THEN -2 ELSE id END AS key"
    )
    changes_df = (
        spark.range(300_000)
        .selectExpr("1 AS load", key_expr)
        .union(spark.sql("SELECT 2, NULL"))
    )
    ((_, total, hot_key, estimate),) = collect_rows(
        estimate_hot_keys(changes_df, "load", "key", 0.015)
    )
    assert hot_key == -1 and abs(estimate - 6000) <= 0.01 * total
    (_, _, first_count, _), (_, _, second_count, cumulative_count) = collect_rows(
        estimate_key_growth(changes_df, "load", "key")
    )
    assert second_count == 0 and all(
        abs(count - 291_602) < 0.05 * 291_602
        for count in (first_count, cumulative_count)
    )


def test_forecast_error_is_close_to_mean_baseline_on_held_out_days(
    spark, data_dir, duck
):
    daily_volume_sql = """
        SELECT subdomain, (landed_at AT TIME ZONE 'UTC')::DATE, count(DISTINCT delivery_id)
        FROM ticket_changes GROUP BY ALL"""
    volumes = Counter(
        {
            (scope, day): count
            for scope, day, count in duck.sql(daily_volume_sql).fetchall()
        }
    )
    training_totals = Counter()
    for (scope, day), count in volumes.items():
        if date(2025, 3, 1) <= day <= date(2025, 3, 23):
            training_totals[scope] += count
    result = collect_rows(monitoring.forecast_sync_volume(spark, data_dir))
    held_out = [
        (scope, date(2025, 3, day))
        for scope in sorted(training_totals)
        for day in range(24, 31)
    ]
    assert [row[:3] for row in result] == [(*key, volumes[key]) for key in held_out]
    assert all(
        is_low == (expected >= 5 and delivered < expected / 4)
        for _, _, delivered, expected, is_low in result
    )
    absolute_error = sum(
        abs(delivered - expected) for _, _, delivered, expected, _ in result
    )
    assert absolute_error <= 1.1 * sum(
        abs(delivered - training_totals[scope] / 23)
        for scope, _, delivered, _, _ in result
    )


def test_forecast_does_not_use_future_data(spark):
    rows = [
        ("a", date(2025, 3, day), volume)
        for day, volume in [(1, 15), (3, 3), (4, 1000)]
    ] + [("new", date(2025, 3, 4), 1)]
    forecast_df = forecast_volume(
        make_df(spark, "scope STRING, day DATE, volume BIGINT", rows),
        "scope",
        date(2025, 3, 1),
        3,
        2,
    )
    assert collect_rows(forecast_df) == [
        ("a", date(2025, 3, 4), 1000, 5.0),
        ("a", date(2025, 3, 5), 0, 5.0),
    ]
