"""Jobs that monitor the health of the ticket feed: freshness, growth, hot keys and volume."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tidemark.functions.times import micros_between, utc_date
from tidemark.jobs.tickets import CHANGES
from tidemark.operators.monitoring import (
    forecast_volume,
    estimate_hot_keys,
    estimate_key_growth,
    compute_quantiles,
)
from tidemark.sources.landing import Landing

# A day is flagged as low volume if at least this many deliveries were expected and less than this share arrived.
MIN_EXPECTED_VOLUME = 5
LOW_VOLUME_SHARE = 0.25


def delivery_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delivery lag per sync, in seconds: the exact maximum and approximate p50, p95 and p99."""
    changes = Landing(spark, data_dir).read(CHANGES).filter("updated_at IS NOT NULL")
    lags = changes.selectExpr(
        "delivery_id",
        "sync_no",
        f"{micros_between('updated_at', 'landed_at')} / 1e6 AS lag",
    ).distinct()
    lag_stats = compute_quantiles(
        lags, "sync_no", "lag", {"p50_lag": 0.5, "p95_lag": 0.95, "p99_lag": 0.99}
    )
    return lag_stats.withColumnsRenamed({"count": "deliveries", "max": "max_lag"})


def approx_key_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the per-sync and cumulative distinct ticket counts, for sizing merges."""
    return estimate_key_growth(
        Landing(spark, data_dir).read(CHANGES), "sync_no", "ticket_id"
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.015
) -> DataFrame:
    """Find each sync's hot keys. By default, returns all tickets with at least 2% of its rows and none below 1%."""
    hot_keys = estimate_hot_keys(
        Landing(spark, data_dir).read(CHANGES), "sync_no", "ticket_id", min_share
    )
    return hot_keys.selectExpr(
        "sync_no", "ticket_id", "keyed_rows AS sync_rows", "estimated_rows"
    )


def forecast_sync_volume(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 3, 1),
    training_days: int = 23,
    forecast_days: int = 7,
) -> DataFrame:
    """Forecast each connection's daily volume and flag the days on which deliveries fall far below the forecast."""
    changes = Landing(spark, data_dir).read(CHANGES)
    daily_volumes = changes.groupBy(
        "subdomain", expr(f"{utc_date('landed_at')} AS day")
    ).agg(expr("count(DISTINCT delivery_id) AS volume"))
    forecast = forecast_volume(
        daily_volumes, "subdomain", first_day, training_days, forecast_days
    )
    return forecast.selectExpr(
        "*",
        f"expected >= {MIN_EXPECTED_VOLUME} AND delivered < expected * {LOW_VOLUME_SHARE} AS is_low",
    )
