"""Jobs for the cloud-metrics service, covering fetched statistics and raw samples."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tidemark.functions.reshape import normalize_pairs
from tidemark.functions.times import add_seconds
from tidemark.jobs.common import make_batched_landing, sync_single_table
from tidemark.operators.cursors import DEFAULT_LOOKBACK_SECONDS, NEXT_CURSOR
from tidemark.operators.series import (
    PERIOD_START,
    discover_series,
    find_gaps,
    unpivot_summaries,
    summarize_periods,
    roll_up,
)
from tidemark.runtime import new_scratch_path
from tidemark.sinks.cursors import CursorTable
from tidemark.sinks.statistics import PeriodStatisticsTable, SampleColumns
from tidemark.sources.landing import Landing
from tidemark.sources.metrics import (
    ALL_STATISTICS,
    SERIES_KEY_COLUMNS,
    METRICS,
    RESULTS,
    SERIES,
    read_listed_series,
    plan_queries,
    explode_data_points,
)
from tidemark.sources.table import LINEAGE, Mode
from tidemark.streaming.keyed_state import append_deduplicated, upsert_period_statistics
from tidemark.streaming.row_ranges import apply_landed_batches

SAMPLES_TABLE = "metric_samples"
SAMPLE_COLUMNS = SampleColumns(
    series=["namespace", "metric_name", "dimensions"],
    sample_id="sample_id",
    time="sampled_at",
    received="received_at",
    value="sample_value",
)

_PRODUCTION_ZONE = {"Stage": "prod", "Zone": "a"}


def sync_metrics_source(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Append every fetched data point with its series and statistic, then save each listing's next cursor."""
    workspace = workspace or new_scratch_path(spark)
    points_table = sync_single_table(Landing(spark, data_dir), METRICS, workspace)
    cursors = CursorTable(spark, f"{workspace}/cursors/metrics", "listing_id")
    if cursors.last_run != points_table.bookmark:
        new_points = points_table.read_after(cursors.last_run)
        next_cursor = expr(
            f"{add_seconds('max(timestamp)', -DEFAULT_LOOKBACK_SECONDS)} AS {NEXT_CURSOR}"
        )
        cursors.save(
            new_points.groupBy(f"{LINEAGE}.listing_id").agg(next_cursor),
            points_table.bookmark,
        )
    return points_table.read().drop(LINEAGE)


def stream_metric_upsert(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Upsert data points, keeping the latest fetched value per series, statistic and timestamp."""
    landing, workspace = make_batched_landing(spark, data_dir, workspace)
    points = sync_single_table(
        landing, replace(METRICS, mode=Mode.CDC), workspace, sequence_by="fetched_at"
    ).read()
    dimensions_expr = "transform(map_entries(dimensions), pair -> struct(pair.key AS name, pair.value AS value)) AS dimensions"
    return points.selectExpr(
        "region",
        "namespace",
        "metric_name",
        dimensions_expr,
        "statistic",
        "timestamp",
        "value",
        "unit",
    )


def stream_period_statistics(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    period_seconds: int = 125,
    lateness_seconds: int = 300,
) -> DataFrame:
    """Maintain statistics per series and period over the sample stream, quarantining late samples."""
    landing, workspace = make_batched_landing(spark, data_dir, workspace)
    statistics = PeriodStatisticsTable(
        spark,
        f"{workspace}/tables/period_statistics",
        SAMPLE_COLUMNS,
        period_seconds,
        lateness_seconds,
    )
    apply_landed_batches(
        landing,
        [SAMPLES_TABLE],
        statistics,
        lambda batch: with_normalized_dimensions(batch.read(SAMPLES_TABLE)),
    )
    return statistics.read()


def stream_distinct_samples(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Deduplicate and append samples, regardless of how late a sample or its duplicates arrive."""
    landing, workspace = make_batched_landing(spark, data_dir, workspace)
    return append_deduplicated(
        landing.stream(SAMPLES_TABLE),
        SAMPLE_COLUMNS.rules,
        f"{workspace}/tables/distinct_samples",
    ).read()


def stream_windowed_statistics(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    period_seconds: int = 300,
) -> DataFrame:
    """Maintain statistics per series and tumbling window, including all late-arriving samples."""
    landing, workspace = make_batched_landing(spark, data_dir, workspace)
    samples = with_normalized_dimensions(landing.stream(SAMPLES_TABLE))
    return upsert_period_statistics(
        samples,
        SAMPLE_COLUMNS,
        period_seconds,
        f"{workspace}/tables/windowed_statistics",
    ).read()


def metric_period_statistics(
    spark: SparkSession,
    data_dir: str,
    period_seconds: int = 300,
    statistics: Sequence[str] = ALL_STATISTICS,
) -> DataFrame:
    """Compute the standard statistics per series and period over deduplicated samples, in long format."""
    samples = with_normalized_dimensions(
        Landing(spark, data_dir)
        .read(SAMPLES_TABLE)
        .drop(SAMPLE_COLUMNS.received)
        .distinct()
    )
    summaries = summarize_periods(
        samples,
        SAMPLE_COLUMNS.series,
        SAMPLE_COLUMNS.time,
        SAMPLE_COLUMNS.value,
        period_seconds,
    )
    return unpivot_summaries(summaries, SAMPLE_COLUMNS.series, statistics)


def metric_series_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct series in the samples, ignoring the order and duplication of dimension pairs."""
    samples = (
        Landing(spark, data_dir)
        .read(SAMPLES_TABLE)
        .drop(SAMPLE_COLUMNS.received, SAMPLE_COLUMNS.value)
        .distinct()
    )
    return discover_series(
        with_normalized_dimensions(samples), SAMPLE_COLUMNS.series, SAMPLE_COLUMNS.time
    )


def metric_filtered_queries(
    spark: SparkSession,
    data_dir: str,
    namespace: str = "Cloud/Compute",
    dimensions: Mapping[str, str] = _PRODUCTION_ZONE,
    statistics: Sequence[str] = ("Average", "Maximum"),
) -> DataFrame:
    """Return the numbered queries that each connection must send for the requested series and statistics."""
    queries = plan_queries(
        read_listed_series(Landing(spark, data_dir)), namespace, dimensions, statistics
    )
    return queries.selectExpr(
        *SERIES_KEY_COLUMNS, "statistic", "query_id", "metric_name", "dimensions"
    )


def metric_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the fetched five-minute statistics by hour, using the latest fetch of each data point."""
    hourly_stats = roll_up(
        _read_fetched_points(Landing(spark, data_dir)),
        SERIES_KEY_COLUMNS,
        revision=LINEAGE,
        period_seconds=3600,
    )
    return hourly_stats.withColumnRenamed(PERIOD_START, "hour_start")


def metric_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps to backfill in each fetched series of averages."""
    points = _read_fetched_points(Landing(spark, data_dir))
    valid_averages = points.filter(
        "statistic = 'Average' AND timestamp IS NOT NULL AND value IS NOT NULL"
    )
    return find_gaps(valid_averages, SERIES_KEY_COLUMNS, "timestamp")


def with_normalized_dimensions(samples: DataFrame) -> DataFrame:
    """Normalize the dimensions so that all samples of a series share the same grouping key."""
    return samples.withColumn("dimensions", expr(normalize_pairs("dimensions")))


def _read_fetched_points(landing: Landing) -> DataFrame:
    return explode_data_points(
        landing.read(RESULTS),
        plan_queries(landing.read(SERIES).select(*SERIES_KEY_COLUMNS)),
    )
