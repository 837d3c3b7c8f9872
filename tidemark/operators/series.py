"""Time series in long format: one row per series, timestamp and statistic."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tidemark.functions.sql import all_of, array_of, literal, quoted, struct_of
from tidemark.functions.times import micros_between, period_start, add_seconds
from tidemark.operators.timeline import apply_keyed_window

# Maps each standard statistic to its column in the output of `summarize_periods`.
# The order matches the numbering of a listing's query ids.
STATISTICS = {
    "Average": "average",
    "Sum": "total",
    "SampleCount": "sample_count",
    "Maximum": "maximum",
    "Minimum": "minimum",
}
DEFAULT_PERIOD_SECONDS = 300
PERIOD_START = "period_start"


def floor_to_minutes(seconds: int) -> int:
    """Round a period in seconds down to whole minutes, with a minimum of one minute."""
    if seconds <= 0:
        raise ValueError(f"a period must be positive, not {seconds}")
    return max(60, seconds - seconds % 60)


def is_finite(value_expr: str) -> str:
    """Build a predicate that is false for infinity and NaN (which Spark sorts above infinity), and null for null."""
    return f"abs({value_expr}) < double('inf')"


def has_dimensions(map_expr: str, required: Mapping[str, str]) -> str:
    """Build a predicate that a dimensions map contains every required key-value pair. Extra pairs are allowed."""
    return all_of(
        f"try_element_at({map_expr}, {literal(name)}) = {literal(value)}"
        for name, value in required.items()
    )


def explode_series(df: DataFrame, times_col: str, values_col: str) -> DataFrame:
    """Explode parallel arrays into ``position``, ``timestamp`` and ``value``, up to the shorter one, keeping nulls."""
    truncated_times = (
        f"slice({quoted(times_col)}, 1, coalesce(array_size({quoted(values_col)}), 0))"
    )
    point_expr = struct_of(
        {
            "position": "_index + 1",
            "timestamp": "_time",
            "value": f"{quoted(values_col)}[_index]",
        }
    )
    return df.selectExpr(
        f"* EXCEPT ({quoted(times_col)}, {quoted(values_col)})",
        f"inline(transform({truncated_times}, (_time, _index) -> {point_expr}))",
    )


def build_summary_aggregates(value_col: str) -> list[Column]:
    """Build the aggregate expressions that summarize the samples of one period."""
    column = quoted(value_col)
    return [
        expr(f"count({column}) AS sample_count"),
        expr(f"sum({column}) AS total"),
        expr(f"sum({column}) / count({column}) AS average"),
        expr(f"min({column}) AS minimum"),
        expr(f"max({column}) AS maximum"),
    ]


def filter_valid_samples(df: DataFrame, time_col: str, value_col: str) -> DataFrame:
    """Keep the samples that have a non-null timestamp and a finite value."""
    return df.filter(
        f"{quoted(time_col)} IS NOT NULL AND {is_finite(quoted(value_col))}"
    )


def summarize_periods(
    df: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    value_col: str,
    period_seconds: int = DEFAULT_PERIOD_SECONDS,
) -> DataFrame:
    """Compute the count, total, average, minimum and maximum per series and epoch-aligned, half-open period."""
    start = expr(
        f"{period_start(quoted(time_col), floor_to_minutes(period_seconds))} AS {PERIOD_START}"
    )
    return (
        filter_valid_samples(df, time_col, value_col)
        .groupBy(*key_cols, start)
        .agg(*build_summary_aggregates(value_col))
    )


def combine_summaries(summaries_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Merge `summarize_periods` results computed from disjoint sets of samples."""
    return summaries_df.groupBy(*key_cols, PERIOD_START).agg(
        expr("sum(sample_count) AS sample_count"),
        expr("sum(total) AS total"),
        expr("sum(total) / sum(sample_count) AS average"),
        expr("min(minimum) AS minimum"),
        expr("max(maximum) AS maximum"),
    )


def unpivot_summaries(
    df: DataFrame, key_cols: Sequence[str], statistics: Sequence[str] = ("Average",)
) -> DataFrame:
    """Unpivot `summarize_periods` output to a row of ``timestamp``, ``statistic`` and ``value`` per given statistic."""
    if unknown := set(statistics) - STATISTICS.keys():
        raise ValueError(
            f"unknown statistics {sorted(unknown)}; choose from {list(STATISTICS)}"
        )
    statistics_expr = array_of(
        struct_of({"statistic": literal(name), "value": f"double({STATISTICS[name]})"})
        for name in statistics
    )
    return df.selectExpr(
        *map(quoted, key_cols),
        f"{PERIOD_START} AS timestamp",
        f"inline({statistics_expr})",
    )


def discover_series(df: DataFrame, key_cols: Sequence[str], time_col: str) -> DataFrame:
    """Return each distinct series with its number of ``samples`` and its first and last timestamp."""
    return df.groupBy(*key_cols).agg(
        expr("count(*) AS samples"),
        F.min(time_col).alias(f"first_{time_col}"),
        F.max(time_col).alias(f"last_{time_col}"),
    )


def roll_up(
    points_df: DataFrame, key_cols: Sequence[str], revision: str, period_seconds: int
) -> DataFrame:
    """Downsample long-format points into longer periods, using the latest ``revision`` of each point.

    Only source periods that have both a sum and a sample count are summed; ``periods`` counts them.
    The average is total divided by sample count, so each source period is weighted by its number of samples.
    """
    latest_aggs = [
        expr(
            f"max_by(value, IF(statistic = '{statistic}', {quoted(revision)}, NULL)) AS {name}"
        )
        for statistic, name in STATISTICS.items()
    ]
    is_complete = "total IS NOT NULL AND sample_count IS NOT NULL"
    total_expr, count_expr = (
        f"sum({name}) FILTER (WHERE {is_complete})"
        for name in ("total", "sample_count")
    )
    return (
        filter_valid_samples(
            points_df.filter("statistic != 'Average'"), "timestamp", "value"
        )
        .groupBy(*key_cols, "timestamp")
        .agg(*latest_aggs)
        .groupBy(
            *key_cols,
            expr(f"{period_start('timestamp', period_seconds)} AS {PERIOD_START}"),
        )
        .agg(
            expr(f"count_if({is_complete}) AS periods"),
            expr(f"{total_expr} AS total"),
            expr(f"{count_expr} AS sample_count"),
            expr(f"try_divide({total_expr}, {count_expr}) AS average"),
            expr("max(maximum) AS maximum"),
            expr("min(minimum) AS minimum"),
        )
        .filter("periods > 0")
    )


def find_gaps(
    points_df: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    period_seconds: int = DEFAULT_PERIOD_SECONDS,
) -> DataFrame:
    """Find gaps between consecutive timestamps of each series, as ``gap_start``, ``gap_end``, ``missing_periods``."""
    key_exprs = [quoted(name) for name in key_cols]
    period_micros = period_seconds * 1_000_000
    with_next_df = apply_keyed_window(
        points_df.select(*key_cols, time_col),
        key_exprs,
        [quoted(time_col)],
        lambda df, timeline: timeline.following(df, "gap_end", quoted(time_col)),
        keep_greatest=[quoted(time_col)],
    )
    delta_micros = micros_between(quoted(time_col), "gap_end")
    return with_next_df.filter(f"{delta_micros} > {period_micros}").selectExpr(
        *key_exprs,
        f"{add_seconds(quoted(time_col), period_seconds)} AS gap_start",
        "gap_end",
        f"({delta_micros} - 1) div {period_micros} AS missing_periods",
    )
