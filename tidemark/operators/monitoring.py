"""Health metrics for change feeds, computed from mergeable sketches whose size does not depend on the data."""

from __future__ import annotations

import math
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tidemark.functions.sql import array_of, literal, quoted

# Error bounds, in order: rank error of 1/10000; about 0.8% standard error; counts within 5% of the minimum share.
_QUANTILE_ACCURACY = 10_000
_HLL_LG_CONFIG_K = 14
_TRACKED_PER_HOT_KEY = 80

# The largest frequent-items sketch that Spark supports.
_MAX_TRACKED_KEYS = 1_000_000


def compute_quantiles(
    df: DataFrame, group_col: str, value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute the exact ``count`` and ``max`` of a column, and the named approximate quantiles, per group."""
    sketch = f"percentile_approx({quoted(value_col)}, {array_of(map(str, quantiles.values()))}, {_QUANTILE_ACCURACY})"
    return df.groupBy(group_col).agg(
        count(value_col).alias("count"),
        F.max(value_col).alias("max"),
        *(
            expr(f"{sketch}[{index}]").alias(name)
            for index, name in enumerate(quantiles)
        ),
    )


def estimate_key_growth(
    changes_df: DataFrame, load_col: str, key_col: str
) -> DataFrame:
    """Compute each load's exact ``row_count``, and estimate its ``touched_keys`` and the cumulative ``total_keys``.

    The running total merges one small HyperLogLog sketch per load, so the keys themselves are never shuffled.
    """
    key_hash = f"IF({quoted(key_col)} IS NULL, NULL, xxhash64({quoted(key_col)}))"
    sketches_df = changes_df.groupBy(load_col).agg(
        expr("count(*) AS row_count"),
        expr(f"hll_sketch_agg({key_hash}, {_HLL_LG_CONFIG_K}) AS keys"),
    )
    return sketches_df.selectExpr(
        quoted(load_col),
        "row_count",
        "hll_sketch_estimate(keys) AS touched_keys",
        f"hll_sketch_estimate(hll_union_agg(keys) OVER (ORDER BY {quoted(load_col)})) AS total_keys",
    )


def estimate_hot_keys(
    changes_df: DataFrame, load_col: str, key_col: str, min_share: float
) -> DataFrame:
    """Return the keys estimated to hold at least ``min_share`` of a load's ``keyed_rows``, with ``estimated_rows``.

    The sketch is sized for ``min_share``. Raises ``ValueError`` if that would exceed the maximum sketch size.
    """
    sketch_size = math.ceil(_TRACKED_PER_HOT_KEY / min_share)
    if sketch_size > _MAX_TRACKED_KEYS:
        raise ValueError(
            f"min_share must be {_TRACKED_PER_HOT_KEY / _MAX_TRACKED_KEYS} or more"
        )
    top_k_expr = (
        f"approx_top_k({quoted(key_col)}, {math.ceil(2 / min_share)}, {sketch_size})"
    )
    return (
        changes_df.filter(f"{quoted(key_col)} IS NOT NULL")
        .groupBy(load_col)
        .agg(expr("count(*) AS keyed_rows"), expr(f"{top_k_expr} AS top"))
        .selectExpr(
            quoted(load_col),
            "keyed_rows",
            f"inline(top) AS ({quoted(key_col)}, estimated_rows)",
        )
        .filter(f"estimated_rows >= {min_share} * keyed_rows")
    )


def forecast_volume(
    volumes_df: DataFrame,
    scope_col: str,
    first_day: date,
    training_days: int,
    forecast_days: int,
) -> DataFrame:
    """Forecast each scope's daily volume after the training period, alongside the volume actually ``delivered``.

    ``volumes_df`` has at most one row of ``day`` and ``volume`` per scope and day; a missing day counts as 0. The
    ``expected`` volume is the average of three baselines over the training period:
    the median is robust to an initial full load and stalled days, the mean keeps a sparse feed above zero, and
    the last week's mean tracks growth.
    """
    start_date = literal(first_day)
    daily_df = (
        volumes_df.selectExpr(
            quoted(scope_col), f"datediff(day, {start_date}) AS offset", "volume"
        )
        .filter(f"offset BETWEEN 0 AND {training_days + forecast_days - 1}")
        .groupBy(scope_col)
        .agg(expr("map_from_entries(collect_list(struct(offset, volume))) AS volumes"))
    )
    volume = "coalesce(try_element_at(volumes, offset), 0)"
    training_df = daily_df.selectExpr(
        "*", f"transform(sequence(0, {training_days - 1}), offset -> {volume}) AS seen"
    )

    def trailing_mean_expr(days: int) -> str:
        return f"aggregate(slice(seen, -{days}, {days}), 0L, (total, one) -> total + one) / {days}"

    median = f"(sort_array(seen)[{(training_days - 1) // 2}] + sort_array(seen)[{training_days // 2}]) / 2"
    expected = f"({median} + {trailing_mean_expr(training_days)} + {trailing_mean_expr(min(training_days, 7))}) / 3"
    forecast_offsets = f"explode(sequence({training_days}, {training_days + forecast_days - 1})) AS offset"
    return (
        training_df.filter("array_max(seen) > 0")
        .selectExpr(
            quoted(scope_col), "volumes", f"{expected} AS expected", forecast_offsets
        )
        .selectExpr(
            quoted(scope_col),
            f"date_add({start_date}, offset) AS day",
            f"{volume} AS delivered",
            "expected",
        )
    )
