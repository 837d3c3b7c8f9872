"""Per-key window functions that stay parallel under data skew.

``lag``, ``lead`` and running aggregates sort all rows of a key in one task, so `apply_keyed_window`
samples the input to detect hot keys. Other keys use regular windows with a single shuffle. Hot keys
are range-partitioned by the ordering expressions; each range is windowed independently, and values
needed from earlier or later ranges come from a table with one summary row per range.

Sampling only affects partitioning. The result is exact regardless of the sample.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, to_json
from pyspark.sql.types import ArrayType

from tidemark.functions.sql import bisect_right_expr, literal, is_in, quoted, tuple_of
from tidemark.runtime import materialize

# Session config: a key with fewer rows than this is never split.
HOT_KEY_ROWS_SETTING = "spark.tidemark.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

# Caps the number of hot keys, and their ranges at twice this value. Any other key has under 1/10000 of the rows.
_MAX_HOT_KEYS = 10_000

# Approximate maximum rows sorted per task. AQE sizes partitions by compressed bytes, a poor proxy for row count.
_ROWS_PER_TASK = 500_000

_SAMPLES_PER_HOT_KEY = 50
_SAMPLES_PER_RANGE = 10
_SEED = 1

_FRAME_THROUGH_CURRENT = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_FRAME_BEFORE_CURRENT = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


class _WindowFunction(NamedTuple):
    """SQL templates for evaluating a window function within a range and combining results across ranges."""

    within: str
    summary: str
    carry: str
    combine: str


_LAG = _WindowFunction(
    within="lag({value}) OVER ({window})",
    summary="max_by({value}, {order})",
    carry="lag(_summary) OVER ({window})",
    combine="IF(lag(true) OVER ({window}), {within}, _carry)",
)
_LEAD = _WindowFunction(
    within="lead({value}) OVER ({window})",
    summary="min_by({value}, {order})",
    carry="lead(_summary) OVER ({window})",
    combine="IF(lead(true) OVER ({window}), {within}, _carry)",
)
_LEAD_IGNORE_NULLS = _WindowFunction(
    within="lead({value}) IGNORE NULLS OVER ({window})",
    summary="min_by({value}, IF({value} IS NULL, NULL, {order}))",
    carry="lead(_summary) IGNORE NULLS OVER ({window})",
    combine="coalesce({within}, _carry)",
)
_RUNNING_COUNT = _WindowFunction(
    within="count({value}) OVER ({window} " + _FRAME_THROUGH_CURRENT + ")",
    summary="count({value})",
    carry="sum(_summary) OVER ({window} " + _FRAME_BEFORE_CURRENT + ")",
    combine="{within} + coalesce(_carry, 0)",
)
_RUNNING_MAX = _WindowFunction(
    within="max({value}) OVER ({window} " + _FRAME_THROUGH_CURRENT + ")",
    summary="max({value})",
    carry="max(_summary) OVER ({window} " + _FRAME_BEFORE_CURRENT + ")",
    combine="greatest({within}, _carry)",
)
_LAST_NON_NULL = _WindowFunction(
    within="last({value}, true) OVER ({window} " + _FRAME_THROUGH_CURRENT + ")",
    summary="max_by({value}, IF({value} IS NULL, NULL, {order}))",
    carry="last(_summary, true) OVER ({window} " + _FRAME_BEFORE_CURRENT + ")",
    combine="coalesce({within}, _carry)",
)


@dataclass(frozen=True)
class Timeline:
    """Adds window function columns, partitioned by ``keys`` and sorted ascending by ``order``.

    ``keys``, ``order`` and every ``value_expr`` are SQL expressions. Nulls sort first.
    """

    keys: Sequence[str]
    order: Sequence[str]

    def previous(self, df: DataFrame, output_col: str, value_expr: str) -> DataFrame:
        """Add the previous row's ``value_expr`` (lag), or null for the first row of a key."""
        return self._scan(df, output_col, value_expr, _LAG)

    def following(
        self,
        df: DataFrame,
        output_col: str,
        value_expr: str,
        ignore_nulls: bool = False,
    ) -> DataFrame:
        """Add the next ``value_expr`` (lead), skipping nulls if ``ignore_nulls`` is set; null if there is none."""
        return self._scan(
            df, output_col, value_expr, _LEAD_IGNORE_NULLS if ignore_nulls else _LEAD
        )

    def number(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the 1-based row number within each key, as a long."""
        return self._scan(df, output_col, "1", _RUNNING_COUNT)

    def maximum(self, df: DataFrame, output_col: str, value_expr: str) -> DataFrame:
        """Add the running maximum of ``value_expr``, including the current row."""
        return self._scan(df, output_col, value_expr, _RUNNING_MAX)

    def last_known(self, df: DataFrame, output_col: str, value_expr: str) -> DataFrame:
        """Add the last non-null ``value_expr`` up to and including the current row (forward fill)."""
        return self._scan(df, output_col, value_expr, _LAST_NON_NULL)

    def spread(self, spark: SparkSession) -> Timeline:
        """Return a timeline whose hot-key partitions AQE cannot coalesce, for transforms that keep many wide rows."""
        return self

    @property
    def _window(self) -> str:
        return f"PARTITION BY {', '.join(self.keys)} ORDER BY {', '.join(self.order)}"

    def _scan(
        self,
        df: DataFrame,
        output_col: str,
        value_expr: str,
        window_fn: _WindowFunction,
    ) -> DataFrame:
        return df.selectExpr(
            "*",
            f"{window_fn.within.format(value=value_expr, window=self._window)} AS {quoted(output_col)}",
        )


@dataclass(frozen=True)
class _RangePartitionedTimeline(Timeline):
    """A timeline over rows that have their key in ``_key`` and their range number in ``_range``."""

    tasks: int | None

    def spread(self, spark: SparkSession) -> Timeline:
        return replace(
            self,
            tasks=self.tasks or int(spark.conf.get("spark.sql.shuffle.partitions")),
        )

    def _scan(
        self,
        df: DataFrame,
        output_col: str,
        value_expr: str,
        window_fn: _WindowFunction,
    ) -> DataFrame:
        if self.tasks:
            # Rows of a single key compress so well that AQE would coalesce its ranges back into one partition.
            df = df.repartition(self.tasks, "_key", "_range")
        summary_expr = window_fn.summary.format(
            value=value_expr, order=tuple_of(self.order)
        )
        carry_expr = window_fn.carry.format(window="PARTITION BY _key ORDER BY _range")
        carry_df = (
            df.groupBy("_key", "_range")
            .agg(F.expr(f"{summary_expr} AS _summary"))
            .selectExpr("_key", "_range", f"{carry_expr} AS _carry")
        )
        result_expr = window_fn.combine.format(
            within=window_fn.within.format(value=value_expr, window=self._window),
            window=self._window,
        )
        # A broadcast join would not help because the window requires the same shuffle.
        joined_df = df.join(carry_df.hint("shuffle_hash"), ["_key", "_range"], "left")
        return joined_df.selectExpr(
            "* EXCEPT (_carry)", f"{result_expr} AS {quoted(output_col)}"
        )


WindowTransform = Callable[[DataFrame, Timeline], DataFrame]


def get_max_row_per_group(
    df: DataFrame, group_by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order`` in each group. ``group_by`` and ``order`` are SQL expressions.

    Spark keeps one row per group and input partition before the shuffle, so skewed groups are not a problem.
    """
    order_desc = ", ".join(f"{expr} DESC" for expr in order)
    rank_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(group_by)} ORDER BY {order_desc})"
    )
    return df.selectExpr("*", f"{rank_expr} AS _rank").filter("_rank = 1").drop("_rank")


def apply_keyed_window(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    transform: WindowTransform,
    keep_greatest: Sequence[str] = (),
    range_partition: bool = False,
) -> DataFrame:
    """Apply ``transform(df, timeline)``, using a range-partitioned timeline for hot keys.

    ``transform`` may filter rows and add columns, but must preserve its input columns. Rows with the same
    key and order cannot be split, so either ``order`` must be unique per key or ``keep_greatest`` must pick
    which duplicate to keep. Hot key detection scans the keys an extra time, so ``df`` should be cheap to
    recompute. ``range_partition`` puts adjacent keys in the same partition, at the cost of another sampling scan.
    """

    def deduplicate(subset_df: DataFrame) -> DataFrame:
        return (
            get_max_row_per_group(subset_df, ["_key", *order], keep_greatest)
            if keep_greatest
            else subset_df
        )

    keyed_df = df.selectExpr(
        "*", f"{keys[0] if len(keys) == 1 else tuple_of(keys)} AS _key"
    )
    hot_keys = _find_hot_keys(keyed_df)
    is_hot = is_in("xxhash64(_key)", hot_keys.hashes)
    regular_df = keyed_df.filter(f"NOT {is_hot}")
    repartition = (
        regular_df.repartitionByRange if range_partition else regular_df.repartition
    )
    partitioned_df = (
        repartition(hot_keys.tasks, "_key") if hot_keys.tasks else repartition("_key")
    )
    regular_result_df = transform(
        deduplicate(partitioned_df), Timeline(["_key"], order)
    ).drop("_key")
    if not hot_keys.hashes:
        return regular_result_df

    hot_df = materialize(deduplicate(keyed_df.filter(is_hot)))
    ranged_df = hot_df.selectExpr(
        "* EXCEPT (_key)",
        f"{tuple_of(['_key'])} AS _key",
        f"{_range_number_expr(hot_df, order, hot_keys)} AS _range",
    )
    range_timeline = _RangePartitionedTimeline(
        ["_key", "_range"], order, hot_keys.tasks
    )
    return regular_result_df.unionByName(
        transform(ranged_df, range_timeline).drop("_key", "_range")
    )


class _HotKeys(NamedTuple):
    hashes: list[int]
    rows: float
    ranges: int
    tasks: int | None


def _find_hot_keys(keyed_df: DataFrame) -> _HotKeys:
    """Find keys larger than half an average partition. There are at most two per shuffle partition."""
    conf = keyed_df.sparkSession.conf
    min_rows = int(conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    max_keys = min(2 * int(conf.get("spark.sql.shuffle.partitions")), _MAX_HOT_KEYS)
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_rows)
    sample_df = keyed_df.selectExpr("xxhash64(_key) AS hash").sample(fraction, _SEED)
    top_counts = (
        sample_df.rollup("hash").count().orderBy(desc("count")).take(max_keys + 1)
    )
    estimated_counts = {key_hash: count / fraction for key_hash, count in top_counts}
    total_rows = estimated_counts.pop(None, 0)
    threshold = max(min_rows, total_rows / max_keys)
    hashes = [
        key_hash for key_hash, count in estimated_counts.items() if count > threshold
    ]
    hot_rows = sum(estimated_counts[key_hash] for key_hash in hashes)
    return _HotKeys(
        hashes,
        hot_rows,
        math.ceil(2 * hot_rows / threshold),
        _estimate_task_count(keyed_df.sparkSession, total_rows),
    )


def _estimate_task_count(spark: SparkSession, row_count: float) -> int | None:
    """Return the task count for ``row_count`` rows, or None if one per core is enough and AQE may coalesce freely."""
    required_tasks = math.ceil(row_count / _ROWS_PER_TASK)
    if required_tasks <= spark.sparkContext.defaultParallelism:
        return None
    return max(required_tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))


def _range_number_expr(
    hot_df: DataFrame, order: Sequence[str], hot_keys: _HotKeys
) -> str:
    """Build a SQL expression that finds a row's range number by binary search over sampled range boundaries."""
    sort_key = tuple_of(order)
    sample_size = hot_keys.ranges * _SAMPLES_PER_RANGE
    sample_df = (
        hot_df.selectExpr(f"{sort_key} AS place")
        .sample(min(1.0, sample_size / hot_keys.rows), _SEED)
        .limit(4 * sample_size)
    )
    json_col = to_json("place", {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
    bounds = [row[0] for row in sample_df.orderBy("place").select(json_col).collect()][
        ::_SAMPLES_PER_RANGE
    ]
    bounds_type = ArrayType(sample_df.schema["place"].dataType).simpleString()
    sorted_bounds = f"sort_array(from_json({literal('[' + ','.join(bounds) + ']')}, {literal(bounds_type)}))"
    return bisect_right_expr(sorted_bounds, len(bounds), sort_key)
