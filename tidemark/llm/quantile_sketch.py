"""Quantile sketches stored as DataFrame rows, with one count per group and logarithmic bucket.

Implements "DDSketch" (Masson, Rim and Lee, 2019). Sketches merge by summing their counts, so the result
does not depend on how rows were partitioned across tasks, groups or runs. A group needs at most a few
thousand rows, regardless of how many values it has.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, greatest, lit, log, when

RELATIVE_ERROR = 0.005

_GAMMA = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
# Values at or below this threshold fall into bucket 0 and are reported as zero.
_MIN_VALUE = 1e-6


def build_sketches(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Sketch the non-negative ``value_col`` per group, returning ``group_cols``, ``bucket`` and ``n``. Nulls are skipped."""
    bucket = ceil(log(_GAMMA, greatest(col(value_col) / _MIN_VALUE, lit(1.0))))
    return (
        df.filter(col(value_col).isNotNull())
        .groupBy(*group_cols, bucket.alias("bucket"))
        .agg(count("*").alias("n"))
    )


def merge(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge sketches by ``group_cols``, either to roll up finer groups or to combine separate runs."""
    return sketches.groupBy(*group_cols, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches: DataFrame, group_cols: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each group's count ``n`` and, for each named probability, the smallest value whose CDF reaches it."""
    window = Window.partitionBy(*group_cols)
    bucket_value = 2 * _MIN_VALUE * F.pow(lit(_GAMMA), "bucket") / (_GAMMA + 1)
    ranked_df = sketches.select(
        *group_cols,
        "n",
        when(col("bucket") > 0, bucket_value).otherwise(0.0).alias("_value"),
        (F.sum("n").over(window.orderBy("bucket")) / F.sum("n").over(window)).alias(
            "_rank"
        ),
    )
    quantile_exprs = (
        F.min(when(col("_rank") >= p, col("_value"))).alias(name)
        for name, p in probabilities.items()
    )
    return ranked_df.groupBy(*group_cols).agg(F.sum("n").alias("n"), *quantile_exprs)


def rescale_sketches(
    sketches: DataFrame, group_cols: Sequence[str], size: int
) -> DataFrame:
    """Resample each sketch to exactly ``size`` values at evenly spaced ranks, giving it that weight in a `merge`."""
    window = Window.partitionBy(*group_cols)
    cumulative_count = F.sum("n").over(window.orderBy("bucket"))
    total_count = F.sum("n").over(window)
    scaled_count = F.round(size * cumulative_count / total_count) - F.round(
        size * (cumulative_count - col("n")) / total_count
    )
    return sketches.select(
        *group_cols, "bucket", scaled_count.cast("long").alias("n")
    ).filter("n > 0")
