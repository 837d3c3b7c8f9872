"""Incremental reads: select new rows since a cursor, split them into batches, and advance the cursor."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_first, coalesce, expr, max_by, row_number

from tidemark.functions.sql import (
    any_of,
    array_of,
    literal,
    is_in,
    quoted,
    struct_of,
    tuple_of,
)
from tidemark.functions.times import micros_between, add_seconds, utc_date
from tidemark.operators.joins import lookup
from tidemark.operators.timeline import apply_keyed_window

READ_FROM = "read_from"
NEXT_CURSOR = "next_cursor"
LOOKBACK = "lookback_seconds"

# Defaults for how far a new cursor lags the latest change, and for the maximum batch size.
DEFAULT_LOOKBACK_SECONDS = 300
PAGE_SIZE = 100
PAGES_PER_BATCH = 50

# `get_next_batch` fetches this many batches' worth of rows before falling back to deduplicating the full backlog.
_HEADROOM_FACTOR = 4
_MAX_PUSHDOWN_SCOPES = 1000


def filter_since_cursor(
    df: DataFrame, bounds: DataFrame, scope_col: str, sequence_by: str
) -> DataFrame:
    """Return the rows at or after their scope's ``read_from``, which is added as a column.

    ``bounds`` has one row per scope. A scope without a bound keeps all rows, including those with a null sequence.
    """
    with_bounds = lookup(df, bounds.select(scope_col, READ_FROM), [scope_col], "left")
    return with_bounds.filter(
        f"{READ_FROM} IS NULL OR {quoted(sequence_by)} >= {READ_FROM}"
    )


def push_down_cursor_filter(
    df: DataFrame, bounds: DataFrame, scope_col: str, sequence_by: str
) -> DataFrame:
    """Prefilter stored rows for `filter_since_cursor` with a predicate that, unlike a join condition, is pushed down.

    Keeps rows at or after the earliest bound, plus all rows of unbounded scopes. Finding those scopes scans
    only the scope column. If there are too many to list in the predicate, ``df`` is returned unfiltered.
    """
    scope_bounds = lookup(
        df.select(scope_col).distinct(),
        bounds.select(scope_col, READ_FROM),
        [scope_col],
        "left",
    )
    earliest_bounds = (
        scope_bounds.orderBy(asc_nulls_first(READ_FROM))
        .limit(_MAX_PUSHDOWN_SCOPES + 1)
        .toArrow()
        .to_pylist()
    )
    unbounded = [row[scope_col] for row in earliest_bounds if row[READ_FROM] is None]
    if len(unbounded) == len(earliest_bounds):
        return df
    cursor_filter = f"{quoted(sequence_by)} >= {literal(earliest_bounds[len(unbounded)][READ_FROM])}"
    scope_filter = is_in(
        quoted(scope_col), (name for name in unbounded if name is not None)
    )
    return df.filter(
        any_of(
            [
                cursor_filter,
                scope_filter,
                *([f"{quoted(scope_col)} IS NULL"] if None in unbounded else []),
            ]
        )
    )


def filter_since_cursor_or_null(
    df: DataFrame, time_col: str, cursor: datetime
) -> DataFrame:
    """Return the rows at or after the cursor, plus rows with a null timestamp, since those may have changed too."""
    return df.filter(
        f"{quoted(time_col)} IS NULL OR {quoted(time_col)} >= {literal(cursor)}"
    )


def filter_recent_span(
    df: DataFrame, time_col: str, as_of: datetime, span: timedelta
) -> DataFrame:
    """Limit an initial load to rows in the half-open interval ``[as_of - span, as_of)``."""
    return df.filter(
        f"{quoted(time_col)} >= {literal(as_of - span)} AND {quoted(time_col)} < {literal(as_of)}"
    )


def filter_recent_days(
    df: DataFrame, time_col: str, as_of: datetime, span: timedelta
) -> DataFrame:
    """Limit an initial load to the full UTC days that overlap the span ending at ``as_of``."""
    first_day = utc_date(literal(as_of - span))
    last_day = utc_date(literal(as_of))
    return df.filter(f"{utc_date(quoted(time_col))} BETWEEN {first_day} AND {last_day}")


def compute_next_cursors(
    increment: DataFrame, bounds: DataFrame, scope_col: str, sequence_by: str
) -> DataFrame:
    """Return ``rows_read``, the ``newest`` sequence read, and ``next_cursor`` for each scope in either input.

    The cursor is the newest sequence minus the scope's ``lookback_seconds`` in ``bounds``, so the next
    run picks up late-arriving rows. It never moves backward, and an empty read leaves it unchanged.
    """
    read_df = increment.selectExpr(
        quoted(scope_col), "true AS is_read", f"{quoted(sequence_by)} AS sequence"
    )
    candidate_cursor = add_seconds(
        "max(sequence)",
        f"-bigint(coalesce(max({LOOKBACK}), {DEFAULT_LOOKBACK_SECONDS}))",
    )
    return (
        read_df.unionByName(bounds, allowMissingColumns=True)
        .groupBy(scope_col)
        .agg(
            expr("count(is_read) AS rows_read"),
            expr("max(sequence) AS newest"),
            expr(f"greatest(max({READ_FROM}), {candidate_cursor}) AS {NEXT_CURSOR}"),
        )
    )


def with_next_start_dates(files: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``next_start_date``: the first date since the export's start not covered by this file or an earlier one.

    ``files`` has one row per export file, with inclusive ``from_date`` and ``to_date``. Resuming the export at
    ``next_start_date`` refetches any missing range. The only candidates are a ``from_date`` or the day after a
    ``to_date``, and each applies from the file that introduces it until the first file that covers it.
    """
    ranked = files.withColumn("_rank", row_number().over(Window.orderBy(*order)))
    days = ranked.filter("from_date <= to_date").selectExpr(
        "_rank", "explode(sequence(from_date, to_date)) AS day"
    )
    covered = days.groupBy("day").agg(expr("min(_rank) - 1 AS last"))
    boundaries = ranked.selectExpr(
        "_rank", "explode(array(from_date, greatest(from_date, to_date + 1))) AS day"
    )
    candidates = (
        boundaries.groupBy("day")
        .agg(expr("min(_rank) AS first"))
        .join(covered, "day", "left")
    )
    candidates = candidates.withColumn(
        "last", coalesce("last", files.selectExpr("int(count(*))").scalar())
    )
    uncovered_days = candidates.filter("first <= last").selectExpr(
        "day", "explode(sequence(first, last)) AS _rank"
    )
    start_dates = uncovered_days.groupBy("_rank").agg(
        expr("min(day) AS next_start_date")
    )
    return ranked.join(start_dates, "_rank", "left").drop("_rank")


def get_next_batch(
    pending: DataFrame,
    order: Sequence[str],
    size: int = PAGE_SIZE * PAGES_PER_BATCH,
    after: Sequence | None = None,
) -> DataFrame:
    """Return the first ``size`` distinct rows by ``order``, numbered from 1 in ``batch_position``.

    ``order`` must uniquely identify a row. For the next batch, pass the last row's ``order`` values as ``after``
    (keyset pagination). A top-k scan usually finds the batch without a shuffle; the full backlog is
    deduplicated first only when duplicates leave too few distinct rows in the top k.
    """
    sort_key = tuple_of(map(quoted, order))
    if after is not None:
        pending = pending.filter(
            f"{quoted(order[0])} >= {literal(after[0])} AND {sort_key} > {tuple_of(map(literal, after))}"
        )
    top_k = pending.orderBy(*order).limit(_HEADROOM_FACTOR * size)
    row_count, distinct_count = top_k.selectExpr(
        "count(*)", f"count(DISTINCT {sort_key})"
    ).first()
    candidates = (
        top_k
        if row_count < _HEADROOM_FACTOR * size or distinct_count >= size
        else pending
    )
    batch = candidates.distinct().orderBy(*order).limit(size)
    return batch.selectExpr(
        f"row_number() OVER (ORDER BY {', '.join(map(quoted, order))}) AS batch_position",
        "*",
    )


def paginate_backlog(
    backlog: DataFrame,
    scope_col: str,
    order: Sequence[str],
    page_size: int = PAGE_SIZE,
    pages_per_batch: int = PAGES_PER_BATCH,
) -> DataFrame:
    """Split each scope's distinct rows into pages and batches, with ``last_<column>`` as each page's resume cursor."""
    order_cols = [quoted(name) for name in order]
    numbered = apply_keyed_window(
        backlog.select(scope_col, *order),
        [quoted(scope_col)],
        order_cols,
        lambda df, timeline: timeline.number(df, "_number"),
        keep_greatest=order_cols,
    )
    pages = numbered.groupBy(
        scope_col, expr(f"(_number - 1) div {page_size} + 1 AS page_no")
    ).agg(
        expr("int(count(*)) AS changes"),
        *(max_by(name, "_number").alias(f"last_{name}") for name in order),
    )
    return pages.selectExpr(
        quoted(scope_col),
        "page_no",
        f"(page_no - 1) div {pages_per_batch} + 1 AS batch_no",
        f"* EXCEPT ({quoted(scope_col)}, page_no)",
    )


def count_lookback_misses(
    versions: DataFrame,
    scope_col: str,
    sequence_by: str,
    arrived_at: str,
    lookbacks: Sequence[int],
) -> DataFrame:
    """Count, per scope and lookback, the late-arriving versions that a cursor with that lookback would miss.

    The cursor tracks the maximum sequence that arrived strictly earlier. Versions with the same arrival time
    are processed in ascending sequence order, so none of them can put another behind the running maximum.
    """
    sequence = quoted(sequence_by)
    # The other columns only reduce skew when many versions share both timestamps, as in a bulk update.
    other_cols = [
        quoted(name)
        for name in versions.columns
        if name not in (scope_col, arrived_at, sequence_by)
    ]
    with_watermark = apply_keyed_window(
        versions,
        [quoted(scope_col)],
        [quoted(arrived_at), sequence, *other_cols],
        lambda df, timeline: timeline.maximum(df, "_mark", sequence),
    )
    lag_micros = micros_between(sequence, "_mark")
    counts = array_of(
        struct_of(
            {
                "lookback_seconds": str(seconds),
                "versions": "count(*)",
                "missed": f"count_if({lag_micros} > {seconds} * 1000000L)",
            }
        )
        for seconds in lookbacks
    )
    return (
        with_watermark.groupBy(scope_col)
        .agg(expr(f"{counts} AS counts"))
        .selectExpr(quoted(scope_col), "inline(counts)")
    )
