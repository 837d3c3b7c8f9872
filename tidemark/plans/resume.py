"""Compute resume cursors for the fetchers from landed data, never from wall-clock time."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, expr, lit

from tidemark.functions.spellings import EPOCH_RANGE
from tidemark.functions.sql import any_of, case_when
from tidemark.operators.audits import find_first_missing_pages, find_incomplete_reads
from tidemark.operators.changes import IS_DELETE
from tidemark.operators.conform import Columns
from tidemark.operators.cursors import NEXT_CURSOR
from tidemark.operators.joins import lookup
from tidemark.runtime import materialize
from tidemark.sources.landing import Landing
from tidemark.sources.pages import (
    PAGES_TABLE,
    PageTable,
    page_records_expr,
    read_change_feeds,
)
from tidemark.sources.table import SourceTable

REQUESTS = "read_requests"

_REQUEST_KEY = ("account", "repository_owner", "repository_name")
_FEED_KEY = ("service", "source_table", *_REQUEST_KEY, IS_DELETE)
_READ_KEY = (*_FEED_KEY, "read_id")


def compute_request_cursors(
    landing: Landing, tables: Iterable[SourceTable]
) -> DataFrame:
    """Compute ``next_cursor`` for paginated tables with a cursor: the latest change time minus the lookback.

    There is one cursor per account, table and repository, and a separate one for deletes. Only the pages before
    a read's first missing or malformed page count, so the next read refetches the lost data. The cursor stays
    at that gap, regardless of later data, until a read is requested from at or before it. If ``read_requests``
    has no start position for a read, the read's oldest record is used instead.
    """

    def build_projection(table: PageTable, columns: Columns) -> Columns:
        resume_at = f"try_cast({table.cursor_value(columns)} - {table.lookback_seconds} AS DECIMAL(18, 6))"
        return {
            **{name: name for name in (*_REQUEST_KEY, "read_id", "page_no")},
            "resume_at": resume_at,
        }

    cursor_tables = list(
        {
            table.full_name: table
            for table in tables
            if isinstance(table, PageTable) and table.cursor
        }.values()
    )
    if not cursor_tables:
        raise ValueError("none of the tables is read in pages by a cursor")
    by_page = read_change_feeds(landing, cursor_tables, build_projection).groupBy(
        *_READ_KEY, "page_no"
    )
    cursor_ranges = by_page.agg(
        expr("min(resume_at) AS oldest"), expr("max(resume_at) AS newest")
    )
    return _compute_resume_positions(
        _apply_requested_starts(
            _summarize_reads(_validate_pages(landing, cursor_tables), cursor_ranges),
            landing,
        )
    )


def _validate_pages(landing: Landing, tables: Sequence[PageTable]) -> DataFrame:
    """Return the tables' pages without their bodies, with ``is_whole`` flagging those that parse."""
    pages = landing.spread(
        PAGES_TABLE,
        landing.read(PAGES_TABLE).filter(any_of(table.reads_page for table in tables)),
    )
    is_delete = case_when({table.owns_page: table.lists_deletes for table in tables})
    is_parseable = f"{page_records_expr(tables)} IS NOT NULL"
    return materialize(
        pages.selectExpr(
            "* EXCEPT (body)",
            f"{is_delete} AS {IS_DELETE}",
            f"{is_parseable} AS is_whole",
        )
    )


def _summarize_reads(pages: DataFrame, cursor_ranges: DataFrame) -> DataFrame:
    """Return one row per read with a gap flag (``has_hole``) and its pre-gap cursor range (``began``, ``reached``)."""
    ranges_with_gaps = lookup(
        cursor_ranges, find_first_missing_pages(pages, "is_whole"), ["read_id"]
    )
    progress = ranges_with_gaps.groupBy(*_READ_KEY).agg(
        expr("min(IF(page_no < first_hole, oldest, NULL)) AS began"),
        expr("max(IF(page_no < first_hole, newest, NULL)) AS reached"),
        expr("min(oldest) AS oldest"),
        expr("count(*) > 0 AS has_records"),
    )
    incomplete_reads = find_incomplete_reads(pages, "is_whole").selectExpr(
        "read_id", "true AS has_hole"
    )
    reads = pages.groupBy(*_READ_KEY).agg(expr("min(fetched_at) AS started_at"))
    return lookup(
        lookup(reads, progress, _READ_KEY, "left"),
        incomplete_reads,
        ["read_id"],
        "left",
    )


def _apply_requested_starts(reads: DataFrame, landing: Landing) -> DataFrame:
    """Set ``began`` to each logged read's requested start (``asked``), which is year 1 for a full read.

    ``began`` is null if the read made no progress before its first gap.
    """
    if not landing.has(REQUESTS):
        return reads.withColumn("asked", lit(None))
    requested_start = f"coalesce(try_cast(requested_from AS DECIMAL(18, 6)), {EPOCH_RANGE[0]}) AS asked"
    joined_df = lookup(
        reads,
        landing.read(REQUESTS).selectExpr("read_id", requested_start),
        ["read_id"],
        "left",
    )
    return joined_df.withColumn(
        "began", expr("IF(has_hole AND reached IS NULL, NULL, coalesce(asked, began))")
    )


def _compute_resume_positions(reads: DataFrame) -> DataFrame:
    """Return, per feed, the start (``edge``) of the earliest gap not yet backfilled, or else the latest position."""
    feed_window = Window.partitionBy(*_FEED_KEY)
    preceding_rows = (Window.unboundedPreceding, -1)
    earlier_reads = feed_window.orderBy("started_at", "read_id").rowsBetween(
        *preceding_rows
    )
    later_reads = feed_window.orderBy(desc("started_at"), desc("read_id")).rowsBetween(
        *preceding_rows
    )
    gap_start = coalesce("reached", F.max("reached").over(earlier_reads))
    backfill_start = F.min("began").over(later_reads)
    # A gap at the very start of a feed has a null `edge`. To backfill it, a later read must start at or before the
    # original requested start or, if that was not logged, before every record that follows the gap.
    is_backfilled = "coalesce(back_to <= edge, back_to <= asked, back_to < oldest, back_to IS NOT NULL)"
    first_open_gap = f"min(IF(has_hole AND NOT {is_backfilled}, struct(edge), NULL))"
    by_feed = reads.withColumns({"edge": gap_start, "back_to": backfill_start}).groupBy(
        *_FEED_KEY
    )
    cursors = by_feed.agg(
        expr(
            f"timestamp_seconds(IF({first_open_gap} IS NULL, max(reached), {first_open_gap}.edge)) AS {NEXT_CURSOR}"
        ),
        expr("bool_or(has_records) AS has_records"),
    )
    return cursors.filter("has_records").drop("has_records")
