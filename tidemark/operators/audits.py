"""Data quality checks on what a sync read and stored. Each aggregates by key first, so hot keys stay cheap."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tidemark.functions.sql import all_of, field_path, quoted, tuple_of
from tidemark.operators.changes import ChangeRules, is_delete
from tidemark.operators.conform import with_columns_evaluated_once


def audit_keys(
    df: DataFrame, load_col: str, keys: Sequence[str], cursor: str | None = None
) -> DataFrame:
    """Count null keys, null cursors, distinct keys and duplicate (key, cursor) pairs per load.

    ``passed`` is true if the load has no null keys or cursors and, for a table without a cursor, no duplicate keys.
    """
    has_key = all_of(f"{field_path(key)} IS NOT NULL" for key in keys)
    versions = df.selectExpr(
        quoted(load_col),
        f"IF({has_key}, {tuple_of(map(field_path, keys))}, NULL) AS key",
        f"{field_path(cursor) if cursor else 'true'} AS cursor",
    )
    counts = (
        versions.groupBy(load_col, "key", "cursor")
        .agg(expr("count(*) AS copies"))
        .groupBy(load_col)
        .agg(
            expr("sum(copies) AS row_count"),
            expr("sum(IF(key IS NULL, copies, 0)) AS null_keys"),
            expr("sum(IF(cursor IS NULL, copies, 0)) AS null_cursors"),
            expr("count(DISTINCT key) AS distinct_keys"),
            expr("sum(IF(key IS NULL, 0, copies - 1)) AS repeated_rows"),
        )
    )
    failure_cols = ["null_keys", "null_cursors", *([] if cursor else ["repeated_rows"])]
    return counts.selectExpr(
        "*", f"{all_of(f'{name} = 0' for name in failure_cols)} AS passed"
    )


def audit_reads(
    written_df: DataFrame,
    read_df: DataFrame,
    load_cols: Sequence[str],
    mapping: Mapping[str, str],
) -> DataFrame:
    """Reconcile written rows against read records for each load that had writes.

    Returns the counts ``written``, ``records_read`` and ``found`` (written rows that were read back).
    ``mapping`` maps columns of ``written_df`` to columns or dotted paths in ``read_df``. Comparison is null-safe.
    """
    group_cols = [quoted(name) for name in load_cols]
    combined = written_df.selectExpr(
        *group_cols, f"{tuple_of(map(quoted, mapping))} AS content", "true AS is_write"
    ).union(
        read_df.selectExpr(
            *group_cols, tuple_of(map(field_path, mapping.values())), "false"
        )
    )
    return (
        combined.groupBy(*group_cols, "content")
        .agg(
            expr("count_if(is_write) AS writes"),
            expr("count_if(NOT is_write) AS reads"),
        )
        .groupBy(*group_cols)
        .agg(
            expr("sum(writes) AS written"),
            expr("sum(reads) AS records_read"),
            expr("sum(IF(reads > 0, writes, 0)) AS found"),
        )
        .filter("written > 0")
        .selectExpr("*", "records_read >= written AND found = written AS passed")
    )


def audit_growth(
    written_df: DataFrame,
    changes: DataFrame,
    rules: ChangeRules,
    scope_col: str,
    load_col: str,
) -> DataFrame:
    """Compare the growth of the latest-state table of ``changes`` with the rows written to its source.

    Returns one row per scope and load. ``inserted`` counts keys that became active in the scope and ``deleted``
    counts keys that left it; together they account for the change from ``size_before`` to ``size_after``.
    ``passed`` is true if the load inserted at least as many rows as were ``written``.
    """
    schema = changes.schema
    state = f"struct({tuple_of(rules.precedence(schema))} AS place, IF({is_delete(schema)}, NULL, scope) AS live_in)"
    by_key_and_load = changes.withColumns(
        {"scope": col(scope_col), "load": col(load_col)}
    ).groupBy(expr(f"{tuple_of(rules.key_values(schema))} AS key"), "load")
    running_max_prefix = "max(state) OVER (PARTITION BY key ORDER BY load ROWS BETWEEN UNBOUNDED PRECEDING AND"
    transitions = by_key_and_load.agg(expr(f"max({state}) AS state")).selectExpr(
        "load",
        f"({running_max_prefix} 1 PRECEDING)).live_in AS was",
        f"({running_max_prefix} CURRENT ROW)).live_in AS now",
    )
    events = transitions.filter("NOT was <=> now").selectExpr(
        "stack(2, 'inserted', now, 'deleted', was)", "load"
    )
    writes = written_df.selectExpr(
        "'written' AS event",
        f"{quoted(scope_col)} AS scope",
        f"{quoted(load_col)} AS load",
    )
    events = writes.union(events)
    counts = (
        expr(f"count_if(event = '{name}') AS {name}")
        for name in ("written", "inserted", "deleted")
    )
    running_size = "sum(inserted - deleted) OVER (PARTITION BY scope ORDER BY load)"
    return (
        events.filter("scope IS NOT NULL")
        .groupBy("scope", "load")
        .agg(*counts)
        .selectExpr(
            "*",
            f"{running_size} - inserted + deleted AS size_before",
            f"{running_size} AS size_after",
        )
        .selectExpr("*", "inserted >= written AS passed")
        .withColumnsRenamed({"scope": scope_col, "load": load_col})
    )


def find_first_missing_pages(pages: DataFrame, is_whole: str) -> DataFrame:
    """Return ``first_hole`` per ``read_id``: the lowest page number, starting at 1, with no complete page."""
    flagged = with_columns_evaluated_once(pages, {"_whole": is_whole})
    # Expect page 1 and the page after every complete page.
    page_numbers = flagged.selectExpr(
        "read_id",
        "stack(3, 1L, false, bigint(page_no), _whole, IF(_whole, page_no + 1L, 1L), false) AS (no, landed)",
    )
    expected = (
        page_numbers.filter("no > 0")
        .groupBy("read_id", "no")
        .agg(expr("bool_or(landed) AS landed"))
    )
    missing = expected.filter("NOT landed")
    return missing.groupBy("read_id").agg(expr("min(no) AS first_hole"))


def find_incomplete_reads(pages: DataFrame, is_whole: str) -> DataFrame:
    """Return paginated reads that have a missing or incomplete page, or stopped while the API still reported more.

    ``pages`` has ``read_id``, ``page_no`` and ``has_more``; ``is_whole`` is a SQL predicate for a complete page.
    """
    return (
        pages.selectExpr("read_id", "page_no", "has_more", f"{is_whole} AS is_whole")
        .groupBy("read_id", "page_no")
        .agg(
            expr("bool_or(is_whole) AS is_whole"), expr("bool_or(has_more) AS has_more")
        )
        .groupBy("read_id")
        .agg(
            expr("max(page_no) AS last_page_no"),
            expr(
                "int(greatest(max(page_no), 0) - count_if(is_whole AND page_no > 0)) AS missing_pages"
            ),
            expr("max_by(has_more, page_no) AS cut_short"),
        )
        .filter("missing_pages > 0 OR cut_short")
    )
