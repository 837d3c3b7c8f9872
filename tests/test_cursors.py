"""Tests for cursors, batching and backfill slices."""

from __future__ import annotations

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException

from tests.support import at, make_df, collect_rows
from tidemark.operators.changes import ChangeRules
from tidemark.operators.cursors import paginate_backlog, get_next_batch
from tidemark.operators.slices import (
    split_into_day_slices,
    extract_partitioned,
    split_into_time_slices,
)
from tidemark.plans.cursor_loop import run_cursor_sync
from tidemark.sinks.appends import AppendTable
from tidemark.sinks.changes import Scd1Table
from tidemark.sinks.cursors import CursorTable

MINUTES_PER_DAY = 24 * 60


def test_batches_resume_across_ties_and_many_duplicates(spark):
    distinct_rows = [(at(0), row_id) for row_id in range(4)] + [(at(1), 0)]
    pending_df = make_df(
        spark, "time TIMESTAMP, id INT", distinct_rows[:1] * 30 + distinct_rows
    )
    fetched_rows, cursor = [], None
    while batch := collect_rows(
        get_next_batch(pending_df, ["time", "id"], size=3, after=cursor)
    ):
        assert [row[0] for row in batch] == list(range(1, len(batch) + 1))
        fetched_rows += [row[1:] for row in batch]
        cursor = fetched_rows[-1]
    assert fetched_rows == distinct_rows


def test_splits_backlog_into_pages_and_batches(spark):
    backlog_df = make_df(
        spark,
        "scope STRING, id INT",
        [("a", row_id) for row_id in (5, 4, 4, 3, 2, 1)] + [("b", 9)],
    )
    pages_df = paginate_backlog(
        backlog_df, "scope", ["id"], page_size=2, pages_per_batch=2
    )
    assert collect_rows(pages_df) == [
        ("a", 1, 1, 2, 2),
        ("a", 2, 1, 2, 4),
        ("a", 3, 2, 1, 5),
        ("b", 1, 1, 1, 9),
    ]


def test_sync_can_be_retried_after_failing_before_cursors_are_saved(
    spark, tmp_path, monkeypatch
):
    def run_sync(sync_no, rows):
        table = Scd1Table(spark, str(tmp_path / "rows"), ChangeRules(["id"], "time"))
        cursors = CursorTable(spark, str(tmp_path / "cursors"), "scope")
        run_cursor_sync(
            make_df(spark, "scope STRING, id INT, time TIMESTAMP", rows),
            sync_no,
            config_df,
            table,
            cursors,
        )
        return collect_rows(table.read(), "id"), collect_rows(cursors.read())

    config_df = make_df(
        spark,
        "scope STRING, read_from TIMESTAMP, lookback_seconds INT",
        [("a", at(10), 60), ("idle", at(3), 0)],
    )
    first_batch = [
        ("a", 1, at(9)),
        ("a", 2, at(20)),
        ("new", 3, None),
        ("new", None, at(20)),
    ]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(CursorTable, "save", lambda *_: 1 / 0)
        run_sync(1, first_batch)
    expected_cursors = [("a", at(19)), ("idle", at(3)), ("new", at(15))]
    assert run_sync(1, first_batch) == ([(2,), (3,)], expected_cursors)
    assert run_sync(2, [("a", 4, at(19)), ("a", 5, at(18)), ("new", 6, None)]) == (
        [(2,), (3,), (4,)],
        expected_cursors,
    )


def test_time_slices_are_contiguous_and_non_empty(spark):
    spans = [
        (0, at(0), at(120)),
        (1, at(0.5), at(61)),
        (2, at(5), at(5)),
        (3, at(9), at(5)),
        (4, None, at(5)),
    ]
    slices_df = split_into_time_slices(
        make_df(spark, "id INT, a TIMESTAMP, b TIMESTAMP", spans), "a", "b"
    ).drop("a", "b")
    assert collect_rows(slices_df) == [
        (0, 1, at(0), at(60)),
        (0, 2, at(60), at(120)),
        (1, 1, at(0.5), at(60.5)),
        (1, 2, at(60.5), at(61)),
    ]


def test_day_slices_include_both_endpoints(spark):
    spans = [
        (0, at(MINUTES_PER_DAY - 1), at(7 * MINUTES_PER_DAY + 1)),
        (1, at(9 * MINUTES_PER_DAY), at(MINUTES_PER_DAY + 5)),
    ]
    slices_df = split_into_day_slices(
        make_df(spark, "id INT, a TIMESTAMP, b TIMESTAMP", spans), "a", "b"
    ).drop("a", "b")
    assert collect_rows(slices_df) == [
        (0, 1, at(0), at(6 * MINUTES_PER_DAY)),
        (0, 2, at(7 * MINUTES_PER_DAY), at(7 * MINUTES_PER_DAY)),
        (1, 1, at(MINUTES_PER_DAY), at(MINUTES_PER_DAY)),
    ]


def test_extraction_runs_custom_fetcher_and_propagates_slice_failures(spark):
    def fetch_children(slice_spec):
        if slice_spec["id"] == 3:
            raise ConnectionError("the source is down")
        return ({"child": child_id} for child_id in range(slice_spec["id"] * 3000))

    fetched_df = extract_partitioned(
        spark.range(3), fetch_children, "child INT", tasks=2
    )
    assert collect_rows(fetched_df.groupBy("id").count()) == [(1, 3000), (2, 6000)]
    with pytest.raises(PythonException, match="the source is down"):
        extract_partitioned(
            spark.range(4), fetch_children, "child INT", tasks=1
        ).collect()


def test_task_retry_after_partial_failure_writes_each_record_exactly_once(
    spark, tmp_path
):
    def flaky_fetch(slice_spec):
        yield from (
            {"number": number}
            for number in range(slice_spec["shard"], 30_000, slice_spec["shards"])
        )
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost after most of the slice was written")

    table = AppendTable(spark, str(tmp_path))
    table.apply(
        extract_partitioned(
            spark.range(1), flaky_fetch, "number INT", shards=2, tasks=2
        )
    )
    assert collect_rows(table.read(), "count(*)", "count(DISTINCT number)") == [
        (30_000, 30_000)
    ]
