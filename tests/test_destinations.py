"""Tests for sink tables: batching, replays, failure recovery, schema evolution and full refreshes."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.support import assert_same_rows, at, make_df, plans_written, collect_rows
from tests.test_changes import (
    FEED_SCHEMA,
    RULES,
    expected_history,
    expected_latest,
    make_random_feed,
    versions,
)
from tidemark.operators.changes import ChangeRules
from tidemark.sinks.appends import AppendTable, DeduplicatedTable
from tidemark.sinks.changes import Scd2Table, Scd1Table
from tidemark.sinks.cursors import CursorTable
from tidemark.sinks.destination import RECEIVED, RejectedRowsError
from tidemark.sinks.statistics import PeriodStatisticsTable, SampleColumns


def make_overlapping_batches(spark, rows, sizes):
    """Yield consecutive batches, each overlapping the previous one by a few rows."""
    start = 0
    for size in sizes:
        yield make_df(spark, FEED_SCHEMA, rows[max(start - 3, 0) : start + size])
        start += size


@pytest.mark.parametrize("range_bytes", [None, 1500])
def test_scd1_result_is_independent_of_batching_and_partitioning(
    spark, tmp_path, range_bytes
):
    rows = make_random_feed(8, 100)
    for batch in make_overlapping_batches(spark, rows, [60, 10, 10, 10, 10]):
        table = Scd1Table(spark, str(tmp_path), RULES, range_bytes=range_bytes)
        table.apply(batch)
    assert_same_rows(table.read().select("key", "value"), expected_latest(rows))
    assert {row for (row,) in collect_rows(table.quarantine(), "delivery")} == {
        row[3] for row in rows if row[0] is None
    }
    assert table.part_count == len(table.ranges.names) and (
        table.part_count > 1
    ) == bool(range_bytes)


@pytest.mark.parametrize("range_bytes", [None, 1500])
def test_scd2_result_is_independent_of_batching_and_partitioning(
    spark, tmp_path, range_bytes
):
    rows = make_random_feed(9, 200)
    for batch in make_overlapping_batches(spark, rows, [180, 10, 10]):
        table = Scd2Table(spark, str(tmp_path), RULES, range_bytes=range_bytes)
        table.apply(batch)
    assert_same_rows(versions(table.read()), expected_history(rows))
    assert table.received().count() == len(
        {row[:2] for row in rows if row[0] is not None}
    )


def test_out_of_order_delete_closes_late_arriving_version(spark, tmp_path):
    table = Scd2Table(spark, str(tmp_path), RULES)
    for change in [("a", 5, True, 1, None), ("a", 1, False, 2, "A")]:
        table.apply(make_df(spark, FEED_SCHEMA, [change]))
    assert collect_rows(table.read(), "valid_from", "valid_to") == [(1, 5)]


def test_batch_replay_is_idempotent(spark, tmp_path):
    assert AppendTable(spark, str(tmp_path)).apply(spark.range(2), {"feed": 0})
    reopened = AppendTable(spark, str(tmp_path))
    assert not reopened.apply(spark.range(2), {"feed": 0})
    assert reopened.apply(spark.range(1), {"other feed": 0})
    assert collect_rows(reopened.read()) == [(0,), (0,), (1,)]


def test_read_after_returns_rows_appended_since_bookmark(spark, tmp_path):
    table = AppendTable(spark, tmp_path)
    bookmarks = []
    for batch_id, batch in enumerate(
        [spark.range(10, 9000), spark.range(1), spark.range(2)]
    ):
        table.apply(batch, {"feed": batch_id})
        bookmarks.append(table.bookmark)
    assert [table.read_after(bookmark).count() for bookmark in [None, *bookmarks]] == [
        8993,
        3,
        2,
        0,
    ]


def test_failed_batch_preserves_last_committed_state(spark, tmp_path, monkeypatch):
    table = Scd1Table(spark, str(tmp_path), RULES)
    table.apply(make_df(spark, FEED_SCHEMA, [("a", 1, False, 1, "A")]), {"feed": 1})
    update_df = make_df(
        spark, FEED_SCHEMA, [("a", 2, False, 2, "B"), (None, 2, False, 3, "C")]
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Scd1Table, "_put_back", lambda *_, **__: 1 / 0)
        table.apply(update_df, {"feed": 2})

    reopened = Scd1Table(spark, str(tmp_path), RULES)
    assert (collect_rows(reopened.read(), "value"), reopened.progress) == (
        [("A",)],
        {"feed": 1},
    )
    table.apply(update_df, {"feed": 2})
    assert (collect_rows(table.read(), "value"), table.quarantine().count()) == (
        [("B",)],
        1,
    )


def test_concurrent_writer_cannot_overwrite_commit(spark, tmp_path):
    first_writer = AppendTable(spark, str(tmp_path))
    second_writer = AppendTable(spark, str(tmp_path))
    first_writer.apply(spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.apply(spark.range(5))
    assert AppendTable(spark, str(tmp_path)).read().count() == 1


def test_strict_mode_rejects_entire_batch_with_invalid_rows(spark, tmp_path):
    table = Scd1Table(spark, str(tmp_path), RULES, strict=True)
    with pytest.raises(RejectedRowsError, match="key: missing"):
        table.apply(
            make_df(
                spark, FEED_SCHEMA, [("a", 1, False, 1, "A"), (None, 1, False, 2, "B")]
            )
        )
    assert not table.is_loaded
    with pytest.raises(LookupError):
        table.read()


@pytest.mark.parametrize("kind", [Scd1Table, Scd2Table])
def test_schema_evolution_adds_fields_and_rejects_type_changes(spark, tmp_path, kind):
    table = kind(spark, str(tmp_path), ChangeRules(["id"], "seq"))
    table.apply(make_df(spark, "id INT, seq INT, p STRUCT<a: INT>", [(1, 1, {"a": 1})]))
    table.apply(
        make_df(
            spark,
            "id INT, seq INT, x INT, p STRUCT<b: INT, a: INT>",
            [(2, 1, 5, {"a": 2, "b": 3})],
        )
    )
    assert collect_rows(table.read(), "id", "p", "x") == [
        (1, {"a": 1, "b": None}, None),
        (2, {"a": 2, "b": 3}, 5),
    ]
    with pytest.raises(ValueError, match="p.a changed from int to string"):
        table.apply(make_df(spark, "id INT, seq INT, p STRUCT<a: STRING>", []))


def test_changing_rules_requires_full_refresh(spark, tmp_path):
    batch = make_df(
        spark, FEED_SCHEMA, [("a", 2, False, 1, "A"), ("a", 1, False, 2, "B")]
    )
    Scd1Table(spark, str(tmp_path), RULES).apply(batch, {"feed": 0})
    table = Scd1Table(spark, str(tmp_path), ChangeRules(["key"], "delivery"))
    with pytest.raises(ValueError, match="full refresh"):
        table.apply(batch, {"feed": 1})
    checkpoint = table.checkpoint("feed")
    table.reset()
    assert table.apply(batch, {"feed": 0}) and table.checkpoint("feed") != checkpoint
    assert collect_rows(table.read(), "value") == [("B",)]


def test_deduplication_prunes_day_partitions_and_writes_batch_once(spark, tmp_path):
    table = DeduplicatedTable(spark, str(tmp_path), RULES)
    seconds_per_day = 86_400
    table.apply(
        make_df(
            spark,
            FEED_SCHEMA,
            [("a", day * seconds_per_day, False, day, "A") for day in range(30)],
        )
    )
    # Corrupt a partition between the batch's two days so the test fails if it is scanned.
    for file in Path(table.folder.paths(RECEIVED, partitions=["15"])[0]).glob(
        "*.parquet"
    ):
        file.write_bytes(b"not parquet")
    table.apply(
        make_df(
            spark,
            FEED_SCHEMA,
            [("a", 0, False, 50, "A"), ("a", 29 * seconds_per_day, False, 51, "B")],
        )
    )
    assert collect_rows(table.received(partitions=["0", "29"]), "delivery") == [
        (0,),
        (29,),
        (51,),
    ]
    assert len(list((tmp_path / "data").iterdir())) == 2


def test_deduplicates_across_batches(spark, tmp_path):
    first_batch = [
        ("a", 1, False, 1, None),
        ("a", 1, False, 2, None),
        ("a", 9, False, 3, "A"),
        ("a", None, False, 4, "A"),
    ]
    for batch in (
        first_batch,
        [],
        [("a", 1, False, 5, None)],
        [("a", 1, False, 6, "B"), ("a", 9, False, 7, "A")],
    ):
        table = DeduplicatedTable(spark, str(tmp_path), RULES)
        table.apply(make_df(spark, FEED_SCHEMA, batch))
    assert collect_rows(table.read(), "seq", "value") == [(1, None), (1, "B"), (9, "A")]
    assert collect_rows(table.quarantine(), "delivery") == [(4,)]


def test_deduplicates_within_batch_and_against_stored_rows_in_one_shuffle(
    spark, tmp_path
):
    table = DeduplicatedTable(spark, str(tmp_path), RULES)
    schema = "key STRING, seq INT, delivery INT, tags ARRAY<STRING>"
    table.apply(make_df(spark, schema, [("a", 1, 1, ["x", None]), ("a", 1, 2, None)]))
    tag_lists = [["x", None], None, [None, "x"], [], []]
    batch = [
        *(("a", 1, delivery, tags) for delivery, tags in enumerate(tag_lists, 3)),
        *[(None, 1, 8, None)] * 2,
    ]
    with plans_written() as plans:
        table.apply(make_df(spark, schema, batch))
    assert collect_rows(table.read(), "delivery", "tags") == [
        (1, ["x", None]),
        (2, None),
        (5, [None, "x"]),
        (7, []),
    ]
    assert collect_rows(table.quarantine(), "delivery") == [(8,)]
    assert plans.getvalue().count("- Exchange ") == 1 and "Join" not in plans.getvalue()


def test_period_statistics_deduplicate_samples_and_quarantine_late_data(
    spark, tmp_path
):
    columns = SampleColumns(["series"], "id", "time", "received", "value")
    deadline_sample = (1, "cpu", at(0), at(7), 1.0)
    late_sample = (2, "cpu", at(1), at(7.01), 50.0)
    invalid_samples = [
        (3, "cpu", None, at(1), 1.0),
        (4, "cpu", at(1), at(1), float("nan")),
        (5, "cpu", at(1), at(1), None),
    ]
    for batch in (
        [(6, "cpu", at(600), at(601), 9.0), deadline_sample, late_sample],
        [deadline_sample, (7, "cpu", at(1.9), at(2), 3.0), *invalid_samples],
    ):
        table = PeriodStatisticsTable(
            spark, str(tmp_path), columns, period_seconds=125, lateness_seconds=300
        )
        table.apply(
            make_df(
                spark,
                "id INT, series STRING, time TIMESTAMP, received TIMESTAMP, value DOUBLE",
                batch,
            )
        )
    assert collect_rows(table.read()) == [
        ("cpu", at(0), 2, 4.0, 2.0, 1.0, 3.0),
        ("cpu", at(600), 1, 9.0, 9.0, 9.0, 9.0),
    ]
    assert collect_rows(table.quarantine(), "id", "_faults[0].reason") == [(2, "late")]
    assert collect_rows(table.received(), "id", "series", "value") == [
        (sample_id, None, None) for sample_id in (1, 6, 7)
    ]


def test_saved_cursors_are_monotonic(spark, tmp_path):
    for run, rows in enumerate(
        [[("a", at(5)), ("b", at(5)), ("c", None)], [("a", at(4)), ("c", at(1))]]
    ):
        cursors = CursorTable(spark, str(tmp_path), "scope")
        cursors.save(make_df(spark, "scope STRING, next_cursor TIMESTAMP", rows), run)
    assert (collect_rows(cursors.read()), cursors.last_run) == (
        [("a", at(5)), ("b", at(5)), ("c", at(1))],
        1,
    )
