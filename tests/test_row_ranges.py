"""Tests that a landed file larger than one batch is read in place, one row range at a time."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import Stopped, make_arrow_table, collect_rows
from tidemark.jobs import metrics, pages, tickets
from tidemark.operators.changes import union_feeds
from tidemark.runtime import run_in_parallel
from tidemark.sinks.appends import AppendTable
from tidemark.sources.landing import LANDED_SCHEMAS, Landing
from tidemark.streaming.row_ranges import apply_landed_batches

CHANGES = tickets.CHANGES
DELETES = tickets.DELETES


def both_feeds(batch: Landing):
    return union_feeds(batch.read(CHANGES), batch.read(DELETES)).select(
        "delivery_id", "ticket_id"
    )


def test_single_file_commits_in_three_batches_and_resumes_after_crash(
    spark, tmp_path, capsys
):
    def read_and_record_ids(batch: Landing):
        if len(seen_batches) == crash_after:
            raise Stopped
        seen_batches.append(
            [
                delivery_id
                for (delivery_id,) in collect_rows(batch.read(CHANGES), "delivery_id")
            ]
        )
        batch.read(CHANGES).explain("formatted")
        return batch.read(CHANGES)

    root = tmp_path / "landed 100%"
    rows = [{"delivery_id": delivery_id} for delivery_id in [*range(9), None]]
    root.mkdir()
    pq.write_table(
        make_arrow_table(LANDED_SCHEMAS[CHANGES], rows),
        root / f"{CHANGES}.parquet",
        row_group_size=3,
    )
    landing, path, seen_batches, crash_after = (
        Landing(spark, root, min_batches=3),
        str(tmp_path / "log"),
        [],
        2,
    )
    with pytest.raises(Stopped):
        apply_landed_batches(
            landing, [CHANGES], AppendTable(spark, path), read_and_record_ids
        )
    assert AppendTable(spark, path).read().count() == 7

    table, crash_after = AppendTable(spark, path), None
    for _ in range(2):
        apply_landed_batches(landing, [CHANGES], table, read_and_record_ids)
    assert seen_batches == [[0, 1, 2, 3], [4, 5, 6], [None, 7, 8]]
    assert (table.folder.version, table.read().count()) == (3, 10)
    assert (
        "And(GreaterThanOrEqual(delivery_id,4),LessThanOrEqual(delivery_id,6))"
        in capsys.readouterr().out
    )


def test_each_feed_resumes_from_its_own_offset_with_new_batch_size_and_files(
    spark, zone
):
    def read_or_crash(batch: Landing):
        if table.folder.version == 2:
            raise Stopped
        return both_feeds(batch)

    zone.land(CHANGES, [{"delivery_id": i * 7 % 20} for i in range(20)])
    zone.land(DELETES, [{"ticket_id": i} for i in range(3)])
    table = AppendTable(spark, zone.workspace)
    with pytest.raises(Stopped):
        apply_landed_batches(
            Landing(spark, zone.root, min_batches=5),
            [CHANGES, DELETES],
            table,
            read_or_crash,
        )
    assert table.progress == {
        "stream": -1,
        f"stream rows of {CHANGES}": 8,
        f"stream rows of {DELETES}": 2,
    }

    zone.land(CHANGES, [{"delivery_id": 20}])
    latest_file = max(Path(zone.path(CHANGES)).iterdir())
    latest_file.rename(latest_file.with_name("[late] {1,2}.parquet"))
    apply_landed_batches(zone, [CHANGES, DELETES], table, both_feeds)
    assert collect_rows(table.read()) == [
        *((None, n) for n in range(3)),
        *((n, None) for n in range(21)),
    ]


def test_files_smaller_than_a_batch_do_not_add_commits(spark, zone):
    for start in range(0, 12, 3):
        zone.land(CHANGES, [{"delivery_id": i} for i in range(start, start + 3)])
    table = AppendTable(spark, zone.workspace)
    apply_landed_batches(
        Landing(spark, zone.root, min_batches=3), [CHANGES, DELETES], table, both_feeds
    )
    assert (table.folder.version, collect_rows(table.read())) == (
        3,
        [(i, None) for i in range(12)],
    )


def test_streaming_jobs_commit_sample_tables_in_multiple_batches(
    spark, data_dir, tmp_path
):
    jobs = [
        tickets.stream_latest_state,
        tickets.stream_history,
        tickets.stream_append_only,
        tickets.stream_dedupe_overlap,
        metrics.stream_metric_upsert,
        metrics.stream_period_statistics,
        pages.stream_page_router,
    ]
    run_in_parallel(
        spark, lambda job: job(spark, data_dir, str(tmp_path / job.__name__)), jobs
    )
    assert [
        len(list((tmp_path / job.__name__).glob("*/tables/*/commits/*.json")))
        for job in jobs
    ] == [3] * len(jobs)
