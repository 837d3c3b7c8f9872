"""Tests for the per-file row count index and the repairs and backfills that depend on it. All data is synthetic."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.brute_force import changes as brute
from tests.support import (
    LandingZone,
    Stopped,
    make_arrow_table,
    assert_same_rows,
    at,
    collect_rows,
    stop_at_commit,
)
from tests.test_snapshots import LISTING_SCHEMA, RULES
from tests.test_sync import get_file_mtimes
from tidemark.jobs import collaborators, cursors, custom, tickets
from tidemark.sinks.census import RowCountIndex
from tidemark.sinks.destination import RejectedRowsError
from tidemark.sinks.snapshots import SnapshotScd2Table
from tidemark.sources.archive import make_archive_fetcher

LISTINGS_TABLE = "listings"


def landed_files(zone, table_name: str = LISTINGS_TABLE) -> list[Path]:
    return sorted(Path(zone.path(table_name)).iterdir())


def corrupt_file(file: Path) -> None:
    """Zero out a file while preserving its size and mtime, so that any run that opens it fails."""
    original_stat = file.stat()
    file.write_bytes(bytes(original_stat.st_size))
    os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def land(zone, *rows: tuple) -> None:
    zone.land(LISTINGS_TABLE, rows, LISTING_SCHEMA)


def make_census(zone, group_expr: str = "version") -> RowCountIndex:
    return RowCountIndex(
        zone.read(LISTINGS_TABLE, LISTING_SCHEMA),
        group_expr,
        f"{zone.workspace}/census",
    )


def sync_snapshot_history(zone, **options) -> SnapshotScd2Table:
    table = SnapshotScd2Table(zone.spark, f"{zone.workspace}/history", RULES, **options)
    table.catch_up(zone.read(LISTINGS_TABLE, LISTING_SCHEMA), census=make_census(zone))
    return table


def test_index_reads_only_new_files_and_writes_nothing_when_unchanged(spark, tmp_path):
    zone = LandingZone(spark, tmp_path / "a b%20c")
    Path(zone.path(LISTINGS_TABLE)).mkdir()
    assert make_census(zone).sizes() == make_census(zone).sizes() == {}
    land(zone, (1, 2, 1, "a"), (2, 1, 2, "a"), (2, 1, 2, "a"), (3, None, 3, "a"))
    first_index = make_census(zone)
    assert list(first_index.sizes().items()) == [(1, 2), (2, 1)]

    corrupt_file(landed_files(zone)[0])
    land(zone, (4, 2, 4, "b"), (5, 7, 5, "b"))
    land(zone)
    second_index = make_census(zone)
    assert second_index.sizes() == {1: 2, 2: 2, 7: 1}
    assert [span for _, span in sorted(second_index.spans().items())] == [
        range(1, 3),
        range(2, 8),
    ]
    assert collect_rows(second_index.rows_since(first_index.edition), "key") == [
        (4,),
        (5,),
    ]

    mtimes_before = get_file_mtimes(zone.workspace)
    assert make_census(zone).rows_since(second_index.edition).isEmpty()
    assert get_file_mtimes(zone.workspace) == mtimes_before


def test_index_detects_removed_rewritten_and_backdated_files(zone):
    for version in (1, 2, 3):
        land(zone, (version, version, version, "a"))
    first_index, (removed_file, rewritten_file, _) = make_census(zone), landed_files(
        zone
    )
    removed_file.unlink()
    pq.write_table(
        make_arrow_table(LISTING_SCHEMA, [(2, 2, 2, "a"), (8, 2, 8, "a")]),
        rewritten_file,
    )
    land(zone, (9, 3, 9, "a"))
    os.utime(landed_files(zone)[-1], (1e9, 1e9))
    second_index = make_census(zone)
    assert second_index.sizes() == {2: 2, 3: 2}
    assert collect_rows(second_index.rows_since(first_index.edition), "key") == [
        (2,),
        (8,),
        (9,),
    ]
    assert second_index.rows_since([f"{zone.workspace}/lost"]).count() == 4
    assert make_census(zone, "key % 2").sizes() == {0: 2, 1: 2}


def test_late_rows_repair_only_intervals_of_affected_keys(zone):
    land(
        zone,
        (1, 1, 1, "a"),
        (2, 1, 2, "a"),
        (3, 1, 3, "old"),
        (2, 2, 4, "a"),
        (3, 2, 5, "a"),
    )
    initial_closed_paths = set(sync_snapshot_history(zone).folder.paths("closed"))
    land(zone, (2, 3, 6, "a"), (2, 4, 7, "a"))
    unaffected_paths = initial_closed_paths | set(
        sync_snapshot_history(zone).folder.paths("open")
    )

    land(zone, (3, 3, 8, "a"), (4, 3, 9, "a"))
    with stop_at_commit("census", 1), pytest.raises(Stopped):
        sync_snapshot_history(zone)
    table = sync_snapshot_history(zone)
    expected_intervals = [(1, 1, 2), (2, 1, None), (3, 1, 2), (3, 2, 4), (4, 3, 4)]
    assert (
        collect_rows(table.read(), "key", "valid_from", "valid_to")
        == expected_intervals
    )
    assert unaffected_paths < {
        *table.folder.paths("closed"),
        *table.folder.paths("open"),
    }


def test_strict_history_rejects_invalid_late_row_without_committing(zone):
    land(zone, (1, 1, 1, "a"))
    table = sync_snapshot_history(zone, strict=True)
    land(zone, (1, 1, 2, "listed again"))
    with pytest.raises(RejectedRowsError, match="repeated_key"):
        sync_snapshot_history(zone, strict=True)
    assert (
        SnapshotScd2Table(zone.spark, table.folder.path, RULES).folder.version
        == table.folder.version
    )


def test_history_matches_brute_force_after_repeated_repairs(zone):
    rng, rows = random.Random(5), []
    for versions, count in [
        ([1, 2, 5], 90),
        ([2, 6], 25),
        ([1, 5], 12),
        ([6], 8),
        ([5, 6, 9], 40),
    ]:
        keys = rng.choices([None, *range(25)], k=count)
        new_rows = [
            (
                key,
                rng.choice(versions),
                rng.getrandbits(30),
                rng.choice(["A", "A", None]),
            )
            for key in keys
        ]
        land(zone, *new_rows)
        rows, table = rows + new_rows, sync_snapshot_history(zone)

        changes = [
            brute.Change(key, version, False, row_id, value)
            for key, version, row_id, value in rows
        ]
        versions = brute.snapshot_history(changes, sorted({row[1] for row in rows}))
        expected = [
            (change.key, change.payload, change.sequence, end)
            for change, end in versions
        ]
        assert_same_rows(
            table.read().select("key", "value", "valid_from", "valid_to"), expected
        )
        valid_ids = {
            row[:2]: row[2]
            for row in sorted(rows, key=lambda row: row[2])
            if row[0] is not None
        }.values()
        assert_same_rows(
            table.quarantine().select("row_id"),
            [(row[2],) for row in rows if row[2] not in valid_ids],
        )


@pytest.mark.parametrize(
    "job",
    [
        tickets.cdc_merge_by_sync,
        cursors.sync_by_cursor,
        collaborators.snapshot_apply_changes,
        collaborators.snapshot_history,
    ],
)
def test_up_to_date_job_reads_no_landed_files(zone, job):
    change = {
        "delivery_id": 1,
        "ticket_id": 1,
        "updated_at": at(1),
        "subdomain": "acme",
        "sync_no": 1,
    }
    collaborator = {
        "row_id": 1,
        "sync_no": 1,
        "repository_owner": "acme",
        "repository_name": "site",
        "user_id": 1,
    }
    zone.land(tickets.CHANGES, [change])
    zone.land(collaborators.SNAPSHOTS_TABLE, [collaborator])
    expected = collect_rows(job(zone.spark, zone.root, zone.workspace))
    for table_name in (tickets.CHANGES, collaborators.SNAPSHOTS_TABLE):
        corrupt_file(*landed_files(zone, table_name))
    assert (
        expected
        and collect_rows(job(zone.spark, zone.root, zone.workspace)) == expected
    )


def test_backfill_reads_only_files_for_pending_days(zone):
    table_name = custom.RECORDS.landed
    zone.land(table_name, [(1, at(0), "a"), (2, at(1440), "b")])
    custom.backfill_partitioned_extract(zone.spark, zone.root, zone.workspace)
    corrupt_file(*landed_files(zone, table_name))
    zone.land(table_name, [(3, at(3 * 1440), "c")])
    records_df = custom.backfill_partitioned_extract(
        zone.spark, zone.root, zone.workspace
    )
    assert collect_rows(records_df, "record_id", "slice_start") == [
        (1, at(0)),
        (2, at(1440)),
        (3, at(3 * 1440)),
    ]


@pytest.mark.parametrize("shards", [2, 3, 5])
def test_archived_rows_belong_to_exactly_one_shard_regardless_of_slice_size(
    tmp_path, shards
):
    days_by_file = {}
    schema = "id LONG, time TIMESTAMP"
    for file_no, hours in enumerate(
        [range(0, 24), range(12, 48), range(30, 48), range(0, 48)]
    ):
        arrow_table = make_arrow_table(
            schema, [(100 * file_no + hour, at(60 * hour)) for hour in hours]
        )
        pq.write_table(
            arrow_table, path := tmp_path / f"{file_no}.parquet", row_group_size=5
        )
        days_by_file[path.as_uri()] = {
            int(at(60 * hour).timestamp()) // 86_400 for hour in hours
        }
    fetch = make_archive_fetcher(days_by_file, "time", ["id"])
    fetched_ids = []
    for shard, slice_hours in zip(range(shards), (48, 6, 24, 16, 1), strict=False):
        for hour in range(0, 48, slice_hours):
            time_slice = {
                "slice_start": at(60 * hour),
                "slice_end": at(60 * (hour + slice_hours)),
            }
            for batch in fetch({**time_slice, "shard": shard, "shards": shards}):
                fetched_ids += batch["id"].to_pylist()
    assert len(fetched_ids) == len(set(fetched_ids)) == 24 + 36 + 18 + 48
