"""Tests for full snapshots that arrive across multiple batches. All records are synthetic."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.support import Stopped, collect_rows, stop_at_commit
from tests.test_census import corrupt_file
from tidemark import Landing, Mode, ScdType, TableEntry, sync_tables
from tidemark.plans.sync import open_destination
from tidemark.sinks.destination import RECEIVED
from tidemark.sinks.snapshots import RejectedSnapshotError
from tidemark.sources import code
from tidemark.sources.typed import TypedFeed

DELETE_GUARD_ENTRY = TableEntry(code.BRANCHES, max_deleted_share=0.25)
HISTORY_ENTRY = TableEntry(code.BRANCHES, scd_type=ScdType.HISTORY)

STOCK_SCHEMA = "row_id BIGINT, stocktake INT, item STRING, amount INT"
STOCK = TypedFeed(
    service="shop",
    name="stock",
    mode=Mode.SNAPSHOT,
    keys=["item"],
    version="stocktake",
    tie_breakers=["row_id"],
)


def land_branches(zone, sync_no: int, names: str) -> None:
    zone.land_pages(
        *(zone.page("code.branches", [{"name": name}], sync_no) for name in names)
    )


def sync_in_batches(zone, entry: TableEntry):
    return sync_tables(
        Landing(zone.spark, zone.root, min_batches=4), [entry], zone.workspace
    )[entry.name]


def test_snapshot_spanning_batches_is_validated_as_a_whole(zone):
    land_branches(zone, 1, "abcd")
    sync_tables(zone, [DELETE_GUARD_ENTRY], zone.workspace)
    land_branches(zone, 2, "bcde")
    assert collect_rows(
        sync_in_batches(zone, DELETE_GUARD_ENTRY).read(), "name"
    ) == list(zip("bcde"))


def test_rejected_snapshot_is_accepted_after_remaining_pages_land(zone):
    land_branches(zone, 1, "abcd")
    sync_tables(zone, [DELETE_GUARD_ENTRY], zone.workspace)
    land_branches(zone, 2, "b")
    for _ in range(2):
        with pytest.raises(RejectedSnapshotError, match="3 of 4"):
            sync_tables(zone, [DELETE_GUARD_ENTRY], zone.workspace)
    assert collect_rows(
        open_destination(zone.spark, DELETE_GUARD_ENTRY, zone.workspace).read(), "name"
    ) == list(zip("abcd"))
    land_branches(zone, 2, "cde")
    assert collect_rows(
        sync_tables(zone, [DELETE_GUARD_ENTRY], zone.workspace)["branches"].read(),
        "name",
    ) == list(zip("bcde"))


@pytest.mark.parametrize(
    ("entry", "is_listed"),
    [(DELETE_GUARD_ENTRY, "true"), (HISTORY_ENTRY, "is_current")],
)
def test_crash_mid_snapshot_does_not_expose_partial_data(zone, entry, is_listed):
    land_branches(zone, 1, "abcd")
    rows_before = collect_rows(
        sync_tables(zone, [entry], zone.workspace)["branches"].read()
    )
    land_branches(zone, 2, "bcde")
    with stop_at_commit("tables", 1), pytest.raises(Stopped):
        sync_in_batches(zone, entry)
    assert (
        collect_rows(open_destination(zone.spark, entry, zone.workspace).read())
        == rows_before
    )
    assert collect_rows(
        sync_in_batches(zone, entry).read().filter(is_listed), "name"
    ) == list(zip("bcde"))


def test_typed_snapshots_sync_as_scd1_and_scd2_and_repair_skips_earlier_snapshots(zone):
    def land_and_sync(*rows):
        zone.land(STOCK.name, rows, STOCK_SCHEMA)
        entries = [STOCK, TableEntry(STOCK, "history", scd_type=ScdType.HISTORY)]
        return sync_tables(zone, entries, zone.workspace).values()

    invalid_rows = [(6, 3, None, 1), (7, None, "nut", 1)]
    state, history = land_and_sync(
        (1, 1, "nut", 5),
        (2, 1, "bolt", 1),
        (3, 2, "nut", 5),
        (4, 3, "bolt", 1),
        *invalid_rows,
    )
    assert collect_rows(state.read(), "item", "amount") == [("bolt", 1)]
    assert collect_rows(history.quarantine(), "row_id", "_faults[0].field") == [
        (6, "item"),
        (7, "stocktake"),
    ]

    (first_snapshot_path,) = history.folder.paths(RECEIVED, partitions=["1"])
    for file in Path(first_snapshot_path).glob("*.parquet"):
        corrupt_file(file)
    state, history = land_and_sync(
        (8, 2, "bolt", 1), (9, 3, "nut", 4), (10, 3, "nut", 6)
    )
    assert collect_rows(state.read(), "item", "amount") == [("bolt", 1), ("nut", 6)]
    expected_versions = [("bolt", 1, 1, None), ("nut", 5, 1, 3), ("nut", 6, 3, None)]
    assert (
        collect_rows(history.read(), "item", "amount", "valid_from", "valid_to")
        == expected_versions
    )
