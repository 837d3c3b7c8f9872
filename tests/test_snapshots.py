"""Tests for snapshot operators and destinations."""

from __future__ import annotations

import random

import pytest

from tests.brute_force import changes as brute
from tests.support import assert_same_rows, make_df, collect_rows
from tidemark.operators.changes import ChangeRules
from tidemark.operators.deletion_guard import guard_deletions
from tidemark.sinks.snapshots import (
    RejectedSnapshotError,
    SnapshotScd2Table,
    SnapshotScd1Table,
)

LISTING_SCHEMA = "key INT, version INT, row_id INT, value STRING"
RULES = ChangeRules(["key"], "version", tie_breakers=["row_id"])


def test_incremental_history_matches_brute_force(spark, tmp_path):
    rng, versions = random.Random(2), [1, 2, 5, 6, 9]
    rows = [
        (
            rng.choice([None, *range(30)]),
            rng.choice(versions),
            n,
            rng.choice(["A", "A", None]),
        )
        for n in range(250)
    ]
    rows.append((None, 7, 250, "a snapshot without any key still closes every version"))

    def make_snapshots(*selected_versions):
        return make_df(
            spark, LISTING_SCHEMA, [row for row in rows if row[1] in selected_versions]
        )

    for batch_versions in ([1], [2, 5], [5, 6, 7, 9]):
        table = SnapshotScd2Table(spark, str(tmp_path), RULES)
        assert table.apply(make_snapshots(*batch_versions))
    assert not table.apply(make_snapshots(9))
    with pytest.raises(RejectedSnapshotError, match="older"):
        table.apply(make_snapshots(6))

    records = [
        brute.Change(key, version, False, row_id, value)
        for key, version, row_id, value in rows
    ]
    expected = [
        (c.key, c.payload, c.sequence, end)
        for c, end in brute.snapshot_history(records, [*versions, 7])
    ]
    assert_same_rows(
        table.read().select("key", "value", "valid_from", "valid_to"), expected
    )
    retained_row_ids = {
        (key, version): row_id for key, version, row_id, _ in rows if key is not None
    }.values()
    assert_same_rows(
        table.quarantine().select("row_id"),
        [(row[2],) for row in rows if row[2] not in retained_row_ids],
    )


def test_snapshot_overwrites_table_and_classifies_changes(spark, tmp_path):
    table = SnapshotScd1Table(spark, str(tmp_path), RULES)
    table.apply(make_df(spark, LISTING_SCHEMA, [(9, 0, 0, "long gone")]))
    table.apply(
        make_df(
            spark, LISTING_SCHEMA, [(1, 1, 1, None), (2, 1, 2, "a"), (3, 1, 3, "a")]
        )
    )
    table.apply(
        make_df(
            spark,
            LISTING_SCHEMA,
            [
                (1, 2, 4, None),
                (2, 2, 5, "a"),
                (2, 2, 6, "A"),
                (4, 2, 7, "b"),
                (4, 2, 7, "b"),
                (None, 2, 8, "c"),
            ],
        )
    )
    assert collect_rows(table.read(), "key", "value") == [(1, None), (2, "A"), (4, "b")]
    expected_changes = [
        (1, "unchanged", None),
        (2, "updated", "A"),
        (3, "deleted", "a"),
        (4, "inserted", "b"),
    ]
    assert (
        collect_rows(table.last_changes(), "key", "change", "value") == expected_changes
    )
    assert collect_rows(table.quarantine(), "row_id", "_faults[0].reason") == [
        (5, "repeated_key"),
        (8, "missing"),
    ]


def test_rejects_empty_and_truncated_snapshots(spark, tmp_path):
    def make_snapshot(version, keys):
        return make_df(
            spark, LISTING_SCHEMA, [(key, version, key, "a") for key in keys]
        )

    table = SnapshotScd1Table(spark, str(tmp_path), RULES, max_deleted_share=0.5)
    table.apply(make_snapshot(1, range(4)))
    for keys, expected_error in [([], "empty"), ([0], "3 of 4")]:
        with pytest.raises(RejectedSnapshotError, match=expected_error):
            table.apply(make_snapshot(2, keys))
    assert table.read().count() == 4

    allow_empty_table = SnapshotScd1Table(spark, str(tmp_path), RULES, allow_empty=True)
    allow_empty_table.apply(make_snapshot(3, []))
    assert allow_empty_table.read().isEmpty()


@pytest.mark.parametrize("versions_per_pass", [10, 3])
def test_deletion_guard_matches_brute_force_in_single_or_multiple_passes(
    spark, versions_per_pass
):
    rng = random.Random(4)
    rows = [
        (scope, version, rng.choice([None, *range(12)]))
        for scope in "abcdefghij"
        for version in (1, 2, 3, 5, 8, 13, 21, 34)
        for _ in range(rng.choice([0, 1, 4, 20]))
    ]
    rows += [("only at the end", 34, 1), ("never a member", 2, None)]
    snapshots_df = make_df(spark, "scope STRING, version INT, member INT", rows)
    result_df = guard_deletions(
        snapshots_df,
        ["scope"],
        "member",
        "version",
        versions_per_pass=versions_per_pass,
    )
    assert_same_rows(
        result_df,
        brute.check_delete_guard(
            ((scope,), version, member) for scope, version, member in rows
        ),
    )
