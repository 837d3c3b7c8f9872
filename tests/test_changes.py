"""Tests for deriving the latest state (SCD Type 1) and history (SCD Type 2) from change feeds."""

from __future__ import annotations

import random

import pytest

from tests.brute_force import changes as brute
from tests.support import assert_same_rows, make_df, collect_rows
from tidemark.jobs import tickets
from tidemark.operators.changes import (
    ChangeRules,
    compute_field_changes,
    history,
    latest_state,
    compute_merge_counts,
    union_feeds,
)
from tidemark.operators.timeline import HOT_KEY_ROWS_SETTING

FEED_SCHEMA = "key STRING, seq INT, is_delete BOOLEAN, delivery INT, value STRING"
RULES = ChangeRules(["key"], "seq", tie_breakers=["delivery"])

# Changes in arrival order, expected latest value, and expected (value, valid_from, valid_to). "-" marks a delete.
SCENARIOS = {
    "out of order": ("B2 A1", "B", [("A", 1, 2), ("B", 2, None)]),
    "redelivery": ("A1 A1", "A", [("A", 1, None)]),
    "no change": ("A1 A3", "A", [("A", 1, None)]),
    "late split": ("A1 A3 B2", "A", [("A", 1, 2), ("B", 2, 3), ("A", 3, None)]),
    "late upsert after a delete": ("A1 -3 B2", None, [("A", 1, 2), ("B", 2, 3)]),
    "return after a delete": ("A1 -2 A3", "A", [("A", 1, 2), ("A", 3, None)]),
    "tie with a delete": ("A1 -2 B2", None, [("A", 1, 2)]),
    "tie between upserts": ("A1 B1", "B", [("B", 1, None)]),
    "two deletes": ("A1 -2 -3", None, [("A", 1, 2)]),
    "unknown key": ("-1", None, []),
    "null is oldest": ("B1 A?", "B", [("A", None, 1), ("B", 1, None)]),
    "only null": ("A?", "A", [("A", None, None)]),
}


def make_random_feed(seed: int, size: int) -> list[tuple]:
    """Generate a feed where one hot key has about a third of the rows. Keys, sequences and values may be null."""
    rng = random.Random(seed)
    keys = ["hot"] * 10 + [None, *"abcdefghijklmnopqrs"]
    sequences = [None, *range(size // 5)]
    return [
        (
            rng.choice(keys),
            rng.choice(sequences),
            rng.random() < 0.15,
            n,
            rng.choice(["A", "A", "B", None]),
        )
        for n in range(size)
    ]


def expected_latest(rows):
    return [
        (change.key, change.payload)
        for change in brute.latest_changes(brute.Change(*row) for row in rows)
    ]


def expected_history(rows):
    return [
        (c.key, c.payload, c.sequence, end, end is None)
        for c, end in brute.history(brute.Change(*row) for row in rows)
    ]


def versions(history_df):
    return history_df.select("key", "value", "valid_from", "valid_to", "is_current")


def test_scenarios_produce_expected_latest_state_and_history(spark):
    rows = [
        (scenario, None if seq == "?" else int(seq), value == "-", delivery, value)
        for scenario, (changes, _, _) in SCENARIOS.items()
        for delivery, (value, seq) in enumerate(changes.split())
    ]
    feed_df = make_df(spark, FEED_SCHEMA, rows)
    assert_same_rows(
        latest_state(feed_df, RULES).select("key", "value"),
        [(key, v) for key, (_, v, _) in SCENARIOS.items() if v],
    )
    expected = [
        (key, *version, version[2] is None)
        for key, (_, _, intervals) in SCENARIOS.items()
        for version in intervals
    ]
    assert_same_rows(versions(history(feed_df, RULES)), expected)


@pytest.mark.parametrize("hot_key_rows", ["1000000", "20"])
def test_random_feeds_match_brute_force(spark, session_settings, hot_key_rows):
    session_settings({HOT_KEY_ROWS_SETTING: hot_key_rows})
    rows = make_random_feed(1, 1500)
    feed_df = make_df(spark, FEED_SCHEMA, rows + rows[::3])
    assert_same_rows(
        latest_state(feed_df, RULES).select("key", "value"), expected_latest(rows)
    )
    assert_same_rows(versions(history(feed_df, RULES)), expected_history(rows))


def test_map_entry_order_is_ignored_in_keys_and_payloads(spark):
    schema = (
        "key MAP<STRING, INT>, seq INT, nested ARRAY<STRUCT<tags: MAP<STRING, INT>>>"
    )
    entries = [("a", 1), ("b", None)]
    reversed_entries = [("b", None), ("a", 1)]
    rows = [
        (entries, 1, [{"tags": entries}]),
        (reversed_entries, 2, [{"tags": reversed_entries}]),
        (entries, 3, [{"tags": None}]),
        (entries, 4, [None]),
    ]
    history_df = history(make_df(spark, schema, rows), ChangeRules(["key"], "seq"))
    assert collect_rows(history_df, "valid_from", "valid_to") == [
        (1, 3),
        (3, 4),
        (4, None),
    ]


def test_nested_sequence_and_uncompared_columns_do_not_create_versions(spark):
    schema = "`$p` STRUCT<id: INT, seen: INT, plan: STRING>, fetched INT"
    rows = [
        ({"id": 1, "seen": seen, "plan": plan}, seen)
        for seen, plan in enumerate(["free", "free", "team"])
    ]
    history_df = history(
        make_df(spark, schema, rows),
        ChangeRules(["$p.id"], "$p.seen", uncompared=["fetched"]),
    )
    assert collect_rows(history_df, "valid_from", "valid_to") == [(0, 2), (2, None)]


def test_row_content_is_final_tie_breaker(spark):
    rows = [("k", 1, value) for value in "BCA"]
    for ordered_rows in (rows, rows[::-1]):
        assert collect_rows(
            latest_state(
                make_df(spark, "key STRING, seq INT, value STRING", ordered_rows),
                ChangeRules(["key"], "seq"),
            )
        ) == [("k", 1, "C")]


def test_delete_feed_requires_only_key_and_sequence(spark):
    upserts_df = make_df(spark, "key STRING, seq INT, value STRING", [("a", 1, "A")])
    assert collect_rows(
        union_feeds(upserts_df, make_df(spark, "seq INT, key STRING", [(2, "a")]))
    ) == [
        ("a", 1, "A", False),
        ("a", 2, None, True),
    ]


def test_field_changes_are_not_computed_across_deletes(spark):
    rows = [
        ("k", seq, value == "-", seq, value)
        for seq, value in enumerate(["A", None, None, "-", "B", "b"])
    ]
    assert collect_rows(
        compute_field_changes(make_df(spark, FEED_SCHEMA, rows), RULES, ["value"])
    ) == [
        ("k", 1, "value", "A", None),
        ("k", 5, "value", "B", "b"),
    ]


def test_merge_counts_ignore_stale_changes_and_no_op_updates(spark):
    existing = [
        (key, 5, key == "buried", 1, "A")
        for key in ("edited", "touched", "stale", "removed", "buried")
    ]
    incoming = [
        ("edited", 6, False, 2, None),
        ("touched", 6, False, 2, "A"),
        ("stale", 4, True, 2, None),
        ("removed", 5, True, None, None),
        ("buried", 4, False, 2, "B"),
        ("new", None, False, 2, "A"),
    ]
    assert collect_rows(
        compute_merge_counts(
            make_df(spark, FEED_SCHEMA, existing),
            make_df(spark, FEED_SCHEMA, incoming),
            RULES,
        )
    ) == [(1, 1, 1)]


def test_change_rules_require_non_empty_key_list():
    for keys in ([], "id"):
        with pytest.raises(ValueError):
            ChangeRules(keys, "seq")


def test_ticket_history_has_no_overlaps_and_current_rows_match_latest_state(
    spark, data_dir
):
    history_df = tickets.cdc_history_with_deletes(spark, data_dir)
    next_start_expr = "lead(valid_from) OVER (PARTITION BY ticket_id ORDER BY valid_from) AS next_start"
    overlap_condition = "valid_to <= valid_from OR valid_to > next_start OR (is_current AND next_start IS NOT NULL)"
    assert (
        history_df.selectExpr("*", next_start_expr).filter(overlap_condition).isEmpty()
    )
    columns = ["ticket_id", *tickets.PAYLOAD_COLUMNS]
    latest_df = tickets.cdc_latest_with_deletes(spark, data_dir)
    assert_same_rows(
        history_df.filter("is_current").select(columns), latest_df.select(columns)
    )
