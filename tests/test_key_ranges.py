"""Tests that change tables grow by splitting key ranges and that a batch rewrites only the affected ranges."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql.functions import expr, xxhash64

from tests.support import plans_written, collect_rows
from tidemark.operators.changes import ChangeRules, history
from tidemark.operators.key_ranges import KeyRanges
from tidemark.sinks.changes import Scd2Table, Scd1Table
from tidemark.sinks.destination import RECEIVED, ROWS

RULES = ChangeRules(["id"], "seq", tie_breakers=["seq"])


def changes(spark, start: int, stop: int, seq: int = 1):
    return spark.range(start, stop, 1, 2).selectExpr(
        "id", f"{seq} AS seq", f"sha1(string(id + {seq})) AS value"
    )


def sizes(table, name: str) -> dict[str, int]:
    return {
        path: sum(file.stat().st_size for file in Path(path).iterdir())
        for path in table.folder.paths(name)
    }


@pytest.mark.parametrize(
    "key",
    [
        "id + 9007199254740993",
        r"""'é"\\${x}' || id""",
        "timestamp_micros(id * 7), to_timestamp_ntz('2025-03-09 02:30:00.000001')",
        "id % 2, array(named_struct('a b', binary(string(id)))), decimal(id) / 3",
    ],
    ids=["long", "text", "times", "nested"],
)
def test_split_preserves_key_order_and_leaves_other_ranges_unchanged(spark, key):
    keys_df = spark.range(0, 3000, 1, 2).selectExpr(f"struct({key}) AS key")

    def range_expr(ranges: KeyRanges) -> str:
        return ranges.range_of("key", keys_df.schema[0].dataType)

    before = KeyRanges().split(keys_df, 4)
    after = before.split(
        keys_df.filter(f"{range_expr(before)} = '{before.names[1]}'"), 3
    )
    assignments = (
        keys_df.orderBy("key")
        .selectExpr(range_expr(before), range_expr(after))
        .collect()
    )
    assert (len(before.names), len(after.names)) == (4, 6)
    assert list(dict.fromkeys(new for _, new in assignments)) == after.names
    assert all(old == new for old, new in assignments if old != before.names[1])
    assert all(
        500 < sum(old == name for old, _ in assignments) < 1000 for name in before.names
    )


def test_hot_key_is_never_split_across_ranges(spark):
    keys_df = spark.range(0, 4000, 1, 2).selectExpr(
        "struct(IF(id < 3000, 3500, id) AS id) AS key"
    )
    ranges = KeyRanges().split(keys_df, 16)
    assert len(set(ranges.cuts)) == len(ranges.cuts) < 8
    assert ranges.split(keys_df.filter("key.id = 3500"), 16) == ranges


@pytest.mark.parametrize(("kind", "name"), [(Scd1Table, RECEIVED), (Scd2Table, ROWS)])
def test_growing_table_splits_and_recent_keys_rewrite_under_ten_percent(
    spark, tmp_path, kind, name
):
    def apply_batch(batch_df):
        table = kind(spark, str(tmp_path), RULES, range_bytes=100_000)
        table.apply(batch_df)
        return table, sizes(table, name)

    assert len(apply_batch(changes(spark, 0, 500))[1]) == 1
    _, before = apply_batch(changes(spark, 500, 20_000))
    table, after = apply_batch(changes(spark, 19_950, 20_050, seq=2))
    assert len(before) >= 16 and len(after.keys() - before.keys()) == 1
    assert (
        sum(after[path] for path in after.keys() - before.keys())
        < sum(before.values()) / 10
    )
    row_count = 20_050 if kind is Scd1Table else 20_100
    assert collect_rows(
        table.read(), "count(*)", "count(DISTINCT id)", "count_if(seq = 2)"
    ) == [(row_count, 20_050, 100)]

    matched_df = table.read_keys(spark.range(7, 20_000, 19_000))
    assert collect_rows(matched_df, "id") == [(7,), (19_007,)]
    assert len({file.rpartition("/")[0] for file in matched_df.inputFiles()}) == 2


@pytest.mark.parametrize(("kind", "name"), [(Scd1Table, RECEIVED), (Scd2Table, ROWS)])
def test_scattered_upserts_do_not_rewrite_large_parts_until_compaction(
    spark, tmp_path, monkeypatch, kind, name
):
    def apply_batch(start: int, stop: int, seq: int) -> set[str]:
        table.apply(changes(spark, start, stop, seq).withColumn("id", xxhash64("id")))
        return set(table.folder.paths(name))

    monkeypatch.setattr("tidemark.sinks.changes._MOST_PARTS", 3)
    table = kind(spark, str(tmp_path), RULES, range_bytes=300_000)
    large_parts = apply_batch(0, 10_000, 1)
    assert len(large_parts) > 2 and large_parts < apply_batch(10_000, 10_100, 1)
    parts_after_update = apply_batch(10_000, 10_100, 2)
    assert large_parts < parts_after_update and len(parts_after_update) == 2 * len(
        large_parts
    )
    for start in (10_100, 10_200):
        parts = apply_batch(start, start + 100, 1)
    assert not large_parts & parts and len(parts) <= 2 * len(large_parts)
    row_count = 10_300 if kind is Scd1Table else 10_400
    assert collect_rows(
        table.read(), "count(*)", "count(DISTINCT id)", "count_if(seq = 2)"
    ) == [(row_count, 10_300, 100)]


def test_batch_updating_every_key_shuffles_history_once(
    spark, tmp_path, session_settings
):
    session_settings({"spark.sql.adaptive.enabled": "false"})
    table = Scd2Table(spark, str(tmp_path), RULES, range_bytes=300_000)
    initial_df = changes(spark, 0, 10_000, seq=2)
    late_df = changes(spark, 0, 10_000, seq=1)
    table.apply(initial_df)
    with plans_written() as plans:
        table.apply(late_df)
    assert plans.getvalue().count("- Exchange ") == 1 and "Join" not in plans.getvalue()
    assert collect_rows(table.read()) == collect_rows(
        history(initial_df.union(late_df), RULES)
    )


def test_history_stays_correct_after_removing_keys_from_multiple_parts(spark, tmp_path):
    table = Scd2Table(spark, str(tmp_path), RULES)
    is_removed = "id IN (0, 2000)"
    batches = [
        changes(spark, 0, 2000),
        changes(spark, 2000, 2010),
        changes(spark, 2005, 2006, seq=0),
    ]
    batches = [batch.withColumn("is_delete", expr("id = 2000")) for batch in batches]
    for batch in batches[:2]:
        table.apply(batch)
    table.remove(spark.range(3000).filter(is_removed))
    table.apply(batches[2])
    remaining_df = (
        batches[0].union(batches[1]).union(batches[2]).filter(f"NOT {is_removed}")
    )
    assert collect_rows(table.read()) == collect_rows(history(remaining_df, RULES))
