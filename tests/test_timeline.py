"""Tests for window functions that split hot keys, and for skew-resistant joins and connected components."""

from __future__ import annotations

import random
from collections import Counter

from tests.brute_force.changes import connected_components
from tests.support import assert_same_rows, at, make_df, collect_rows
from tidemark.operators.groups import connected_groups
from tidemark.operators.joins import as_of_join, join_to_parents, reconcile_rows
from tidemark.operators.timeline import HOT_KEY_ROWS_SETTING, apply_keyed_window


def test_split_windows_are_exact_and_partition_size_is_bounded(spark, session_settings):
    session_settings({HOT_KEY_ROWS_SETTING: "50"})
    rng = random.Random(3)
    # Nearly all timestamps fall within one second, with outliers years away, so equal-width ranges would be skewed.
    times = [None, at(-9e6), *(at(n / 1e6) for n in range(1, 600)), at(9e6)]
    timelines = {
        key: [
            (time, rng.choice([None, None, rng.randrange(1000)]))
            for time in times[:size]
        ]
        for key, size in [(1, 602), (None, 300), (2, 5)]
    }

    def add_window_columns(df, window):
        for name in ("previous", "following", "maximum", "last_known"):
            df = getattr(window, name)(df, name, "value")
        return window.number(df, "number").selectExpr(
            "*", f"count(*) OVER (PARTITION BY {', '.join(window.keys)}) AS part_size"
        )

    df = make_df(
        spark,
        "key INT, time TIMESTAMP, value INT",
        [(key, *row) for key, timeline in timelines.items() for row in timeline],
    )
    result = collect_rows(apply_keyed_window(df, ["key"], ["time"], add_window_columns))
    expected = []
    for key, timeline in timelines.items():
        padded = [None, *(value for _, value in timeline), None]
        for row_number, (time, value) in enumerate(timeline, 1):
            known_values = [
                None,
                *(x for x in padded[: row_number + 1] if x is not None),
            ]
            expected.append(
                (
                    key,
                    time,
                    value,
                    padded[row_number - 1],
                    padded[row_number + 1],
                    max(known_values[1:], default=None),
                    known_values[-1],
                    row_number,
                )
            )
    assert_same_rows([row[:-1] for row in result], expected)
    assert max(row[-1] for row in result) < 100


def test_compressible_rows_are_not_coalesced_into_large_partitions(
    spark, session_settings, monkeypatch
):
    num_rows = 2000 * spark.sparkContext.defaultParallelism
    session_settings(
        {
            HOT_KEY_ROWS_SETTING: "50",
            "spark.sql.shuffle.partitions": str(num_rows // 500),
        }
    )
    monkeypatch.setattr(
        "tidemark.operators.timeline._ROWS_PER_TASK", 400, raising=False
    )
    input_df = spark.range(0, num_rows, 1, 2).selectExpr(
        "IF(id % 2 = 0, 0, id) AS key", "id"
    )
    lagged_df = apply_keyed_window(
        input_df,
        ["key"],
        ["id"],
        lambda df, window: window.previous(df, "before", "id"),
    )
    result = collect_rows(lagged_df, "id", "before", "spark_partition_id()")
    assert [row[:2] for row in result] == [
        (n, n - 2 if n and n % 2 == 0 else None) for n in range(num_rows)
    ]
    assert max(Counter(partition_id for *_, partition_id in result).values()) < 1500


def test_as_of_join_with_a_hot_key(spark, session_settings):
    session_settings({HOT_KEY_ROWS_SETTING: "50"})
    rng = random.Random(5)
    keys = [1, 1, 1, 2, 3, None]
    times = [None, *range(60)]
    versions = [
        (rng.choice(keys), rng.choice(times), n, rng.choice("ab")) for n in range(300)
    ]
    rows = [(n, rng.choice([*keys, 4]), rng.choice(times)) for n in range(400)] * 2
    joined_df = as_of_join(
        make_df(spark, "n INT, key INT, time INT", rows),
        make_df(spark, "key INT, since INT, landed INT, state STRING", versions),
        *("key", "time", "since", "landed"),
    )
    expected = []
    for row_id, key, time in rows:
        candidates = [
            v
            for v in versions
            if None not in (key, time, v[1]) and v[0] == key and v[1] <= time
        ]
        _, since, _, state = max(candidates, default=[None] * 4)
        expected.append((row_id, key, time, since, state))
    assert_same_rows(joined_df, expected)


def test_join_to_parents_does_not_fan_out_or_match_null_keys(spark):
    children_df = make_df(
        spark, "id INT, parent INT", [(1, 7), (1, 7), (2, 8), (3, None)]
    )
    parents_df = make_df(
        spark, "parent INT, name STRING", [(7, "b"), (7, "a"), (None, "c")]
    )
    assert (
        collect_rows(join_to_parents(children_df, parents_df, ["parent"], ["name"]))
        == [(1, 7, "a")] * 2
    )
    assert collect_rows(
        join_to_parents(children_df, parents_df, ["parent"], how="left_anti")
    ) == [(2, 8), (3, None)]


def test_reconcile_rows_is_null_safe_and_case_sensitive(spark):
    expected_df = make_df(spark, "name STRING", [("a",), ("B",), (None,)])
    actual_df = make_df(
        spark, "p STRUCT<n: STRING>", [({"n": "a"},), ({"n": "b"},), (None,)]
    )
    assert collect_rows(reconcile_rows(expected_df, actual_df, {"name": "p.n"})) == [
        ("B",)
    ]


def test_connected_groups_handles_long_chains_and_large_star_graphs(spark):
    rng, nodes = random.Random(11), list(range(300))
    chain = rng.sample(nodes[:60], 60)
    star = [(199, leaf) for leaf in range(60, 199)]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *star,
        *star[:9],
        (250, 250),
        *(rng.sample(nodes[200:], 2) for _ in range(50)),
    ]
    components_df = connected_groups(
        make_df(spark, "node INT", zip(nodes)),
        "node",
        make_df(spark, "a INT, b INT", edges),
    )
    assert_same_rows(
        components_df,
        [
            (node, min(group), len(group))
            for node, group in connected_components(nodes, edges).items()
        ],
    )
