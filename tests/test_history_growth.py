"""Tests that the sort, shuffle and write costs of SCD2 loads and lookups scale with the affected rows."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tests.support import (
    Stopped,
    at,
    make_df,
    plans_written,
    collect_rows,
    stop_at_commit,
)
from tidemark.jobs import tickets
from tidemark.operators.changes import (
    ChangeRules,
    history,
    get_latest_changes,
    split_by_keys,
)
from tidemark.operators.joins import prefilter_by_keys
from tidemark.operators.timeline import HOT_KEY_ROWS_SETTING
from tidemark.sinks.changes import Scd2Table
from tidemark.sinks.destination import RECEIVED, ROWS
from tidemark.sources.landing import BATCH_BYTES_SETTING

RULES = ChangeRules(["id"], "seq")
FEED_SCHEMA = "id BIGINT, seq INT, value STRING"
FEED_SCHEMA_WITH_DELETES = f"{FEED_SCHEMA}, is_delete BOOLEAN"


def test_backlog_versions_are_written_once_across_batches_and_runs(
    spark, zone, session_settings
):
    changes = [
        {"delivery_id": n, "ticket_id": n % 50, "updated_at": at(-n), "status": str(n)}
        for n in range(200)
    ]
    zone.land(tickets.CHANGES, [*changes, {"delivery_id": 200}])
    zone.land(tickets.DELETES, [{"ticket_id": 7, "updated_at": at(1)}])
    session_settings({BATCH_BYTES_SETTING: str(zone.size(tickets.CHANGES) // 4 + 1)})
    with stop_at_commit("tables", 2), pytest.raises(Stopped):
        tickets.deleted_ticket_histories(spark, zone.root, zone.workspace)
    result_df = tickets.deleted_ticket_histories(spark, zone.root, zone.workspace)
    assert collect_rows(result_df, "valid_from", "valid_to") == [
        (at(n), at(min(n + 50, 1))) for n in range(-157, 0, 50)
    ]

    (path,) = Path(zone.workspace).glob("tables/*")
    table = Scd2Table(spark, str(path), tickets.RULES)
    assert (table.read().count(), collect_rows(table.quarantine(), "delivery_id")) == (
        200,
        [(200,)],
    )
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in path.glob("data/*/_set=rows-*/*.parquet")
        )
        == 200
    )


def test_unmerged_batches_after_crash_are_hidden_from_reads_but_subject_to_removal(
    spark, tmp_path
):
    table = Scd2Table(spark, str(tmp_path), RULES, merge_each_batch=False)
    with pytest.raises(Stopped), table.catching_up():
        table.apply(make_df(spark, FEED_SCHEMA, [(1, 1, "A"), (2, 1, "A")]))
        table.apply(make_df(spark, f"{FEED_SCHEMA}, added INT", [(1, 2, "B", 5)]))
        raise Stopped
    reopened = Scd2Table(spark, str(tmp_path), RULES)
    assert (
        collect_rows(reopened.read(), "id", "valid_from", "valid_to", "is_current")
        == []
    )
    reopened.remove(spark.range(2, 3))
    assert collect_rows(reopened.read(), "id", "valid_from", "valid_to", "added") == [
        (1, 1, 2, None),
        (1, 2, None, 5),
    ]


def test_each_batch_is_merged_by_default_with_one_partitioned_write(
    spark, tmp_path, monkeypatch
):
    def spy_partition_by(writer: DataFrameWriter, *columns: str) -> DataFrameWriter:
        partitioned_writes.append(columns)
        return original_partition_by(writer, *columns)

    original_partition_by = DataFrameWriter.partitionBy
    partitioned_writes = []
    monkeypatch.setattr(DataFrameWriter, "partitionBy", spy_partition_by)
    table = Scd2Table(spark, str(tmp_path), RULES)
    batch = make_df(spark, FEED_SCHEMA, [(1, 1, "A"), (1, 2, "B")])
    with table.catching_up():
        table.apply(batch)
        assert collect_rows(table.read()) == collect_rows(history(batch, RULES))
    assert len(partitioned_writes) == 1


def test_merge_shuffles_and_writes_each_change_once(spark, tmp_path):
    table = Scd2Table(spark, str(tmp_path), RULES)
    with plans_written() as plans:
        table.apply(
            make_df(
                spark, FEED_SCHEMA, [(1, 1, "A"), (1, 2, "A"), (1, 3, "B"), (2, 1, "A")]
            )
        )
    assert (table.received().count(), table.read().count()) == (4, 3)
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in tmp_path.glob("data/*/_set=*-0/*.parquet")
        )
        == 4
    )
    assert (
        "rangepartitioning" not in plans.getvalue()
        and plans.getvalue().count("Exchange ") == 1
    )


@pytest.mark.parametrize("hot_key_rows", ["10", "50000"], ids=["hot", "ordinary"])
def test_edge_case_changes_match_batch_history_and_are_retained(
    spark, tmp_path, session_settings, hot_key_rows
):
    long_value_runs = [
        (1, seq, str(seq // 70), seq in (100, 101)) for seq in range(200)
    ]
    edge_cases = [
        (2, None, None, False),
        (2, 1, None, False),
        (2, 2, "", False),
        (3, None, None, True),
        (3, 1, "A", False),
    ]
    batches = [
        long_value_runs[::2] + edge_cases,
        [],
        [(None, 1, "A", False)],
        long_value_runs[1::2] + edge_cases,
    ]
    feed_df = make_df(spark, FEED_SCHEMA_WITH_DELETES, sum(batches, []))
    versions = collect_rows(history(feed_df, RULES))
    changes = collect_rows(get_latest_changes(feed_df, RULES, ["seq"]))
    session_settings({HOT_KEY_ROWS_SETTING: hot_key_rows})
    table = Scd2Table(spark, str(tmp_path), RULES)
    for batch in batches:
        table.apply(make_df(spark, FEED_SCHEMA_WITH_DELETES, batch))
    assert (
        collect_rows(table.read()),
        collect_rows(table.received()),
        table.quarantine().count(),
    ) == (versions, changes, 1)


@pytest.mark.parametrize("removed", [3, 4], ids=["only a delete", "nothing"])
def test_partition_rebuild_preserves_deletes_of_other_keys(
    spark, tmp_path, monkeypatch, removed
):
    monkeypatch.setattr("tidemark.sinks.changes._CHEAP_REWRITE", 0)
    table = Scd2Table(spark, str(tmp_path), RULES)
    table.apply(
        make_df(
            spark,
            FEED_SCHEMA_WITH_DELETES,
            [
                (1, 1, "A", False),
                (2, 1, "A", False),
                (2, 2, None, True),
                (3, 1, None, True),
            ],
        )
    )
    table.remove(spark.range(removed, removed + 1))
    table.apply(make_df(spark, FEED_SCHEMA_WITH_DELETES, [(1, 5, "B", False)]))
    assert collect_rows(table.read(), "id", "valid_from", "valid_to") == [
        (1, 1, 5),
        (1, 5, None),
        (2, 1, 2),
    ]


def test_table_storing_versions_as_copies_of_changes_needs_no_full_refresh(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tidemark.sinks.changes._CHEAP_REWRITE", 0)
    table = Scd2Table(spark, str(tmp_path), RULES)
    changes = make_df(
        spark, FEED_SCHEMA_WITH_DELETES, [(1, 1, "A", False), (1, 3, "A", False)]
    )
    table.apply(changes.limit(0))
    with table.folder.commit():
        combined_df = changes.unionByName(
            history(changes, RULES), allowMissingColumns=True
        )
        table.folder.distribute(
            combined_df, f"IF(is_current IS NULL, '{RECEIVED}', '{ROWS}')", "'0'"
        )
    table.apply(make_df(spark, FEED_SCHEMA_WITH_DELETES, [(1, 2, "B", False)]))
    assert collect_rows(table.read(), "valid_from", "valid_to", "value") == [
        (1, 2, "A"),
        (2, 3, "B"),
        (3, None, "A"),
    ]


def test_key_lookup_filters_out_other_keys_before_shuffle(
    spark, tmp_path, session_settings, capsys
):
    table = Scd2Table(spark, str(tmp_path), RULES)
    table.apply(spark.range(1000).selectExpr("id", "1 AS seq", "string(id) AS value"))
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    result_df = table.read_keys(spark.range(0, 2000, 400))
    result_df.explain()
    pre_shuffle_plan = (
        capsys.readouterr().out.partition("FileScan")[0].partition("- Exchange ")[2]
    )
    assert "BroadcastHashJoin" in pre_shuffle_plan and collect_rows(
        result_df, "id"
    ) == [(0,), (400,), (800,)]


def test_undersized_prefilter_keeps_all_matches_with_few_false_positives_and_exact_split(
    spark, monkeypatch
):
    monkeypatch.setattr("tidemark.operators.joins._FILTER_WORDS", 175)
    df = spark.range(100_000)
    keys_df = spark.range(0, 100_000, 100)
    ((match_count, candidate_count),) = collect_rows(
        prefilter_by_keys(df, "id", keys_df), "count_if(id % 100 = 0)", "count(*)"
    )
    assert match_count == 1000 < candidate_count < 3000
    assert [split_df.count() for split_df in split_by_keys(df, keys_df, RULES)] == [
        1000,
        99_000,
    ]


@pytest.mark.parametrize(
    ("stored", "wanted"),
    [
        ("7L", "7"),
        ("0D", "double('-0.0')"),
        ("bigint(NULL)", "bigint(NULL)"),
        ("map('a', 1, 'b', 2)", "map('b', 2, 'a', 1)"),
        ("'a' COLLATE UTF8_LCASE", "'A' COLLATE UTF8_LCASE"),
    ],
    ids=["widths", "zeros", "nulls", "maps", "collation"],
)
def test_equal_keys_match_regardless_of_representation(spark, stored, wanted):
    df, keys_df = (
        spark.range(2).selectExpr(f"IF(id < 2, {key}, NULL) AS id")
        for key in (stored, wanted)
    )
    assert split_by_keys(df, keys_df, RULES)[0].count() == 2
