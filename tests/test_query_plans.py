"""Tests for the physical plan properties that the library relies on at scale."""

from __future__ import annotations

import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import at, plans_written, collect_rows
from tidemark.jobs import billing, collaborators, metrics, tickets
from tidemark.operators.changes import history, latest_state
from tidemark.operators.joins import lookup
from tidemark.operators.snapshots import build_snapshot_intervals
from tidemark.plans.spec import TableEntry
from tidemark.runtime import CHECKPOINT_DIR_SETTING, materialize, get_checkpoint_dir
from tidemark.sinks.changes import RANGE_BYTES_SETTING, Scd2Table, Scd1Table
from tidemark.sources import code
from tidemark.sources.landing import Landing


@pytest.fixture
def plan_of(capsys, session_settings):
    session_settings({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def test_typed_read_parses_json_once_in_jvm_and_pushes_down_filters(
    spark, data_dir, plan_of
):
    plan = plan_of(
        code.ISSUES.read(Landing(spark, data_dir)).filter("state = 'open' AND id > 0")
    )
    assert (
        plan.count("parseJson") == 1
        and count_shuffles(plan) == 0
        and "Python" not in plan
    )
    assert "EqualTo(source_table,issues)" in plan


def test_latest_state_is_partially_reduced_before_single_shuffle(
    spark, data_dir, plan_of
):
    plan = plan_of(
        latest_state(
            Landing(spark, data_dir).read(tickets.CHANGES), tickets.RULES
        ).select("ticket_id", "status")
    )
    assert (
        count_shuffles(plan) == 1
        and "Partial" in plan.partition("Exchange")[2]
        and "subject" not in plan
    )


def test_history_uses_one_shuffle(spark, data_dir, plan_of):
    assert (
        count_shuffles(
            plan_of(
                history(Landing(spark, data_dir).read(tickets.CHANGES), tickets.RULES)
            )
        )
        == 1
    )


def test_multiple_tables_are_read_in_one_scan(spark, data_dir, plan_of):
    plan = plan_of(billing.billing_daily_net_revenue(spark, data_dir))
    assert plan.count("FileScan") == 1 and "Join" not in plan


def test_metric_results_are_matched_to_series_with_equi_join(spark, data_dir, plan_of):
    assert not re.search(
        "Cartesian|NestedLoop", plan_of(metrics.metric_hourly_rollup(spark, data_dir))
    )


@pytest.mark.parametrize("kind", [Scd1Table, Scd2Table])
def test_reading_merged_table_is_a_plain_scan(spark, tmp_path, data_dir, plan_of, kind):
    changes_df = Landing(spark, data_dir).read(tickets.CHANGES)
    table = kind(spark, str(tmp_path), tickets.RULES)
    table.apply(changes_df)
    table.apply(changes_df.filter("ticket_id IS NOT NULL").limit(1))
    assert not re.search("Join|Window|Exchange", plan_of(table.read()))


def test_initial_load_range_partitions_history_in_one_shuffle(
    spark, zone, session_settings
):
    session_settings(
        {"spark.sql.adaptive.enabled": "false", RANGE_BYTES_SETTING: "20000"}
    )
    changes = [
        {
            "delivery_id": n,
            "ticket_id": n // 2,
            "updated_at": at(n),
            "status": str(n % 2),
        }
        for n in range(2000)
    ]
    zone.land(tickets.CHANGES, changes)
    zone.land(tickets.DELETES, [{"ticket_id": 7, "updated_at": at(20)}])
    with plans_written() as plans:
        history_df = tickets.deleted_ticket_histories(spark, zone.root, zone.workspace)
    assert collect_rows(history_df, "ticket_id", "valid_from", "valid_to") == [
        (7, at(14), at(15)),
        (7, at(15), at(20)),
    ]
    assert len(list(Path(zone.workspace).glob("tables/*/data/*/_set=rows-*"))) > 1
    assert plans.getvalue().count("- Exchange ") == 1


def test_snapshot_history_and_rejects_are_built_in_one_shuffle(
    spark, data_dir, plan_of
):
    snapshots_df = Landing(spark, data_dir).read(collaborators.SNAPSHOTS_TABLE)
    plan = plan_of(
        build_snapshot_intervals(snapshots_df, collaborators.RULES, [1, 2, 3])
    )
    assert count_shuffles(plan) == 1 and "Join" not in plan


def test_repository_scope_filter_is_pushed_down(spark, data_dir, plan_of):
    entry = TableEntry(code.REVIEWS, scope={"owner": "acme", "repo": ["site", "shop"]})
    plan = plan_of(entry.source.checked(Landing(spark, data_dir)))
    assert (
        plan.count("EqualTo(repository_owner,acme)")
        == plan.count("In(repository_name, [shop,site])")
        == 2
    )


def test_lookup_allows_aqe_skew_join_optimization(spark, session_settings, plan_of):
    session_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    skewed_df = spark.range(20_000).selectExpr("id", "IF(id % 20 = 0, id, 1) AS key")
    joined_df = lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"], "left")
    assert len(joined_df.collect()) == 20_000 and "skew=true" in plan_of(joined_df)


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    assert all(
        spark.conf.get(CHECKPOINT_DIR_SETTING) in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_never_falls_back_to_local_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
