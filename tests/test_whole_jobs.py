"""Tests for catalog publishing, bounded batches, polling connectors and schema evolution. All records are synthetic."""

from __future__ import annotations

import json
from dataclasses import replace
from pathlib import Path

import pytest

from tests.support import Stopped, make_df, collect_rows, stop_at_commit
from tests.test_sync import get_file_mtimes, make_issue, make_spec
from tidemark import (
    Connector,
    Landing,
    LineTable,
    ScdType,
    SourceCatalog,
    TableEntry,
    sync_connector,
    sync_spec,
)
from tidemark.plans.backlog import Backlog
from tidemark.plans.page_ledger import sync_unseen_pages
from tidemark.plans.spec import entries_from_spec
from tidemark.plans.sync import open_destination, sync_tables
from tidemark.plans.widening import SchemaEvolutionSync
from tidemark.sources import code

ORDERS = LineTable(
    service="shop",
    name="orders",
    mode="append",
    fields="id STRING NOT NULL, revision INT",
    landed="orders",
    text="payload",
    origin=["line"],
)


def test_published_table_reads_destination_files_after_every_commit(spark, zone):
    namespace = {
        "destination_catalog": "spark_catalog",
        "destination_schema": "published",
    }
    entries = [
        TableEntry(code.ISSUES, **namespace, scope={"state": "open"}),
        TableEntry(code.ISSUES, "versions", **namespace, scd_type=ScdType.HISTORY),
        TableEntry(code.BRANCHES, **namespace, scd_type=ScdType.HISTORY),
        TableEntry(code.REVIEWS, **namespace),
    ]
    branch_pages = (
        zone.page("code.branches", [{"name": name}], sync_no)
        for sync_no, name in enumerate("ab")
    )
    zone.land_pages(
        zone.page(
            "code.issues",
            [make_issue(1, 1), make_issue(2, 1), make_issue(2, 2, "closed")],
        ),
        *branch_pages,
    )
    for name, destination in sync_tables(
        zone, entries, zone.workspace, publish=True
    ).items():
        assert spark.table(name).dtypes == destination.read().dtypes
        assert collect_rows(
            spark.table(name), "*", "input_file_name()"
        ) == collect_rows(destination.read(), "*", "input_file_name()")

    previous_df = spark.table("published.issues")
    evolved_table = replace(code.ISSUES, fields=f"{code.ISSUES.fields}, url STRING")
    zone.land_pages(zone.page("code.issues", [make_issue(3, 1, url="u")]))
    sync_tables(
        zone, [replace(entries[0], table=evolved_table)], zone.workspace, publish=True
    )
    assert collect_rows(spark.sql("SELECT id, url FROM published.issues")) == [
        (1, None),
        (3, "u"),
    ]
    assert collect_rows(previous_df, "id") == [(1,)]


def test_catalog_name_conflict_is_rejected_before_any_write(spark, zone):
    spark.sql("CREATE VIEW precious AS SELECT 1")
    with pytest.raises(ValueError, match="not a synced table"):
        sync_tables(
            zone,
            [code.COMMITS, TableEntry(code.ISSUES, "precious")],
            zone.workspace,
            publish=True,
        )
    assert spark.table("precious").count() == 1 and not Path(zone.workspace).exists()


def test_rewritten_landing_zone_adds_no_duplicates_and_retains_rows_of_expired_pages(
    spark, zone
):
    pages = [zone.page("code.commits", [{"sha": sha}]) for sha in "abcd"]
    zone.land_pages(*pages[:2])
    sync_unseen_pages(zone, [TableEntry(code.COMMITS)], zone.workspace)
    min(Path(zone.path("api_pages")).iterdir()).unlink()
    zone.land_pages(*pages[1:])
    batched_landing = Landing(spark, zone.root, min_batches=4)
    with stop_at_commit("commits", 1), pytest.raises(Stopped):
        sync_unseen_pages(batched_landing, [TableEntry(code.COMMITS)], zone.workspace)
    for _ in range(2):
        destination = sync_unseen_pages(
            zone, [TableEntry(code.COMMITS)], zone.workspace
        )["commits"]
        assert (
            collect_rows(destination.read(), "sha"),
            destination.folder.version,
        ) == (list(zip("abcd")), 3)


@pytest.mark.parametrize(
    ("per_page", "pages", "bound"),
    [
        (None, "", None),
        ("0", None, 50),
        ("500", "2", 200),
        ("2.5", "many", 5000),
        (" 7", "-1", 7),
        (None, 3, 300),
    ],
)
def test_batch_limits_are_parsed_from_strings(zone, per_page, pages, bound):
    spec = make_spec(
        "issues",
        table_configuration={"per_page": per_page, "max_pages_per_batch": pages},
    )
    assert entries_from_spec(spec, SourceCatalog(zone))[0].batch_records == bound


def test_bounded_batches_split_pages_and_resume_from_last_commit(spark, zone):
    def make_commits_page(shas, repository="site"):
        return zone.page(
            "code.commits",
            [sha and {"sha": sha} for sha in shas],
            repository_name=repository,
        )

    def read_shas_and_batches():
        destination = open_destination(spark, entry, zone.workspace)
        columns = (
            "backlog.repository_name",
            "batch_no",
            "records",
            "valid_records",
            "last_page_id",
            "last_position",
        )
        shas = "".join(sha for (sha,) in collect_rows(destination.read(), "sha"))
        return shas, collect_rows(Backlog(entry, destination).batches(), *columns)

    entry = TableEntry(code.COMMITS, per_page=2, max_pages_per_batch=1)
    first_page = make_commits_page(["a", None, "b"])
    second_page = make_commits_page("cd")
    other_repo_page = make_commits_page("x", "shop")
    zone.land_pages(
        second_page, other_repo_page, first_page, zone.page("code.commits", "[cut off")
    )
    with stop_at_commit("commits", 3), pytest.raises(Stopped):
        sync_tables(zone, [entry], zone.workspace)
    first_batches = [("shop", 1, 1, 1, 3, 1), ("site", 1, 2, 1, 1, 2)]
    assert read_shas_and_batches() == ("ax", first_batches)
    with pytest.raises(ValueError, match="batches left"):
        sync_tables(zone, [code.COMMITS], zone.workspace)

    zone.land_pages(make_commits_page("e"))
    destination = sync_tables(zone, [entry], zone.workspace)["commits"]
    later_batches = [
        ("site", 2, 2, 2, 2, 1),
        ("site", 3, 1, 1, 2, 2),
        ("site", 4, 1, 1, 6, 1),
    ]
    assert read_shas_and_batches() == ("abcdex", first_batches + later_batches)
    assert collect_rows(destination.quarantine(), "_faults[0].reason") == [
        ("broken_page",),
        ("not_object",),
    ]
    assert (
        sync_tables(zone, [entry], zone.workspace)["commits"].folder.version
        == destination.folder.version
    )


def make_paged_reader(spark, keys: str, requested_offsets: list | None = None):
    """Build a reader that returns up to two records per call, one per key. The key "?" produces invalid JSON."""

    def read(offset):
        if requested_offsets is not None:
            requested_offsets.append(offset)
        start = offset.get("token", [0])[0]
        payloads = [
            key if key == "?" else json.dumps({"id": key, "revision": 1})
            for key in keys[start : start + 2]
        ]
        return make_df(spark, "line INT, payload STRING", enumerate(payloads, start)), {
            "token": [start + len(payloads)]
        }

    return read


def test_connector_resumes_from_last_committed_offset(spark, tmp_path):
    requested_offsets, workspace = [], str(tmp_path)
    connector = Connector(ORDERS, make_paged_reader(spark, "ab?cd", requested_offsets))
    with stop_at_commit("orders", 1), pytest.raises(Stopped):
        sync_connector(spark, connector, workspace)
    destination = sync_connector(spark, connector, workspace)
    assert requested_offsets == [{}, {"token": [2]}, {"token": [4]}, {"token": [5]}]
    assert collect_rows(destination.read(), "id", "_origin.call_no") == [
        ("a", 1),
        ("b", 1),
        ("c", 2),
        ("d", 3),
    ]
    assert collect_rows(
        destination.quarantine(), "_faults[0].reason", "_origin.start_offset"
    ) == [("not_json", '{"token": [2]}')]
    mtimes_before = get_file_mtimes(workspace)
    sync_connector(spark, connector, workspace)
    assert get_file_mtimes(workspace) == mtimes_before


def test_delete_feed_without_offsets_is_read_once_alongside_paginated_feed(
    spark, tmp_path
):
    requested_offsets = []
    table = replace(
        ORDERS, mode="cdc_with_deletes", cursor="revision", deletes="cancellations"
    )
    with pytest.raises(ValueError, match="read_deletes"):
        sync_connector(
            spark, Connector(table, make_paged_reader(spark, "abc")), str(tmp_path)
        )
    connector = Connector(
        table,
        make_paged_reader(spark, "abc"),
        lambda offset: (
            make_paged_reader(spark, "c", requested_offsets)(offset)[0],
            None,
        ),
    )
    assert (
        collect_rows(sync_connector(spark, connector, str(tmp_path)).read(), "id"),
        requested_offsets,
    ) == ([("a",), ("b",)], [{}])


def test_polled_snapshot_is_committed_atomically(spark, tmp_path):
    table = replace(ORDERS, mode="snapshot", origin=["sync_no", "line"])
    for keys in ("abc", "d"):
        destination = sync_connector(
            spark, Connector(table, make_paged_reader(spark, keys)), str(tmp_path)
        )
        assert collect_rows(destination.read(), "id") == list(zip(keys))
    assert destination.folder.version == 2


def test_infers_types_from_all_values_for_extra_fields_of_any_name_and_depth(zone):
    def run_sync():
        sync = SchemaEvolutionSync(zone, [code.ISSUES], zone.workspace)
        (destination,) = sync.run()
        values = collect_rows(
            destination.read(), "id", f"inline({sync.extra_values(code.ISSUES)})"
        )
        return (
            sync,
            destination,
            {
                row[:2]: next(value for value in row[2:] if value is not None)
                for row in values
            },
        )

    edge_case_fields = {
        "State": True,
        "a.b `c'": "12",
        "is_delete": True,
        "_origin": {"b": 1, "a": [2]},
        "nothing": None,
    }
    nested_fields = {
        "labels": [None, {"id": 1, "weight": 2}],
        "assignees": {"Login": 2**63},
        "reactions": {"up": 1},
    }
    zone.land_pages(
        zone.page(
            "code.issues",
            [
                make_issue(1, 1, **edge_case_fields, **nested_fields, rank=1),
                make_issue(2, 2, size=3),
                make_issue(2, 1, size=0.5),
            ],
        ),
        zone.page(
            "code.issues",
            '[{"id": 3, "number": 3, "zero": -0, "huge": 1e999}, {"id": "x", "rank": "invalid"}]',
        ),
    )
    sync, destination, values = run_sync()
    expected = {
        (1, "State"): True,
        (1, "a.b `c'"): "12",
        (1, "is_delete"): True,
        (1, "_origin"): '{"a":[2],"b":1}',
    }
    expected |= {
        (1, "labels.2.weight"): 2,
        (1, "assignees.1.Login"): 2.0**63,
        (1, "rank"): 1,
        (2, "size"): 3.0,
    }
    expected |= {(3, "zero"): 0, (3, "huge"): "1e999"}
    assert (
        repr(sorted(values.items())) == repr(sorted(expected.items()))
        and destination.quarantine().count() == 1
    )
    mtimes_before = get_file_mtimes(zone.workspace)
    sync_spec(zone, json.loads(json.dumps(sync.specification)), zone.workspace)
    run_sync()
    assert get_file_mtimes(zone.workspace) == mtimes_before

    zone.land_pages(zone.page("code.issues", [make_issue(4, 1, rank=False)]))
    assert run_sync()[2] == expected | {(1, "rank"): "1", (4, "rank"): "False"}
