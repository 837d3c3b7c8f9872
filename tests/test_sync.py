"""End-to-end sync tests over a growing landing zone. All records and malformed pages are synthetic."""

from __future__ import annotations

import gzip
import json
import shutil
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from tests.support import at, collect_rows
from tidemark import (
    LineTable,
    Mode,
    ScdType,
    TableEntry,
    TypedFeed,
    sync_spec,
    sync_tables,
)
from tidemark.__main__ import main
from tidemark.jobs.custom import RECORDS, sync_custom_with_deletes
from tidemark.plans.entry_table import EntryTableSync
from tidemark.plans.resume import compute_request_cursors
from tidemark.plans.router import PageRouter
from tidemark.plans.spec import entries_from_spec
from tidemark.sinks.destination import (
    Destination,
    InconsistentProgressError,
    RejectedRowsError,
)
from tidemark.sinks.snapshots import RejectedSnapshotError
from tidemark.sources import code, usage
from tidemark.sources.catalog import SourceCatalog
from tidemark.sources.helpdesk import TICKET_FEED


def make_issue(number, day, state="open", **fields):
    return {
        "id": number,
        "number": number,
        "state": state,
        "updated_at": f"2025-03-{day:02d}T00:00:00Z",
        **fields,
    }


def make_spec(source_table, **settings):
    return {
        "connection_name": "code",
        "objects": [{"table": {"source_table": source_table, **settings}}],
    }


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def test_sync_is_incremental_and_backfills_added_tables(zone):
    zone.land_pages(
        zone.page(
            "code.issues", [make_issue(1, 5, "closed"), make_issue(2, 5), {"id": 3}, 7]
        ),
        zone.page("code.issues", '[{"id": 4'),
        zone.page("code.commits", [{"sha": "a"}]),
    )
    sync_tables(zone, [code.ISSUES], zone.workspace)
    zone.land_pages(
        zone.page("code.issues", [make_issue(1, 4), make_issue(2, 5, "closed")]),
        zone.page("code.commits", [{"sha": "a"}]),
    )
    destinations = sync_tables(zone, [code.ISSUES, code.COMMITS], zone.workspace)

    assert collect_rows(destinations["issues"].read(), "id", "state") == [
        (1, "closed"),
        (2, "closed"),
    ]
    assert collect_rows(destinations["commits"].read(), "sha") == [("a",), ("a",)]
    quarantined = [
        ("broken_page", '[{"id": 4'),
        ("missing", '{"id":3}'),
        ("not_object", "7"),
    ]
    assert (
        collect_rows(destinations["issues"].quarantine(), "_faults[0].reason", "_raw")
        == quarantined
    )

    mtimes_before = get_file_mtimes(zone.workspace)
    sync_tables(zone, [code.ISSUES, code.COMMITS], zone.workspace)
    assert get_file_mtimes(zone.workspace) == mtimes_before


def test_failed_table_does_not_block_others_and_resumes(zone):
    zone.land_pages(
        zone.page("code.issues", [make_issue(1, 1), {"id": "x"}]),
        zone.page("code.commits", [{"sha": "a"}]),
    )
    with pytest.raises(RejectedRowsError):
        sync_tables(
            zone, [TableEntry(code.ISSUES, strict=True), code.COMMITS], zone.workspace
        )
    commits_mtimes = get_file_mtimes(f"{zone.workspace}/tables/commits")
    destinations = sync_tables(zone, [code.ISSUES, code.COMMITS], zone.workspace)
    assert (
        commits_mtimes
        and get_file_mtimes(f"{zone.workspace}/tables/commits") == commits_mtimes
    )
    assert (
        destinations["issues"].read().count(),
        destinations["commits"].read().count(),
    ) == (1, 1)


def test_crash_between_sink_and_checkpoint_commits_adds_no_duplicates(
    zone, monkeypatch
):
    def apply_then_crash(self, batch, progress):
        original_apply(self, batch, progress)
        raise RuntimeError("stopped before Spark could mark the batch as done")

    entry = TableEntry(TICKET_FEED, "log", scd_type=ScdType.APPEND_ONLY)
    original_apply = Destination.apply
    zone.land("ticket_changes", [{"delivery_id": 1}, {"delivery_id": 1}])
    zone.land("ticket_deletes", [{"ticket_id": 1}])
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(Destination, "apply", apply_then_crash)
        sync_tables(zone, [entry], zone.workspace)
    zone.land("ticket_changes", [{"delivery_id": 2}])
    assert collect_rows(
        sync_tables(zone, [entry], zone.workspace)["log"].read(), "delivery_id"
    ) == [(1,), (1,), (2,)]


def test_table_restored_without_checkpoints_requires_full_refresh(zone, tmp_path):
    visits = TypedFeed(service="shop", name="visits", mode=Mode.APPEND)
    zone.land("visits", [(1,)], "id INT")
    zone.land_pages(zone.page("code.commits", [{"sha": "a"}]))
    assert collect_rows(
        sync_tables(zone, [visits, code.COMMITS], zone.workspace)["visits"].read()
    ) == [(1,)]

    restored = str(tmp_path / "restored")
    shutil.copytree(
        zone.workspace, restored, ignore=shutil.ignore_patterns("checkpoints")
    )
    for table in (visits, code.COMMITS):
        with pytest.raises(InconsistentProgressError):
            sync_tables(zone, [table], restored)
        assert (
            sync_tables(zone, [table], restored, full_refresh=[table.name])[table.name]
            .read()
            .count()
            == 1
        )


def test_out_of_order_delete_is_retained_and_schema_evolves_with_catalog(zone):
    def make_contact(contact_id, day, **fields):
        return {
            "id": contact_id,
            "updatedAt": f"2025-03-{day:02d}",
            "properties": {"score": "7.9", "Score": "x"},
            **fields,
        }

    spec = make_spec("crm.contacts")
    zone.land("crm_properties", [("contacts", "Score", "string")])
    zone.land_pages(
        zone.page(
            "crm.contacts",
            {
                "results": [
                    make_contact("a", 1, archivedAt="2025-03-05"),
                    make_contact("b", 3, archivedAt=""),
                ]
            },
            feed="archived",
        ),
        zone.page("crm.contacts", {"results": [make_contact("c", 1)]}),
    )
    sync_spec(zone, spec, zone.workspace)
    zone.land("crm_properties", [("contacts", "score", "NUMBER")])
    zone.land_pages(
        zone.page(
            "crm.contacts", {"results": [make_contact("a", 5), make_contact("b", 4)]}
        )
    )
    contacts = sync_spec(zone, spec, zone.workspace)["contacts"]
    assert collect_rows(contacts.read(), "id", "properties.*") == [
        ("b", "x", 7),
        ("c", "x", None),
    ]
    assert contacts.progress == {"stream": 1}

    refreshed = sync_spec(zone, spec, zone.workspace, full_refresh=["contacts"])[
        "contacts"
    ]
    assert collect_rows(refreshed.read(), "id", "properties.*") == [
        ("b", "x", 7),
        ("c", "x", 7),
    ]


def test_sync_without_new_pages_evolves_schema_without_reprocessing(zone):
    zone.land_pages(zone.page("code.commits", [{"sha": "a", "url": "u"}]))
    sync_tables(zone, [code.COMMITS], zone.workspace)
    evolved_table = replace(code.COMMITS, fields=f"{code.COMMITS.fields}, url STRING")
    assert collect_rows(
        sync_tables(zone, [evolved_table], zone.workspace)["commits"].read(),
        "sha",
        "url",
    ) == [("a", None)]


def test_child_rows_stay_pending_until_late_parents_arrive(zone):
    def make_team(slug):
        return {"slug": slug, "organization": {"login": "acme"}}

    zone.land_pages(
        *(
            zone.page("code.reviews", [{"id": key}], parent=parent)
            for key, parent in enumerate(["7", "8", "07", None])
        ),
        zone.page("code.pull_requests", [make_issue(7, 1), make_issue(7, 2)]),
        zone.page(
            "code.teams",
            [make_team("web"), make_team("web"), make_team("ops"), make_team("")],
        ),
        zone.page("code.team_details", {"id": 1}, parent="acme/web"),
        zone.page("code.team_details", {"id": 3}, parent="acme/unlisted"),
    )
    destinations = sync_tables(zone, [code.REVIEWS, code.TEAMS], zone.workspace)
    assert collect_rows(destinations["reviews"].read(), "id", "pull_number") == [(0, 7)]
    assert collect_rows(
        destinations["teams"].quarantine(), "slug", "_faults[0].reason"
    ) == [("ops", "no_detail")]

    zone.land_pages(
        zone.page("code.pull_requests", [make_issue(8, 1)]),
        zone.page("code.team_details", {"id": 2}, parent="acme/ops"),
    )
    destinations = sync_tables(zone, [code.REVIEWS, code.TEAMS], zone.workspace)
    assert collect_rows(destinations["reviews"].read(), "id", "pull_number") == [
        (0, 7),
        (1, 8),
    ]
    assert collect_rows(destinations["reviews"].waiting(), "id") == [(2,), (3,)]
    assert collect_rows(destinations["teams"].read(), "id", "organization_login") == [
        (1, "acme"),
        (2, "acme"),
    ]
    assert destinations["teams"].quarantine().isEmpty()


def test_handles_partial_and_out_of_order_snapshots(zone):
    def make_snapshot_page(sync_no, names):
        return zone.page("code.branches", [{"name": name} for name in names], sync_no)

    entries = [
        code.BRANCHES,
        TableEntry(code.BRANCHES, "history", scd_type=ScdType.HISTORY),
    ]
    runs = [
        (
            [make_snapshot_page(1, "ab"), make_snapshot_page(2, "a")],
            "a",
            [("a", 1, None), ("b", 1, 2)],
        ),
        (
            [make_snapshot_page(3, ""), make_snapshot_page(4, "bc")],
            "bc",
            [("a", 1, 4), ("b", 1, 2), ("b", 4, None), ("c", 4, None)],
        ),
        (
            [make_snapshot_page(2, "b"), make_snapshot_page(5, "")],
            "bc",
            [("a", 1, 4), ("b", 1, None), ("c", 4, None)],
        ),
    ]
    for pages, expected_names, expected_history in runs:
        zone.land_pages(*pages)
        destinations = sync_tables(zone, entries, zone.workspace)
        assert collect_rows(destinations["branches"].read(), "name") == list(
            zip(expected_names)
        )
        assert (
            collect_rows(
                destinations["history"].read(), "name", "valid_from", "valid_to"
            )
            == expected_history
        )

    zone.land_pages(make_snapshot_page(6, "d"))
    with pytest.raises(RejectedSnapshotError, match="2 of 2"):
        sync_tables(
            zone, [TableEntry(code.BRANCHES, max_deleted_share=0.5)], zone.workspace
        )


def test_members_are_filtered_to_current_cohorts(zone):
    members = {"results": [{"$distinct_id": "u"}, {"$distinct_id": ""}]}
    zone.land_pages(
        zone.page("usage.cohorts", [{"id": 0}, {"id": 1}]),
        *(
            zone.page("usage.cohort_members", members, parent=parent)
            for parent in ("0", "1", "2")
        ),
        zone.page("usage.cohorts", {"cohorts": [{"id": 0}, {"id": 2}]}, sync_no=2),
    )
    entries = [
        usage.COHORT_MEMBERS,
        TableEntry(usage.COHORT_MEMBERS, "log", scd_type=ScdType.APPEND_ONLY),
    ]
    destinations = sync_tables(zone, entries, zone.workspace)
    assert collect_rows(
        destinations["cohort_members"].read(), "cohort_id", "distinct_id"
    ) == [(2, "u")]
    assert collect_rows(destinations["log"].read(), "cohort_id", "distinct_id") == [
        (1, "u")
    ]


def test_scope_options_apply_to_the_current_version(zone):
    zone.land_pages(
        zone.page(
            "code.issues",
            [
                make_issue(1, 2, url="u"),
                make_issue(2, 2),
                make_issue(2, 3, "closed"),
                make_issue(3, 1),
                make_issue(4, 2, None),
            ],
        ),
        zone.page("code.issues", [make_issue(5, 2)], repository_name="other"),
    )
    options = {
        "state": "open",
        "repo": ["site"],
        "owner": "all",
        "start_date": "2025-03-02",
        "extra_fields": "url STRING",
    }
    destinations = sync_spec(
        zone, make_spec("issues", table_configuration=options), zone.workspace
    )
    assert collect_rows(destinations["issues"].read(), "id", "url") == [(1, "u")]
    assert collect_rows(destinations["issues"].received(), "id", "number") == [
        (1, 1),
        (2, None),
        (4, None),
    ]


@pytest.mark.parametrize("scd_type", [ScdType.LATEST, ScdType.HISTORY])
def test_out_of_scope_version_gets_no_tie_break_priority(zone, scd_type):
    zone.land_pages(
        zone.page(
            "code.issues",
            [
                make_issue(1, 1, "closed"),
                make_issue(1, 1),
                make_issue(2, 1),
                make_issue(2, 1, "closed"),
            ],
        )
    )
    entry = TableEntry(code.ISSUES, scd_type=scd_type, scope={"state": "open"})
    assert collect_rows(
        sync_tables(zone, [entry], zone.workspace)["issues"].read(), "id"
    ) == [(1,)]


def test_accepts_string_options_and_nested_extra_fields(zone):
    nested_fields = {
        "user": {"id": 1, "site": "s"},
        "labels": [{"name": "bug", "colour": "red"}],
    }
    zone.land_pages(
        zone.page("code.issues", [make_issue(1, 1, **nested_fields), {"id": "invalid"}])
    )
    options = {
        "strict": "false",
        "primary_keys": '["repository_name", "number"]',
        "lookback_seconds": "60",
        "repo": '["site", "shop"]',
        "state": "",
        "extra_fields": "user STRUCT<site: STRING>, labels ARRAY<STRUCT<colour: STRING>>",
    }
    spec = make_spec("issues", table_configuration=options)
    destination = sync_spec(zone, spec, zone.workspace)["issues"]
    nested_values = collect_rows(
        destination.read(), "user.id", "user.site", "labels.name", "labels.colour"
    )
    assert nested_values == [(1, "s", ["bug"], ["red"])]
    assert (
        destination.rules.keys == ["repository_name", "number"]
        and destination.quarantine().count() == 1
    )
    tables = [entry.source for entry in entries_from_spec(spec, SourceCatalog(zone))]
    assert collect_rows(compute_request_cursors(zone, tables), "next_cursor") == [
        (at(-1),)
    ]


def get_cursor_day(zone):
    entries = entries_from_spec(
        make_spec("issues", table_configuration={"lookback_seconds": 0}),
        SourceCatalog(zone),
    )
    ((cursor,),) = collect_rows(
        compute_request_cursors(zone, [entry.source for entry in entries]),
        "next_cursor",
    )
    return cursor and cursor.day


def land_read(
    zone, read_id: int, *pages: list[int] | None, has_more: bool = False
) -> None:
    """Land one paginated read of issues. Each page is a list of update days, or None for a page with no body."""
    bodies = [days and [make_issue(day, day) for day in days] for days in pages]
    zone.land_pages(
        *(
            zone.page(
                "code.issues",
                body,
                read_id=read_id,
                page_no=page_no,
                has_more=has_more or page_no < len(bodies),
            )
            for page_no, body in enumerate(bodies, 1)
        )
    )


def test_cursor_does_not_advance_past_missing_page_until_refetched(zone):
    land_read(zone, 1, [1, 2], None, [5, 6])
    land_read(zone, 2, [6, 7])
    assert get_cursor_day(zone) == 2
    land_read(zone, 3, [2, 3], has_more=True)
    assert get_cursor_day(zone) == 3
    land_read(zone, 4, [3, 4], [5, 6, 7, 8])
    assert get_cursor_day(zone) == 8
    land_read(zone, 5, None)
    land_read(zone, 6, [12])
    assert get_cursor_day(zone) == 8


def test_refetch_is_detected_from_request_log_not_stale_records(zone):
    land_read(zone, 1, [1, 2], None, [5, 6])
    land_read(zone, 2, [1, 7])
    zone.land("read_requests", [(2, at(5 * 1440)), (3, None), (4, at(1440))])
    land_read(zone, 3, None)
    assert get_cursor_day(zone) == 2
    land_read(zone, 4, [4, 9])
    assert get_cursor_day(zone) == 9


def test_feed_restarts_from_beginning_when_first_page_is_missing(zone):
    land_read(zone, 1, None, [3, 4])
    land_read(zone, 2, [3, 4, 5])
    assert get_cursor_day(zone) is None
    land_read(zone, 3, [1, 2], [3, 4, 5])
    assert get_cursor_day(zone) == 5


def test_reviews_are_filtered_by_current_pull_request_state(zone):
    spec = make_spec("reviews", table_configuration={"state": "open"})
    zone.land_pages(
        *(
            zone.page("code.reviews", [{"id": number}], parent=str(number))
            for number in (7, 8)
        )
    )
    for pulls, expected in [
        ([make_issue(7, 1), make_issue(8, 1, "closed")], 7),
        ([make_issue(7, 2, "closed"), make_issue(8, 2)], 8),
    ]:
        zone.land_pages(zone.page("code.pull_requests", pulls))
        assert collect_rows(
            sync_spec(zone, spec, zone.workspace)["reviews"].read(), "id"
        ) == [(expected,)]


def test_entry_table_sync_quarantines_invalid_entries_and_saves_cursors(zone):
    def run_sync():
        sync = EntryTableSync(
            zone, zone.workspace, primary_keys={"issues": '["number"]'}
        )
        sync.run(zone.read("sync_options"))
        return sync

    commit = {"sha": "a", "commit": {"author": {"date": "2025-03-02"}}}
    zone.land_pages(
        zone.page("code.issues", [make_issue(1, 1), make_issue(2, 2, "closed"), 7]),
        zone.page(
            "code.issues", "broken, but of nobody's repository", repository_name="other"
        ),
        zone.page("code.commits", [commit]),
    )
    invalid_entries = [
        (4, "teams", "acme", "site", *[None] * 3),
        (5, "issues", "", "site", None, "soon", None),
    ]
    zone.land(
        "sync_options",
        [(1, "issues", "acme", "site", "open", None, "60"), *invalid_entries],
    )
    run_sync()
    zone.land("sync_options", [(2, "issues", "acme", "site", "", "2025-03-02", "-1")])
    zone.land("sync_options", [(3, "commits", "acme", "site", None, "1", None)])
    zone.land("sync_options", [(6, "commits", "acme", "site", "open", "", "60")])
    sync = run_sync()
    assert collect_rows(sync.destinations["issues"].read(), "entry_id", "number") == [
        (1, 1),
        (2, 2),
    ]
    assert collect_rows(
        sync.destinations["issues"].quarantine(), "entry_id", "_raw"
    ) == [(1, "7"), (2, "7")]
    reasons = [(3, ["unreadable"]), (4, ["unknown"]), (5, ["missing", "unreadable"])]
    assert (
        collect_rows(sync.entries.quarantine(), "entry_id", "_faults.reason") == reasons
    )
    assert collect_rows(sync.cursors("issues").read()) == [(1, at(1439)), (2, at(1440))]
    assert collect_rows(sync.cursors("commits").read()) == [(6, at(1440))]
    mtimes_before = get_file_mtimes(zone.workspace)
    run_sync()
    assert get_file_mtimes(zone.workspace) == mtimes_before


def test_custom_source_with_delete_feed(zone):
    schema = "number INT, body STRING"
    orders = LineTable(
        service="shop",
        name="orders",
        mode=Mode.CDC_WITH_DELETES,
        keys=["order.id"],
        cursor="revision",
        fields="order STRUCT<id: BIGINT>, revision INT, total DECIMAL(6, 2) NOT NULL",
        landed="orders",
        deletes="cancellations",
        landed_schema=schema,
        text="body",
        origin=["number"],
    )
    zone.land(
        "orders",
        [
            (key, json.dumps({"order": {"id": key}, "revision": 1, "total": 5}))
            for key in (1, 2)
        ],
        schema,
    )
    zone.land("cancellations", [(3, '{"order": {"id": "1"}, "revision": "2"}')], schema)
    destination = sync_spec(
        zone, make_spec("shop.orders"), zone.workspace, declared=[orders]
    )["orders"]
    assert (
        collect_rows(destination.read(), "order.id") == [(2,)]
        and destination.quarantine().isEmpty()
    )
    with pytest.raises(ValueError, match="no field 'order.key'"):
        sync_tables(zone, [replace(orders, keys=["order.key"])], zone.workspace)
    with pytest.raises(ValueError, match="needs a landed table of deletes"):
        sync_custom_with_deletes(zone.spark, zone.root, source=RECORDS)


@pytest.mark.parametrize(
    ("spec", "complaint"),
    [
        ({"objects": []}, "no objects"),
        ({"objects": [{"view": {}}]}, "'table'"),
        (make_spec("pulls"), "no table 'pulls'"),
        (make_spec("mail.inbox"), "unknown service"),
        (make_spec("issues", destination="x"), "unknown keys"),
        (make_spec("issues", destination_table="../x"), "cannot be part"),
        (
            make_spec("issues", table_configuration={"scd_type": "SCD_TYPE_3"}),
            "ScdType",
        ),
        (make_spec("issues", table_configuration={"mode": "merge"}), "Mode"),
        (
            make_spec("issues", table_configuration={"primary_keys": ["ID"]}),
            "no field 'ID'",
        ),
        (
            make_spec("issues", table_configuration={"sequence_by": "user.seen"}),
            "no field 'user.seen'",
        ),
        (make_spec("issues", table_configuration={"colour": "red"}), "no option"),
        (make_spec("issues", table_configuration={"start_date": "soon"}), "soon"),
        (
            make_spec("issues", table_configuration={"strict": "perhaps"}),
            "neither true nor false",
        ),
        (
            make_spec(
                "issues", table_configuration={"extra_fields": "user STRUCT<id: DATE>"}
            ),
            "already declared",
        ),
        (make_spec("users", table_configuration={"mode": "cdc"}), "needs a cursor"),
        (
            {
                "objects": [
                    {"table": {"source_table": name}}
                    for name in ("code.users", "helpdesk.users")
                ]
            },
            "several entries",
        ),
    ],
)
def test_invalid_spec_is_rejected_before_any_write(zone, spec, complaint):
    with pytest.raises(ValueError, match=complaint):
        sync_spec(zone, spec, zone.workspace)
    assert not Path(zone.workspace).exists()


def test_name_is_qualified_only_when_catalog_and_schema_are_both_set():
    assert TableEntry(code.ISSUES, destination_schema="raw").name == "issues"
    assert (
        TableEntry(code.ISSUES, "all_issues", "raw", "main", scd_type="scd_type_2").name
        == "main.raw.all_issues"
    )


def test_router_quarantines_pages_of_unregistered_tables(zone):
    zone.land_pages(
        zone.page("code.commits", [{"sha": "a"}, None]),
        zone.page("code.commits", []),
        zone.page("code.gists", [{"id": 1}]),
    )
    router = PageRouter(zone, [code.COMMITS], zone.workspace)
    router.run()
    assert collect_rows(router.totals()) == [
        ("code", "commits", "live", 2, 0, 1, 1),
        ("code", "gists", "live", 1, 1, 0, 0),
    ]
    assert collect_rows(router.log(code.COMMITS), "sha", "_page.repository_name") == [
        ("a", "site")
    ]


def test_cli_syncs_and_publishes(spark, zone, tmp_path, capsys):
    zone.land_pages(
        zone.page("code.issues", [make_issue(1, 1), make_issue(1, 2, "closed")])
    )
    spec = tmp_path / "spec.yaml"
    spec.write_text("""
        objects:
          - table:
              source_table: code.issues
              destination_catalog: spark_catalog
              destination_schema: default""")
    main(
        [
            "sync",
            str(spec),
            "--landing",
            zone.root,
            "--workspace",
            zone.workspace,
            "--publish",
        ]
    )
    main(["tables", "--landing", zone.root])
    main(
        [
            "cursors",
            str(spec),
            "--landing",
            zone.root,
            "--output",
            str(tmp_path / "cursors"),
        ]
    )
    assert collect_rows(
        spark.read.parquet(str(tmp_path / "cursors")), "next_cursor"
    ) == [(at(1440 - 5),)]
    assert collect_rows(spark.table("spark_catalog.default.issues"), "id", "state") == [
        (1, "closed")
    ]
    stdout = capsys.readouterr().out
    assert "stored_rows" in stdout and "billing.charges\tcdc\tid\tcreated" in stdout
