"""Tests that incremental loads do work proportional to the new data. All records are synthetic."""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark import TaskContext

from tests.support import Stopped, at, make_df, collect_rows, stop_at_commit
from tests.test_changes import FEED_SCHEMA, RULES
from tests.test_sync import get_file_mtimes, make_issue, make_spec
from tidemark import Landing, ScdType, TableEntry, sync_spec, sync_tables
from tidemark.jobs import cursors, metrics
from tidemark.operators.cursors import push_down_cursor_filter, filter_since_cursor
from tidemark.operators.joins import MAX_IN_LIST_KEYS, build_pushdown_filter
from tidemark.operators.slices import extract_with_bisection
from tidemark.plans.entry_table import EntryTableSync
from tidemark.sinks.appends import DeduplicatedTable
from tidemark.sinks.destination import RECEIVED, ROWS, WAITING
from tidemark.sources import code
from tidemark.sources.metrics import METRICS
from tidemark.sources.pages import PageTable

ENTRY_SCHEMA = "entry_id LONG, source_table STRING, owner STRING, repo STRING, state STRING, start_date STRING"


def run_entries(zone, table: str, *entries: tuple) -> EntryTableSync:
    """Sync one table from (entry_id, repo, state, start_date, lookback_seconds) tuples, padded with nulls."""
    sync = EntryTableSync(zone, zone.workspace)
    sync.tables = [
        source_table for source_table in sync.tables if source_table.name == table
    ]
    rows = [
        (entry_id, table, "acme", *options, *[None] * (4 - len(options)))
        for entry_id, *options in entries
    ]
    sync.run(make_df(zone.spark, f"{ENTRY_SCHEMA}, lookback_seconds STRING", rows))
    return sync


def test_new_entry_backfills_only_its_own_pages_exactly_once(zone, monkeypatch):
    def make_commits_page(repository, sha):
        return zone.page("code.commits", [{"sha": sha}], repository_name=repository)

    def spy_check(self, pages):
        parsed_repos.append(
            [name for (name,) in collect_rows(pages, "repository_name")]
        )
        return original_check(self, pages)

    zone.land_pages(make_commits_page("site", "expired"))
    zone.land_pages(make_commits_page("site", "a"), make_commits_page("shop", "b"))
    initial_paths = (
        run_entries(zone, "commits", (1, "site"))
        .destinations["commits"]
        .folder.paths(RECEIVED)
    )
    min(Path(zone.path("api_pages")).iterdir()).unlink()
    zone.land_pages(make_commits_page("site", "c"), make_commits_page("shop", "d"))

    parsed_repos = []
    original_check = PageTable.check
    updated_entries = [(1, "site"), (2, "shop")]
    monkeypatch.setattr(PageTable, "check", spy_check)
    with stop_at_commit("tables/commits", 2), pytest.raises(Stopped):
        run_entries(zone, "commits", *updated_entries)
    assert parsed_repos == [["shop", "shop"]]
    table = run_entries(zone, "commits", *updated_entries).destinations["commits"]
    assert collect_rows(table.read(), "entry_id", "sha") == [
        (1, "a"),
        (1, "c"),
        (1, "expired"),
        (2, "b"),
        (2, "d"),
    ]
    assert set(initial_paths) < set(table.folder.paths(RECEIVED))


def test_new_entry_backfill_pushes_down_repository_filter(zone, monkeypatch, capsys):
    zone.land_pages(
        *(
            zone.page("code.commits", [{"sha": name}], repository_name=name)
            for name in ("site", "shop")
        )
    )
    run_entries(zone, "commits", (1, "site"))
    original_check = PageTable.check
    monkeypatch.setattr(
        PageTable,
        "check",
        lambda self, pages: pages.explain("formatted") or original_check(self, pages),
    )
    table = run_entries(zone, "commits", (1, "site"), (2, "shop")).destinations[
        "commits"
    ]
    assert collect_rows(table.read(), "entry_id", "sha") == [(1, "site"), (2, "shop")]
    assert any(
        "Pushed" in line and "(repository_name,shop)" in line
        for line in capsys.readouterr().out.splitlines()
    )


def test_pushdown_filter_keeps_matching_rows_and_is_noop_above_key_limit(spark):
    schema = "name STRING, id LONG, time TIMESTAMP"
    columns = ["name", "id", "time"]
    keys = [("it's", 2**63 - 1, at(1)), (None, 1, None), ("${x}\\", None, at(2))]
    df = make_df(spark, schema, [*keys, ("other", 1, at(1)), ("it's", 2, at(1))])
    assert collect_rows(
        df.filter(build_pushdown_filter(make_df(spark, schema, keys), columns))
    ) == collect_rows(keys)
    assert df.filter(
        build_pushdown_filter(make_df(spark, schema, []), columns)
    ).isEmpty()
    assert (
        build_pushdown_filter(spark.range(MAX_IN_LIST_KEYS + 1), ["id"])
        == build_pushdown_filter(df, ["time"])
        == "true"
    )


def test_changing_or_removing_entry_preserves_rows_and_cursors_of_other_entries(zone):
    zone.land_pages(
        zone.page("code.issues", [make_issue(9, 9)], repository_name="shop")
    )
    zone.land_pages(
        zone.page("code.issues", [make_issue(1, 1), make_issue(2, 2, "closed"), 7])
    )
    run_entries(
        zone,
        "issues",
        (1, "shop", "", "", "0"),
        (2, "site", "open", "2025-03-20"),
        (3, "site"),
    )
    min(Path(zone.path("api_pages")).iterdir()).unlink()
    sync = run_entries(
        zone, "issues", (1, "shop", "", "", "9" * 30), (2, "site", "closed", "", "0")
    )
    assert collect_rows(sync.destinations["issues"].read(), "entry_id", "id") == [
        (1, 9),
        (2, 2),
    ]
    assert collect_rows(sync.destinations["issues"].quarantine(), "entry_id") == [(2,)]
    assert collect_rows(sync.cursors("issues").read()) == [
        (1, at(8 * 1440)),
        (2, at(1440)),
    ]


def test_closing_or_renumbering_pull_request_affects_only_its_own_reviews(zone):
    def land_and_sync(*pages):
        zone.land_pages(*pages)
        table = sync_spec(
            zone,
            make_spec("reviews", table_configuration={"state": "open"}),
            zone.workspace,
        )["reviews"]
        return [key for (key,) in collect_rows(table.read(), "id")], table.folder.paths(
            ROWS
        )

    def make_review_page(number):
        return zone.page("code.reviews", [{"id": number}], parent=str(number))

    def make_pulls_page(*versions):
        return zone.page("code.pull_requests", list(versions))

    _, initial_paths = land_and_sync(
        make_review_page(1),
        make_review_page(3),
        make_pulls_page(make_issue(1, 1), make_issue(2, 1)),
    )
    assert land_and_sync(make_review_page(2), make_review_page(2))[0] == [1, 2, 2]
    assert land_and_sync(
        make_pulls_page(
            make_issue(2, 3, "closed"), make_issue(1, 2), make_issue(1, 1, "closed")
        )
    ) == ([1], initial_paths)
    assert land_and_sync(
        make_pulls_page({**make_issue(1, 4), "number": 3}, make_issue(2, 2))
    )[0] == [3]


def test_earliest_cursor_is_pushed_down_and_scopes_without_cursor_keep_all_rows(
    spark, data_dir, capsys
):
    cursors.changes_since_cursor(spark, data_dir).explain("formatted")
    assert any(
        "Pushed" in line and "OrEqual(updated_at" in line
        for line in capsys.readouterr().out.splitlines()
    )

    scopes = ["early", "late", "unset", "unknown", None]
    times = [None, at(1), at(5), at(9)]
    df = make_df(
        spark,
        "scope STRING, seq TIMESTAMP",
        [(scope, time) for scope in scopes for time in times],
    )
    bounds = [
        ("early", at(5)),
        ("late", at(9)),
        ("unset", None),
        ("without rows", at(0)),
    ]
    cursor_args = (
        make_df(spark, "scope STRING, read_from TIMESTAMP", bounds),
        "scope",
        "seq",
    )
    prefiltered_df = push_down_cursor_filter(df, *cursor_args)
    assert prefiltered_df.count() == 16
    assert collect_rows(
        filter_since_cursor(prefiltered_df, *cursor_args)
    ) == collect_rows(filter_since_cursor(df, *cursor_args))


def test_deduplication_reads_only_time_ranges_covered_by_batch(spark, tmp_path):
    table = DeduplicatedTable(spark, str(tmp_path), RULES)
    table.apply(
        make_df(
            spark,
            FEED_SCHEMA,
            [("a", minute * 60, False, minute, "A") for minute in range(1440)],
        )
    )
    batch = make_df(
        spark,
        FEED_SCHEMA,
        [("a", second, False, 0, "A") for second in (60, 180, 80_040)],
    )
    assert collect_rows(table.stored_beside(batch), "seq") == [
        (60,),
        (120,),
        (180,),
        (80_040,),
    ]
    table.apply(
        make_df(
            spark,
            FEED_SCHEMA,
            [("a", minute * 60, False, 0, "A") for minute in range(0, 1440, 13)],
        )
    )
    assert table.read().count() == 1440


def test_keyed_state_survives_batch_replay_and_counts_very_late_row_once(spark, zone):
    def land_samples(*samples):
        timestamped_samples = (
            (sample_id, at(day * 1440)) for sample_id, day in samples
        )
        zone.land(
            "metric_samples",
            [
                (sample_id, "space", "cpu", [], time, time, 1.0)
                for sample_id, time in timestamped_samples
            ],
        )

    jobs = metrics.stream_distinct_samples, metrics.stream_windowed_statistics
    land_samples((1, 0), (2, 30))
    for job in jobs:
        with stop_at_commit("tables", 1), pytest.raises(Stopped):
            job(spark, zone.root, zone.workspace)
    land_samples((1, 0), (3, 0), (3, 0))
    distinct_df, statistics_df = (job(spark, zone.root, zone.workspace) for job in jobs)
    assert collect_rows(distinct_df, "sample_id") == [(1,), (2,), (3,)]
    assert collect_rows(statistics_df, "period_start", "sample_count") == [
        (at(0), 2),
        (at(30 * 1440), 1),
    ]


def test_late_page_recomputes_validity_intervals_only_for_its_keys(zone):
    def land_and_sync(*listings):
        zone.land_pages(
            *(
                zone.page("code.branches", [{"name": n} for n in names], sync_no)
                for sync_no, names in listings
            )
        )
        return sync_tables(
            zone, [TableEntry(code.BRANCHES, scd_type=ScdType.HISTORY)], zone.workspace
        )["branches"]

    initial_closed_paths = set(
        land_and_sync((1, "abc"), (2, "bc")).folder.paths("closed")
    )
    land_and_sync((3, "c"), (4, "bc"))
    table = land_and_sync((3, "bd"), (5, "b"))
    expected_intervals = [("a", 1, 2), ("b", 1, None), ("c", 1, 5), ("d", 3, 4)]
    assert (
        collect_rows(table.read(), "name", "valid_from", "valid_to")
        == expected_intervals
    )
    assert initial_closed_paths < set(table.folder.paths("closed"))


def test_late_summary_corrects_history_of_pending_detail(zone):
    def make_summary_page(slug, sync_no):
        return zone.page(
            "code.teams", [{"slug": slug, "organization": {"login": "acme"}}], sync_no
        )

    team_ids = {"web": 1, "ops": 2}
    detail_pages = [
        zone.page("code.team_details", {"id": team_ids[t]}, n, parent=f"acme/{t}")
        for t in team_ids
        for n in (1, 2)
    ]
    for pages in (
        [*detail_pages, make_summary_page("web", 1), make_summary_page("web", 2)],
        [make_summary_page("ops", 1)],
    ):
        zone.land_pages(*pages)
        table = sync_tables(
            zone, [TableEntry(code.TEAMS, scd_type=ScdType.HISTORY)], zone.workspace
        )["teams"]
    assert collect_rows(table.read(), "id", "valid_from", "valid_to") == [
        (1, 1, None),
        (2, 1, 2),
    ]


def test_filtered_listing_results_stay_pending_until_all_earlier_series_arrive(zone):
    entry = TableEntry(
        METRICS, scope={"namespace": "wanted", "statistics": ["Average"]}
    )
    zone.land(
        "metric_results",
        [(n, 1, f"m{n}", at(0), None, [at(0)], [float(n)]) for n in (1, 2)],
    )
    arrivals = [
        ((3, "wanted", "net"), []),
        ((1, "wanted", "cpu"), [(1, "cpu")]),
        ((2, "other", "disk"), [(1, "cpu"), (2, "net")]),
    ]
    for (position, namespace, name), expected in arrivals:
        zone.land("metric_series", [(1, position, "north", namespace, name, [])])
        table = sync_tables(zone, [entry], zone.workspace)["metrics"]
        assert collect_rows(table.read(), "value", "metric_name") == expected
    mtimes_before = get_file_mtimes(zone.workspace)
    sync_tables(Landing(zone.spark, zone.root), [entry], zone.workspace)
    assert get_file_mtimes(zone.workspace) == mtimes_before


def test_pending_results_without_matching_series_are_not_rewritten(zone):
    def land_and_sync(listing_id: int):
        zone.land(
            "metric_results",
            [(listing_id, listing_id, "m1", at(0), None, [at(0)], [float(listing_id)])],
        )
        return sync_tables(zone, [METRICS], zone.workspace)["metrics"]

    pending_paths = land_and_sync(1).folder.paths(WAITING)
    land_and_sync(2)
    zone.land(
        "metric_series",
        [(listing_id, 1, "north", "space", "cpu", []) for listing_id in (2, 3)],
    )
    table = land_and_sync(3)
    assert collect_rows(table.read(), "value") == [(2,), (3,)]
    assert pending_paths and table.folder.paths(WAITING) == pending_paths


def test_skewed_day_is_bisected_across_tasks_using_only_time_bounds(spark):
    times = [at(1440 + n * 7.2) for n in range(200)] + [at(n * 72) for n in range(200)]
    burst_times = [at(30 * 1440) + timedelta(seconds=1)] * 90

    def fetch(time_slice):
        for number, time in enumerate(times + burst_times):
            if time_slice["slice_start"] <= time < time_slice["slice_end"]:
                yield {"number": number, "task": TaskContext.get().taskAttemptId()}

    slices = [(at(day * 1440), at((day + 1) * 1440)) for day in range(10)]
    slices.append((at(30 * 1440), at(30 * 1440) + timedelta(seconds=2)))
    slices_df = make_df(
        spark, "slice_start TIMESTAMP, slice_end TIMESTAMP", slices
    ).coalesce(1)
    records = collect_rows(
        extract_with_bisection(
            slices_df, fetch, "number INT, task LONG", max_records=60
        )
    )
    assert sorted(row[2] for row in records) == list(range(490))
    assert all(
        row[:2] in slices and row[0] <= (times + burst_times)[row[2]] < row[1]
        for row in records
    )
    assert len({task for start, _, _, task in records if start == at(1440)}) > 1
