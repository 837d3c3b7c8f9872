"""Tests for previewing and running a revised entry table. All records are synthetic."""

from __future__ import annotations

from pathlib import Path

from tests.support import LandingZone, make_df, collect_rows
from tidemark.plans.entry_table import EntryTableSync
from tidemark.sources.landing import LANDED_SCHEMAS


def make_issues_page(zone: LandingZone, *states: tuple[int, str]) -> dict:
    issues = [
        {"id": n, "number": n, "state": state, "updated_at": "2025-03-01T00:00:00Z"}
        for n, state in states
    ]
    return zone.page("code.issues", issues)


def entries(zone: LandingZone, overrides_by_id: dict[int, dict]):
    defaults = {"source_table": "issues", "owner": "acme", "repo": "site"}
    defaults |= {"state": None, "start_date": None, "lookback_seconds": None}
    return make_df(
        zone.spark,
        LANDED_SCHEMAS["sync_options"],
        [
            (n, *(defaults | overrides).values())
            for n, overrides in overrides_by_id.items()
        ],
    )


def test_first_run_preview_reports_valid_entries_as_added_and_writes_nothing(zone):
    zone.land_pages(
        make_issues_page(zone, (1, "open")),
        make_issues_page(zone, (2, "open")),
        zone.page("code.commits", []),
    )
    entries_df = entries(
        zone,
        {
            1: {},
            2: {"repo": "unknown"},
            3: {"owner": ""},
            4: {"source_table": "commits"},
        },
    )
    assert collect_rows(EntryTableSync(zone, zone.workspace).preview(entries_df)) == [
        (1, "issues", "added", 2, 0, 0),
        (2, "issues", "added", 0, 0, 0),
        (4, "commits", "added", 1, 0, 0),
    ]
    assert not Path(zone.workspace).exists()
