"""Tables for the code-hosting service: issues, pull requests, commits, repositories, users and teams."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame

from tidemark.functions.faults import ROOT_PATH, ValidationCheck
from tidemark.functions.json_text import JsonPath
from tidemark.functions.reshape import flatten_paths
from tidemark.functions.sql import parse_canonical_int, struct_of
from tidemark.functions.times import instant
from tidemark.operators.changes import ChangeRules, get_latest_changes
from tidemark.operators.conform import Columns, add_validation_errors
from tidemark.operators.cursors import DEFAULT_LOOKBACK_SECONDS
from tidemark.operators.joins import ParentLink, join_to_parents
from tidemark.operators.snapshots import get_latest_snapshot, list_versions
from tidemark.sources.pages import LinkedTable, PageTable, bare_array, single_object
from tidemark.sources.table import LINEAGE, SYNC_NO, Mode, scope_condition

REPOSITORY_COLUMNS = ("repository_owner", "repository_name")

_USER_STRUCT = "STRUCT<login: STRING, id: BIGINT, type: STRING, site_admin: BOOLEAN>"
_SIGNATURE_STRUCT = "STRUCT<name: STRING, email: STRING, date: STRING>"
_MEMBER_FIELDS = (
    "id BIGINT NOT NULL, login STRING NOT NULL, type STRING, site_admin BOOLEAN"
)

_REPOSITORY_SCOPES = {"owner": "repository_owner", "repo": "repository_name"}
_ACCOUNT_KWARGS = {"service": "code", "envelope": bare_array}
_REPOSITORY_KWARGS = {
    **_ACCOUNT_KWARGS,
    "context": REPOSITORY_COLUMNS,
    "scopes": _REPOSITORY_SCOPES,
}
_REPOSITORY_STATE_KWARGS = {
    **_REPOSITORY_KWARGS,
    "scopes": {**_REPOSITORY_SCOPES, "state": "state"},
}

ISSUES = PageTable(
    **_REPOSITORY_STATE_KWARGS,
    name="issues",
    cursor="updated_at",
    lookback_seconds=DEFAULT_LOOKBACK_SECONDS,
    fields=f"""
        id BIGINT NOT NULL, number BIGINT NOT NULL, title STRING, body STRING, state STRING, locked BOOLEAN,
        comments BIGINT, created_at STRING, updated_at STRING, closed_at STRING, user {_USER_STRUCT},
        assignees ARRAY<{_USER_STRUCT}>, labels ARRAY<STRUCT<id: BIGINT, name: STRING, default: BOOLEAN>>,
        milestone STRUCT<id: BIGINT, title: STRING>, reactions MAP<STRING, STRING>""",
)

PULL_REQUESTS = PageTable(
    **_REPOSITORY_STATE_KWARGS,
    name="pull_requests",
    cursor="updated_at",
    lookback_seconds=DEFAULT_LOOKBACK_SECONDS,
    fields=f"""
        id BIGINT NOT NULL, number BIGINT NOT NULL, state STRING, title STRING, draft BOOLEAN, created_at STRING,
        updated_at STRING, closed_at STRING, merged_at STRING, user {_USER_STRUCT},
        base MAP<STRING, STRING>, head MAP<STRING, STRING>""",
)

COMMENTS = PageTable(
    **_REPOSITORY_KWARGS,
    name="comments",
    cursor="updated_at",
    lookback_seconds=DEFAULT_LOOKBACK_SECONDS,
    fields=f"id BIGINT NOT NULL, issue_url STRING, body STRING, user {_USER_STRUCT}, created_at STRING, updated_at STRING",
)


def _flatten_commit(columns: Columns, _: JsonPath) -> Columns:
    signature_paths = [
        f"commit.{role}.{field}"
        for role in ("author", "committer")
        for field in ("name", "email", "date")
    ]
    other_columns = {name: expr for name, expr in columns.items() if name != "commit"}
    return other_columns | flatten_paths(["commit.message", *signature_paths], columns)


COMMITS = PageTable(
    **_REPOSITORY_KWARGS,
    name="commits",
    mode=Mode.APPEND,
    keys=["sha"],
    cursor="commit_author_date",
    fields=f"""
        sha STRING NOT NULL, commit STRUCT<message: STRING, author: {_SIGNATURE_STRUCT}, committer: {_SIGNATURE_STRUCT}>,
        author {_USER_STRUCT}""",
    shape=_flatten_commit,
)


def _add_repository_columns(columns: Columns, _: JsonPath) -> Columns:
    return {
        **columns,
        "repository_owner": f"{columns['owner']}.login",
        "repository_name": columns["name"],
    }


REPOSITORIES = PageTable(
    **_ACCOUNT_KWARGS,
    name="repositories",
    mode=Mode.SNAPSHOT,
    fields="""
        id BIGINT NOT NULL, name STRING NOT NULL,
        owner STRUCT<login: STRING NOT NULL, id: BIGINT, type: STRING, site_admin: BOOLEAN> NOT NULL,
        private BOOLEAN, archived BOOLEAN, language STRING, stargazers_count BIGINT, topics ARRAY<STRING>,
        license STRUCT<key: STRING, name: STRING>""",
    shape=_add_repository_columns,
    scopes={**_REPOSITORY_SCOPES, "org": "repository_owner"},
)

BRANCHES = PageTable(
    **_REPOSITORY_KWARGS,
    name="branches",
    mode=Mode.SNAPSHOT,
    keys=[*REPOSITORY_COLUMNS, "name"],
    fields="name STRING NOT NULL, commit STRUCT<sha: STRING>, protected BOOLEAN",
)

ASSIGNEES = PageTable(
    **_REPOSITORY_KWARGS,
    name="assignees",
    mode=Mode.SNAPSHOT,
    keys=[*REPOSITORY_COLUMNS, "id"],
    fields=_MEMBER_FIELDS,
)

COLLABORATORS = replace(
    ASSIGNEES,
    name="collaborators",
    fields=f"{_MEMBER_FIELDS}, permissions STRUCT<admin: BOOLEAN, push: BOOLEAN, pull: BOOLEAN>",
)

ORGANIZATIONS = PageTable(
    **_ACCOUNT_KWARGS,
    name="organizations",
    mode=Mode.SNAPSHOT,
    fields="id BIGINT NOT NULL, login STRING NOT NULL, description STRING",
)

USERS = PageTable(
    service="code",
    name="users",
    mode=Mode.SNAPSHOT,
    envelope=single_object,
    fields=f"{_MEMBER_FIELDS}, name STRING, email STRING",
)


def _project_review_parent(columns: Columns, _: JsonPath) -> Columns:
    return {
        **{name: columns[name] for name in REPOSITORY_COLUMNS},
        "pull_number": columns["number"],
        "_pull": struct_of(
            {
                "id": columns["id"],
                "state": columns["state"],
                "at": instant(columns["updated_at"]),
            }
        ),
    }


def get_latest_pull_requests(
    parents_df: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Return the latest version of each pull request in the reviews' parent rows, with its state in ``_pull.state``."""
    return get_latest_changes(
        parents_df, ChangeRules([*per, "_pull.id"], "_pull.at", [LINEAGE])
    )


@dataclass(frozen=True, kw_only=True, eq=False)
class _ReviewsTable(LinkedTable):
    """Reviews table whose ``state`` option filters on the current state of the parent pull request."""

    def requested(
        self, options: Mapping[str, Any]
    ) -> tuple[LinkedTable, dict[str, Any]]:
        table, remaining_options = super().requested(options)
        if "state" not in remaining_options:
            return table, remaining_options
        state_filter = scope_condition(
            self.scopes["state"], remaining_options.pop("state")
        )
        link = replace(
            self.link,
            choose=lambda parents_df: get_latest_pull_requests(parents_df).filter(
                state_filter
            ),
        )
        return replace(table, link=link), remaining_options


REVIEWS = _ReviewsTable(
    **_ACCOUNT_KWARGS,
    name="reviews",
    mode=Mode.APPEND,
    context=REPOSITORY_COLUMNS,
    fields=f"id BIGINT NOT NULL, state STRING, body STRING, user {_USER_STRUCT}, commit_id STRING, submitted_at STRING",
    shape=lambda columns, _: {**columns, "pull_number": parse_canonical_int("parent")},
    parent=replace(PULL_REQUESTS, shape=_project_review_parent),
    link=ParentLink(
        on=[*REPOSITORY_COLUMNS, "pull_number"],
        chosen_by=["_pull"],
        parent_id=["_pull.id"],
    ),
    scopes={**_REPOSITORY_SCOPES, "pull_number": "pull_number", "state": "_pull.state"},
)


@dataclass(frozen=True, kw_only=True, eq=False)
class _ListDetailTable(LinkedTable):
    """A table that replaces each summary from a list endpoint with its detail record from the same sync."""

    def snapshot_versions(self, records_df: DataFrame) -> list[int]:
        return list_versions(self.link.parents(records_df), SYNC_NO)

    def latest_snapshot(self, records_df: DataFrame) -> DataFrame:
        return self.assemble(
            get_latest_snapshot(
                records_df, SYNC_NO, among=self.link.parents(records_df)
            )
        )

    def incomplete(self, records_df: DataFrame) -> DataFrame:
        summaries_df = self.link.parents(records_df).dropna(subset=list(self.link.on))
        unmatched_df = join_to_parents(
            summaries_df, self.link.children(records_df), self.link.on, how="left_anti"
        )
        return add_validation_errors(
            unmatched_df, [ValidationCheck(ROOT_PATH, "no_detail")]
        )


def _project_team_summary(columns: Columns, _: JsonPath) -> Columns:
    login = f"{columns['organization']}.login"
    slug = columns["slug"]
    team_key = f"concat(nullif({login}, ''), '/', nullif({slug}, ''))"
    return {
        "organization_login": login,
        "slug": slug,
        "_team": team_key,
        "_sync_no": "sync_no",
    }


TEAM_SUMMARIES = PageTable(
    **_ACCOUNT_KWARGS,
    name="teams",
    mode=Mode.SNAPSHOT,
    fields="slug STRING, organization STRUCT<login: STRING>",
)

TEAM_DETAILS = PageTable(
    service="code",
    name="team_details",
    mode=Mode.SNAPSHOT,
    envelope=single_object,
    fields="id BIGINT NOT NULL, name STRING, slug STRING, privacy STRING, permission STRING",
)

TEAMS = _ListDetailTable(
    service="code",
    name="teams",
    landed_as=TEAM_DETAILS.name,
    mode=Mode.SNAPSHOT,
    envelope=TEAM_DETAILS.envelope,
    fields=TEAM_DETAILS.fields,
    shape=lambda columns, _: {**columns, "_team": "parent", "_sync_no": "sync_no"},
    parent=replace(TEAM_SUMMARIES, shape=_project_team_summary),
    link=ParentLink(on=["_team", "_sync_no"], carry=["organization_login"]),
    scopes={"org": "substring_index(_team, '/', 1)"},
)

_STANDALONE_TABLES = (
    ISSUES,
    PULL_REQUESTS,
    COMMENTS,
    COMMITS,
    REPOSITORIES,
    BRANCHES,
    ASSIGNEES,
    COLLABORATORS,
    ORGANIZATIONS,
    USERS,
)

TABLES = (*_STANDALONE_TABLES, REVIEWS, TEAMS)
RAW_TABLES = (*_STANDALONE_TABLES, REVIEWS, TEAM_SUMMARIES, TEAM_DETAILS)
