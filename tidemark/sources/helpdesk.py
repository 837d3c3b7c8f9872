"""Tables for the helpdesk service: tickets, ticket comments, users and help centre content."""

from __future__ import annotations

from dataclasses import replace

from tidemark.functions.json_text import JsonPath
from tidemark.functions.reshape import filter_children
from tidemark.sources.pages import PageTable, make_array_envelope
from tidemark.sources.table import Mode
from tidemark.sources.typed import TypedFeed

# Fields a comment inherits from its parent ticket event, unless it has the key itself.
INHERITED_FIELDS = ("id", "ticket_id", "created_at", "updated_at")


def _table(name: str, fields: str) -> PageTable:
    common_fields = "id BIGINT NOT NULL, created_at STRING, updated_at STRING"
    return PageTable(
        service="helpdesk",
        name=name,
        cursor="updated_at",
        envelope=make_array_envelope(name),
        fields=f"{common_fields}, {fields}",
    )


def _extract_event_comments(response: JsonPath) -> str:
    """Build an expression that extracts the comments of all ticket events on a page, in order.

    Events that are not JSON objects are passed through so that validation rejects them.
    """
    events = response["ticket_events"].items
    event = JsonPath("_event")
    comments = filter_children(
        event, "child_events", {"event_type": "Comment"}, INHERITED_FIELDS
    )
    return f"flatten(transform({events}, _event -> IF({event.is_object}, {comments}, array(_event))))"


TICKETS = _table(
    "tickets",
    """subject STRING, description STRING, status STRING, priority STRING, requester_id BIGINT, assignee_id BIGINT,
    organization_id BIGINT, group_id BIGINT, is_public BOOLEAN, tags ARRAY<STRING>, collaborator_ids ARRAY<BIGINT>,
    via MAP<STRING, STRING>, satisfaction_rating MAP<STRING, STRING>, custom_fields ARRAY<MAP<STRING, STRING>>""",
)

USERS = _table(
    "users",
    "email STRING, name STRING, role STRING, organization_id BIGINT, active BOOLEAN, user_fields MAP<STRING, STRING>",
)

ORGANIZATIONS = _table("organizations", "name STRING, domain_names ARRAY<STRING>")

TICKET_COMMENTS = replace(
    _table(
        "ticket_comments",
        "ticket_id BIGINT, type STRING, body STRING, author_id BIGINT",
    ),
    envelope=_extract_event_comments,
)

TICKET_EVENTS = replace(
    TICKET_COMMENTS,
    envelope=make_array_envelope("ticket_events"),
    fields=", ".join(f"{name} VARIANT" for name in (*INHERITED_FIELDS, "child_events")),
)

_PASSTHROUGH_TABLES = (
    TICKETS,
    USERS,
    ORGANIZATIONS,
    _table(
        "articles",
        "title STRING, body STRING, author_id BIGINT, draft BOOLEAN, label_names ARRAY<STRING>",
    ),
    _table("groups", "name STRING, deleted BOOLEAN"),
    _table("brands", "name STRING, active BOOLEAN"),
    _table("topics", "name STRING, follower_count BIGINT"),
)

TABLES = (*_PASSTHROUGH_TABLES, TICKET_COMMENTS)
DELIVERED = (*_PASSTHROUGH_TABLES, TICKET_EVENTS)

# A second source of tickets: a poller that lands typed rows every few minutes instead of API pages.
TICKET_FEED = TypedFeed(
    service="helpdesk",
    name="ticket_changes",
    deletes="ticket_deletes",
    mode=Mode.CDC_WITH_DELETES,
    keys=["ticket_id"],
    cursor="updated_at",
    tie_breakers=["delivery_id"],
    uncompared=["sync_no", "landed_at"],
    scopes={"subdomain": "subdomain"},
)
