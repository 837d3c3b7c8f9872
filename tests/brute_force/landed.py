"""Read landing zone records and compute the expected rows of each source table."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import timedelta
from functools import cache

import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from tests.brute_force.changes import Change, latest_changes
from tests.brute_force.values import EPOCH, as_string, parse_timestamp, parse, try_read

DELETABLE_OBJECTS = {
    "contacts",
    "companies",
    "deals",
    "tickets",
    "emails",
    "tasks",
    "notes",
}
ASSOCIATION_TYPES = {
    "contacts": ["companies"],
    "companies": ["contacts"],
    "deals": ["contacts", "companies", "tickets"],
    "tickets": ["contacts", "companies", "deals"],
    **dict.fromkeys(
        ["calls", "emails", "meetings", "tasks", "notes"],
        ["contacts", "companies", "deals", "tickets"],
    ),
}
REPOSITORY_COLUMNS = ("repository_owner", "repository_name")
_REPOSITORY_SCOPED_TABLES = {
    "issues",
    "pull_requests",
    "comments",
    "commits",
    "reviews",
    "branches",
    "assignees",
    "collaborators",
}


@dataclass
class Record:
    """A valid record. ``record["a.b"]`` resolves a path in the typed fields, falling back to the landed row."""

    landed: dict
    position: int
    raw: dict
    typed: dict

    def __getitem__(self, path: str):
        value = {**self.landed, "position": self.position, **self.typed}
        for name in path.split("."):
            value = None if value is None else value.get(name)
        return value

    def pick(self, paths: str) -> tuple:
        return tuple(self[path] for path in paths.split())

    @property
    def order(self) -> tuple:
        timestamp = self.landed.get("fetched_at") or self.landed["landed_at"]
        row_id = next(iter(self.landed.values()))
        return timestamp, row_id, self.position

    @property
    def stamp(self) -> int:
        return (self.landed["fetched_at"] - EPOCH) // timedelta(milliseconds=1)

    def associated(self, object_type: str) -> list:
        associations = self.raw.get("associations")
        items = (
            associations.get(object_type) if isinstance(associations, dict) else None
        )
        items = items.get("results") if isinstance(items, dict) else items
        item_list = items if isinstance(items, list) else []
        return [
            as_string(item.get("id", "") if isinstance(item, dict) else item)
            for item in item_list
        ]


def missing_context_fields(page: dict) -> list[str]:
    needs_context = (
        page["service"] == "code" and page["source_table"] in _REPOSITORY_SCOPED_TABLES
    )
    return [name for name in REPOSITORY_COLUMNS if needs_context and page[name] is None]


def last_seen(profile: Record):
    text = profile["$properties.$last_seen"] or ""
    return (
        parse_timestamp(text)
        if re.fullmatch(r"\d{4}-\d\d-\d\d( [\d:]{8}|T[\d:]{8}(\.\d{1,6})?Z?)", text)
        else None
    )


def _get_change_time(record: Record):
    return parse_timestamp(
        (record["feed"] == "archived" and record["archivedAt"]) or record["updatedAt"]
    )


# Default (key, cursor field, sequence function) for change-feed tables.
_DEFAULTS = {
    **dict.fromkeys(
        ["code", "helpdesk"],
        ("id", "updated_at", lambda record: parse_timestamp(record["updated_at"])),
    ),
    "billing": ("id", "created", lambda record: record["created"]),
    "crm": ("id", "updatedAt", _get_change_time),
    "custom": ("id", "updated_at", lambda record: record["updated_at"]),
    "usage.events": (
        "properties.$insert_id",
        None,
        lambda record: record["properties.time"],
    ),
    "usage.engage": ("$distinct_id", None, last_seen),
}


def newest(
    records: list[Record], reference_records: list[Record] | None = None
) -> list[Record]:
    max_sync_no = max(
        (
            record["sync_no"]
            for record in (records if reference_records is None else reference_records)
        ),
        default=None,
    )
    return [record for record in records if record["sync_no"] == max_sync_no]


def deduplicate_by_key(records: list[Record], key: str) -> list[Record]:
    return list(
        {
            record.pick(key): record
            for record in sorted(records, key=lambda record: record.order)
        }.values()
    )


class LandedTables:
    def __init__(self, data_dir: str, schemas: dict[str, StructType]):
        self.data_dir, self.schemas = data_dir, schemas
        self.rows, self.valid = cache(self.rows), cache(self.valid)

    def rows(self, name: str) -> list[dict]:
        return pq.read_table(f"{self.data_dir}/{name}.parquet").to_pylist()

    def tables(self, service: str) -> list[str]:
        return [
            name.partition(".")[2]
            for name in self.schemas
            if name.startswith(f"{service}.")
        ]

    def delivered(self, page: dict) -> list | None:
        """Return the raw records of a page, or None if the page is invalid."""
        service = page["service"]
        name = page["source_table"]
        body = parse(page["body"])
        if f"{service}.{name}" not in self.schemas or (service, name) == (
            "usage",
            "events",
        ):
            return None
        if service == "code" and name in ("users", "team_details"):
            return [body] if isinstance(body, dict) else None
        if service == "code" or (
            service == "usage" and name == "cohorts" and isinstance(body, list)
        ):
            return body if isinstance(body, list) else None
        key_overrides = {
            ("helpdesk", "ticket_comments"): "ticket_events",
            ("usage", "cohorts"): "cohorts",
        }
        key = key_overrides.get((service, name)) or {
            "billing": "data",
            "helpdesk": name,
        }.get(service, "results")
        return (
            body[key]
            if isinstance(body, dict) and isinstance(body.get(key), list)
            else None
        )

    def records(self, page: dict) -> list | None:
        """Return the page's records that a sync casts to the schema.

        For ticket events, these are their comments plus any events that are not JSON objects.
        """
        records = self.delivered(page)
        return (
            list(_extract_comments(records))
            if records and page["source_table"] == "ticket_comments"
            else records
        )

    def valid(self, table: str) -> list[Record]:
        """Return the valid records of a table across all feeds."""
        typed = (
            (row, position, raw, try_read(raw, self.schemas[table]))
            for row, position, raw in self._raw(table)
        )
        return [Record(*fields) for fields in typed if fields[-1] is not None]

    def live(self, table: str) -> list[Record]:
        return [
            record
            for record in self.valid(table)
            if record.landed.get("feed") != "archived"
        ]

    def changes(
        self, table: str, key: str | None = None, sequence=None
    ) -> list[Change]:
        """Return a table's change feed, using its default key and cursor unless overridden."""
        service, _, name = table.partition(".")
        default_key, cursor, default_sequence = _DEFAULTS[
            table if service == "usage" else service
        ]
        ignored_fields = {"associations", "archivedAt", None if sequence else cursor}
        return [
            Change(
                record[key or default_key],
                (sequence or default_sequence)(record),
                record.landed.get("feed") == "archived",
                record.order,
                [
                    record[field]
                    for field in (*record.typed, *REPOSITORY_COLUMNS)
                    if field not in ignored_fields
                ],
                record,
            )
            for record in (
                self.valid(table)
                if service == "crm" and name in DELETABLE_OBJECTS
                else self.live(table)
            )
        ]

    def current(self, table: str) -> list[Record]:
        return [change.row for change in latest_changes(self.changes(table))]

    def snapshot(self, table: str, key: str = "id") -> list[Record]:
        return deduplicate_by_key(newest(self.valid(table)), key)

    def reviews(self) -> list[Record]:
        pull_keys = {
            (*pull.pick(" ".join(REPOSITORY_COLUMNS)), str(pull["number"]))
            for pull in self.valid("code.pull_requests")
        }
        return [
            review
            for review in self.valid("code.reviews")
            if review.pick("repository_owner repository_name parent") in pull_keys
        ]

    def teams(self) -> list[tuple[Record, str]]:
        summaries, logins = self.valid("code.teams"), {}
        for login, slug in (
            summary.pick("organization.login slug") for summary in newest(summaries)
        ):
            if login and slug:
                logins[f"{login}/{slug}"] = min(
                    login, logins.get(f"{login}/{slug}", login)
                )
        details = [
            detail
            for detail in newest(self.valid("code.team_details"), summaries)
            if detail["parent"] in logins
        ]
        return [
            (detail, logins[detail["parent"]])
            for detail in deduplicate_by_key(details, "id")
        ]

    def members(self) -> list[tuple[Record, Record]]:
        cohorts = {
            str(cohort["id"]): cohort
            for cohort in self.snapshot("usage.cohorts")
            if cohort["id"]
        }
        cohort_members = self.snapshot("usage.cohort_members", "parent $distinct_id")
        return [
            (member, cohorts[member["parent"]])
            for member in cohort_members
            if member["$distinct_id"] and member["parent"] in cohorts
        ]

    def _raw(self, table: str):
        if table == "usage.events":
            return [
                (row, 0, parse(row["line_text"])) for row in self.rows("export_lines")
            ]
        if table.startswith("custom."):
            landed_table = (
                "custom_deletes" if table.endswith("deletes") else "custom_records"
            )
            return [(row, 0, parse(row["payload"])) for row in self.rows(landed_table)]
        raw_records = []
        for page in self.rows("api_pages"):
            if (
                f"{page['service']}.{page['source_table']}" == table
                and not missing_context_fields(page)
            ):
                raw_records += [
                    (page, position, raw)
                    for position, raw in enumerate(self.records(page) or [], 1)
                ]
        return raw_records


def _extract_comments(events: list):
    for event in events:
        if not isinstance(event, dict):
            yield event
            continue
        children = event.get("child_events")
        for child in children if isinstance(children, list) else []:
            if isinstance(child, dict) and child.get("event_type") == "Comment":
                yield {
                    name: event.get(name)
                    for name in ("id", "ticket_id", "created_at", "updated_at")
                } | child
