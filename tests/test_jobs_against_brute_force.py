"""Compare jobs over landed JSON, and sequential jobs, with row-by-row reference implementations in plain Python."""

from __future__ import annotations

import itertools
import string
from collections import Counter, defaultdict
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql.types import ArrayType, StructType

from tests.brute_force.changes import (
    Change,
    connected_components,
    check_delete_guard,
    history,
    latest_changes,
    snapshot_history,
)
from tests.brute_force.landed import (
    DELETABLE_OBJECTS,
    ASSOCIATION_TYPES,
    LandedTables,
    deduplicate_by_key,
    missing_context_fields,
    newest,
)
from tests.brute_force.values import (
    EPOCH,
    Number,
    as_string,
    compact,
    faults,
    parse_timestamp,
    parse,
)
from tests.support import assert_same_rows
from tidemark.jobs import (
    across_services,
    audits,
    billing,
    collaborators,
    crm,
    cursors,
    custom,
    helpdesk,
    pages,
)
from tidemark.operators.conform import as_schema
from tidemark.sources.catalog import SourceCatalog
from tidemark.sources.helpdesk import TICKET_COMMENTS
from tidemark.sources.landing import Landing
from tidemark.sources.usage import EVENTS

REPO_FIELDS = "repository_owner repository_name"
CONTACT_FIELDS = "properties.email properties.firstname properties.lastname"
EXPECTED = {}


def register_expected(job):
    return lambda func: EXPECTED.setdefault(job, func)


def select_paths(records, paths):
    return [record.pick(paths) for record in records]


def versions(intervals, key, paths):
    return [
        (*c.row.pick(key), c.sequence, end, end is None, *c.row.pick(paths))
        for c, end in intervals
    ]


def get_custom_properties(properties, standard_names):
    return {
        name: value
        for name, value in (properties or {}).items()
        if name not in standard_names
    }


def distinct(rows, key):
    return list({row[key]: row for row in rows}.values())


@register_expected(billing.sync_billing_source)
def billing_tables(landed):
    names = landed.tables("billing")
    return [
        (name, *r.pick("id created livemode page_id"))
        for name in names
        for r in landed.current(f"billing.{name}")
    ]


@register_expected(billing.billing_customers_sync)
def customers(landed):
    columns = "id created email name address balance delinquent preferred_locales metadata deleted"
    return select_paths(landed.current("billing.customers"), columns)


@register_expected(billing.billing_charges_sync)
def charges(landed):
    details = " ".join(
        f"payment_method_details.{path}"
        for path in ("type", "card.brand", "card.last4", "card.checks.cvc_check")
    )
    columns = f"id created amount amount_refunded currency status paid customer {details} outcome.risk_score"
    return select_paths(landed.current("billing.charges"), columns)


@register_expected(billing.billing_invoice_lines_sync)
def invoice_lines(landed):
    for invoice in landed.current("billing.invoices"):
        for line_no, line in enumerate(invoice["lines.data"] or [], 1):
            line_values = [
                (line or {}).get(name) for name in ("id", "amount", "quantity")
            ]
            period = [
                ((line or {}).get("period") or {}).get(name)
                for name in ("start", "end")
            ]
            yield invoice["id"], line_no, *line_values, *period, *invoice.pick(
                "customer currency status lines.has_more"
            )


@register_expected(billing.billing_subscriptions_history)
def subscription_versions(landed):
    changes = landed.changes(
        "billing.subscriptions", sequence=lambda record: record["fetched_at"]
    )
    return versions(
        history(changes),
        "id",
        "customer status current_period_end cancel_at_period_end",
    )


@register_expected(billing.billing_daily_net_revenue)
def net_revenue(landed):
    refunds = Counter()
    fees = Counter()
    daily_amounts = defaultdict(list)
    for refund in landed.current("billing.refunds"):
        refunds[refund["charge"]] += (refund["amount"] or 0) * (
            refund["status"] == "succeeded"
        )
    for transaction in landed.current("billing.balance_transactions"):
        fees[transaction["source"]] += transaction["fee"] or 0
    for charge in landed.current("billing.charges"):
        if charge["status"] == "succeeded" and charge["created"] is not None:
            gross = charge["amount"] or 0
            refunded = refunds[charge["id"]]
            fee = fees[charge["id"]]
            day = (EPOCH + timedelta(seconds=charge["created"])).date()
            daily_amounts[day, charge["currency"]].append(
                (1, gross, refunded, fee, gross - refunded - fee)
            )
    return [
        (*key, *map(sum, zip(*amounts, strict=True)))
        for key, amounts in daily_amounts.items()
    ]


@register_expected(crm.sync_crm_source)
def crm_objects(landed):
    for name in landed.tables("crm"):
        for change in latest_changes(landed.changes(f"crm.{name}")):
            non_null_count = sum(
                value is not None for value in (change.row["properties"] or {}).values()
            )
            yield name, change.key, change.sequence, change.row[
                "page_id"
            ], non_null_count


@register_expected(crm.crm_contacts_sync)
def contacts(landed):
    columns = f"id updatedAt {CONTACT_FIELDS} properties.lifecyclestage properties.lead_score properties.opted_out"
    return [
        (*r.pick(columns), r.associated("companies"))
        for r in landed.current("crm.contacts")
    ]


@register_expected(crm.crm_deals_history)
def deal_versions(landed):
    columns = "properties.dealname properties.dealstage properties.amount properties.is_closed"
    return versions(history(landed.changes("crm.deals")), "id", columns)


@register_expected(crm.crm_custom_objects_sync)
def custom_objects(landed):
    for name, prop, prop_type in (
        row.values()
        for row in landed.rows("crm_properties")
        if row["object_type"] not in ASSOCIATION_TYPES
    ):
        value_index = {"number": 0, "bool": 1}.get(prop_type.lower(), 2)
        for record in landed.current(f"crm.{name}"):
            yield name, record["id"], prop, *(
                record[f"properties.{prop}"] if value_index == index else None
                for index in range(3)
            )


@register_expected(crm.crm_schema_evolution)
def widened_contacts(landed):
    old_schema = landed.schemas["crm.contacts"].fromJson(
        landed.schemas["crm.contacts"].jsonValue()
    )
    properties = old_schema["properties"].dataType
    properties.fields = [
        field for field in properties if field.name not in ("lead_score", "opted_out")
    ]
    old_changes = [
        c
        for c in LandedTables(landed.data_dir, {"crm.contacts": old_schema}).changes(
            "crm.contacts"
        )
        if c.row["sync_no"] <= 3
    ]
    new_changes = [c for c in landed.changes("crm.contacts") if c.row["sync_no"] > 3]
    return [
        c.row.pick(
            "id sync_no properties.email properties.lead_score properties.opted_out"
        )
        for c in latest_changes(old_changes + new_changes)
    ]


@register_expected(crm.crm_association_ids)
def association_ids(landed):
    pairs = (
        (r, to_type)
        for name, to_types in ASSOCIATION_TYPES.items()
        for r in landed.live(f"crm.{name}")
        for to_type in to_types
    )
    return [
        (
            *r.pick("page_id position"),
            to_type,
            *r.pick("source_table id"),
            r.associated(to_type),
        )
        for r, to_type in pairs
    ]


@register_expected(crm.crm_archived_deletes)
def archived_deletes(landed):
    for name in DELETABLE_OBJECTS:
        archived = [
            (r, parse_timestamp(r["archivedAt"]))
            for r in landed.valid(f"crm.{name}")
            if r["feed"] == "archived"
        ]
        recent = [
            (r, ts)
            for r, ts in archived
            if ts and ts > datetime(2025, 3, 11, tzinfo=UTC)
        ]
        for record, archived_at in recent:
            yield *record.pick("page_id position source_table id"), archived_at, max(
                ts for _, ts in recent
            )


@register_expected(crm.stream_delete_feed)
def contact_deletes(landed):
    return [
        (c.key, c.sequence, *c.row.pick("page_id position"))
        for c in landed.changes("crm.contacts")
        if c.is_delete
    ]


@register_expected(crm.crm_association_groups)
def association_groups(landed):
    nodes = [
        r.pick("source_table id")
        for name in landed.tables("crm")
        for r in landed.current(f"crm.{name}")
    ]
    edges = [
        ((from_type, from_id), (to_type, to_id))
        for _, _, to_type, from_type, from_id, to_ids in association_ids(landed)
        for to_id in to_ids
    ]
    return [
        (*node, min(map(":".join, group)), len(group))
        for node, group in connected_components(nodes, edges).items()
    ]


@register_expected(helpdesk.sync_helpdesk_source)
def helpdesk_tables(landed):
    names = landed.tables("helpdesk")
    return [
        (name, c.key, c.sequence, c.row["page_id"])
        for name in names
        for c in latest_changes(landed.changes(f"helpdesk.{name}"))
    ]


@register_expected(helpdesk.helpdesk_tickets_sync)
def helpdesk_tickets(landed):
    scalar_columns = (
        "id updated_at subject status priority requester_id assignee_id is_public"
    )
    return select_paths(
        landed.current("helpdesk.tickets"),
        f"{scalar_columns} tags collaborator_ids via satisfaction_rating custom_fields",
    )


@register_expected(helpdesk.helpdesk_comments_sync)
def comments(landed):
    return select_paths(
        landed.current("helpdesk.ticket_comments"),
        "id ticket_id author_id type body created_at updated_at",
    )


@register_expected(helpdesk.comments_with_ticket_version)
def comments_as_of(landed):
    by_ticket = defaultdict(list)
    for change in landed.changes("helpdesk.tickets"):
        by_ticket[change.key].append(change)
    for comment in landed.current("helpdesk.ticket_comments"):
        created_at = parse_timestamp(comment["created_at"])
        latest = latest_changes(
            c
            for c in by_ticket[comment["ticket_id"]]
            if created_at and c.sequence and c.sequence <= created_at
        )
        version = (
            (latest[0].sequence, *latest[0].row.pick("status assignee_id"))
            if latest
            else (None, None, None)
        )
        yield *comment.pick("id ticket_id"), created_at, *version


@register_expected(custom.sync_custom_source)
def custom_table(landed):
    return select_paths(
        landed.current("custom.records"),
        "id updated_at name quantity price active due tags record_id",
    )


@register_expected(custom.conform_records)
def typed_records(landed):
    return [
        (record["record_id"], *record.typed.values())
        for record in distinct(landed.valid("custom.records"), "record_id")
    ]


@register_expected(custom.quarantine_invalid_records)
def record_faults(landed):
    rows = distinct(landed.rows("custom_records"), "record_id")
    schema = landed.schemas["custom.records"]
    return [
        (row["record_id"], *error)
        for row in rows
        for error in faults(parse(row["payload"]), schema)
    ]


@register_expected(pages.unwrap_pages)
def raw_records(landed):
    for page in landed.rows("api_pages"):
        for position, raw in enumerate(landed.delivered(page) or [], 1):
            field_count = len(raw) if isinstance(raw, dict) else None
            yield page["page_id"], position, page["service"], page[
                "source_table"
            ], field_count, compact(raw)


@register_expected(pages.stream_page_router)
def routed(landed):
    totals = defaultdict(Counter)
    valid_by_page = Counter(
        record["page_id"] for table in landed.schemas for record in landed.valid(table)
    )
    for page in landed.rows("api_pages"):
        records, valid_count = landed.delivered(page), valid_by_page[page["page_id"]]
        if page["source_table"] == "ticket_comments":
            valid_count = sum(
                isinstance(event, dict) and bool(event) for event in records or []
            )
        counts = {
            "pages": 1,
            "broken": int(records is None),
            "valid": valid_count,
            "invalid": len(records or []) - valid_count,
        }
        totals[page["service"], page["source_table"], page["feed"]].update(counts)
    return [(*route, *counts.values()) for route, counts in totals.items()]


@register_expected(pages.schema_drift_report)
def drift(landed):
    syncs_by_field = defaultdict(list)
    for page in landed.rows("api_pages"):
        service = page["service"]
        name = page["source_table"]
        for raw in (
            raw for raw in landed.delivered(page) or [] if isinstance(raw, dict)
        ):
            schema = landed.schemas[f"{service}.{name}"]
            event_fields = [
                "id",
                "ticket_id",
                "created_at",
                "updated_at",
                "child_events",
            ]
            undeclared_fields = raw.keys() - (
                event_fields if name == "ticket_comments" else schema.names
            )
            if service == "crm" and isinstance(raw.get("properties"), dict):
                undeclared_fields |= {
                    f"properties.{key}"
                    for key in raw["properties"].keys()
                    - schema["properties"].dataType.names
                }
            for field in undeclared_fields:
                syncs_by_field[service, name, field].append(page["sync_no"])
    return [
        (*key, len(sync_nos), min(sync_nos), max(sync_nos))
        for key, sync_nos in syncs_by_field.items()
    ]


@register_expected(pages.page_fault_report)
def page_faults(landed):
    syncs_by_error = defaultdict(list)
    for page in landed.rows("api_pages"):
        table = (page["service"], page["source_table"])
        records = landed.records(page)
        is_ignored = (
            table[0] == "crm"
            and page["feed"] == "archived"
            and table[1] not in DELETABLE_OBJECTS
        )
        if is_ignored or ".".join(table) not in landed.schemas:
            continue
        errors = [("$", "broken_page")] if records is None else []
        for raw in records or []:
            errors += faults(raw, landed.schemas[".".join(table)])
            errors += [(name, "missing") for name in missing_context_fields(page)]
        for error in errors:
            syncs_by_error[*table, *error].append(page["sync_no"])
    return [
        (*key, len(sync_nos), min(sync_nos), max(sync_nos))
        for key, sync_nos in syncs_by_error.items()
    ]


@register_expected(pages.audit_page_sequences)
def incomplete_reads(landed):
    pages_by_read = defaultdict(list)
    for page in landed.rows("api_pages"):
        pages_by_read[page["read_id"]].append(page)
    for read_id, read_pages in pages_by_read.items():
        last_page_no = max(page["page_no"] for page in read_pages)
        missing = set(range(1, last_page_no + 1)) - {
            page["page_no"] for page in read_pages if landed.delivered(page) is not None
        }
        is_truncated = any(
            page["has_more"] for page in read_pages if page["page_no"] == last_page_no
        )
        if missing or is_truncated:
            yield read_id, last_page_no, len(missing), is_truncated


@register_expected(audits.reconcile_written_rows)
def lost_writes(landed):
    synced = set(select_paths(landed.current("crm.contacts"), CONTACT_FIELDS))
    columns = (
        "write_id",
        "account",
        "email",
        "firstname",
        "lastname",
    )
    written = {
        tuple(row[name] for name in columns) for row in landed.rows("crm_writes")
    }
    return [write for write in written if write[2:] not in synced]


@register_expected(audits.audit_incremental_reads)
def read_audit(landed):
    written = defaultdict(list)
    read = defaultdict(list)
    for row in distinct(landed.rows("crm_writes"), "write_id"):
        written[row["account"], row["sync_no"]].append(
            (row["email"], row["firstname"], row["lastname"])
        )
    for record in landed.live("crm.contacts"):
        read[record.pick("account sync_no")].append(record.pick(CONTACT_FIELDS))
    for sync_key, writes in written.items():
        matched_count = sum(write in read[sync_key] for write in writes)
        yield *sync_key, len(writes), len(read[sync_key]), matched_count, len(
            read[sync_key]
        ) >= len(writes) == matched_count


@register_expected(audits.audit_table_growth)
def growth(landed):
    write_counts = Counter(
        (row["sync_no"], row["account"])
        for row in distinct(landed.rows("crm_writes"), "write_id")
    )
    changes, before = landed.changes("crm.contacts"), set()
    for sync_no in sorted(
        {change.row["sync_no"] for change in changes}
        | {number for number, _ in write_counts}
    ):
        after = {
            c.row.pick("account id")
            for c in latest_changes(c for c in changes if c.row["sync_no"] <= sync_no)
        }
        counts = [
            Counter(account for account, _ in keys)
            for keys in (after - before, before - after, before, after)
        ]
        for account in {
            *counts[0],
            *counts[1],
            *(account for number, account in write_counts if number == sync_no),
        }:
            write_count = write_counts[sync_no, account]
            yield account, sync_no, write_count, *(
                count[account] for count in counts
            ), counts[0][account] >= write_count
        before = after


@register_expected(audits.audit_orphan_references)
def orphans(landed):
    foreign_keys = {
        "billing.charges.customer": "billing.customers",
        "billing.invoices.customer": "billing.customers",
        "billing.refunds.charge": "billing.charges",
        "helpdesk.tickets.requester_id": "helpdesk.users",
        "helpdesk.tickets.organization_id": "helpdesk.organizations",
        "helpdesk.ticket_comments.ticket_id": "helpdesk.tickets",
    }
    for foreign_key, parent in foreign_keys.items():
        table, _, column = foreign_key.rpartition(".")
        valid_ids = {None, *(record["id"] for record in landed.current(parent))}
        orphaned = [
            child for child in landed.current(table) if child[column] not in valid_ids
        ]
        yield from (
            (foreign_key.partition(".")[2], str(child["id"]), str(child[column]))
            for child in orphaned
        )


@register_expected(across_services.sync_from_spec)
def spec_report(landed):
    return [
        ("issues", "cdc", 1, len(landed.current("code.issues"))),
        ("repositories", "snapshot", 1, len(landed.snapshot("code.repositories"))),
        ("commits", "append", None, len(landed.valid("code.commits"))),
        ("contacts", "cdc_with_deletes", 1, len(landed.current("crm.contacts"))),
        ("deal_log", "append", None, len(landed.live("crm.deals"))),
        (
            "users_by_email",
            "cdc",
            1,
            len(latest_changes(landed.changes("helpdesk.users", key="email"))),
        ),
        ("ticket_history", "cdc", 2, len(history(landed.changes("helpdesk.tickets")))),
    ]


@register_expected(across_services.people_across_sources)
def people(landed):
    ascii_lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    emails_by_source = [
        [r["email"] for r in landed.current("billing.customers") if not r["deleted"]],
        [r["properties.email"] for r in landed.current("crm.contacts")],
        [r["email"] for r in landed.current("helpdesk.users")],
        [r["$properties.$email"] for r in landed.current("usage.engage")],
    ]
    counts = [
        Counter((email or "").strip(" ").translate(ascii_lower) for email in emails)
        for emails in emails_by_source
    ]
    return [
        (email, *(n[email] for n in counts), sum(email in n for n in counts))
        for email in set().union(*counts) - {""}
    ]


@register_expected(cursors.initial_load_horizon)
def first_load(landed):
    for event in landed.valid("usage.events"):
        event_time = EPOCH + timedelta(seconds=event["properties.time"] or 0)
        if date(2025, 3, 20) <= event_time.date() <= date(2025, 3, 30):
            yield "events", event["line_id"], event_time
    end = datetime(2025, 3, 30, 23, 30, tzinfo=UTC)
    for sample in distinct(landed.rows("metric_samples"), "sample_id"):
        if end - timedelta(hours=1) <= (sample["sampled_at"] or end) < end:
            yield "metrics", sample["sample_id"], sample["sampled_at"]


@register_expected(cursors.next_request_cursors)
def request_cursors(landed):
    tables = [
        f"{service}.{name}"
        for service in ("billing", "crm", "helpdesk")
        for name in landed.tables(service)
    ]
    tables += ["usage.engage", "code.issues", "code.pull_requests", "code.comments"]
    changes = [
        (c.row, c.sequence, c.is_delete, 300 * t.startswith("code."))
        for t in tables
        for c in landed.changes(t)
    ]
    changes += [
        (commit, parse_timestamp(commit["commit.author.date"]), False, 0)
        for commit in landed.valid("code.commits")
    ]
    valid_pages = {
        (p["read_id"], p["page_no"])
        for p in landed.rows("api_pages")
        if landed.delivered(p) is not None
    }
    request_columns = f"service source_table account {REPO_FIELDS}"
    requests = set()
    seen_cursors = defaultdict(list)
    contiguous_cursors = defaultdict(list)
    for row, sequence, is_delete, lookback in changes:
        requests.add((*row.pick(request_columns), is_delete))
        if changed_at := (
            EPOCH + timedelta(seconds=sequence)
            if isinstance(sequence, int)
            else sequence
        ):
            seen_cursors[row["read_id"]].append(
                changed_at - timedelta(seconds=lookback)
            )
            if all(
                (row["read_id"], page_no) in valid_pages
                for page_no in range(1, row["page_no"])
            ):
                contiguous_cursors[row["read_id"]].append(
                    changed_at - timedelta(seconds=lookback)
                )
    reads = defaultdict(lambda: defaultdict(list))
    for page in sorted(
        landed.rows("api_pages"), key=lambda page: (page["fetched_at"], page["read_id"])
    ):
        request = (
            *(page[name] for name in request_columns.split()),
            page["feed"] == "archived",
        )
        reads[request][page["read_id"]].append(page)

    def is_gap_open(read_start, gap_start, requested_from, min_seen):
        return (
            read_start > (gap_start or requested_from)
            if gap_start or requested_from
            else min_seen and read_start >= min_seen
        )

    min_timestamp = datetime.min.replace(tzinfo=UTC)
    requested_starts = {
        row["read_id"]: row["requested_from"] or min_timestamp
        for row in landed.rows("read_requests")
    }
    for request in requests:
        reached_cursors, gaps = [], []
        for read_id, read_pages in reads[request].items():
            last_page_no, has_more = max(
                (page["page_no"], page["has_more"]) for page in read_pages
            )
            has_gap = has_more or any(
                (read_id, page_no) not in valid_pages
                for page_no in range(1, last_page_no + 1)
            )
            if (contiguous_cursors[read_id] or not has_gap) and (
                read_start := requested_starts.get(read_id)
                or min(contiguous_cursors[read_id], default=None)
            ):
                gaps = [gap for gap in gaps if is_gap_open(read_start, *gap)]
            reached_cursors += contiguous_cursors[read_id]
            if has_gap:
                gap_start = max(
                    contiguous_cursors[read_id] or reached_cursors, default=None
                )
                gaps.append(
                    (
                        gap_start,
                        requested_starts.get(read_id),
                        min(seen_cursors[read_id], default=None),
                    )
                )
        gap_starts = [gap_start for gap_start, *_ in gaps]
        yield *request, (
            None
            if None in gap_starts
            else min(gap_starts, default=max(reached_cursors, default=None))
        )

    export_ranges = {
        (line["from_date"], line["to_date"]) for line in landed.rows("export_lines")
    }
    day = min(export_ranges)[0]
    while any(from_date <= day <= to_date for from_date, to_date in export_ranges):
        day += timedelta(days=1)
    yield "usage", "events", None, None, None, False, datetime(
        day.year, day.month, day.day, tzinfo=UTC
    )


@register_expected(custom.sync_custom_with_deletes)
def custom_table_with_deletes(landed):
    deletes = [
        record for record in landed.valid("custom.deletes") if record["updated_at"]
    ]
    changes = [
        Change(
            record["id"], record["updated_at"], is_delete, record.order, None, record
        )
        for is_delete, records in (
            (False, landed.valid("custom.widened")),
            (True, deletes),
        )
        for record in records
    ]
    return [
        change.row.pick("id updated_at name price owner pieces extra record_id")
        for change in latest_changes(changes)
    ]


@register_expected(cursors.sync_by_cursor)
def polled_tickets(landed):
    cursor = {
        row["subdomain"]: row["cursor_at"] or row["start_at"]
        for row in landed.rows("sync_cursors")
    }
    lookback = {
        row["subdomain"]: row["lookback_seconds"]
        for row in landed.rows("sync_cursors")
        if row["lookback_seconds"] is not None
    }
    changes = []
    for sync_no in sorted({row["sync_no"] for row in landed.rows("ticket_changes")}):
        candidates = [
            (row, cursor.get(row["subdomain"]))
            for row in landed.rows("ticket_changes")
            if row["sync_no"] == sync_no
        ]
        for row in (
            row
            for row, bound in candidates
            if not bound or (row["updated_at"] and row["updated_at"] >= bound)
        ):
            changes.append(
                Change(
                    row["ticket_id"],
                    row["updated_at"],
                    False,
                    row["delivery_id"],
                    None,
                    row,
                )
            )
            if row["updated_at"]:
                new_cursor = row["updated_at"] - timedelta(
                    seconds=lookback.get(row["subdomain"], 300)
                )
                cursor[row["subdomain"]] = max(
                    new_cursor, cursor.get(row["subdomain"]) or new_cursor
                )
    columns = (
        "ticket_id",
        "updated_at",
        "delivery_id",
        "sync_no",
        "subdomain",
        "status",
        "assignee_id",
    )
    return [
        [change.row[name] for name in columns] for change in latest_changes(changes)
    ]


@register_expected(collaborators.snapshot_deletion_guard)
def verdicts(landed):
    rows = landed.rows("collaborator_snapshots")
    return check_delete_guard(
        (
            (row["repository_owner"], row["repository_name"]),
            row["sync_no"],
            row["user_id"],
        )
        for row in rows
    )


@register_expected(across_services.sync_to_catalog)
def catalog_runs(landed):
    def get_stored_records(table, syncs):
        if table.startswith("code."):
            records = [
                record for record in landed.valid(table) if record["sync_no"] in syncs
            ]
            return (
                records
                if table == "code.commits"
                else deduplicate_by_key(newest(records), "id")
            )
        return [
            change.row
            for change in latest_changes(
                [c for c in landed.changes(table) if c.row["sync_no"] in syncs]
            )
        ]

    source_tables = {
        "support.users": "helpdesk.users",
        "engineering.users": "code.users",
        "sales.people": "crm.contacts",
    }
    source_tables["commits"] = "code.commits"
    loads = [
        (run_no, *entry, syncs)
        for entry in source_tables.items()
        for run_no, syncs in ((1, range(4)), (2, range(99)))
    ]
    loads.append((2, "sales.customers", "billing.customers", range(2, 99)))
    return [
        (
            run_no,
            name,
            str(record["sha" if name == "commits" else "id"]),
            record["page_id"],
        )
        for run_no, name, table, syncs in loads
        for record in get_stored_records(table, syncs)
    ]


@register_expected(custom.sync_polled_connector)
def polled_records(landed):
    calls, start, pending = (
        {},
        None,
        sorted({row["landed_at"] for row in landed.rows("custom_records")}),
    )
    for call_no in itertools.takewhile(lambda _: pending, itertools.count(1)):
        batch = [time for time in pending if time < pending[0] + timedelta(hours=168)]
        calls |= dict.fromkeys(batch, (call_no, start, batch[-1]))
        start, pending = batch[-1], pending[len(batch) :]
    feeds = landed.valid("custom.records"), [
        r for r in landed.valid("custom.plain_deletes") if r["updated_at"]
    ]
    changes = [
        Change(r["id"], r["updated_at"], is_delete, r.order, None, r)
        for is_delete in (False, True)
        for r in feeds[is_delete]
    ]
    columns = "id updated_at name quantity price active due tags record_id"
    return [
        (*change.row.pick(columns), *calls[change.row["landed_at"]])
        for change in latest_changes(changes)
    ]


def undeclared(value, data_type, path=()):
    """Yield (path, value) for each non-null field that is not in the schema. Paths hold keys and array positions."""
    if isinstance(data_type, ArrayType):
        for position, item in enumerate(
            value if isinstance(value, list) else [value], 1
        ):
            yield from undeclared(item, data_type.elementType, (*path, position))
    elif isinstance(data_type, StructType):
        for key, field_value in (value or {}).items():
            if key in data_type.names:
                yield from undeclared(
                    field_value, data_type[key].dataType, (*path, key)
                )
            elif field_value is not None:
                yield (*path, key), field_value


@register_expected(across_services.sync_widened_tables)
def extra_values(landed):
    def try_casts(value):
        text = value.text if isinstance(value, Number) else None
        long_value = (
            int(text)
            if text and text.lstrip("-").isdigit() and -(2**63) <= int(text) < 2**63
            else None
        )
        return [
            value if isinstance(value, bool) else None,
            long_value,
            text and float(text),
            as_string(value),
        ]

    def get_field_path(path):
        return tuple(segment for segment in path if isinstance(segment, str))

    rows = []
    tables = [f"billing.{name}" for name in landed.tables("billing")]
    for table in [*tables, "code.issues", "code.pull_requests", "code.comments"]:
        compatible_types = defaultdict(lambda: {0, 1, 2, 3})
        for record in landed.valid(table):
            for path, value in undeclared(record.raw, landed.schemas[table]):
                compatible_types[get_field_path(path)] &= {
                    n for n, cast in enumerate(try_casts(value)) if cast is not None
                }
        for record in landed.current(table):
            for path, value in undeclared(record.raw, landed.schemas[table]):
                typed = (
                    cast if n == min(compatible_types[get_field_path(path)]) else None
                    for n, cast in enumerate(try_casts(value))
                )
                rows.append(
                    (
                        *table.split("."),
                        str(record["id"]),
                        ".".join(map(str, path)),
                        *typed,
                    )
                )
    return rows


@pytest.fixture(scope="module")
def landed(spark, data_dir):
    tables = [
        *SourceCatalog(Landing(spark, data_dir)).delivered(),
        TICKET_COMMENTS,
        EVENTS,
        custom.RECORDS,
    ]
    schemas = {table.full_name: table.schema for table in tables}
    widened = custom.RECORDS.fields.replace(
        "zip: STRING>", "zip: STRING>, nick: STRING"
    )
    widened = as_schema(
        f"{widened.replace('qty: INT', 'qty: INT, note: STRING')}, extra STRING"
    )
    schemas["custom.plain_deletes"] = custom.RECORDS.schema
    return LandedTables(
        data_dir, schemas | {"custom.widened": widened, "custom.deletes": widened}
    )


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_matches_brute_force(job, job_results, landed):
    assert_same_rows(job_results[job].result(), EXPECTED[job](landed))
