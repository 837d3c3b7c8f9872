"""Audit jobs that reconcile synced data with source writes and check its integrity."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.sql import array_of, literal, struct_of
from tidemark.jobs import collaborators, tickets
from tidemark.jobs.common import union_all
from tidemark.operators.audits import audit_growth, audit_keys, audit_reads
from tidemark.operators.conform import Columns, valid_rows
from tidemark.operators.joins import lookup, disable_broadcast, reconcile_rows
from tidemark.runtime import materialize
from tidemark.sources import billing, helpdesk
from tidemark.sources.catalog import SourceCatalog
from tidemark.sources.landing import Landing
from tidemark.sources.pages import PageTable, get_current_records, read_change_feeds
from tidemark.sources.table import LINEAGE, SYNC_NO

WRITES_TABLE = "crm_writes"

# Maps each column of a written contact to its field path in the synced contact.
CONTACT_MAPPING = {
    "email": "properties.email",
    "firstname": "properties.firstname",
    "lastname": "properties.lastname",
}

# Each entry is (child table, foreign key column, parent table).
FOREIGN_KEYS = (
    (billing.CHARGES, "customer", billing.CUSTOMERS),
    (billing.INVOICES, "customer", billing.CUSTOMERS),
    (billing.REFUNDS, "charge", billing.CHARGES),
    (helpdesk.TICKETS, "requester_id", helpdesk.USERS),
    (helpdesk.TICKETS, "organization_id", helpdesk.ORGANIZATIONS),
    (helpdesk.TICKET_COMMENTS, "ticket_id", helpdesk.TICKETS),
)


def reconcile_written_rows(
    spark: SparkSession, data_dir: str, mapping: Mapping[str, str] = CONTACT_MAPPING
) -> DataFrame:
    """Return the contacts written to the CRM that have no match among the current synced contacts."""
    landing = Landing(spark, data_dir)
    writes_df = (
        landing.read(WRITES_TABLE).select("write_id", "account", *mapping).distinct()
    )
    contacts_df = SourceCatalog(landing).table("crm.contacts").current(landing)
    return reconcile_rows(writes_df, disable_broadcast(contacts_df), mapping)


def audit_incremental_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check, per account and sync, that the read returned every contact written before it."""
    landing = Landing(spark, data_dir)
    reads_df = (
        SourceCatalog(landing)
        .read("crm.contacts")
        .selectExpr(f"{LINEAGE}.account", SYNC_NO, "properties")
    )
    return audit_reads(
        landing.read(WRITES_TABLE).distinct(),
        reads_df,
        ["account", "sync_no"],
        CONTACT_MAPPING,
    )


def audit_table_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the contacts table's growth from the record and delete feeds with the writes, per account and sync."""
    landing = Landing(spark, data_dir)
    table = SourceCatalog(landing).table("crm.contacts")
    changes_df = table.sequenced(valid_rows(table.checked(landing))).selectExpr(
        "*", f"{LINEAGE}.account", SYNC_NO
    )
    return audit_growth(
        landing.read(WRITES_TABLE).distinct(),
        changes_df,
        table.rules,
        "account",
        "sync_no",
    )


def audit_keys_and_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every load of the typed feeds for null keys, null cursors and duplicate keys."""
    landing = Landing(spark, data_dir)
    feeds = {
        tickets.CHANGES: (tickets.RULES.keys, tickets.RULES.sequence_by),
        tickets.DELETES: (tickets.RULES.keys, tickets.RULES.sequence_by),
        collaborators.SNAPSHOTS_TABLE: (collaborators.RULES.keys, None),
    }
    return union_all(
        audit_keys(landing.read(name), "sync_no", keys, cursor).selectExpr(
            f"{literal(name)} AS table_name", "*"
        )
        for name, (keys, cursor) in feeds.items()
    )


def audit_orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the foreign key references of current billing and helpdesk rows whose parent row is missing."""
    tables = list(
        dict.fromkeys(
            table for child, _, parent in FOREIGN_KEYS for table in (child, parent)
        )
    )
    current_df = materialize(
        get_current_records(
            read_change_feeds(Landing(spark, data_dir), tables, _id_and_foreign_keys)
        ).selectExpr(
            "concat(service, '.', source_table) AS table_name", "id", "pointers"
        )
    )
    references_df = current_df.selectExpr("id AS child_id", "inline(pointers)").filter(
        "parent_id IS NOT NULL"
    )
    orphans_df = lookup(
        references_df,
        current_df.drop("pointers"),
        {"table_name": "parent_table", "id": "parent_id"},
        "left_anti",
    )
    return orphans_df.selectExpr("reference", "child_id", "parent_id")


def _id_and_foreign_keys(table: PageTable, row: Columns) -> Columns:
    references = [
        struct_of(
            {
                "reference": literal(f"{child.name}.{column}"),
                "parent_table": literal(parent.full_name),
                "parent_id": f"string({row[column]})",
            }
        )
        for child, column, parent in FOREIGN_KEYS
        if child is table
    ]
    return {
        "id": f"string({row['id']})",
        "pointers": array_of(references) if references else "NULL",
    }
