"""Jobs that span several services."""

from __future__ import annotations

import string
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tidemark.functions.reshape import resolve_path
from tidemark.functions.sql import literal, quoted
from tidemark.jobs.common import record_key, union_all
from tidemark.operators.conform import Columns
from tidemark.plans.page_ledger import sync_unseen_pages
from tidemark.plans.spec import TableEntry, entries_from_spec
from tidemark.plans.sync import build_sync_report, sync_tables
from tidemark.plans.widening import SchemaEvolutionSync
from tidemark.runtime import new_scratch_path
from tidemark.sinks.destination import ROWS
from tidemark.sinks.folder import TableFolder
from tidemark.sources import billing, code
from tidemark.sources.catalog import SourceCatalog
from tidemark.sources.landing import Landing
from tidemark.sources.pages import PageTable, get_current_records, read_change_feeds
from tidemark.sources.table import LINEAGE, Mode

# A pipeline spec that covers every ingestion mode and every kind of override.
EXAMPLE_SPEC = {
    "objects": [
        {"table": {"source_table": "code.issues"}},
        {"table": {"source_table": "code.repositories"}},
        {
            "table": {
                "source_table": "code.commits",
                "table_configuration": {"scd_type": "SCD_TYPE_2"},
            }
        },
        {"table": {"source_table": "crm.contacts"}},
        {
            "table": {
                "source_table": "crm.deals",
                "destination_table": "deal_log",
                "table_configuration": {"scd_type": "APPEND_ONLY"},
            }
        },
        {
            "table": {
                "source_table": "helpdesk.users",
                "destination_table": "users_by_email",
                "table_configuration": {"primary_keys": ["email"]},
            }
        },
        {
            "table": {
                "source_table": "helpdesk.tickets",
                "destination_table": "ticket_history",
                "table_configuration": {"scd_type": "SCD_TYPE_2"},
            }
        },
    ]
}

# Source tables with person records, mapped to (output count column, path to the email field).
_EMAIL_SOURCES = {
    "billing.customers": ("billing_customers", "email"),
    "crm.contacts": ("crm_contacts", "properties.email"),
    "helpdesk.users": ("helpdesk_users", "email"),
    "usage.engage": ("usage_profiles", "$properties.$email"),
}


def sync_from_spec(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    spec: Mapping[str, Any] = EXAMPLE_SPEC,
) -> DataFrame:
    """Sync each table in a spec using its own ingestion mode, and report the resulting state of each destination."""
    landing = Landing(spark, data_dir)
    entries = entries_from_spec(spec, SourceCatalog(landing))
    return build_sync_report(
        entries, sync_tables(landing, entries, workspace or new_scratch_path(spark))
    )


def sync_to_catalog(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Sync a spec to named tables in the session catalog, then sync again with one additional entry.

    The first run sees the pages of syncs up to 3. By the second, the pages of sync 1 have expired and all later ones
    have landed; each destination ingests a page exactly once and retains rows from expired pages. Returns the rows in
    each catalog table after each run. Rerunning on an existing workspace repeats only the second run.
    """
    landing = Landing(spark, data_dir)
    workspace = f"{workspace or new_scratch_path(spark)}/catalog"
    catalog_config = {"destination_catalog": spark.catalog.currentCatalog()}
    initial_tables = [
        {
            "source_table": "helpdesk.users",
            **catalog_config,
            "destination_schema": "support",
        },
        {
            "source_table": "code.users",
            **catalog_config,
            "destination_schema": "engineering",
        },
        {
            "source_table": "crm.contacts",
            **catalog_config,
            "destination_schema": "sales",
            "destination_table": "people",
        },
        {"source_table": "code.commits", "destination_schema": "engineering"},
    ]
    added_table = {
        "source_table": "billing.customers",
        **catalog_config,
        "destination_schema": "sales",
    }
    runs = [
        (1, initial_tables, "sync_no <= 3"),
        (2, [*initial_tables, added_table], "sync_no >= 2"),
    ]

    def read_catalog_table(entry: TableEntry, run_no: int) -> DataFrame:
        df = spark.table(".".join(map(quoted, entry.name_parts)))
        name = literal(".".join(entry.name_parts[-2:]))
        output_columns = record_key(entry.table), f"{LINEAGE}.page_id"
        return df.selectExpr(
            f"{run_no} AS run_no", f"{name} AS destination", *output_columns
        )

    report = TableFolder(spark, f"{workspace}/report")
    sources = SourceCatalog(landing)
    for run_no, tables, page_filter in runs[1:] if report.version else runs:
        entries = entries_from_spec(
            {"objects": [{"table": table} for table in tables]}, sources
        )
        destinations = sync_unseen_pages(
            landing, entries, workspace, page_filter, publish=True
        )
        versions = {
            name: destination.folder.version
            for name, destination in destinations.items()
        }
        if report.notes.get("versions") != versions:
            with report.commit():
                report.replace(
                    ROWS,
                    union_all(read_catalog_table(entry, run_no) for entry in entries),
                    "run_no",
                    [str(run_no)],
                )
                report.notes["versions"] = versions
    return report.read(ROWS)


def sync_widened_tables(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Sync the billing and code CDC tables with schema evolution, and list the values stored for undeclared fields."""
    tables = [
        table for table in (*billing.TABLES, *code.TABLES) if table.mode is Mode.CDC
    ]
    sync = SchemaEvolutionSync(
        Landing(spark, data_dir),
        tables,
        f"{workspace or new_scratch_path(spark)}/widened",
    )
    return union_all(
        destination.read().selectExpr(
            f"{literal(table.service)} AS service",
            f"{literal(table.name)} AS source_table",
            record_key(table),
            f"inline({sync.extra_values(table)})",
        )
        for table, destination in zip(tables, sync.run(), strict=True)
    )


def read_any_source_table(
    spark: SparkSession,
    data_dir: str,
    table: str = "crm.contacts",
    streaming: bool = False,
) -> DataFrame:
    """Read the valid, typed rows of the source table ``service.name``, in batch or as a stream."""
    return SourceCatalog(Landing(spark, data_dir)).read(table, streaming)


def people_across_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each service's current records per email address, ignoring surrounding spaces and ASCII case."""

    def select_email(table: PageTable, row: Columns) -> Columns:
        count_column, email_path = _EMAIL_SOURCES[table.full_name]
        is_deleted = row["deleted"] if table is billing.CUSTOMERS else "false"
        return {
            "counted_in": literal(count_column),
            "email": f"IF({is_deleted}, NULL, {resolve_path(email_path, row)})",
        }

    landing = Landing(spark, data_dir)
    people_df = get_current_records(
        read_change_feeds(
            landing,
            list(map(SourceCatalog(landing).table, _EMAIL_SOURCES)),
            select_email,
        )
    )
    count_columns = [name for name, _ in _EMAIL_SOURCES.values()]
    normalized_email = f"translate(trim(email), '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS email"
    return (
        people_df.selectExpr(normalized_email, "counted_in")
        .filter("email != ''")
        .groupBy("email")
        .agg(
            *(
                expr(f"count_if(counted_in = '{name}') AS {name}")
                for name in count_columns
            )
        )
        .selectExpr(
            "*",
            f"{' + '.join(f'int({name} > 0)' for name in count_columns)} AS services",
        )
    )
