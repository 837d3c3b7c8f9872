"""Jobs that process the landed API pages of all services together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from tidemark.functions.faults import ERRORS_COLUMN, RAW_COLUMN
from tidemark.functions.json_text import to_json_text
from tidemark.functions.sql import any_of
from tidemark.jobs.common import make_batched_landing
from tidemark.operators.audits import find_incomplete_reads
from tidemark.operators.conform import RECORD, add_validation_errors, rejected_rows
from tidemark.plans.router import PageRouter
from tidemark.runtime import new_scratch_path
from tidemark.sinks.appends import AppendTable
from tidemark.sources import pages
from tidemark.sources.catalog import SourceCatalog
from tidemark.sources.drift import find_dropped_fields, suggest_field_types
from tidemark.sources.landing import Landing
from tidemark.sources.pages import MALFORMED_PAGE, PAGES_TABLE, PageTable
from tidemark.streaming.feed import catch_up


def unwrap_pages(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Explode pages of any envelope format into raw JSON records, store them, and quarantine malformed pages."""
    pages_df, tables = _read_all_pages(spark, data_dir, streaming=True)
    records = pages.explode_pages(pages_df, tables).selectExpr(
        *["page_id", "position", "service", "source_table", RAW_COLUMN],
        f"array_size({RECORD.keys}) AS field_count",
        f"{to_json_text(RECORD.variant)} AS record_json",
    )
    raw_table = AppendTable(
        spark, f"{workspace or new_scratch_path(spark)}/tables/raw_records"
    )
    catch_up(add_validation_errors(records, [MALFORMED_PAGE]), raw_table)
    return raw_table.read()


def stream_page_router(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Route the page stream to a typed log per table and a quarantine, and return record counts by destination."""
    landing, workspace = make_batched_landing(spark, data_dir, workspace)
    router = PageRouter(landing, SourceCatalog(landing).delivered(), workspace)
    router.run()
    return router.totals()


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top-level keys and CRM properties that services send but the declared schemas drop."""
    dropped_fields = find_dropped_fields(*_read_all_pages(spark, data_dir))
    return dropped_fields.groupBy("service", "source_table", "field").agg(
        *_occurrence_aggregates()
    )


def suggest_extra_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a type for every undeclared field, at any nesting depth, for use in a table's ``extra_fields``."""
    return suggest_field_types(*_read_synced_pages(spark, data_dir))


def audit_page_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find paginated reads that silently lost data due to a missing page, a malformed page or early termination."""
    pages_df, tables = _read_all_pages(spark, data_dir)
    return find_incomplete_reads(
        pages_df, is_whole=f"{pages.page_records_expr(tables)} IS NOT NULL"
    )


def page_fault_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation errors by table, field and reason, to show which schemas no longer match the data.

    This is a dry run: it parses the records of every page table in a single scan and writes nothing.
    """
    pages_df, tables = _read_synced_pages(spark, data_dir)
    return (
        rejected_rows(pages.parse_records(pages_df, tables))
        .selectExpr("service", "source_table", "sync_no", f"inline({ERRORS_COLUMN})")
        .groupBy("service", "source_table", "field", "reason")
        .agg(*_occurrence_aggregates())
    )


def _occurrence_aggregates() -> list[Column]:
    return [
        expr("count(*) AS records"),
        expr("min(sync_no) AS first_sync_no"),
        expr("max(sync_no) AS last_sync_no"),
    ]


def _read_all_pages(
    spark: SparkSession, data_dir: str, streaming: bool = False
) -> tuple[DataFrame, list[PageTable]]:
    landing = Landing(spark, data_dir)
    return (
        landing.spread(PAGES_TABLE, landing.scan(PAGES_TABLE, streaming)),
        SourceCatalog(landing).delivered(),
    )


def _read_synced_pages(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[PageTable]]:
    landing = Landing(spark, data_dir)
    tables = SourceCatalog(landing).typed()
    return (
        landing.spread(
            PAGES_TABLE,
            landing.read(PAGES_TABLE).filter(
                any_of(table.reads_page for table in tables)
            ),
        ),
        tables,
    )
