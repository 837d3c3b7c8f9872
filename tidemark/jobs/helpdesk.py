"""Jobs for the paginated tables of the helpdesk service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.times import instant
from tidemark.jobs.common import sync_and_union, sync_single_table
from tidemark.operators.joins import as_of_join
from tidemark.sources import helpdesk
from tidemark.sources.landing import Landing
from tidemark.sources.table import LINEAGE, SEQUENCE


def sync_helpdesk_source(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Sync all eight helpdesk tables, including comments, and return the union of their rows."""
    columns = ["id", f"{SEQUENCE} AS updated_at", f"{LINEAGE}.page_id"]
    return sync_and_union(
        Landing(spark, data_dir), helpdesk.TABLES, workspace, lambda _: columns
    )


def helpdesk_tickets_sync(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Sync tickets, storing objects that have no fixed schema as maps and arrays of maps."""
    tickets_df = sync_single_table(
        Landing(spark, data_dir), helpdesk.TICKETS, workspace
    ).read()
    scalar_columns = [
        "id",
        "updated_at",
        "subject",
        "status",
        "priority",
        "requester_id",
        "assignee_id",
        "is_public",
    ]
    return tickets_df.selectExpr(
        *scalar_columns,
        "tags",
        "collaborator_ids",
        "via",
        "satisfaction_rating",
        "custom_fields",
    )


def helpdesk_comments_sync(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Extract the comments from nested ticket events and keep the latest version of each."""
    comments_df = sync_single_table(
        Landing(spark, data_dir), helpdesk.TICKET_COMMENTS, workspace
    ).read()
    return comments_df.selectExpr(
        "id", "ticket_id", "author_id", "type", "body", "created_at", "updated_at"
    )


def comments_with_ticket_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each current comment to its ticket's status and assignee as of the comment's creation time."""
    landing = Landing(spark, data_dir)
    comments_df = helpdesk.TICKET_COMMENTS.current(landing).selectExpr(
        "id AS comment_id", "ticket_id", f"{instant('created_at')} AS commented_at"
    )
    ticket_versions_df = helpdesk.TICKETS.read(landing).selectExpr(
        "id AS ticket_id",
        f"{instant('updated_at')} AS ticket_updated_at",
        "status",
        "assignee_id",
        LINEAGE,
    )
    return as_of_join(
        comments_df,
        ticket_versions_df,
        "ticket_id",
        at="commented_at",
        valid_from="ticket_updated_at",
        tie_breaker=LINEAGE,
    )
