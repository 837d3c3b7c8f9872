"""Jobs for the billing service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tidemark.functions.times import epoch_date
from tidemark.jobs.common import sync_and_union, sync_single_table
from tidemark.operators.changes import INTERVAL
from tidemark.operators.conform import Columns
from tidemark.plans.spec import ScdType
from tidemark.sources import billing
from tidemark.sources.landing import Landing
from tidemark.sources.pages import PageTable, get_current_records, read_change_feeds
from tidemark.sources.table import LINEAGE


def sync_billing_source(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Sync all sixteen billing tables and return the union of their rows."""
    return sync_and_union(
        Landing(spark, data_dir),
        billing.TABLES,
        workspace,
        lambda _: ["id", "created", "livemode", f"{LINEAGE}.page_id"],
    )


def billing_customers_sync(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Sync customers. Deleted customers are kept as soft deletes, and ``metadata`` is a JSON string."""
    customers_df = sync_single_table(
        Landing(spark, data_dir), billing.CUSTOMERS, workspace
    ).read()
    return customers_df.selectExpr(
        "id",
        "created",
        "email",
        "name",
        "address",
        "balance",
        "delinquent",
        "preferred_locales",
        "metadata",
        "deleted",
    )


def billing_charges_sync(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Sync charges and return them with their nested payment details flattened into columns."""
    charges_df = sync_single_table(
        Landing(spark, data_dir), billing.CHARGES, workspace
    ).read()
    return charges_df.selectExpr(
        *[
            "id",
            "created",
            "amount",
            "amount_refunded",
            "currency",
            "status",
            "paid",
            "customer",
        ],
        "payment_method_details.type AS method_type",
        "payment_method_details.card.brand AS card_brand",
        "payment_method_details.card.last4 AS card_last4",
        "payment_method_details.card.checks.cvc_check AS card_cvc_check",
        "outcome.risk_score AS outcome_risk_score",
    )


def billing_invoice_lines_sync(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Sync invoices and explode the line items of their current versions into a child table."""
    invoices_df = sync_single_table(
        Landing(spark, data_dir), billing.INVOICES, workspace
    ).read()
    return invoices_df.selectExpr(
        "*", "posexplode(lines.data) AS (index, line)"
    ).selectExpr(
        "id AS invoice_id",
        "index + 1 AS line_no",
        "line.id AS line_id",
        "line.amount",
        "line.quantity",
        "line.period.start AS period_start",
        "line.period.end AS period_end",
        *["customer", "currency", "status", "lines.has_more"],
    )


def billing_subscriptions_history(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Sync subscriptions as SCD Type 2, sequenced by fetch time because all versions share their creation time."""
    options = {"scd_type": ScdType.HISTORY, "sequence_by": "fetched_at"}
    history_df = sync_single_table(
        Landing(spark, data_dir), billing.SUBSCRIPTIONS, workspace, **options
    ).read()
    return history_df.selectExpr(
        "id",
        *INTERVAL,
        "customer",
        "status",
        "current_period_end",
        "cancel_at_period_end",
    )


def billing_daily_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross, refunds, fees and net of succeeded charges per UTC day and currency, in minor units.

    Refunds and fees are attributed to the day of their charge. All three tables are aggregated per charge
    instead of joined, so neither redeliveries nor multiple refunds can cause a join fan-out.
    """
    tables = [billing.CHARGES, billing.REFUNDS, billing.BALANCE_TRANSACTIONS]
    amounts_df = get_current_records(
        read_change_feeds(Landing(spark, data_dir), tables, _charge_amount_columns)
    )
    sum_exprs = [
        expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in ("gross", "refunded", "fees")
    ]
    charges_df = amounts_df.groupBy("charge").agg(
        expr("max(created) AS created"), expr("max(currency) AS currency"), *sum_exprs
    )
    return (
        charges_df.filter("created IS NOT NULL")
        .groupBy(expr(f"{epoch_date('created')} AS day"), "currency")
        .agg(expr("count(*) AS charges"), *sum_exprs)
        .selectExpr("*", "gross - refunded - fees AS net")
    )


def _charge_amount_columns(table: PageTable, row: Columns) -> Columns:
    """Return the columns a row contributes to its charge's totals. Only succeeded charges set ``created``."""
    if table is billing.BALANCE_TRANSACTIONS:
        return {"charge": row["source"], "fees": row["fee"]}
    is_succeeded = f"{row['status']} = 'succeeded'"
    if table is billing.REFUNDS:
        return {
            "charge": row["charge"],
            "refunded": f"IF({is_succeeded}, {row['amount']}, NULL)",
        }
    created = f"IF({is_succeeded}, {row['created']}, NULL)"
    return {
        "charge": row["id"],
        "created": created,
        "currency": row["currency"],
        "gross": row["amount"],
    }
