"""Source tables for the billing service's sixteen object types, including customers, charges and invoices.

All versions of an object have the same ``created`` time, so the most recently landed version wins. ``deleted``
is a regular column, amounts are in minor currency units, and free-form objects are stored as JSON strings.
"""

from __future__ import annotations

from tidemark.sources.pages import PageTable, make_array_envelope

_MONEY_FIELDS = "amount BIGINT, currency STRING"


def _table(name: str, fields: str) -> PageTable:
    common_fields = (
        "id STRING NOT NULL, object STRING, created BIGINT, livemode BOOLEAN"
    )
    return PageTable(
        service="billing",
        name=name,
        cursor="created",
        envelope=make_array_envelope("data"),
        fields=f"{common_fields}, {fields}",
    )


CUSTOMERS = _table(
    "customers",
    """email STRING, name STRING, address STRUCT<line1: STRING, city: STRING, postal_code: STRING, country: STRING>,
    balance BIGINT, delinquent BOOLEAN, preferred_locales ARRAY<STRING>, metadata STRING, deleted BOOLEAN""",
)

CHARGES = _table(
    "charges",
    f"""{_MONEY_FIELDS}, amount_refunded BIGINT, status STRING, paid BOOLEAN,
    customer STRING, invoice STRING, payment_intent STRING,
    payment_method_details STRUCT<
        type: STRING,
        card: STRUCT<brand: STRING, last4: STRING, exp_year: BIGINT, checks: STRUCT<cvc_check: STRING>>>,
    outcome STRUCT<type: STRING, risk_score: BIGINT>""",
)

INVOICES = _table(
    "invoices",
    """customer STRING, subscription STRING, status STRING, currency STRING, total BIGINT, amount_paid BIGINT,
    lines STRUCT<
        has_more: BOOLEAN,
        data: ARRAY<STRUCT<id: STRING, amount: BIGINT, quantity: BIGINT, period: STRUCT<start: BIGINT, end: BIGINT>>>>,
    status_transitions STRUCT<paid_at: BIGINT>""",
)

SUBSCRIPTIONS = _table(
    "subscriptions",
    "customer STRING, status STRING, current_period_end BIGINT, cancel_at_period_end BOOLEAN, items STRING",
)

REFUNDS = _table(
    "refunds", f"{_MONEY_FIELDS}, charge STRING, status STRING, reason STRING"
)

BALANCE_TRANSACTIONS = _table(
    "balance_transactions",
    f"""{_MONEY_FIELDS}, fee BIGINT, net BIGINT, type STRING, source STRING, exchange_rate DOUBLE,
    fee_details ARRAY<STRUCT<amount: BIGINT, type: STRING>>""",
)

TABLES = (
    CUSTOMERS,
    CHARGES,
    INVOICES,
    SUBSCRIPTIONS,
    REFUNDS,
    BALANCE_TRANSACTIONS,
    _table("disputes", f"{_MONEY_FIELDS}, charge STRING, status STRING, reason STRING"),
    _table("events", "type STRING, data STRING, pending_webhooks BIGINT"),
    _table("payouts", f"{_MONEY_FIELDS}, status STRING"),
    _table("payment_intents", f"{_MONEY_FIELDS}, customer STRING, status STRING"),
    _table("invoice_items", f"{_MONEY_FIELDS}, customer STRING, invoice STRING"),
    _table("payment_methods", "type STRING, customer STRING, card STRING"),
    _table("coupons", "name STRING, percent_off DOUBLE, valid BOOLEAN"),
    _table("products", "name STRING, active BOOLEAN, deleted BOOLEAN"),
    _table(
        "prices",
        """product STRING, unit_amount BIGINT, currency STRING,
        recurring STRUCT<interval: STRING, interval_count: BIGINT>""",
    ),
    _table("plans", f"product STRING, {_MONEY_FIELDS}, interval STRING"),
)
