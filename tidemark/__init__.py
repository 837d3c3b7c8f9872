"""Sync data from web service APIs into analytics tables with Apache Spark."""

from tidemark.operators.changes import ChangeRules, history, latest_state, union_feeds
from tidemark.operators.conform import conform, rejected_rows, valid_rows
from tidemark.plans.connector import Connector, sync_connector
from tidemark.plans.spec import ScdType, TableEntry
from tidemark.plans.sync import sync_spec, sync_tables
from tidemark.runtime import session_builder
from tidemark.sources.catalog import SourceCatalog
from tidemark.sources.landing import Landing
from tidemark.sources.lines import LineTable
from tidemark.sources.pages import PageTable
from tidemark.sources.table import Mode
from tidemark.sources.typed import TypedFeed

__all__ = [
    "ChangeRules",
    "Connector",
    "Landing",
    "LineTable",
    "Mode",
    "PageTable",
    "ScdType",
    "SourceCatalog",
    "TableEntry",
    "TypedFeed",
    "conform",
    "history",
    "latest_state",
    "rejected_rows",
    "session_builder",
    "sync_connector",
    "sync_spec",
    "sync_tables",
    "union_feeds",
    "valid_rows",
]
