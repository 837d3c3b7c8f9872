"""Look up source tables by name."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame

from tidemark.sources import billing, code, crm, helpdesk, metrics, usage
from tidemark.sources.landing import Landing
from tidemark.sources.pages import PageTable
from tidemark.sources.table import SourceTable

_STATIC_TABLES = (
    *code.TABLES,
    *billing.TABLES,
    *helpdesk.TABLES,
    *usage.TABLES,
    metrics.METRICS,
)


class SourceCatalog:
    """Registry of the tables of the six built-in services, plus any user-declared tables."""

    def __init__(self, landing: Landing, declared: Iterable[SourceTable] = ()):
        self.landing = landing
        self._known = {table.full_name: table for table in (*_STATIC_TABLES, *declared)}

    @cached_property
    def _crm(self) -> dict[str, PageTable]:
        return (
            crm.build_crm_tables(self.landing.read(crm.PROPERTY_CATALOG))
            if self.landing.has(crm.PROPERTY_CATALOG)
            else {}
        )

    def services(self) -> list[str]:
        return sorted({"crm", *(table.service for table in self._known.values())})

    def tables(self, service: str) -> list[SourceTable]:
        """Return the tables of a service. CRM tables are derived from the landed property catalog."""
        if service not in self.services():
            raise ValueError(
                f"unknown service {service!r}; choose from {self.services()}"
            )
        declared = {
            table.name: table
            for table in self._known.values()
            if table.service == service
        }
        return list({**(self._crm if service == "crm" else {}), **declared}.values())

    def all_tables(self) -> list[SourceTable]:
        return [table for service in self.services() for table in self.tables(service)]

    def table(self, full_name: str) -> SourceTable:
        """Return the table with the qualified name ``service.name``."""
        service, _, name = full_name.partition(".")
        tables = {table.name: table for table in self.tables(service)}
        if name not in tables:
            raise ValueError(
                f"{service} has no table {name!r}; choose from {sorted(tables)}"
            )
        return tables[name]

    def read(self, full_name: str, streaming: bool = False) -> DataFrame:
        """Read the valid landed rows of a table, parsed with its full declared schema."""
        return self.table(full_name).read(self.landing, streaming)

    def delivered(self) -> list[PageTable]:
        """Return the raw page tables, whose records are as delivered, before joins and child extraction."""
        return [
            *code.RAW_TABLES,
            *billing.TABLES,
            *self._crm.values(),
            *helpdesk.DELIVERED,
            *usage.DELIVERED,
        ]

    def typed(self) -> list[PageTable]:
        """Return the page tables that syncs parse: the raw tables, with ticket events replaced by their comments."""
        return [
            helpdesk.TICKET_COMMENTS if table is helpdesk.TICKET_EVENTS else table
            for table in self.delivered()
        ]
