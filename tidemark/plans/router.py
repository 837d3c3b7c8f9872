"""Fan out landed pages into one typed log per source table, accounting for every record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tidemark.functions.faults import ERRORS_COLUMN, IS_VALID, RAW_COLUMN
from tidemark.functions.sql import alias_exprs, quoted
from tidemark.runtime import cached
from tidemark.sinks.destination import Destination
from tidemark.sources.landing import Landing
from tidemark.sources.pages import (
    RAW_TEXT_EXPR,
    PAGE_LINEAGE_EXPR,
    PAGES_TABLE,
    PageTable,
    parse_records,
)
from tidemark.sources.table import LINEAGE
from tidemark.streaming.row_ranges import apply_landed_batches

_ROUTE_KEY = ("service", "source_table", "feed")
_REQUEST_COLUMNS = ("repository_owner", "repository_name", "parent")
_PAGE_COUNTS = "pages"


class PageRouter(Destination):
    """Appends the valid records of every feed to their table's log, and quarantines everything else.

    The logs are partitions of one destination, so a batch of pages is parsed once and committed once,
    regardless of how many tables it feeds.
    """

    def __init__(self, landing: Landing, tables: Sequence[PageTable], workspace: str):
        super().__init__(landing.spark, f"{workspace}/tables/routed_pages")
        self._landing, self._tables = landing, tables

    def run(self) -> None:
        """Route the pages that have landed since the last run."""
        apply_landed_batches(
            self._landing,
            [PAGES_TABLE],
            self,
            lambda batch: batch.spread(PAGES_TABLE, batch.read(PAGES_TABLE)),
        )

    def log(self, table: PageTable) -> DataFrame:
        """Return a table's valid records with declared fields, lineage (``_origin``) and page metadata (``_page``)."""
        df = self.received(partitions=[table.full_name])
        return df.selectExpr(
            f"{quoted(_table_column_name(table))}.*",
            LINEAGE,
            f"struct(feed, {', '.join(_REQUEST_COLUMNS)}) AS _page",
        )

    def totals(self) -> DataFrame:
        """Count pages, malformed pages, and valid and invalid records in the output, per service, table and feed."""
        pages_df = self.folder.read(_PAGE_COUNTS).selectExpr(
            *_ROUTE_KEY, "'pages' AS kind", "count"
        )
        valid_df = self.received().selectExpr(*_ROUTE_KEY, "'valid_records'", "1")
        error_kind = (
            f"IF({LINEAGE}.position IS NULL, 'broken_pages', 'invalid_records')"
        )
        kinds = ("pages", "broken_pages", "valid_records", "invalid_records")
        counts_df = pages_df.union(valid_df).union(
            self.quarantine().selectExpr(*_ROUTE_KEY, error_kind, "1")
        )
        return counts_df.groupBy(*_ROUTE_KEY).agg(
            *(expr(f"sum(IF(kind = '{k}', count, 0)) AS {k}") for k in kinds)
        )

    def _screen(self, batch: DataFrame) -> DataFrame:
        return batch

    def _partition(self, schema: StructType) -> str:
        return f"IF({IS_VALID}, service || '.' || source_table, NULL)"

    def _store(self, pages: DataFrame) -> None:
        record_columns = {
            _table_column_name(table): f"_record{index}"
            for index, table in enumerate(self._tables)
        }
        select_exprs = alias_exprs(
            {
                **record_columns,
                LINEAGE: PAGE_LINEAGE_EXPR,
                ERRORS_COLUMN: ERRORS_COLUMN,
                RAW_COLUMN: RAW_TEXT_EXPR,
            }
        )
        with cached(pages):
            super()._store(
                parse_records(pages, self._tables).selectExpr(
                    *_ROUTE_KEY, *_REQUEST_COLUMNS, *select_exprs
                )
            )
            self.folder.append(_PAGE_COUNTS, pages.groupBy(*_ROUTE_KEY).count())


def _table_column_name(table: PageTable) -> str:
    return f"{table.service}_{table.name}"
