"""Tables whose records arrive inside paged JSON responses, landed one page per row of ``api_pages``."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from tidemark.functions.faults import (
    ERRORS_COLUMN,
    IS_REJECTED,
    IS_VALID,
    RAW_COLUMN,
    TOO_LARGE,
    ROOT_PATH,
    ValidationCheck,
    collect_errors,
    missing,
)
from tidemark.functions.json_text import (
    JsonPath,
    is_too_large,
    to_json_text,
    parse_json,
)
from tidemark.functions.nested import get_field_type
from tidemark.functions.reshape import resolve_path
from tidemark.functions.sql import (
    alias_exprs,
    all_of,
    any_of,
    array_of,
    case_when,
    let,
    literal,
    struct_of,
)
from tidemark.functions.typed_json import read_record
from tidemark.operators.changes import IS_DELETE, ChangeRules, latest_state
from tidemark.operators.conform import RECORD, Columns, get_declared_columns, valid_rows
from tidemark.operators.joins import IS_PARENT, ParentLink, disable_broadcast
from tidemark.sources.landing import LandedFeed, Landing
from tidemark.sources.table import LINEAGE, SEQUENCE, JsonTable, Mode, scope_condition

PAGES_TABLE = "api_pages"
LIVE, ARCHIVED = "live", "archived"

MALFORMED_PAGE = ValidationCheck(ROOT_PATH, "broken_page", "position IS NULL")

PAGE_LINEAGE_EXPR = "struct(fetched_at, page_id, position, sync_no, account)"

# The raw text of a rejected record or malformed page; null for valid rows.
RAW_TEXT_EXPR = (
    f"IF({IS_REJECTED}, coalesce({RAW_COLUMN}, {to_json_text(RECORD.variant)}), NULL)"
)

# Extracts the records from a response as an ``array<variant>``, or null if the response has an unexpected structure.
Envelope = Callable[[JsonPath], str]


def bare_array(response: JsonPath) -> str:
    """Extract the records from a response that is a top-level JSON array."""
    return response.items


def single_object(response: JsonPath) -> str:
    """Wrap a single-object response in a one-element array of records."""
    return f"IF({response.is_object}, array({response.variant}), NULL)"


def make_array_envelope(key: str) -> Envelope:
    """Return an envelope that extracts the array of records under ``key``."""
    return lambda response: response[key].items


@dataclass(frozen=True, kw_only=True, eq=False)
class PageTable(JsonTable):
    """A source table parsed from paginated API responses.

    context: required page columns, populated from the request and copied to every record.
    landed_as: the ``source_table`` value of its pages, if different from the table name.
    has_archive: whether the service lists deleted records in an ``archived`` feed.
    lookback_seconds: how far before the latest change the next request should start, to capture late-arriving changes.
    only_pages: a page filter applied at scan time, before parsing.
    """

    envelope: Envelope
    context: Sequence[str] = ()
    landed_as: str | None = None
    has_archive: bool = False
    lookback_seconds: int = 0
    only_pages: str = "true"

    @property
    def landed_feeds(self) -> list[LandedFeed]:
        return [LandedFeed(PAGES_TABLE, where=self.needs_page)]

    @property
    def owns_page(self) -> str:
        """SQL predicate matching this table's pages in any feed."""
        return f"(service = {literal(self.service)} AND source_table = {literal(self.landed_as or self.name)})"

    @property
    def reads_page(self) -> str:
        """SQL predicate matching this table's pages that pass ``only_pages`` and are in a feed its mode reads."""
        skips_archive = self.has_archive and self.mode is not Mode.CDC_WITH_DELETES
        return all_of(
            [
                self.owns_page,
                self.only_pages,
                *([f"feed != '{ARCHIVED}'"] if skips_archive else []),
            ]
        )

    @property
    def needs_page(self) -> str:
        """SQL predicate matching every page that `check` requires."""
        return self.reads_page

    @property
    def lists_deletes(self) -> str:
        """SQL predicate matching pages whose records are deletes."""
        return f"feed = '{ARCHIVED}'" if self.mode is Mode.CDC_WITH_DELETES else "false"

    def requested(self, options: Mapping[str, Any]) -> tuple[PageTable, dict[str, Any]]:
        """Push options on request context columns down to the page filter; return the table and remaining options."""
        remaining = {
            option: value
            for option, value in options.items()
            if self.scopes.get(option) not in self.context
        }
        filters = (
            scope_condition(self.scopes[name], value)
            for name, value in options.items()
            if name not in remaining
        )
        return replace(self, only_pages=all_of([self.only_pages, *filters])), remaining

    def checked(self, landing: Landing, streaming: bool = False) -> DataFrame:
        return self.check(landing.scan(PAGES_TABLE, streaming))

    def check(self, pages: DataFrame) -> DataFrame:
        """Parse and validate this table's pages, returning one row per record and one per malformed page."""
        parsed_df = parse_records(pages.filter(self.reads_page), [self])
        columns = self.columns("_record0")
        if self.mode is Mode.CDC_WITH_DELETES:
            columns[IS_DELETE] = self.lists_deletes
        return parsed_df.selectExpr(
            *alias_exprs(
                {
                    **columns,
                    LINEAGE: PAGE_LINEAGE_EXPR,
                    ERRORS_COLUMN: ERRORS_COLUMN,
                    RAW_COLUMN: RAW_TEXT_EXPR,
                }
            )
        )

    def columns(self, record: str) -> Columns:
        """Return the table's column expressions, built from a typed record and its page context."""
        return self.shape(
            {
                **get_declared_columns(record, self.schema),
                **{name: name for name in self.context},
            },
            RECORD,
        )

    def cursor_value(self, columns: Columns) -> str:
        """Return the cursor as a decimal expression; strings and columns derived by `shape` are parsed as timestamps."""
        cursor_expr = resolve_path(self.cursor, columns)
        is_derived = self.cursor.partition(".")[0] not in self.schema.names
        if is_derived or isinstance(
            get_field_type(self.schema, self.cursor), StringType
        ):
            cursor_expr = f"unix_micros({let('_text', cursor_expr, self.read_time('_text'))}) * 0.000001"
        return f"CAST({cursor_expr} AS DECIMAL(25, 6))"


@dataclass(frozen=True, kw_only=True, eq=False)
class LinkedTable(PageTable):
    """A child table fetched with one request per parent record. Its rows are only valid with a matching parent.

    Its validated rows include the parent rows, projected to the link columns, so a destination is
    self-contained and can join children to parents that land in other runs.
    """

    parent: PageTable
    link: ParentLink

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.mode.is_change_feed:
            raise ValueError(
                f"{self.full_name} is fetched per parent and cannot be read in mode {self.mode}"
            )

    @property
    def needs_page(self) -> str:
        return any_of([self.reads_page, self.parent.reads_page])

    def requested(
        self, options: Mapping[str, Any]
    ) -> tuple[LinkedTable, dict[str, Any]]:
        table, remaining = super().requested(options)
        return (
            replace(table, parent=replace(self.parent, only_pages=table.only_pages)),
            remaining,
        )

    def check(self, pages: DataFrame) -> DataFrame:
        children = super().check(pages).selectExpr("*", f"false AS {IS_PARENT}")
        parents = self.parent.check(pages).selectExpr("*", f"true AS {IS_PARENT}")
        return children.unionByName(parents, allowMissingColumns=True)

    def read(self, landing: Landing, streaming: bool = False) -> DataFrame:
        """Join child records to their parents. A stream only sees parents that had landed when it started."""
        parents = self.link.parents(
            self.parent.read(landing).selectExpr("*", f"true AS {IS_PARENT}")
        )
        return self.link.attach(
            self.children(landing, streaming), disable_broadcast(parents)
        )

    def children(self, landing: Landing, streaming: bool = False) -> DataFrame:
        """Return the valid child records, including those without a matching parent."""
        return valid_rows(super().check(landing.scan(PAGES_TABLE, streaming)))

    def assemble(self, records: DataFrame) -> DataFrame:
        return self.link.attach(self.link.children(records), self.link.parents(records))

    def affected(self, records: DataFrame, new_records: DataFrame) -> DataFrame:
        return self.assemble(self.link.sharing_keys(records, new_records))


def page_records_expr(tables: Sequence[PageTable]) -> str:
    """Return an expression extracting the records from a page's ``body``.

    The result is null if the body is invalid JSON, doesn't match its envelope or belongs to none of ``tables``.
    """

    def extract_records(response: JsonPath) -> str:
        filters_by_envelope: dict[str, list[str]] = {}
        for table in tables:
            filters_by_envelope.setdefault(table.envelope(response), []).append(
                table.owns_page
            )
        return f"CAST({case_when({any_of(filters): expr for expr, filters in filters_by_envelope.items()})} AS ARRAY<VARIANT>)"

    return parse_json("body", extract_records)


def explode_pages(pages: DataFrame, tables: Sequence[PageTable]) -> DataFrame:
    """Explode pages into one row per record, replacing ``body`` with a 1-based ``position`` and the parsed `RECORD`.

    A malformed page produces a single row with a null position and its body in ``_raw``.
    """
    malformed_row = struct_of(
        {
            "position": "int(NULL)",
            RECORD.root: "CAST(NULL AS VARIANT)",
            RAW_COLUMN: "body",
        }
    )
    record_row = struct_of(
        {"position": "_index + 1", RECORD.root: "_element", RAW_COLUMN: "string(NULL)"}
    )
    rows_expr = f"coalesce(transform({page_records_expr(tables)}, (_element, _index) -> {record_row}), array({malformed_row}))"
    return pages.selectExpr("* EXCEPT (body)", f"inline({rows_expr})")


def parse_records(pages: DataFrame, tables: Sequence[PageTable]) -> DataFrame:
    """Run `explode_pages`, then add each record's validation errors and typed struct (``_record<i>`` for table i)."""
    parse_exprs = {
        str(index): f"IF({t.owns_page}, {read_record(RECORD, t.schema)}, NULL)"
        for index, t in enumerate(tables)
    }
    error_cases = {
        is_too_large(RAW_COLUMN): collect_errors([TOO_LARGE]),
        MALFORMED_PAGE.condition: collect_errors([MALFORMED_PAGE]),
    }
    for index, table in enumerate(tables):
        error_cases[table.owns_page] = (
            f"flatten(array(_read.`{index}`.faults, {collect_errors(missing(table.context))}))"
        )
    record_columns = {
        f"_record{index}": f"_read.`{index}`.record" for index in parse_exprs
    }
    result_struct = struct_of({**record_columns, ERRORS_COLUMN: case_when(error_cases)})
    return explode_pages(pages, tables).selectExpr(
        "*", f"inline(array({let('_read', struct_of(parse_exprs), result_struct)}))"
    )


# Maps one table's columns to the common columns shared by several tables.
Projection = Callable[[PageTable, Columns], Columns]


def read_change_feeds(
    landing: Landing, tables: Sequence[PageTable], projection: Projection
) -> DataFrame:
    """Read the valid records of several change-feed tables in a single scan of the pages.

    The result has ``service``, ``source_table``, the columns required by `get_current_records`, and those returned
    by ``projection``. Projected columns must have the same type across tables and are null where a table omits them.
    """
    pages = landing.read(PAGES_TABLE).filter(
        any_of(table.reads_page for table in tables)
    )
    cases_by_column: dict[str, dict[str, str]] = {}
    for index, table in enumerate(tables):
        columns = table.columns(f"_record{index}")
        for name, expr in {
            **projection(table, columns),
            **_normalize_cdc_columns(table, columns),
        }.items():
            cases_by_column.setdefault(name, {})[table.owns_page] = expr
    common_exprs = alias_exprs(
        {name: case_when(cases) for name, cases in cases_by_column.items()}
    )
    parsed_df = parse_records(landing.spread(PAGES_TABLE, pages), tables)
    return parsed_df.filter(IS_VALID).selectExpr(
        "service", "source_table", *common_exprs, f"{PAGE_LINEAGE_EXPR} AS {LINEAGE}"
    )


def get_current_records(records: DataFrame) -> DataFrame:
    """Return the current rows of every table in the output of `read_change_feeds`, using a single shuffle."""
    return latest_state(
        records, ChangeRules(["service", "source_table", "_key"], SEQUENCE, [LINEAGE])
    )


def _normalize_cdc_columns(table: PageTable, columns: Columns) -> Columns:
    """Return the key, sequence and delete flag expressions, cast to types common to all tables."""
    return {
        "_key": array_of(f"string({resolve_path(key, columns)})" for key in table.keys),
        SEQUENCE: table.cursor_value(columns),
        IS_DELETE: table.lists_deletes,
    }
