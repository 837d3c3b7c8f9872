"""Sync specification: source tables, their destinations and their load options."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from enum import StrEnum
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tidemark.functions.faults import ERRORS_COLUMN, IS_REJECTED, IS_VALID
from tidemark.functions.nested import merge_fields
from tidemark.functions.sql import all_of, literal
from tidemark.functions.times import parse_instant
from tidemark.operators.changes import IS_DELETE, OUT_OF_SCOPE, ChangeRules
from tidemark.operators.conform import as_schema, nullify_columns
from tidemark.operators.cursors import PAGE_SIZE, PAGES_PER_BATCH
from tidemark.sources.catalog import SourceCatalog
from tidemark.sources.pages import PageTable
from tidemark.sources.table import ALL_SCOPES, Mode, SourceTable, scope_condition

START_DATE = "start_date"


class ScdType(StrEnum):
    """Slowly changing dimension (SCD) type, which determines how much history a destination retains."""

    LATEST = "SCD_TYPE_1"
    HISTORY = "SCD_TYPE_2"
    APPEND_ONLY = "APPEND_ONLY"


@dataclass(frozen=True)
class TableEntry:
    """Sync configuration for one source table.

    scd_type: ``APPEND_ONLY`` overrides the table's mode and disables its delete feed. Tables in append
        mode ignore SCD Type 2.
    primary_keys, sequence_by: override the table's key and cursor.
    scope: filters the load by ``start_date`` and by the table's own `SourceTable.scopes`. Each filter
        may be a single value, a list of values, a mapping of dimensions, or ``"all"``.
    strict: fail instead of quarantining.
    max_deleted_share: for an SCD Type 1 snapshot table, fail rather than delete more than this fraction of rows.
    range_bytes: for a change feed, the size at which a key range is split; see `Scd1Table`.
    per_page, max_pages_per_batch: for a page table. If either is set, their product limits the records per
        repository in each commit. The former is clamped to between 1 and 100, and the latter to at least 1.
    merge_each_batch: for an SCD Type 2 change feed. If false, batches are merged once per run; see `Scd2Table`.
    """

    table: SourceTable
    destination_table: str | None = None
    destination_schema: str | None = None
    destination_catalog: str | None = None
    scd_type: ScdType = ScdType.LATEST
    primary_keys: Sequence[str] | None = None
    sequence_by: str | None = None
    scope: Mapping[str, Any] = field(default_factory=dict)
    strict: bool = False
    max_deleted_share: float | None = None
    range_bytes: int | None = None
    per_page: int | None = None
    max_pages_per_batch: int | None = None
    merge_each_batch: bool = True

    def __post_init__(self) -> None:
        object.__setattr__(self, "scd_type", ScdType(str(self.scd_type).upper()))
        if self.primary_keys is not None:
            object.__setattr__(self, "primary_keys", key_names(self.primary_keys))
        allowed_options = {
            *self.table.scopes,
            *([START_DATE] if self.source.cursor else []),
        }
        if unknown_options := self.scope.keys() - allowed_options:
            raise ValueError(
                f"{self.table.full_name} has no option {sorted(unknown_options)}; it takes {sorted(allowed_options)}"
            )
        if START_DATE in self.scope:
            parse_instant(self.scope[START_DATE])
        if self.max_deleted_share is not None and (
            self.source.mode is not Mode.SNAPSHOT or self.keeps_history
        ):
            raise ValueError(
                "max_deleted_share only applies to the latest state of a snapshot table"
            )
        if self.batch_records and not isinstance(self.table, PageTable):
            raise ValueError(f"{self.table.full_name} is not read in pages")
        for name in self.name_parts:
            if not isinstance(name, str) or name in ("", ".", "..") or "/" in name:
                raise ValueError(f"{name!r} cannot be part of a destination's name")

    @property
    def source(self) -> SourceTable:
        """The source table with this entry's overrides applied and scope filters pushed down where possible."""
        return self._split_scope()[0]

    @property
    def keeps_history(self) -> bool:
        return self.scd_type is ScdType.HISTORY and self.table.mode is not Mode.APPEND

    @property
    def batch_records(self) -> int | None:
        """The maximum number of records per repository in one commit, or None if unlimited.

        Snapshots are never limited, since rows missing from a partial snapshot would be treated as deletes.
        """
        if (
            self.per_page is None and self.max_pages_per_batch is None
        ) or self.source.mode is Mode.SNAPSHOT:
            return None
        per_page = (
            PAGE_SIZE
            if self.per_page is None
            else min(max(self.per_page, 1), PAGE_SIZE)
        )
        return per_page * (
            PAGES_PER_BATCH
            if self.max_pages_per_batch is None
            else max(self.max_pages_per_batch, 1)
        )

    @property
    def name_parts(self) -> list[str]:
        """The parts of the destination name, qualified only if both catalog and schema are set."""
        qualifiers = [self.destination_catalog, self.destination_schema]
        return [
            *(qualifiers if all(qualifiers) else []),
            self.destination_table or self.table.name,
        ]

    @property
    def name(self) -> str:
        return ".".join(self.name_parts)

    def prepare(self, validated_df: DataFrame) -> DataFrame:
        """Apply the scope filters to validated source rows and prepare them for the destination.

        Rows without a parseable timestamp pass the start date filter. In a change feed, an out-of-scope
        version becomes a delete: filtering it out would leave the last in-scope version in the destination,
        such as an open issue that has since been closed.
        """
        source, filters = self._split_scope()
        if START_DATE in filters:
            start_date = literal(parse_instant(filters.pop(START_DATE)))
            is_before_start = f"try_cast({source.sequence(validated_df.schema)} AS TIMESTAMP_LTZ) < {start_date}"
            validated_df = validated_df.filter(
                f"{IS_REJECTED} OR ({is_before_start}) IS NOT TRUE"
            )
        in_scope = all_of(
            scope_condition(source.scopes[option], value)
            for option, value in filters.items()
        )
        if not source.mode.is_change_feed:
            return (
                validated_df.filter(f"{IS_REJECTED} OR {in_scope}")
                if filters
                else validated_df
            )
        changes = source.sequenced(validated_df)
        return (
            tombstone_out_of_scope(changes, in_scope, source.rules)
            if filters
            else changes
        )

    def _split_scope(self) -> tuple[SourceTable, dict[str, Any]]:
        table = replace(
            self.table,
            mode=(
                Mode.APPEND if self.scd_type is ScdType.APPEND_ONLY else self.table.mode
            ),
            keys=self.primary_keys or self.table.keys,
            cursor=self.sequence_by or self.table.cursor,
        )
        return table.requested(
            {
                option: value
                for option, value in self.scope.items()
                if value != ALL_SCOPES
            }
        )


def tombstone_out_of_scope(
    changes: DataFrame, in_scope: str, rules: ChangeRules
) -> DataFrame:
    """Convert valid out-of-scope changes to tombstones, nulling all data columns except keys and ordering columns."""
    flagged_df = changes.withColumn(OUT_OF_SCOPE, expr(f"({in_scope}) IS NOT TRUE"))
    required_columns = {
        path.partition(".")[0]
        for path in (*rules.keys, rules.sequence_by, *rules.tie_breakers)
    }
    return nullify_columns(
        flagged_df,
        f"{OUT_OF_SCOPE} AND {IS_VALID}",
        keep={*required_columns, IS_DELETE, OUT_OF_SCOPE, ERRORS_COLUMN},
    )


def key_names(keys: str | Sequence[str]) -> list[str]:
    """Parse key column names from a list, a JSON array string or a single name."""
    keys = _parse_json_option(keys)
    names = [keys] if isinstance(keys, str) else keys
    if not isinstance(names, (list, tuple)) or not all(
        isinstance(name, str) for name in names
    ):
        raise ValueError(
            f"primary_keys must be a name or a list of names, not {keys!r}"
        )
    return list(names)


def _parse_json_option(value: Any) -> Any:
    """Parse a JSON array or object string, and return any other value unchanged."""
    return (
        json.loads(value)
        if isinstance(value, str) and value.lstrip().startswith(("[", "{"))
        else value
    )


def _parse_int(value: Any, default: int) -> int:
    return (
        int(value) if re.fullmatch(r"\s*[+-]?\d+\s*", str(value), re.ASCII) else default
    )


def _parse_bool(value: Any) -> bool:
    if (normalized := str(value).strip().lower()) not in ("true", "false"):
        raise ValueError(f"{value!r} is neither true nor false")
    return normalized == "true"


_DESTINATION_KEYS = ("destination_catalog", "destination_schema", "destination_table")

# Parsers for the options that map to TableEntry fields. Any of these options may be given as a string.
_OPTION_PARSERS = {
    "scd_type": str,
    "primary_keys": key_names,
    "sequence_by": str,
    "strict": _parse_bool,
    "max_deleted_share": float,
    "range_bytes": int,
    "per_page": lambda value: _parse_int(value, PAGE_SIZE),
    "max_pages_per_batch": lambda value: _parse_int(value, PAGES_PER_BATCH),
    "merge_each_batch": _parse_bool,
}


def entries_from_spec(
    spec: Mapping[str, Any], catalog: SourceCatalog
) -> list[TableEntry]:
    """Build table entries from a specification mapping, such as one loaded from JSON or YAML.

    ``objects`` lists ``{"table": {...}}`` items with a ``source_table``, optional destination names and an
    optional ``table_configuration``. A source table is ``service.name``, or just the name if
    ``connection_name`` gives the service. The configuration accepts the fields of `TableEntry`, scope
    options, ``mode``, ``lookback_seconds``, and ``extra_fields``: DDL for fields to add to the declared schema,
    including inside nested structs and arrays. Any value may be a string, with lists and mappings encoded as
    JSON. Null and empty-string values are treated as unset.
    """
    _validate_keys(
        "the specification", spec, required="objects", optional=["connection_name"]
    )
    if not spec["objects"]:
        raise ValueError("the specification lists no objects")
    entries = []
    for item in spec["objects"]:
        _validate_keys("an object", item, required="table", optional=[])
        table_spec = item["table"]
        _validate_keys(
            "a table",
            table_spec,
            required="source_table",
            optional=[*_DESTINATION_KEYS, "table_configuration"],
        )
        name = table_spec["source_table"]
        table = catalog.table(
            name if "." in name else f"{spec.get('connection_name', '')}.{name}"
        )
        table_config = table_spec.get("table_configuration") or {}
        options = {
            key: value for key, value in table_config.items() if value not in (None, "")
        }
        table = _apply_table_overrides(table, options)
        entry_options = {
            key: parse(options.pop(key))
            for key, parse in _OPTION_PARSERS.items()
            if key in options
        }
        scope = {option: _parse_json_option(value) for option, value in options.items()}
        entries.append(
            TableEntry(
                table,
                **{key: table_spec.get(key) for key in _DESTINATION_KEYS},
                **entry_options,
                scope=scope,
            )
        )
    return entries


def _apply_table_overrides(table: SourceTable, options: dict[str, Any]) -> SourceTable:
    """Pop the options that override the table definition from ``options`` and return the updated table."""
    for option, required_attr in (
        ("extra_fields", "fields"),
        ("lookback_seconds", "lookback_seconds"),
    ):
        if option in options and not hasattr(table, required_attr):
            raise ValueError(f"{table.full_name} takes no {option}")
    if "extra_fields" in options:
        table = replace(
            table,
            fields=merge_fields(table.schema, as_schema(options.pop("extra_fields"))),
        )
    if "lookback_seconds" in options:
        table = replace(table, lookback_seconds=int(options.pop("lookback_seconds")))
    return replace(table, mode=options.pop("mode", table.mode))


def _validate_keys(
    label: str, config: Any, required: str, optional: Sequence[str]
) -> None:
    if not isinstance(config, Mapping) or required not in config:
        raise ValueError(f"{label} must be a mapping with {required!r}")
    if unknown_keys := config.keys() - {required, *optional}:
        raise ValueError(f"{label} has unknown keys {sorted(unknown_keys)}")
