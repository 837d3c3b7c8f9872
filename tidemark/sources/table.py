"""Base classes for source tables, which declare a name, default mode, key, cursor and read logic."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from enum import StrEnum
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructType

from tidemark.functions.nested import get_field_type
from tidemark.functions.sql import field_path, is_in
from tidemark.functions.times import instant
from tidemark.operators.changes import (
    IS_DELETE,
    ChangeRules,
    latest_state,
    drop_deletes,
)
from tidemark.operators.conform import (
    RECORD,
    Columns,
    Shape,
    as_declared,
    as_schema,
    get_declared_columns,
    valid_rows,
)
from tidemark.operators.series import has_dimensions
from tidemark.operators.snapshots import get_latest_snapshot, list_versions
from tidemark.sources.landing import LandedFeed, Landing

# Struct column holding a row's lineage metadata. Sorting by it gives landing order.
LINEAGE = "_origin"
SYNC_NO = f"{LINEAGE}.sync_no"

# Sortable form of the cursor: string cursors are parsed as timestamps.
SEQUENCE = "_sequence"

# Scope option value that disables filtering.
ALL_SCOPES = "all"


def scope_condition(expr: str, option_value: Any) -> str:
    """Return a SQL predicate testing whether ``expr`` matches the value of a scope option."""
    if option_value == ALL_SCOPES:
        return "true"
    if isinstance(option_value, Mapping):
        return has_dimensions(expr, option_value)
    return is_in(
        f"string({expr})",
        map(
            str,
            option_value if isinstance(option_value, (list, tuple)) else [option_value],
        ),
    )


class Mode(StrEnum):
    """Ingestion mode, which determines how ingested records are combined into a table's current state."""

    CDC = "cdc"
    CDC_WITH_DELETES = "cdc_with_deletes"
    SNAPSHOT = "snapshot"
    APPEND = "append"

    @property
    def is_change_feed(self) -> bool:
        return self in (Mode.CDC, Mode.CDC_WITH_DELETES)


@dataclass(frozen=True, kw_only=True, eq=False)
class SourceTable(ABC):
    """A table provided by a service. Subclass it and implement `checked` to add a new source type.

    keys, cursor: column names or dotted paths. The cursor may also be a lineage field, such as ``fetched_at``.
    uncompared: columns excluded from change detection, which never create a new version in a history table.
    read_time: parses a string cursor as a timestamp. Unparseable values sort as oldest.
    scopes: maps each option that can filter a load to the expression it is compared to.
    """

    service: str
    name: str
    mode: Mode = Mode.CDC
    keys: Sequence[str] = ("id",)
    cursor: str | None = None
    tie_breakers: Sequence[str] = (LINEAGE,)
    uncompared: Sequence[str] = ()
    read_time: Callable[[str], str] = instant
    scopes: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        object.__setattr__(self, "mode", Mode(self.mode))
        if self.mode.is_change_feed and not self.cursor:
            raise ValueError(f"{self.full_name} needs a cursor in mode {self.mode}")

    @property
    def full_name(self) -> str:
        return f"{self.service}.{self.name}"

    @property
    def rules(self) -> ChangeRules:
        """The key, ordering and change detection rules for this table's `sequenced` rows."""
        if self.mode is Mode.SNAPSHOT:
            return ChangeRules(self.keys, SYNC_NO, self.tie_breakers, self.uncompared)
        return ChangeRules(
            self.keys, SEQUENCE, self.tie_breakers, [*self.uncompared, self.cursor]
        )

    @property
    def landed_feeds(self) -> list[LandedFeed]:
        """The landing tables to stream during a sync. If empty, the sync uses the stream returned by `checked`."""
        return []

    def requested(
        self, options: Mapping[str, Any]
    ) -> tuple[SourceTable, dict[str, Any]]:
        """Return the table with supported scope options pushed down, and the remaining options to apply to its rows."""
        return self, dict(options)

    @abstractmethod
    def checked(self, landing: Landing, streaming: bool = False) -> DataFrame:
        """Return all ingested rows with their validation results, including flagged deletes if the mode has them."""

    def read(self, landing: Landing, streaming: bool = False) -> DataFrame:
        """Read the valid, typed rows in batch or streaming mode, excluding deletes. Rows are not deduplicated."""
        return drop_deletes(valid_rows(self.checked(landing, streaming)))

    def read_deletes(self, landing: Landing, streaming: bool = False) -> DataFrame:
        """Read only the delete feed. Only the key and cursor are guaranteed to be populated."""
        if self.mode is not Mode.CDC_WITH_DELETES:
            raise ValueError(f"{self.full_name} has no delete feed")
        return (
            valid_rows(self.checked(landing, streaming))
            .filter(IS_DELETE)
            .drop(IS_DELETE)
        )

    def current(self, landing: Landing) -> DataFrame:
        """Compute the rows that a latest-state destination would hold, without writing anything."""
        records = valid_rows(self.checked(landing))
        if self.mode is Mode.APPEND:
            return self.assemble(records)
        if self.mode is Mode.SNAPSHOT:
            return latest_state(self.latest_snapshot(records), self.rules)
        return latest_state(self.sequenced(records), self.rules)

    def sequenced(self, df: DataFrame) -> DataFrame:
        """Add the `SEQUENCE` column."""
        return df.selectExpr("*", f"{self.sequence(df.schema)} AS {SEQUENCE}")

    def sequence(self, schema: StructType) -> str:
        """Return a sortable expression for the cursor. Raise if the cursor is missing from ``schema``."""
        path = self.cursor
        if (
            path not in schema.names
            and LINEAGE in schema.names
            and path in schema[LINEAGE].dataType.names
        ):
            path = f"{LINEAGE}.{path}"
        is_string = isinstance(get_field_type(schema, path), StringType)
        return self.read_time(field_path(path)) if is_string else field_path(path)

    def check_fields(self, landing: Landing) -> None:
        """Raise if the keys or cursor are missing from the table's schema. No data is read."""
        schema = self.checked(landing).schema
        for key in self.keys:
            get_field_type(schema, key)
        if self.cursor:
            self.sequence(schema)
        if self.mode is Mode.SNAPSHOT:
            get_field_type(schema, SYNC_NO)

    def assemble(self, records: DataFrame) -> DataFrame:
        """Build the output rows from valid records. A no-op except for tables that join two requests."""
        return records

    def affected(self, records: DataFrame, new_records: DataFrame) -> DataFrame:
        """Return the output rows added or possibly changed by ``new_records``, a subset of the valid ``records``."""
        return new_records

    def snapshot_versions(self, records: DataFrame) -> list[int]:
        """Return the sync numbers that represent a full snapshot of the table."""
        return list_versions(records, SYNC_NO)

    def latest_snapshot(self, records: DataFrame) -> DataFrame:
        """Return the rows of the latest full snapshot, including duplicates."""
        return get_latest_snapshot(records, SYNC_NO)

    def incomplete(self, records: DataFrame) -> DataFrame | None:
        """Return valid records that `assemble` could not complete as rejected rows, or None if not applicable."""
        return None


@dataclass(frozen=True, kw_only=True, eq=False)
class JsonTable(SourceTable):
    """A source table whose records are semi-structured JSON.

    fields: the record schema, as DDL or a StructType; ``NOT NULL`` marks required fields.
    shape: projects the declared columns to the table's output columns.
    """

    fields: StructType | str
    shape: Shape = as_declared

    @property
    def schema(self) -> StructType:
        return as_schema(self.fields)

    def columns(self, record: str) -> Columns:
        """Return the table's column expressions, built from a typed record."""
        return self.shape(get_declared_columns(record, self.schema), RECORD)

    def check_fields(self, landing: Landing) -> None:
        """Validate the keys and cursor. Query planning is expensive, so only use it for nested or lineage fields."""
        column_names = self.columns("record").keys()
        if IS_DELETE in column_names:
            raise ValueError(
                f"{IS_DELETE} marks the rows of a delete feed; rename that column of {self.full_name}"
            )
        if not {*self.keys, *filter(None, [self.cursor])} <= column_names:
            super().check_fields(landing)
