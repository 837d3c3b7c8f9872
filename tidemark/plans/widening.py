"""Sync tables with automatic schema evolution, capturing every field the source service returns.

Undeclared keys and their JSON types are profiled incrementally as pages land. The profile is converted to a regular
specification with ``extra_fields``, whose inferred types fit every observed value, so no record becomes invalid.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Collection, Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set
from pyspark.sql.types import ArrayType, DataType, StructType

from tidemark.functions.sql import any_of, literal, quoted, struct_of
from tidemark.functions.typed_json import KEY_COMMENT_PREFIX, json_key
from tidemark.operators.changes import INTERVAL, IS_DELETE
from tidemark.operators.conform import as_schema
from tidemark.plans.spec import entries_from_spec
from tidemark.plans.sync import open_destination, sync_tables
from tidemark.sinks.destination import Destination
from tidemark.sources.catalog import SourceCatalog
from tidemark.sources.drift import find_undeclared_json_types
from tidemark.sources.landing import LandedFeed, Landing
from tidemark.sources.pages import PAGES_TABLE, PageTable
from tidemark.streaming.row_ranges import apply_landed_batches

# Each extra field becomes a column, so cap their number to fail fast on objects that use data values as keys.
MAX_EXTRA_FIELDS = 10_000

# The JSON types that each column type can store losslessly, narrowest first. STRING is the fallback for any type.
_JSON_KINDS_BY_TYPE = {
    "BOOLEAN": {"bool"},
    "BIGINT": {"integer"},
    "DOUBLE": {"integer", "number"},
}
_VALUE_COLUMNS = {
    "boolean": "bool_value",
    "bigint": "long_value",
    "double": "double_value",
    "string": "string_value",
}
_VALUE_FIELDS_DDL = ", ".join(
    f"{column}: {data_type}" for data_type, column in _VALUE_COLUMNS.items()
)
_EMPTY_VALUES_EXPR = (
    f"CAST(array() AS ARRAY<STRUCT<path: STRING, {_VALUE_FIELDS_DDL}>>)"
)


class ExtraField(NamedTuple):
    """An undeclared JSON ``key`` in the struct at path ``parent``, with its target column name and type."""

    parent: str
    key: str
    column: str
    data_type: str


class SchemaEvolutionSync:
    """Syncs each page table, with its declared and extra fields, to a destination named ``<service>_<name>``.

    A new field only extends the schema. If later data changes a field's type or column name, the table is fully
    reloaded from the landing zone, since stored values do not preserve their original JSON representation.
    """

    def __init__(self, landing: Landing, tables: Sequence[PageTable], workspace: str):
        self._landing = landing
        self._tables = tables
        self._workspace = workspace
        table_names = sorted(table.full_name for table in tables)
        self._census = Destination(
            landing.spark, f"{workspace}/extra_fields", settings={"tables": table_names}
        )

    @property
    def specification(self) -> dict[str, Any]:
        """The specification used by the last run, in the format accepted by `sync_spec` and the CLI."""
        ddl_by_table = self._census.folder.notes["extra_fields"]
        table_specs = (
            {
                "source_table": table.full_name,
                "destination_table": f"{table.service}_{table.name}",
                "table_configuration": {"extra_fields": ddl_by_table[table.full_name]},
            }
            for table in self._tables
        )
        return {"objects": [{"table": table_spec} for table_spec in table_specs]}

    def run(self) -> list[Destination]:
        """Infer and persist the extra fields in landed data, sync, and return the destinations in table order."""
        landing = self._landing
        fields_by_table = self._discover()
        with self._census.folder.commit():
            self._census.folder.notes["extra_fields"] = {
                table.full_name: _extra_fields_to_ddl(
                    table.schema, fields_by_table[table.full_name]
                )
                for table in self._tables
            }
        entries = entries_from_spec(
            self.specification, SourceCatalog(landing, self._tables)
        )
        for entry in entries:
            destination = open_destination(landing.spark, entry, self._workspace)
            store = destination.folder
            fields = fields_by_table[entry.table.full_name]
            with store.commit():
                if not set(map(tuple, store.notes.get("extra_fields", []))) <= set(
                    fields
                ):
                    destination.reset()
                store.notes["extra_fields"] = list(map(list, fields))
        return list(sync_tables(landing, entries, self._workspace).values())

    def extra_values(self, table: PageTable) -> str:
        """Return a SQL expression that collects a stored row's non-null extra values into an array.

        Each element has a ``path`` of keys and 1-based array positions, and the value in the field for its type.
        """
        ddl = self._census.folder.notes["extra_fields"][table.full_name]
        return (
            _extract_values_expr("", as_schema(ddl), []) if ddl else _EMPTY_VALUES_EXPR
        )

    def _discover(self) -> dict[str, list[ExtraField]]:
        def profile_batch(batch: Landing) -> DataFrame:
            return find_undeclared_json_types(
                batch.spread(PAGES_TABLE, batch.read(PAGES_TABLE)), self._tables
            )

        pages_feed = LandedFeed(
            PAGES_TABLE, where=any_of(table.reads_page for table in self._tables)
        )
        apply_landed_batches(self._landing, [pages_feed], self._census, profile_batch)
        keys_df = (
            self._census.read()
            .groupBy("service", "source_table", "parent", "key")
            .agg(collect_set("kind"))
        )
        if len(rows := keys_df.take(MAX_EXTRA_FIELDS + 1)) > MAX_EXTRA_FIELDS:
            raise ValueError(
                f"more than {MAX_EXTRA_FIELDS} undeclared keys have landed; declare their objects as maps"
            )
        types_by_table = defaultdict(dict)
        for service, table_name, parent, key, json_types in rows:
            types_by_table[f"{service}.{table_name}"][parent, key] = (
                _infer_narrowest_type(set(json_types) - {"null"})
            )
        return {
            table.full_name: _build_extra_fields(table, types_by_table[table.full_name])
            for table in self._tables
        }


def _infer_narrowest_type(json_types: set[str]) -> str:
    return next(
        (
            name
            for name, supported in _JSON_KINDS_BY_TYPE.items()
            if json_types and json_types <= supported
        ),
        "STRING",
    )


def _build_extra_fields(
    table: PageTable, inferred_types: Mapping[tuple[str, str], str]
) -> list[ExtraField]:
    """Build the extra fields, using each JSON key as its column name where possible.

    A key gets a sanitized name if it is not a simple identifier or collides under Spark's case-insensitive resolution.
    """
    all_paths = [
        *_get_declared_paths(table.schema),
        *table.columns("record"),
        IS_DELETE,
        *INTERVAL,
        *map("".join, inferred_types),
    ]
    path_counts = Counter(path.lower() for path in all_paths)
    fields = []
    for (parent, key), data_type in sorted(inferred_types.items()):
        is_safe_name = (
            re.fullmatch(r"[A-Za-z]\w*", key, re.ASCII)
            and path_counts[(parent + key).lower()] == 1
        )
        sanitized_name = "_".join(
            [
                "extra",
                *re.findall("[A-Za-z0-9]+", key),
                f"{zlib.crc32(key.encode()):08x}",
            ]
        )
        fields.append(
            ExtraField(parent, key, key if is_safe_name else sanitized_name, data_type)
        )
    return fields


def _get_declared_paths(data_type: DataType, parent: str = "") -> list[str]:
    if isinstance(data_type, ArrayType):
        return _get_declared_paths(data_type.elementType, parent)
    paths = []
    for field in data_type if isinstance(data_type, StructType) else ():
        paths += [
            parent + field.name,
            *_get_declared_paths(field.dataType, f"{parent}{json_key(field)}."),
        ]
    return paths


def _extra_fields_to_ddl(
    schema: StructType, extra_fields: Collection[ExtraField], parent: str = ""
) -> str:
    """Return DDL for a struct's extra fields, including the declared fields that contain nested extra fields."""
    field_ddls = []
    for field in schema:
        inner_type, type_template = field.dataType, "{}"
        while isinstance(inner_type, ArrayType):
            inner_type = inner_type.elementType
            type_template = f"ARRAY<{type_template}>"
        if isinstance(inner_type, StructType) and (
            nested_ddl := _extra_fields_to_ddl(
                inner_type, extra_fields, f"{parent}{json_key(field)}."
            )
        ):
            field_ddls.append(
                f"{quoted(field.name)} {type_template.format(f'STRUCT<{nested_ddl}>')}"
            )
    for field in (field for field in extra_fields if field.parent == parent):
        comment_clause = (
            f" COMMENT {literal(KEY_COMMENT_PREFIX + field.key)}"
            if field.column != field.key
            else ""
        )
        field_ddls.append(f"{quoted(field.column)} {field.data_type}{comment_clause}")
    return ", ".join(field_ddls)


def _extract_values_expr(value_expr: str, data_type: DataType, path: list[str]) -> str:
    if isinstance(data_type, StructType):
        prefix = f"{value_expr}." if value_expr else ""
        field_exprs = (
            _extract_values_expr(
                prefix + quoted(f.name), f.dataType, [*path, literal(json_key(f))]
            )
            for f in data_type
        )
        return f"concat({', '.join(field_exprs)})"
    if isinstance(data_type, ArrayType):
        item = f"_item{len(path)}"
        index = f"_index{len(path)}"
        element_expr = _extract_values_expr(
            item, data_type.elementType, [*path, f"string({index} + 1)"]
        )
        return f"coalesce(flatten(transform({value_expr}, ({item}, {index}) -> {element_expr})), {_EMPTY_VALUES_EXPR})"
    type_name = data_type.simpleString()
    columns = {
        column: value_expr if name == type_name else f"CAST(NULL AS {name})"
        for name, column in _VALUE_COLUMNS.items()
    }
    struct_expr = struct_of({"path": f"concat_ws('.', {', '.join(path)})", **columns})
    return f"IF({value_expr} IS NULL, {_EMPTY_VALUES_EXPR}, array({struct_expr}))"
