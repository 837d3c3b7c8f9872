"""What services deliver beyond the declared schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType, DataType, StructType

from tidemark.functions.faults import IS_VALID
from tidemark.functions.json_text import NUMBER_MARKER, JsonPath, json_type_of
from tidemark.functions.sql import (
    any_of,
    array_of,
    case_when,
    let,
    literal,
    is_in,
    struct_of,
)
from tidemark.functions.typed_json import elements, json_key
from tidemark.operators.conform import RECORD
from tidemark.sources.pages import PageTable, parse_records, explode_pages

# The narrowest type that reads every value of a field, by the JSON types seen in it. STRING reads anything.
_TYPE_FOR_KINDS = {
    "bool": "BOOLEAN",
    "integer": "BIGINT",
    "number": "DOUBLE",
    "integer,number": "DOUBLE",
    "array": "ARRAY<STRING>",
    "object": "MAP<STRING, STRING>",
}


def find_dropped_fields(pages: DataFrame, tables: Sequence[PageTable]) -> DataFrame:
    """One row per record and undeclared ``field`` in it: a top-level key, or a CRM ``properties.<key>``."""
    crm = [table for table in tables if table.service == "crm"]
    catalogued = case_when(
        {table.owns_page: _keys(table.schema["properties"].dataType) for table in crm}
    )
    properties = f"array_except({RECORD['properties'].keys}, CAST({catalogued} AS ARRAY<STRING>))"
    nested = f"transform(coalesce({properties}, array()), _name -> concat('properties.', _name))"
    dropped = f"array_union(array_except({RECORD.keys}, {_declared_keys_expr(tables)}), {nested})"
    return explode_pages(pages, tables).selectExpr(
        "service", "source_table", "sync_no", f"explode({dropped}) AS field"
    )


def suggest_field_types(pages: DataFrame, tables: Sequence[PageTable]) -> DataFrame:
    """Per table and undeclared ``field``, a ``suggested_type`` under which no landed record is rejected.

    A field inside a declared struct, or inside the elements of a declared array, is named by its dotted path.
    """
    extra = _undeclared_fields_by_table_expr(tables)
    kind = _kind("value")
    by_kinds = case_when(
        {f"kinds = '{kinds}'": literal(name) for kinds, name in _TYPE_FOR_KINDS.items()}
    )
    return (
        explode_pages(pages, tables)
        .selectExpr("service", "source_table", f"inline({extra})")
        .groupBy("service", "source_table", expr("parent || key AS field"))
        .agg(
            expr(
                f"array_join(sort_array(array_remove(collect_set({kind}), 'null')), ',') AS kinds"
            )
        )
        .selectExpr(
            "* EXCEPT (kinds)", f"coalesce({by_kinds}, 'STRING') AS suggested_type"
        )
    )


def find_undeclared_json_types(
    pages: DataFrame, tables: Sequence[PageTable]
) -> DataFrame:
    """Per table, each ``kind`` of JSON value that valid records have under each undeclared ``key``.

    ``parent`` is the path of the declared struct that holds the key, with a dot after each name.
    """
    valid = parse_records(pages, tables).filter(IS_VALID)
    extra = valid.selectExpr(
        "service", "source_table", f"inline({_undeclared_fields_by_table_expr(tables)})"
    )
    from_page = any_of(
        f"{t.owns_page} AND parent = '' AND {is_in('key', t.context)}"
        for t in tables
        if t.context
    )
    return (
        extra.filter(f"NOT {from_page}")
        .selectExpr("* EXCEPT (value)", f"{_kind('value')} AS kind")
        .distinct()
    )


def _kind(value: str) -> str:
    """`json_kind`, with ``integer`` for a number written as a long and ``huge`` for one that no double holds."""
    digits = f"replace(CAST({value} AS STRING), '{NUMBER_MARKER}')"
    finer = {
        "_kind != 'number'": "_kind",
        f"schema_of_variant({value}) = 'BIGINT' OR {digits} = '-0'": "'integer'",
        f"abs(double({digits})) < double('inf')": "'number'",
        "true": "'huge'",
    }
    return let(
        "_kind", f"IF({value} IS NULL, 'null', {json_type_of(value)})", case_when(finer)
    )


def _undeclared_fields_by_table_expr(tables: Sequence[PageTable]) -> str:
    return case_when(
        {
            table.owns_page: _undeclared_fields_expr(RECORD, table.schema, "")
            for table in tables
        }
    )


def _undeclared_fields_expr(
    place: JsonPath, data_type: DataType, path: str
) -> str | None:
    """The ``parent``, ``key`` and ``value`` of all that is undeclared at or below a place; None if nothing can be."""
    if isinstance(data_type, ArrayType):
        item = f"_item{len(path)}"
        inside = _undeclared_fields_expr(JsonPath(item), data_type.elementType, path)
        return (
            inside
            and f"coalesce(flatten(transform({elements(place, data_type)}, {item} -> {inside})), array())"
        )
    if not isinstance(data_type, StructType):
        return None
    others = f"filter(map_entries({place.fields}), _entry -> NOT array_contains({_keys(data_type)}, _entry.key))"
    entry = struct_of(
        {"parent": literal(path), "key": "_entry.key", "value": "_entry.value"}
    )
    named = f"transform({others}, _entry -> {entry})"
    deeper = (
        _undeclared_fields_expr(
            place[json_key(field)], field.dataType, f"{path}{json_key(field)}."
        )
        for field in data_type
    )
    return (
        f"concat({', '.join([f'coalesce({named}, array())', *filter(None, deeper)])})"
    )


def _declared_keys_expr(tables: Sequence[PageTable]) -> str:
    return case_when({table.owns_page: _keys(table.schema) for table in tables})


def _keys(schema: StructType) -> str:
    return array_of(literal(json_key(field)) for field in schema)
