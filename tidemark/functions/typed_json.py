"""Convert parsed JSON to a declared Spark type of any depth, and report values that fail to parse.

Every field access on a variant decodes all keys of the object, so each record first gets a single
*shallow cast* (its ``outline``): the declared structs with string leaves. Typed values and validation
errors are both derived from it. Unparseable values become null, so a parse error is a typed null
whose shallow cast has a value.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from tidemark.functions.faults import ROOT_PATH, ValidationCheck, collect_errors
from tidemark.functions.json_text import JsonPath
from tidemark.functions.spellings import RawValue, parse_scalar
from tidemark.functions.sql import any_of, let, quoted, struct_of

# Field metadata entry that holds the source JSON key when it differs from the column name.
JSON_KEY = "json_key"
# In DDL, the JSON key is given in a column comment with this prefix.
KEY_COMMENT_PREFIX = "key: "

_ALWAYS_PARSEABLE_TYPES = (StringType, BooleanType, VariantType)
_SHALLOW_TYPES = {
    ArrayType: "array<variant>",
    MapType: "map<string,variant>",
    VariantType: "variant",
}
_COMPLEX_TYPES = (StructType, *_SHALLOW_TYPES)


def json_key(field: StructField) -> str:
    """Return the source JSON key of a schema field."""
    if (comment := field.metadata.get("comment", "")).startswith(KEY_COMMENT_PREFIX):
        return comment.removeprefix(KEY_COMMENT_PREFIX)
    return field.metadata.get(JSON_KEY, field.name)


def read_json(source: JsonPath, data_type: DataType) -> str:
    """Read ``source`` as ``data_type``, dropping undeclared fields and setting missing ones to null."""
    return _with_shallow_cast(source, data_type, 0, lambda node: _read(node, data_type))


def read_record(source: JsonPath, schema: StructType) -> str:
    """Build a struct of the typed ``record`` and its validation errors, ``faults``.

    A record that is not JSON, or not a non-empty object, gets only that error. Otherwise a top-level
    field is ``missing`` if it is required and null, and ``unreadable`` if any part of it fails to parse.
    """

    def read_and_validate(root: _JsonNode) -> str:
        result = struct_of(
            {"record": "_typed", "faults": _record_errors(root, "_typed", schema)}
        )
        return let("_typed", _read(root, schema), result)

    return _with_shallow_cast(source, schema, 0, read_and_validate)


def elements(source: JsonPath, data_type: ArrayType, items: str | None = None) -> str:
    """Return a declared array's elements. A non-array value is wrapped in one, unless ``containsNull`` is false."""
    items = items or source.items
    if not data_type.containsNull:
        return items
    return (
        f"coalesce({items}, IF({source.text} IS NULL, NULL, array({source.variant})))"
    )


class _JsonNode(NamedTuple):
    """A path in a record and its shallow cast (``outline``). ``depth`` keeps nested lambda variable names unique."""

    source: JsonPath
    outline: str
    depth: int

    def field(self, field: StructField) -> _JsonNode:
        path = self.source[json_key(field)]
        if json_key(field) != field.name:
            return _JsonNode(path, path.cast(_shallow_type(field.dataType)), self.depth)
        return _JsonNode(path, f"{self.outline}.{quoted(field.name)}", self.depth)

    def is_present(self, data_type: DataType) -> str:
        """Check for a non-null value. Complex types use the source, as their shallow cast is null on a type mismatch."""
        return f"{self.source.text if isinstance(data_type, _COMPLEX_TYPES) else self.outline} IS NOT NULL"


def _shallow_type(data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        fields = (field for field in data_type if json_key(field) == field.name)
        return f"struct<{','.join(f'{quoted(field.name)}:{_shallow_type(field.dataType)}' for field in fields)}>"
    return _SHALLOW_TYPES.get(type(data_type), "string")


def _with_shallow_cast(
    source: JsonPath, data_type: DataType, depth: int, body: Callable[[_JsonNode], str]
) -> str:
    name = f"_outline{depth}"
    return let(
        name,
        source.cast(_shallow_type(data_type)),
        body(_JsonNode(source, name, depth + 1)),
    )


def _read(node: _JsonNode, data_type: DataType) -> str:
    if isinstance(data_type, VariantType):
        return node.outline
    if isinstance(data_type, ArrayType):
        return _read_elements(
            elements(node.source, data_type, node.outline),
            data_type.elementType,
            node.depth,
        )
    if isinstance(data_type, MapType):
        return _read_map(node, data_type)
    if isinstance(data_type, StructType):
        fields = {
            field.name: _read(node.field(field), field.dataType) for field in data_type
        }
        return f"IF({node.outline} IS NULL, NULL, {struct_of(fields)})"
    return parse_scalar(RawValue(node.outline, node.source), data_type)


def _read_element(item: str, data_type: DataType, depth: int) -> str:
    return _with_shallow_cast(
        JsonPath(item), data_type, depth, lambda node: _read(node, data_type)
    )


def _read_elements(variants: str, data_type: DataType, depth: int) -> str:
    item = f"_item{depth}"
    return f"transform({variants}, {item} -> {_read_element(item, data_type, depth)})"


def _read_map(node: _JsonNode, data_type: MapType) -> str:
    key = f"_key{node.depth}"
    item = f"_item{node.depth}"
    keys = f"_keys{node.depth}"
    value = _read_element(item, data_type.valueType, node.depth)
    entries = f"transform_values({node.outline}, ({key}, {item}) -> {value})"
    if isinstance(data_type.keyType, StringType):
        return entries
    typed_keys = _read_elements(
        f"CAST(map_keys({node.outline}) AS ARRAY<VARIANT>)",
        data_type.keyType,
        node.depth,
    )
    all_distinct = f"size(array_distinct(array_compact({keys}))) = size({keys})"
    return let(
        keys,
        typed_keys,
        f"IF({all_distinct}, map_from_arrays({keys}, map_values({entries})), NULL)",
    )


def _record_errors(root: _JsonNode, typed: str, schema: StructType) -> str:
    checks = []
    for field in schema:
        node = root.field(field)
        value = f"{typed}.{quoted(field.name)}"
        if not field.nullable:
            checks.append(
                ValidationCheck(
                    field.name,
                    "missing",
                    f"{value} IS NULL AND NOT {node.is_present(field.dataType)}",
                )
            )
        if conditions := _parse_failure_conditions(node, value, field.dataType):
            checks.append(ValidationCheck(field.name, "unreadable", any_of(conditions)))
    return f"""CASE
        WHEN {typed} IS NULL AND {root.source.variant} IS NULL THEN {collect_errors([ValidationCheck(ROOT_PATH, "not_json")])}
        WHEN {typed} IS NULL OR {_is_empty_object(root.source, typed, schema)}
            THEN {collect_errors([ValidationCheck(ROOT_PATH, "not_object")])}
        ELSE {collect_errors(checks)} END"""


def _is_empty_object(source: JsonPath, typed: str, schema: StructType) -> str:
    """Check for an empty object. Serializing is expensive, so a non-null leading field short-circuits the check."""
    null_checks = [f"{typed}.{quoted(name)} IS NULL" for name in schema.names[:2]]
    return " AND ".join(
        [f"{typed} IS NOT NULL", *null_checks, f"{source.text} = '{{}}'"]
    )


def _parse_failure_conditions(
    node: _JsonNode, typed: str, data_type: DataType
) -> list[str]:
    """Return conditions that each indicate part of the source value failed to parse into ``typed``."""
    if isinstance(data_type, _ALWAYS_PARSEABLE_TYPES):
        return []
    conditions = [f"{typed} IS NULL AND {node.is_present(data_type)}"]
    if isinstance(data_type, ArrayType):
        items = elements(node.source, data_type, node.outline)
        element_conditions = _element_failure_conditions(
            items, typed, data_type.elementType, node.depth
        )
        return (
            element_conditions
            if data_type.containsNull
            else conditions + element_conditions
        )
    if isinstance(data_type, MapType):
        values = f"map_values({node.outline})"
        return conditions + _element_failure_conditions(
            values, f"map_values({typed})", data_type.valueType, node.depth
        )
    if isinstance(data_type, StructType):
        conditions.append(_is_empty_object(node.source, typed, data_type))
        for field in data_type:
            value = f"{typed}.{quoted(field.name)}"
            conditions += _parse_failure_conditions(
                node.field(field), value, field.dataType
            )
            if not field.nullable:
                conditions.append(f"{typed} IS NOT NULL AND {value} IS NULL")
    return conditions


def _element_failure_conditions(
    variants: str, typed: str, data_type: DataType, depth: int
) -> list[str]:
    """Return parse failure conditions for the elements of an array.

    An element's shallow cast is not bound with `let`: it is only needed, and recomputed, where the typed value is null.
    """
    item = JsonPath(f"_item{depth}")
    value = f"_value{depth}"
    conditions = _parse_failure_conditions(
        _JsonNode(item, item.cast(_shallow_type(data_type)), depth + 1),
        value,
        data_type,
    )
    if not conditions:
        return []
    return [
        f"array_contains(zip_with({variants}, {typed}, ({item.root}, {value}) -> {any_of(conditions)}), true)"
    ]
