"""Helpers for nested types: path lookup, value comparison and schema evolution."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StructField,
    StructType,
    VariantType,
)

from tidemark.functions.sql import quoted, tuple_of

# JSON options that preserve microsecond precision and are independent of the session time zone.
JSON_TIME_OPTIONS = (
    "map('timestampFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS', "
    "'timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS', 'timeZone', 'UTC')"
)


def to_canonical_json(value: str) -> str:
    """Serialize a struct to JSON that is identical across sessions."""
    return f"to_json({value}, {JSON_TIME_OPTIONS})"


def get_field_type(schema: StructType, path: str) -> DataType:
    """Return the type of a column or dotted path. Names are case-sensitive; unknown ones raise ``ValueError``."""
    data_type: DataType = schema
    for name in path.split("."):
        if isinstance(data_type, MapType):
            data_type = data_type.valueType
        elif isinstance(data_type, StructType) and name in data_type.names:
            data_type = data_type[name].dataType
        else:
            raise ValueError(f"the schema has no field {path!r}")
    return data_type


def to_comparable(value: str, data_type: DataType, depth: int = 0) -> str:
    """Convert ``value`` to a form that Spark can sort, hash and test for equality.

    Maps, at any depth, become arrays of entries sorted by key, and variants become JSON strings.
    """
    item = f"_part{depth}"
    if _is_comparable(data_type):
        return value
    if isinstance(data_type, StructType):
        fields = (
            to_comparable(f"{value}.{quoted(field.name)}", field.dataType, depth)
            for field in data_type
        )
        return f"IF({value} IS NULL, NULL, {tuple_of(fields)})"
    if isinstance(data_type, ArrayType):
        return f"transform({value}, {item} -> {to_comparable(item, data_type.elementType, depth + 1)})"
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return f"sort_array({to_comparable(f'map_entries({value})', ArrayType(entry_type), depth)})"
    return f"to_json({value})"


def comparable_row(
    schema: StructType, exclude: Collection[str] = (), prefix: str = ""
) -> str:
    """Build one comparable struct from all columns, omitting the columns or dotted paths in ``exclude``."""
    return tuple_of(comparable_columns(schema, exclude, prefix) or ["true"])


def comparable_columns(
    schema: StructType, exclude: Collection[str] = (), prefix: str = ""
) -> list[str]:
    """Return the fields of `comparable_row` as separate expressions."""
    values = []
    for field in schema:
        if field.name in exclude:
            continue
        value = prefix + quoted(field.name)
        nested_exclude = [
            path.removeprefix(f"{field.name}.")
            for path in exclude
            if path.startswith(f"{field.name}.")
        ]
        if nested_exclude and isinstance(field.dataType, StructType):
            values.append(
                f"IF({value} IS NULL, NULL, {comparable_row(field.dataType, nested_exclude, f'{value}.')})"
            )
        else:
            values.append(to_comparable(value, field.dataType))
    return values


def widened(stored: DataType, incoming: DataType, path: str = "") -> DataType:
    """Merge two types, with stored fields first and new ones appended. A type change raises ``ValueError``."""
    if isinstance(stored, StructType) and isinstance(incoming, StructType):
        types = {field.name: field.dataType for field in stored}
        for field in incoming:
            existing_type = types.get(field.name, field.dataType)
            types[field.name] = widened(
                existing_type, field.dataType, f"{path}.{field.name}"
            )
        return StructType(
            [StructField(name, data_type) for name, data_type in types.items()]
        )
    if isinstance(stored, ArrayType) and isinstance(incoming, ArrayType):
        return ArrayType(widened(stored.elementType, incoming.elementType, path))
    if isinstance(stored, MapType) and isinstance(incoming, MapType):
        key_type = widened(stored.keyType, incoming.keyType, path)
        return MapType(key_type, widened(stored.valueType, incoming.valueType, path))
    if stored != incoming:
        change = f"from {stored.simpleString()} to {incoming.simpleString()}"
        raise ValueError(
            f"{path.lstrip('.')} changed {change}; the table needs a full refresh"
        )
    return stored


def merge_fields(declared: DataType, extra: DataType, path: str = "") -> DataType:
    """Add extra fields to a declared type at any depth. Existing fields keep their position and constraints."""
    if isinstance(declared, StructType) and isinstance(extra, StructType):
        fields = {field.name: field for field in declared}
        for field in extra:
            existing = fields.get(field.name, field)
            merged = merge_fields(
                existing.dataType, field.dataType, f"{path}.{field.name}"
            )
            fields[field.name] = StructField(
                field.name, merged, existing.nullable, existing.metadata
            )
        return StructType(list(fields.values()))
    if isinstance(declared, ArrayType) and isinstance(extra, ArrayType):
        return ArrayType(
            merge_fields(declared.elementType, extra.elementType, path),
            declared.containsNull,
        )
    if declared != extra:
        raise ValueError(
            f"{path.lstrip('.')} is already declared as {declared.simpleString()}"
        )
    return declared


def _is_comparable(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_is_comparable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _is_comparable(data_type.elementType)
    return not isinstance(data_type, (MapType, VariantType))
