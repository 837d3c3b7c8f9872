"""Flatten and normalize irregular source payloads into regular columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql.types import StringType

from tidemark.functions.json_text import JsonPath
from tidemark.functions.sql import all_of, field_path, let, literal, is_in, struct_of
from tidemark.functions.typed_json import read_json


def resolve_path(path: str, columns: Mapping[str, str]) -> str:
    """Resolve a dotted path against ``columns``, which maps names to expressions."""
    column, _, nested_path = path.partition(".")
    return (
        f"({columns[column]}).{field_path(nested_path)}"
        if nested_path
        else columns[column]
    )


def flatten_paths(paths: Iterable[str], columns: Mapping[str, str]) -> dict[str, str]:
    """Flatten nested fields into prefixed columns: ``a.b`` becomes ``a_b``, which is null if ``a`` is null."""
    return {path.replace(".", "_"): resolve_path(path, columns) for path in paths}


def non_standard_properties(properties: str, standard_names: Iterable[str]) -> str:
    """Filter a map to the entries whose keys are not in ``standard_names`` (case-sensitive)."""
    return f"map_filter({properties}, (_name, _value) -> NOT {is_in('_name', standard_names)})"


def split_properties(standard: Mapping[str, str], properties: JsonPath) -> str:
    """Build a struct of the typed standard properties, with all others under ``custom_properties``.

    ``custom_properties`` is a map of strings that preserves null values and is empty rather than null.
    """
    as_string = read_json(JsonPath("_property"), StringType())
    custom = f"transform_values({non_standard_properties(properties.fields, standard)}, (_name, _property) -> {as_string})"
    return struct_of({**standard, "custom_properties": f"coalesce({custom}, map())"})


def association_ids(relation: JsonPath) -> str:
    """Extract a relation's ids, in order, from ``{"results": [...]}`` or a plain list. The array is never null.

    An object yields its ``id``, or the empty string if that key is missing; any other value is used as the id.
    """
    item = JsonPath("_link")
    ids = f"""transform(
        coalesce({relation["results"].items}, {relation.items}, array()),
        _link -> IF({item.is_object}, coalesce({item["id"].variant}, CAST('' AS VARIANT)), _link))"""
    return f"transform({ids}, _id -> {read_json(JsonPath('_id'), StringType())})"


def filter_children(
    parent: JsonPath,
    key: str,
    filters: Mapping[str, str],
    inherited_keys: Sequence[str],
) -> str:
    """Return the objects in the parent's ``key`` array that match ``filters``, as an array of variants.

    Any of ``inherited_keys`` missing from a child is copied from the parent. The child's own value takes
    precedence, even if it is null.
    """
    child = JsonPath("_child")
    predicate = all_of(
        [
            child.is_object,
            *(
                f"{child[name].text} = {literal(value)}"
                for name, value in filters.items()
            ),
        ]
    )
    matching = f"filter(coalesce({parent[key].items}, array()), _child -> {predicate})"
    return f"transform({matching}, _child -> {_with_inherited_fields(child, parent, inherited_keys)})"


def _with_inherited_fields(
    child: JsonPath, parent: JsonPath, keys: Iterable[str]
) -> str:
    inherited = struct_of({key: parent[key].variant for key in keys})
    missing_fields = f"""map_filter(
        {JsonPath(f"to_variant_object({inherited})").fields},
        (_name, _value) -> NOT map_contains_key(_own, _name))"""
    return let(
        "_own", child.fields, f"to_variant_object(map_concat({missing_fields}, _own))"
    )


def normalize_pairs(pairs: str) -> str:
    """Normalize name/value pairs so that equal sets produce equal arrays.

    Drops pairs with a null or empty name or value, deduplicates by name keeping the last pair, and
    sorts by name in code point order. Null input yields an empty array.
    """
    non_empty = f"filter(coalesce({pairs}, array()), _pair -> _pair.name != '' AND _pair.value != '')"
    is_last = (
        "NOT array_contains(slice(_pairs.name, _index + 2, size(_pairs)), _pair.name)"
    )
    return let(
        "_pairs", non_empty, f"sort_array(filter(_pairs, (_pair, _index) -> {is_last}))"
    )


def pairs_to_map(pairs: str) -> str:
    """Return the result of `normalize_pairs` as a map."""
    return f"map_from_entries({normalize_pairs(pairs)})"
