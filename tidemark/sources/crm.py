"""Tables for the CRM service: one per object type, with property types from the account's property catalog."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tidemark.functions.json_text import JsonPath
from tidemark.functions.reshape import association_ids
from tidemark.functions.sql import array_of, case_when, literal
from tidemark.functions.typed_json import JSON_KEY
from tidemark.operators.conform import Columns, as_schema
from tidemark.sources.pages import ARCHIVED, PageTable, make_array_envelope
from tidemark.sources.table import Mode

PROPERTY_CATALOG = "crm_properties"

_ALL_ASSOCIATION_TYPES = ("contacts", "companies", "deals", "tickets")

# Association types for each standard object type. All other object types are custom.
ASSOCIATIONS = {
    "contacts": ("companies",),
    "companies": ("contacts",),
    "deals": ("contacts", "companies", "tickets"),
    "tickets": ("contacts", "companies", "deals"),
    "calls": _ALL_ASSOCIATION_TYPES,
    "emails": _ALL_ASSOCIATION_TYPES,
    "meetings": _ALL_ASSOCIATION_TYPES,
    "tasks": _ALL_ASSOCIATION_TYPES,
    "notes": _ALL_ASSOCIATION_TYPES,
}

# Object types whose archived feed is reliable enough to use as a source of deletes.
DELETABLE_OBJECT_TYPES = (
    "contacts",
    "companies",
    "deals",
    "tickets",
    "emails",
    "tasks",
    "notes",
)

# Spark types by lowercase catalog type. Any other catalog type is read as a string.
PROPERTY_TYPES = {"bool": BooleanType(), "number": LongType()}

# The catalog is collected to build table schemas, so it must be small. This limit fails fast on the wrong input.
MAX_CATALOG_ROWS = 100_000

_COMMON_FIELDS = """
    id STRING NOT NULL, createdAt STRING, updatedAt STRING, archived BOOLEAN, archivedAt STRING, associations VARIANT"""


def build_crm_tables(
    catalog_df: DataFrame, property_types: Mapping[str, DataType] = PROPERTY_TYPES
) -> dict[str, PageTable]:
    """Build one table per ``object_type`` from the catalog's ``property_name`` and ``property_type`` columns.

    Numbers are truncated to integers by default; map ``number`` to a decimal type to keep the fractional part.
    """
    rows = catalog_df.select("object_type", "property_name", "property_type").take(
        MAX_CATALOG_ROWS + 1
    )
    if len(rows) > MAX_CATALOG_ROWS:
        raise ValueError(f"the property catalog has more than {MAX_CATALOG_ROWS} rows")
    properties_by_object_type: dict[str, dict[str, DataType]] = {}
    for object_type, name, catalog_type in sorted(rows):
        properties_by_object_type.setdefault(object_type, {})[name] = (
            property_types.get(catalog_type.lower(), StringType())
        )
    return {
        object_type: _table(object_type, properties)
        for object_type, properties in properties_by_object_type.items()
    }


def explode_associations(records_df: DataFrame) -> DataFrame:
    """Explode each record into one row per association type of its ``source_table``.

    Adds ``kind`` and ``associated_ids``. ``records_df`` must have the raw ``associations`` object as a
    variant column. Custom object types produce no rows.
    """
    types_expr = case_when(
        {
            f"source_table = '{name}'": array_of(map(literal, assoc_types))
            for name, assoc_types in ASSOCIATIONS.items()
        }
    )
    ids_expr = case_when(
        {
            f"kind = '{assoc_type}'": association_ids(
                JsonPath("associations")[assoc_type]
            )
            for assoc_type in _ALL_ASSOCIATION_TYPES
        }
    )
    return records_df.selectExpr("*", f"explode({types_expr}) AS kind").selectExpr(
        "* EXCEPT (associations)", f"{ids_expr} AS associated_ids"
    )


def _table(object_type: str, properties: Mapping[str, DataType]) -> PageTable:
    assoc_types = ASSOCIATIONS.get(object_type, ())

    def project_columns(columns: Columns, _: JsonPath) -> Columns:
        archived_at = f"IF(feed = '{ARCHIVED}' AND {columns['archivedAt']} != '', {columns['archivedAt']}, NULL)"
        return {
            **{name: expr for name, expr in columns.items() if name != "associations"},
            # A delete takes effect when the record is archived, not when it was last edited.
            "updatedAt": f"coalesce({archived_at}, {columns['updatedAt']})",
            **{
                assoc_type: association_ids(
                    JsonPath(columns["associations"])[assoc_type]
                )
                for assoc_type in assoc_types
            },
        }

    return PageTable(
        service="crm",
        name=object_type,
        mode=(
            Mode.CDC_WITH_DELETES if object_type in DELETABLE_OBJECT_TYPES else Mode.CDC
        ),
        cursor="updatedAt",
        envelope=make_array_envelope("results"),
        has_archive=True,
        fields=StructType(
            [
                *as_schema(_COMMON_FIELDS),
                StructField("properties", _build_property_schema(properties)),
            ]
        ),
        shape=project_columns,
        # Incremental reads omit associations, so exclude them from change detection.
        uncompared=[*assoc_types, "archivedAt"],
    )


def _build_property_schema(properties: Mapping[str, DataType]) -> StructType:
    """Build the properties struct, suffixing names that differ only in case because Spark is case-insensitive."""
    fields: dict[str, StructField] = {}
    for key, data_type in properties.items():
        name = key
        while name.lower() in fields:
            name += "_"
        fields[name.lower()] = StructField(name, data_type, metadata={JSON_KEY: key})
    return StructType(list(fields.values()))
