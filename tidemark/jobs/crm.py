"""Jobs for the CRM service."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from tidemark.functions.sql import array_of, literal, is_in, quoted, struct_of
from tidemark.functions.times import instant
from tidemark.functions.typed_json import json_key
from tidemark.jobs.common import sync_and_union, sync_single_table
from tidemark.operators.changes import INTERVAL, IS_DELETE
from tidemark.operators.conform import RECORD, Columns
from tidemark.operators.groups import connected_groups
from tidemark.operators.joins import lookup
from tidemark.plans.spec import ScdType, TableEntry
from tidemark.plans.sync import load, open_destination
from tidemark.runtime import materialize, new_scratch_path
from tidemark.sinks.appends import AppendTable
from tidemark.sources.crm import (
    ASSOCIATIONS,
    PROPERTY_CATALOG,
    DELETABLE_OBJECT_TYPES,
    explode_associations,
    build_crm_tables,
)
from tidemark.sources.landing import Landing
from tidemark.sources.pages import PageTable, get_current_records, read_change_feeds
from tidemark.sources.table import LINEAGE, SEQUENCE, SYNC_NO, Mode
from tidemark.streaming.feed import catch_up

_VALUE_COLUMNS = {
    LongType(): "long_value",
    BooleanType(): "bool_value",
    StringType(): "string_value",
}


def sync_crm_source(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Sync one table per object type in the catalog, applying deletes, and return the union of their rows."""

    def get_columns(table: PageTable) -> list[str]:
        non_null_flags = array_of(
            f"properties.{quoted(field.name)} IS NOT NULL"
            for field in _properties_schema(table)
        )
        return [
            "id",
            f"{SEQUENCE} AS updated_at",
            f"{LINEAGE}.page_id",
            f"size(array_remove({non_null_flags}, false)) AS filled_properties",
        ]

    landing, tables = _open(spark, data_dir)
    return sync_and_union(landing, list(tables.values()), workspace, get_columns)


def crm_contacts_sync(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Sync contacts from the live and archived feeds, with property types taken from the catalog."""
    landing, tables = _open(spark, data_dir)
    property_names = [
        "email",
        "firstname",
        "lastname",
        "lifecyclestage",
        "lead_score",
        "opted_out",
    ]
    contacts_df = sync_single_table(landing, tables["contacts"], workspace).read()
    return contacts_df.selectExpr(
        "id",
        "updatedAt AS updated_at",
        *(f"properties.{name}" for name in property_names),
        "companies",
    )


def crm_deals_history(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Sync deals as SCD Type 2. Archiving closes the current version, and a later update opens a new one."""
    landing, tables = _open(spark, data_dir)
    history_df = sync_single_table(
        landing, tables["deals"], workspace, scd_type=ScdType.HISTORY
    ).read()
    property_names = ["dealname", "dealstage", "amount", "is_closed"]
    return history_df.selectExpr(
        "id", *INTERVAL, *(f"properties.{name}" for name in property_names)
    )


def crm_custom_objects_sync(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Sync the custom object types defined only in the catalog, and unpivot them to one row per property."""

    def to_property_struct(field: StructField) -> str:
        value_exprs = {
            name: f"CAST(NULL AS {data_type.simpleString()})"
            for data_type, name in _VALUE_COLUMNS.items()
        }
        value_exprs[_VALUE_COLUMNS[field.dataType]] = f"properties.{quoted(field.name)}"
        return struct_of({"property_name": literal(json_key(field)), **value_exprs})

    landing, tables = _open(spark, data_dir)
    custom_tables = [
        table for name, table in tables.items() if name not in ASSOCIATIONS
    ]
    if not custom_tables:
        values_ddl = ", ".join(
            f"{name} {data_type.simpleString()}"
            for data_type, name in _VALUE_COLUMNS.items()
        )
        return spark.createDataFrame(
            [], f"object_type STRING, id STRING, property_name STRING, {values_ddl}"
        )
    unpivoted_df = sync_and_union(
        landing,
        custom_tables,
        workspace,
        lambda table: [
            "id",
            f"inline({array_of(map(to_property_struct, _properties_schema(table)))})",
        ],
    )
    return unpivoted_df.withColumnRenamed("source_table", "object_type")


def crm_schema_evolution(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    added_properties: Sequence[str] = ("lead_score", "opted_out"),
    added_after_sync: int = 3,
) -> DataFrame:
    """Sync contacts across a catalog change, adding the new properties without reprocessing earlier rows."""
    landing = Landing(spark, data_dir)
    workspace = workspace or new_scratch_path(spark)
    catalog_df = landing.read(PROPERTY_CATALOG).filter("object_type = 'contacts'")
    old_catalog_df = catalog_df.filter(
        f"NOT {is_in('property_name', added_properties)}"
    )
    runs = {"earlier": (old_catalog_df, "<="), "later": (catalog_df, ">")}
    for feed, (run_catalog_df, comparison) in runs.items():
        table = replace(
            build_crm_tables(run_catalog_df)["contacts"],
            only_pages=f"sync_no {comparison} {added_after_sync}",
        )
        entry = TableEntry(table, "crm_contacts_by_sync")
        target = open_destination(spark, entry, workspace, split=str(added_after_sync))
        load(landing, entry, target, feed)
    property_columns = (
        f"properties.{quoted(name)}" for name in ("email", *added_properties)
    )
    return target.read().selectExpr("id", SYNC_NO, *property_columns)


def crm_association_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one array of associated ids per live record and associated object type."""
    landing, tables = _open(spark, data_dir)
    live_tables = [
        replace(table, mode=Mode.CDC)
        for name, table in tables.items()
        if name in ASSOCIATIONS
    ]
    associations_df = explode_associations(
        read_change_feeds(landing, live_tables, _id_and_associations)
    )
    return associations_df.selectExpr(
        f"{LINEAGE}.page_id",
        f"{LINEAGE}.position",
        "kind",
        "source_table",
        "id",
        "associated_ids",
    )


def crm_archived_deletes(
    spark: SparkSession,
    data_dir: str,
    cursor: datetime = datetime(2025, 3, 11, tzinfo=UTC),
) -> DataFrame:
    """Return the deletes strictly after the delete cursor, with the next cursor for each object type."""
    landing, tables = _open(spark, data_dir)
    deletable_tables = [
        table for name, table in tables.items() if name in DELETABLE_OBJECT_TYPES
    ]
    changes_df = read_change_feeds(
        landing,
        deletable_tables,
        lambda _, row: {"id": row["id"], "archived_at": row["archivedAt"]},
    )
    deletes_df = changes_df.filter(IS_DELETE).selectExpr(
        f"{LINEAGE}.page_id",
        f"{LINEAGE}.position",
        "source_table",
        "id",
        f"{instant('archived_at')} AS deleted_at",
    )
    new_deletes_df = materialize(deletes_df.filter(f"deleted_at > {literal(cursor)}"))
    return lookup(
        new_deletes_df,
        new_deletes_df.groupBy("source_table").agg(
            expr("max(deleted_at) AS next_cursor")
        ),
        ["source_table"],
    )


def stream_delete_feed(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Stream contact deletes into a separate append-only log, so they can be propagated to other systems."""
    landing, tables = _open(spark, data_dir)
    contacts = tables["contacts"]
    delete_log = AppendTable(
        spark, f"{workspace or new_scratch_path(spark)}/tables/contact_deletes"
    )
    deletes_df = contacts.sequenced(contacts.read_deletes(landing, streaming=True))
    catch_up(
        deletes_df.selectExpr(
            "id",
            f"{SEQUENCE} AS deleted_at",
            f"{LINEAGE}.page_id",
            f"{LINEAGE}.position",
        ),
        delete_log,
    )
    return delete_log.read()


def crm_association_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the current objects into connected components of the association graph.

    Edges come from every version of a record, because incremental reads omit associations.
    """
    landing, tables = _open(spark, data_dir)
    changes_df = materialize(
        read_change_feeds(landing, list(tables.values()), _id_and_associations)
    )
    node_expr = "concat(source_table, ':', id) AS node"
    nodes_df = materialize(
        get_current_records(changes_df).selectExpr(
            "source_table AS object_type", "id", node_expr
        )
    )
    edges_df = explode_associations(changes_df.filter(f"NOT {IS_DELETE}")).selectExpr(
        node_expr,
        "explode(transform(associated_ids, other -> concat(kind, ':', other))) AS other",
    )
    for endpoint in ("node", "other"):
        edges_df = lookup(
            edges_df, nodes_df.select("node"), {"node": endpoint}, "left_semi"
        )
    return connected_groups(nodes_df, "node", edges_df).drop("node")


def _open(spark: SparkSession, data_dir: str) -> tuple[Landing, dict[str, PageTable]]:
    landing = Landing(spark, data_dir)
    return landing, build_crm_tables(landing.read(PROPERTY_CATALOG))


def _properties_schema(table: PageTable) -> StructType:
    return table.schema["properties"].dataType


def _id_and_associations(_: PageTable, row: Columns) -> Columns:
    return {"id": row["id"], "associations": RECORD["associations"].variant}
