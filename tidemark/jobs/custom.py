"""Jobs for a custom connector that lands one raw JSON record per row.

`RECORDS` is an example of everything such a connector must declare.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.faults import ERRORS_COLUMN
from tidemark.functions.sql import is_in
from tidemark.functions.times import SECONDS_PER_DAY, utc_date
from tidemark.jobs.common import sync_single_table
from tidemark.operators.conform import conform, valid_rows
from tidemark.operators.slices import (
    MAX_RECORDS_PER_CALL,
    FetchFn,
    extract_with_bisection,
)
from tidemark.plans.connector import Connector, make_timestamp_reader, sync_connector
from tidemark.plans.spec import ScdType
from tidemark.plans.sync import sync_spec
from tidemark.runtime import new_scratch_path
from tidemark.sinks.appends import TimeSliceTable
from tidemark.sinks.census import RowCountIndex
from tidemark.sources.archive import make_archive_fetcher
from tidemark.sources.landing import Landing
from tidemark.sources.lines import LineTable
from tidemark.sources.table import LINEAGE, Mode

RECORDS = LineTable(
    service="custom",
    name="records",
    mode=Mode.CDC,
    keys=["id"],
    cursor="updated_at",
    landed="custom_records",
    text="payload",
    origin=["landed_at", "record_id"],
    fields="""
        id BIGINT NOT NULL, name STRING, quantity INT, ratio DOUBLE, price DECIMAL(10, 2), active BOOLEAN, due DATE,
        updated_at TIMESTAMP_LTZ, token BINARY, tags ARRAY<STRING>, counts MAP<STRING, INT>,
        owner STRUCT<name: STRING, address: STRUCT<city: STRING, zip: STRING>>,
        pieces ARRAY<STRUCT<name: STRING, qty: INT>>""",
)

RECORDS_WITH_DELETES = replace(
    RECORDS,
    mode=Mode.CDC_WITH_DELETES,
    deletes="custom_deletes",
    delete_origin=["landed_at", "delete_id"],
)

_ADDED_FIELDS = (
    "extra STRING, owner STRUCT<nick: STRING>, pieces ARRAY<STRUCT<note: STRING>>"
)
_FETCHED_SCHEMA = "record_id BIGINT, payload STRING"


def sync_custom_source(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Parse the connector's records with its declared schema and keep the latest record per key."""
    records_df = sync_single_table(Landing(spark, data_dir), RECORDS, workspace).read()
    return records_df.selectExpr(
        "id",
        "updated_at",
        "name",
        "quantity",
        "price",
        "active",
        "due",
        "tags",
        f"{LINEAGE}.record_id",
    )


def sync_custom_with_deletes(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    source: LineTable = RECORDS_WITH_DELETES,
) -> DataFrame:
    """Sync a connector's table from its record and delete feeds, with extra nested fields declared in the spec.

    A delete requires a key and a timestamp, and takes precedence on a tie. A ``source`` without a delete feed
    is rejected.
    """
    table_spec = {
        "source_table": source.full_name,
        "destination_table": f"{source.service}_{source.name}_with_deletes",
        "table_configuration": {
            "mode": Mode.CDC_WITH_DELETES,
            "extra_fields": _ADDED_FIELDS,
        },
    }
    spec = {"objects": [{"table": table_spec}]}
    workspace = workspace or new_scratch_path(spark)
    (target,) = sync_spec(
        Landing(spark, data_dir), spec, workspace, declared=[source]
    ).values()
    columns = ["id", "updated_at", "name", "price", "owner", "pieces", "extra"]
    return target.read().selectExpr(*columns, f"{LINEAGE}.record_id")


def sync_polled_connector(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    days_per_call: int = 7,
) -> DataFrame:
    """Poll a connector's record and delete feeds, each from its saved offset, until both have caught up.

    This connector serves the two landed feeds one week per call by default; `sync_connector` accepts any connector.
    Each current record includes the number of the call that returned it and that call's offsets as timestamps.
    """
    landing = Landing(spark, data_dir)
    table = RECORDS_WITH_DELETES
    readers = (
        make_timestamp_reader(
            landing.read(feed), "landed_at", days_per_call * SECONDS_PER_DAY
        )
        for feed in table.feeds
    )
    connector = Connector(table, *readers)
    workspace = workspace or new_scratch_path(spark)
    records_df = sync_connector(
        spark, connector, workspace, destination_table="custom_records_polled"
    ).read()
    offset_exprs = (
        f"timestamp_micros(from_json({LINEAGE}.{name}, 'micros BIGINT').micros) AS {name}"
        for name in ("start_offset", "end_offset")
    )
    columns = ("id", "updated_at", "name", "quantity", "price", "active", "due", "tags")
    return records_df.selectExpr(
        *columns, f"{LINEAGE}.record_id", f"{LINEAGE}.call_no", *offset_exprs
    )


def conform_records(
    spark: SparkSession, data_dir: str, fields: str = RECORDS.fields
) -> DataFrame:
    """Deduplicate the delivered records, parse them with the ``fields`` schema, and return the valid ones."""
    raw_df = (
        RECORDS.lines(Landing(spark, data_dir))
        .select("record_id", RECORDS.text)
        .distinct()
    )
    return valid_rows(conform(raw_df, RECORDS.text, fields))


def quarantine_invalid_records(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Store valid records, quarantine the rest, and return each validation error. ``strict`` fails on any error."""
    target = sync_single_table(
        Landing(spark, data_dir),
        RECORDS,
        workspace,
        scd_type=ScdType.APPEND_ONLY,
        strict=strict,
    )
    return (
        target.quarantine()
        .selectExpr(f"{LINEAGE}.record_id", f"inline({ERRORS_COLUMN})")
        .distinct()
    )


def backfill_partitioned_extract(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    fetch: FetchFn | None = None,
    shards: int = 1,
    max_records: int = MAX_RECORDS_PER_CALL,
) -> DataFrame:
    """Backfill the connector's history by fetching each UTC day in parallel and landing the raw records.

    ``fetch`` yields ``record_id`` and ``payload`` for a slice; by default it reads the connector's
    archive. Sources can return duplicates, so records are deduplicated in Spark rather than within a slice.
    A day with more than ``max_records`` records is bisected recursively and fetched by multiple tasks.
    Progress is tracked per day: a later run fetches only the days that are new or have gained records.
    """
    landing = Landing(spark, data_dir)
    workspace = workspace or new_scratch_path(spark)
    row_count_index = RowCountIndex(
        landing.read(RECORDS.landed),
        f"unix_date({utc_date('landed_at')})",
        f"{workspace}/census/backfill",
    )
    if fetch is None:
        fetch = make_archive_fetcher(
            row_count_index.spans(), "landed_at", ["record_id", "payload"]
        )
        shards = landing.tasks_for(landing.size(RECORDS.landed))
    row_counts = row_count_index.sizes()
    day_range = range(min(row_counts, default=0), max(row_counts, default=-1) + 1)
    target = TimeSliceTable(spark, f"{workspace}/landed/{RECORDS.landed}")
    pending_days = [
        day
        for day in day_range
        if not target.has_applied({f"day {day}": row_counts.get(day, 0)})
    ]
    if pending_days or not target.is_loaded:
        day_bound_exprs = (
            f"timestamp_seconds((id + {n}) * {SECONDS_PER_DAY})" for n in (0, 1)
        )
        slices_df = (
            spark.range(day_range.start, day_range.stop)
            .filter(is_in("id", pending_days))
            .selectExpr(*day_bound_exprs)
        )
        records_df = extract_with_bisection(
            slices_df.toDF("slice_start", "slice_end"),
            fetch,
            _FETCHED_SCHEMA,
            max_records,
            shards,
        )
        target.apply(
            records_df.distinct(),
            {f"day {day}": row_counts.get(day, 0) for day in pending_days},
        )
    return target.read().selectExpr("record_id", "slice_start", "slice_end", "payload")
