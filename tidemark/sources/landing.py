"""The landing zone: Parquet tables where fetchers write raw service responses."""

from __future__ import annotations

import copy
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tidemark.files import Files

_NAME_VALUE_ARRAY_TYPE = "ARRAY<STRUCT<name: STRING, value: STRING>>"

# The declared schema of each landed table. The first column identifies the row or the entity it describes.
LANDED_SCHEMAS = {
    "api_pages": """
        page_id BIGINT, read_id BIGINT, page_no INT, has_more BOOLEAN, account STRING, service STRING,
        source_table STRING, feed STRING, repository_owner STRING, repository_name STRING, parent STRING,
        sync_no INT, fetched_at TIMESTAMP_LTZ, body STRING""",
    "read_requests": "read_id BIGINT, requested_from TIMESTAMP_LTZ",
    "export_lines": """
        line_id BIGINT, chunk_id BIGINT, from_date DATE, to_date DATE, fetched_at TIMESTAMP_LTZ, line_text STRING""",
    "custom_records": "record_id BIGINT, landed_at TIMESTAMP_LTZ, payload STRING",
    "custom_deletes": "delete_id BIGINT, landed_at TIMESTAMP_LTZ, payload STRING",
    "sync_options": """
        entry_id BIGINT, source_table STRING, owner STRING, repo STRING, state STRING, start_date STRING,
        lookback_seconds STRING""",
    "crm_properties": "object_type STRING, property_name STRING, property_type STRING",
    "crm_writes": """
        write_id BIGINT, account STRING, sync_no INT, written_at TIMESTAMP_LTZ,
        email STRING, firstname STRING, lastname STRING""",
    "ticket_changes": """
        delivery_id BIGINT, ticket_id BIGINT, updated_at TIMESTAMP_LTZ, subdomain STRING, organization_id BIGINT,
        assignee_id BIGINT, status STRING, priority STRING, subject STRING, tags ARRAY<STRING>,
        via STRUCT<channel: STRING, rel: STRING>, sync_no INT, landed_at TIMESTAMP_LTZ""",
    "ticket_deletes": """
        ticket_id BIGINT, updated_at TIMESTAMP_LTZ, subdomain STRING, sync_no INT, landed_at TIMESTAMP_LTZ""",
    "sync_cursors": "subdomain STRING, cursor_at TIMESTAMP_LTZ, start_at TIMESTAMP_LTZ, lookback_seconds INT",
    "collaborator_snapshots": """
        row_id BIGINT, sync_no INT, fetched_at TIMESTAMP_LTZ, repository_owner STRING, repository_name STRING,
        user_id BIGINT, login STRING, user_type STRING, site_admin BOOLEAN,
        permissions STRUCT<admin: BOOLEAN, push: BOOLEAN, pull: BOOLEAN>""",
    "metric_series": f"""
        listing_id BIGINT, list_position INT, region STRING, namespace STRING, metric_name STRING,
        dimensions {_NAME_VALUE_ARRAY_TYPE}""",
    "metric_results": """
        result_id BIGINT, listing_id BIGINT, query_id STRING, fetched_at TIMESTAMP_LTZ, unit STRING,
        point_times ARRAY<TIMESTAMP_LTZ>, point_values ARRAY<DOUBLE>""",
    "metric_samples": f"""
        sample_id BIGINT, namespace STRING, metric_name STRING, dimensions {_NAME_VALUE_ARRAY_TYPE},
        sampled_at TIMESTAMP_LTZ, received_at TIMESTAMP_LTZ, sample_value DOUBLE""",
}

# Session config for the batch size in bytes. Backlogs are processed in batches so a failure loses at most one batch.
BATCH_BYTES_SETTING = "spark.tidemark.batchBytes"
DEFAULT_BATCH_BYTES_PER_CORE = 256 << 20

# Parsing compressed JSON saturates a core with far less input than Spark's minimum file split size.
_MIN_BYTES_PER_TASK = 256 << 10
_MIN_SPLIT_BYTES = 4 << 20


def get_batch_bytes(spark: SparkSession) -> int:
    """Return the configured maximum input bytes per batch, defaulting to a few minutes of work per core."""
    default_bytes = DEFAULT_BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return int(spark.conf.get(BATCH_BYTES_SETTING, str(default_bytes)))


def create_file_stream_reader(
    spark: SparkSession, batch_bytes: int | None = None
) -> DataStreamReader:
    """Create a reader that processes each file once, oldest first, in batches of whole files up to ``batch_bytes``."""
    # The default maxFileAge would skip files a week older than the newest one, such as a copied-in backfill.
    return spark.readStream.options(
        maxFileAge="36500d", maxBytesPerTrigger=batch_bytes or get_batch_bytes(spark)
    )


class LandedFeed(NamedTuple):
    """A stream's input: a landed table, its DDL schema if it is not a standard table, and a row filter."""

    name: str
    schema: str | None = None
    where: str = "true"


class Landing:
    """Reads the landed table ``name`` from ``<root>/<name>.parquet``, a single file or a growing directory.

    batch_bytes: maximum size of a streaming batch; see `BATCH_BYTES_SETTING`.
    min_batches: caps the batch size at ``1 / min_batches`` of the table, for streams that should commit often.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        batch_bytes: int | None = None,
        min_batches: int = 1,
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._batch_bytes = batch_bytes
        self._min_batches = min_batches

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def has(self, name: str) -> bool:
        """Return whether the landed table exists."""
        return Files(self.spark, self.root).exists(self.path(name))

    def schema(self, name: str) -> str:
        """Return a landed table's DDL schema: declared for standard tables, otherwise inferred from its files."""
        return (
            LANDED_SCHEMAS.get(name)
            or self.spark.read.parquet(self.path(name)).schema.toDDL()
        )

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Read all rows landed so far as a batch DataFrame."""
        return self.spark.read.schema(schema or self.schema(name)).parquet(
            self.path(name)
        )

    def stream(self, name: str, schema: str | None = None) -> DataFrame:
        """Stream a landed table in place using `create_file_stream_reader`."""
        path = self.path(name)
        max_bytes = self.batch_limit(name)
        # The file source requires a directory or a glob, so express a single file as a glob.
        source_path = (
            f"{path[:-1]}[{path[-1]}]"
            if Files(self.spark, path).is_file(path)
            else path
        )
        return (
            create_file_stream_reader(self.spark, max_bytes)
            .schema(schema or self.schema(name))
            .parquet(source_path)
        )

    def undivided(self) -> Landing:
        """Return a copy with ``min_batches`` disabled, for readers that batch the files themselves."""
        landing_copy = copy.copy(self)
        landing_copy._min_batches = 1
        return landing_copy

    def batch_limit(self, name: str) -> int:
        """Return the maximum bytes per batch for a landed table."""
        max_bytes = self._batch_bytes or get_batch_bytes(self.spark)
        return (
            min(max_bytes, self.size(name) // self._min_batches + 1)
            if self._min_batches > 1
            else max_bytes
        )

    def scan(self, name: str, streaming: bool, schema: str | None = None) -> DataFrame:
        return self.stream(name, schema) if streaming else self.read(name, schema)

    def spread(self, name: str, df: DataFrame) -> DataFrame:
        """Repartition a small landed table to parallelize parsing. Large tables keep their file splits."""
        size_bytes = self.size(name)
        num_tasks = self.tasks_for(size_bytes)
        num_splits = 1 + size_bytes // _MIN_SPLIT_BYTES
        return (
            df.repartition(num_tasks, df.columns[0]) if num_tasks > num_splits else df
        )

    def size(self, name: str) -> int:
        """Return the size of a landed table in bytes."""
        return Files(self.spark, self.root).size(self.path(name))

    def tasks_for(self, size_bytes: int) -> int:
        """Return the number of tasks to use for ``size_bytes`` of input, at most one per core."""
        return max(
            1,
            min(
                self.spark.sparkContext.defaultParallelism,
                size_bytes // _MIN_BYTES_PER_TASK,
            ),
        )
