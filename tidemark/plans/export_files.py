"""Incrementally sync a table from a folder of JSON Lines export files, each covering a date range."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tidemark.files import Files
from tidemark.functions.sql import field_path, tuple_of
from tidemark.operators.changes import ChangeRules
from tidemark.operators.conform import valid_rows
from tidemark.operators.cursors import with_next_start_dates
from tidemark.runtime import cached, clone_session
from tidemark.sinks.changes import Scd1Table
from tidemark.sinks.destination import ROWS
from tidemark.sinks.folder import TableFolder
from tidemark.sources.lines import LineTable, scan_jsonl
from tidemark.sources.table import LINEAGE
from tidemark.streaming.feed import catch_up

_ORDER_COLUMNS = ("fetched_at", "chunk_id")
_IS_LANDED = "_is_landed"

_LISTING_TASKS_PER_CORE = 4
_FILE_OPEN_COST_BYTES = 64 << 10


def create_small_files_session(spark: SparkSession) -> SparkSession:
    """Create a session whose task count scales with data size instead of file count.

    By default, Spark uses one listing task per file and reads at most 32 files per task, however small they are.
    """
    listing_tasks = _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(listing_tasks),
        "spark.sql.files.openCostInBytes": str(_FILE_OPEN_COST_BYTES),
    }
    return clone_session(spark, conf)


class ExportSync:
    """Upserts the latest record per key, breaking ties by the later file, and tracks the export's next start date.

    records: the destination table. Quarantined lines have their source ``file`` in their lineage.
    """

    def __init__(self, spark: SparkSession, table: LineTable, workspace: str):
        self._spark = spark
        self._table = replace(table, origin=[*_ORDER_COLUMNS, "line_id", "file"])
        self.records = Scd1Table(
            spark, f"{workspace}/tables/{table.name}", self._table.rules
        )
        first_seen_rules = ChangeRules(["key"], "earliness")
        self._first_seen = Scd1Table(
            spark, f"{workspace}/tables/{table.name}_first_seen", first_seen_rules
        )
        self._progress = TableFolder(spark, f"{workspace}/cursors/{table.name}")

    def run(self, input_dir: str, manifest_df: DataFrame) -> None:
        """Ingest the new files in ``input_dir``, then save the export's next start date after each file.

        ``manifest_df`` has one row per ``file`` (a single file or a directory of part files) with its ``chunk_id``,
        inclusive ``from_date`` and ``to_date``, and ``fetched_at``. Files are ordered by fetch time, then id.
        A file missing from the manifest fails the run before any of its rows are written. Manifest rows for files
        that have not landed are ignored.
        """
        fs = Files(self._spark, input_dir)
        # List before streaming, so every listed file is guaranteed to have been read once the stream catches up.
        listing_df = self._spark.createDataFrame(
            pa.table({"file": pa.array(fs.names(input_dir), pa.string())})
        )
        flagged_df = manifest_df.join(
            listing_df.withColumn(_IS_LANDED, lit(True)), "file", "left"
        )
        file_status_df = flagged_df.repartition(
            self._spark.sparkContext.defaultParallelism
        )
        all_files_df = file_status_df.drop(_IS_LANDED)
        landed_files_df = file_status_df.filter(_IS_LANDED).drop(_IS_LANDED)
        path_depth = len([part for part in fs.qualified(input_dir).split("/") if part])
        file_name_expr = f"url_decode(replace(split(chunk_id, '/+')[{path_depth}], '+', '%2B')) AS file"
        required_chunk_id = expr(
            "coalesce(chunk_id, raise_error('no dates and fetch time were given for ' || file))"
        )

        def write_batch(batch_df: DataFrame, progress: Mapping[str, int]) -> None:
            validated_df = self._table.check(
                batch_df.join(all_files_df, "file", "left").withColumn(
                    "chunk_id", required_chunk_id
                )
            )
            with cached(validated_df):
                self._first_seen.apply(
                    self._sightings(valid_rows(validated_df)), progress
                )
                self.records.apply(self._table.sequenced(validated_df), progress)

        lines_df = scan_jsonl(
            create_small_files_session(self._spark), input_dir, streaming=True
        )
        # The manifest is small but may be expensive to compute, and is reused by every batch and for the start dates.
        with cached(file_status_df):
            landed_count = landed_files_df.count()
            catch_up(
                lines_df.selectExpr(
                    file_name_expr, "line_id", f"line_text AS {self._table.text}"
                ),
                self.records,
                store=write_batch,
            )
            state = [self.records.folder.version, landed_count]
            if self._progress.notes.get("state") != state:
                with self._progress.commit():
                    self._progress.replace(
                        ROWS, with_next_start_dates(landed_files_df, _ORDER_COLUMNS)
                    )
                    self._progress.notes["state"] = state

    def report(self) -> DataFrame:
        """Return each ingested file's count of first-seen keys, count of current rows, and next start date."""
        first_seen_df = self._first_seen.read().selectExpr("chunk_id", "true AS is_new")
        combined_df = first_seen_df.union(
            self.records.read().selectExpr(f"{LINEAGE}.chunk_id", "false")
        )
        counts_df = combined_df.groupBy("chunk_id").agg(
            expr("count_if(is_new) AS new_records"),
            expr("count_if(NOT is_new) AS current_records"),
        )
        return (
            self._progress.read(ROWS)
            .join(counts_df, "chunk_id", "left")
            .fillna(0, ["new_records", "current_records"])
        )

    def _sightings(self, records_df: DataFrame) -> DataFrame:
        """Build first-seen rows. Bitwise NOT reverses the sort order, so the SCD1 table keeps the earliest file's row."""
        return records_df.selectExpr(
            f"{tuple_of(map(field_path, self._table.keys))} AS key",
            f"{tuple_of([f'~unix_micros({LINEAGE}.fetched_at)', f'~{LINEAGE}.chunk_id'])} AS earliness",
            f"{LINEAGE}.chunk_id",
        )
