"""Process landed records in batches with a per-repository record limit.

A byte limit would let one busy repository fill a batch. A per-repository limit is fair: the n-th commit writes the
n-th batch of every backlog, in landing order, splitting pages if needed. Pages are parsed once. Their records are
staged in the destination's own folder, so each batch is committed atomically with the positions it reaches.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, zeroifnull

from tidemark.functions.faults import IS_VALID
from tidemark.functions.sql import quoted, struct_of
from tidemark.operators.joins import lookup
from tidemark.operators.timeline import apply_keyed_window
from tidemark.plans.spec import TableEntry
from tidemark.sinks.destination import Destination
from tidemark.sources.landing import Landing
from tidemark.sources.table import LINEAGE
from tidemark.streaming.feed import DEFAULT_FEED_NAME
from tidemark.streaming.row_ranges import process_landed_batches

_QUEUED = "queued"
_PLANNED = "planned"
_BATCHES = "batches"
_IS_RECORD = f"{LINEAGE}.position IS NOT NULL"
_LANDING_ORDER = [f"{LINEAGE}.{name}" for name in ("fetched_at", "page_id", "position")]


class Backlog:
    """Manages the backlogs of a page table entry: one per repository, or per account if pages have no repository.

    A backlog includes both valid and invalid records. Stored and quarantined rows have ``batch_no`` in their lineage.
    """

    def __init__(self, entry: TableEntry, destination: Destination):
        self._entry = entry
        self._destination = destination
        self._folder = destination.folder
        context_cols = {name: quoted(name) for name in entry.source.context}
        self._owner = struct_of(context_cols or {"account": f"{LINEAGE}.account"})

    @staticmethod
    def is_pending(destination: Destination) -> bool:
        """Return whether an interrupted run left staged records that have not been written to the table."""
        return bool(
            destination.folder.paths(_QUEUED) or destination.folder.paths(_PLANNED)
        )

    def catch_up(self, landing: Landing, feed_name: str = DEFAULT_FEED_NAME) -> None:
        """Write any batches left by an interrupted run, then queue, batch and write newly landed records."""
        table, folder = self._entry.source, self._folder

        def enqueue(batch: Landing, progress: Mapping[str, int]) -> None:
            with folder.commit():
                folder.append(_QUEUED, table.checked(batch))
                self._destination.advance(progress)

        self._store_planned()
        process_landed_batches(
            landing, table.landed_feeds, self._destination, enqueue, feed_name
        )
        if folder.paths(_QUEUED) or (
            folder.schema(_QUEUED) and not folder.schema(_BATCHES)
        ):
            self._plan()
            self._store_planned()

    def batches(self) -> DataFrame:
        """Return ``records``, ``valid_records`` and the end position per ``backlog`` and committed ``batch_no``.

        A backlog's current position is the ``last_page_id`` and ``last_position`` of its latest batch.
        """
        return (
            self._folder.read(_BATCHES)
            .filter(f"_turn <= {self._turns['stored']}")
            .drop("_turn")
        )

    def report(self) -> DataFrame:
        """Return `batches` with ``current_rows``, the number of rows from each batch still in the table."""
        stored_df = self._destination.read().selectExpr(
            f"{self._owner} AS backlog", f"{LINEAGE}.batch_no"
        )
        counts_df = stored_df.groupBy("backlog", "batch_no").agg(
            expr("count(*) AS current_rows")
        )
        return lookup(
            self.batches(), counts_df, ["backlog", "batch_no"], "left"
        ).fillna(0, ["current_rows"])

    @property
    def _turns(self) -> dict[str, int]:
        """Commit ("turn") counters. Numbering continues across runs, and the current plan starts after ``before``."""
        return self._folder.notes.get("turns", {"before": 0, "stored": 0, "planned": 0})

    def _plan(self) -> None:
        folder = self._folder
        commit_offset = self._turns["stored"]
        queued_df = folder.read(_QUEUED).selectExpr("*", f"{self._owner} AS _backlog")
        numbered_df = apply_keyed_window(
            queued_df.filter(_IS_RECORD),
            ["_backlog"],
            _LANDING_ORDER,
            lambda df, timeline: timeline.number(df, "_number"),
        )
        # A malformed page has no records and is quarantined in the first commit.
        commit_no_expr = (
            f"zeroifnull((_number - 1) DIV {self._entry.batch_records}) + 1 AS _turn"
        )
        planned_df = numbered_df.unionByName(
            queued_df.filter(f"NOT {_IS_RECORD}"), allowMissingColumns=True
        )
        planned_df = planned_df.selectExpr("* EXCEPT (_number)", commit_no_expr)
        batch_no = col("_turn")
        if folder.paths(_BATCHES):
            last_batch_df = (
                self.batches()
                .groupBy(col("backlog").alias("_backlog"))
                .agg(F.max("batch_no").alias("_last"))
            )
            planned_df = lookup(planned_df, last_batch_df, ["_backlog"], "left")
            batch_no = batch_no + zeroifnull("_last")
        planned_df = planned_df.withColumn(
            LINEAGE, col(LINEAGE).withField("batch_no", batch_no)
        ).drop("_last")
        with folder.commit():
            # Few backlogs reach the later commits, so partition by the bit length of the commit number.
            folder.replace(_PLANNED, planned_df, partition="length(bin(_turn))")
            folder.drop(_QUEUED)
            folder.append(
                _BATCHES, self._summaries(folder.read(_PLANNED), commit_offset)
            )
            (num_commits,) = (
                folder.read(_PLANNED).selectExpr("coalesce(max(_turn), 1)").first()
            )
            folder.notes["turns"] = {
                "before": commit_offset,
                "stored": commit_offset,
                "planned": commit_offset + num_commits,
            }

    @staticmethod
    def _summaries(planned_df: DataFrame, commit_offset: int) -> DataFrame:
        grouped = planned_df.filter(_IS_RECORD).groupBy(
            col("_backlog").alias("backlog"), f"{LINEAGE}.batch_no"
        )
        return grouped.agg(
            expr(f"max(_turn) + {commit_offset} AS _turn"),
            expr("count(*) AS records"),
            expr(f"count_if({IS_VALID}) AS valid_records"),
            expr(f"max({LINEAGE}).page_id AS last_page_id"),
            expr(f"max({LINEAGE}).position AS last_position"),
        )

    def _store_planned(self) -> None:
        counters = self._turns
        for commit_no in range(counters["stored"] + 1, counters["planned"] + 1):
            relative_commit_no = commit_no - counters["before"]
            batch_df = self._folder.read(
                _PLANNED, partitions=[str(relative_commit_no.bit_length())]
            ).filter(f"_turn = {relative_commit_no}")
            with self._folder.commit():
                self._destination.apply(
                    self._entry.prepare(batch_df.drop("_backlog", "_turn"))
                )
                self._folder.notes["turns"] = {**counters, "stored": commit_no}
                if commit_no == counters["planned"]:
                    self._folder.drop(_PLANNED)
