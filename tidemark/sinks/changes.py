"""Destinations for change feeds: the latest state per key (SCD type 1) or the full history (SCD type 2).

Batches are merged on write, so reading a table is a plain scan. A table is partitioned into key ranges, which
split as they grow, and each range is stored in a few parts. A merge reads only the ranges that the batch's keys
fall into and rewrites only the parts containing those keys. New keys therefore need no rewrite, however widely
they are distributed, and their first updates are cheap because they stay in small parts until compaction.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tidemark.functions.faults import ERRORS_COLUMN, IS_REJECTED, IS_VALID, RAW_COLUMN
from tidemark.functions.sql import field_path, literal, is_in, quoted, tuple_of
from tidemark.operators.changes import (
    IS_CURRENT,
    KEY,
    VALID_FROM,
    VALID_TO,
    ChangeRules,
    build_history_with_changes,
    is_delete,
    get_latest_changes,
    compute_merge_counts,
    split_by_keys,
    drop_deletes,
)
from tidemark.operators.joins import lookup
from tidemark.operators.key_ranges import KeyRanges
from tidemark.operators.snapshots import count_rows_by_version
from tidemark.sinks.destination import (
    RECEIVED,
    REJECTED,
    ROWS,
    KeyedDestination,
    build_sync_progress,
)

# Session setting: a range larger than this many bytes is split into ranges of about half this size.
RANGE_BYTES_SETTING = "spark.tidemark.rangeBytes"
DEFAULT_RANGE_BYTES = 256 << 20

# A range is compacted when it exceeds this many parts, or stores at most this multiple of its incoming bytes.
_MOST_PARTS = 8
_CHEAP_REWRITE = 4

_MERGES, _STAGED = "merges", "staged"

# The partition of a batch whose rows have not been assigned to key ranges yet.
_UNASSIGNED_PARTITION = ""


class Scd1Table(KeyedDestination):
    """SCD type 1 table. Deletes are stored as hidden tombstones, so a stale upsert cannot restore a deleted key.

    range_bytes: overrides `RANGE_BYTES_SETTING`. It may change between runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: ChangeRules,
        *,
        range_bytes: int | None = None,
        **options,
    ):
        super().__init__(spark, path, rules, **options)
        self._range_bytes = range_bytes or int(
            spark.conf.get(RANGE_BYTES_SETTING, str(DEFAULT_RANGE_BYTES))
        )
        self._settings["layout"] = "key ranges"

    @property
    def ranges(self) -> KeyRanges:
        return KeyRanges(**self.folder.notes.get("ranges", {}))

    @property
    def visible(self) -> tuple[Sequence[str], str]:
        return [
            RECEIVED
        ], f"NOT {is_delete(self.folder.schema(RECEIVED) or StructType())}"

    def read(self, ranges: Collection[str] | None = None) -> DataFrame:
        return drop_deletes(self.received(partitions=ranges))

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose key is in ``keys_df``, scanning only the ranges that can contain them."""
        return split_by_keys(self.read(self.ranges_of(keys_df)), keys_df, self.rules)[0]

    def ranges_of(self, df: DataFrame) -> set[str]:
        """Return the names of the ranges that the keys in ``df`` fall into."""
        if not self.ranges.cuts:
            return set(self.ranges.names)
        return {
            name
            for (name,) in df.selectExpr(self._range(df.schema)).distinct().collect()
        }

    @property
    def _kept_per(self) -> Sequence[str]:
        """The expressions that, together with the key, uniquely identify a stored change."""
        return ()

    def _screen(self, batch_df: DataFrame) -> DataFrame:
        return self._by_range(self._winners(super()._screen(batch_df), self._kept_per))

    def _range(self, schema: StructType) -> str:
        if not self.ranges.cuts:
            return literal(self.ranges.names[0])
        return self.ranges.range_of(
            self.rules.key(schema), self._stored_keys(()).schema[KEY].dataType
        )

    def _partition(self, schema: StructType) -> str:
        return (
            f"IF({IS_REJECTED}, NULL, {self._range(schema)})"
            if ERRORS_COLUMN in schema.names
            else self._range(schema)
        )

    def _stored_keys(self, ranges: Collection[str]) -> DataFrame:
        stored_df = self.received(partitions=ranges)
        return stored_df.selectExpr(f"{self.rules.key(stored_df.schema)} AS {KEY}")

    def _merge(self, first_new_index: int) -> None:
        part_sizes = self.folder.sizes(RECEIVED, self._touched(first_new_index))
        self._merge_changes(first_new_index, self._due(part_sizes, self._stored_keys))

    def _due(
        self,
        part_sizes: Mapping[str, Sequence[int]],
        get_keys: Callable[[set[str]], DataFrame],
    ) -> set[str]:
        """Return the ranges to rewrite in full: oversized ones, which are split here, and those needing compaction.

        ``part_sizes`` maps each affected range to the byte sizes of its stored parts, followed by the incoming bytes.
        """
        rewrite_ranges = {
            name for name, sizes in part_sizes.items() if sum(sizes) > self._range_bytes
        }
        if rewrite_ranges:
            num_ranges = math.ceil(
                2
                * sum(sum(part_sizes[name]) for name in rewrite_ranges)
                / self._range_bytes
            )
            self.folder.notes["ranges"] = asdict(
                self.ranges.split(get_keys(rewrite_ranges), num_ranges)
            )
        for name, (*stored_sizes, incoming_size) in part_sizes.items():
            if (
                len(stored_sizes) >= _MOST_PARTS
                or 0 < sum(stored_sizes) <= _CHEAP_REWRITE * incoming_size
            ):
                rewrite_ranges.add(name)
        return rewrite_ranges

    def _merge_changes(self, first_new_index: int, rewrite_ranges: set[str]) -> None:
        store = self.folder
        old_parts = slice(first_new_index)
        new_parts = slice(first_new_index, None)
        incremental_ranges = self._touched(first_new_index) - rewrite_ranges

        def filter_to_incoming_keys(stored_df: DataFrame) -> DataFrame:
            merge_key = tuple_of(
                [*self.rules.key_values(stored_df.schema), *self._kept_per]
            )
            incoming_keys_df = self.received(new_parts, incremental_ranges).selectExpr(
                f"{merge_key} AS _change"
            )
            return lookup(
                stored_df, incoming_keys_df, {"_change": merge_key}, "left_semi"
            )

        stale_parts = store.holding(
            RECEIVED, filter_to_incoming_keys, old_parts, incremental_ranges
        )
        incoming_paths = store.paths(RECEIVED, new_parts, set(stale_parts.values()))
        if merge_paths := [
            *stale_parts,
            *incoming_paths,
            *store.paths(RECEIVED, partitions=rewrite_ranges),
        ]:
            changes_df = store.detach(RECEIVED, merge_paths).drop(
                ERRORS_COLUMN, RAW_COLUMN
            )
            self._put_back(
                RECEIVED, get_latest_changes(changes_df, self.rules, self._kept_per)
            )

    def _put_back(self, dataset: str, df: DataFrame) -> None:
        self.folder.append(dataset, self._by_range(df), self._partition(df.schema))

    def _by_range(self, df: DataFrame) -> DataFrame:
        """Rebalance rows by key range to avoid every task writing a file to every part."""
        if not self.ranges.cuts:
            return df
        with_range_df = df.withColumn("_range", expr(self._partition(df.schema)))
        return with_range_df.hint("rebalance", "_range").drop("_range")


class Scd2Table(Scd1Table):
    """SCD type 2 table. A late change is always accepted and splits the validity interval that it falls into.

    One change per key and sequence is stored alongside the versions, because versions alone lose information.
    For example, after A at 1 and A at 3 have collapsed into one version, a late B at 2 must restore A at 3.

    All changes for a key are in one part, and its versions are in a paired part from the same write. The parts that
    contain a batch's keys are rebuilt from their changes and the batch in one shuffle, without joining full rows.
    No change is written twice: a part of the changes consists of its versions directory plus a directory for the rest.

    merge_each_batch: if false, the batches of a run are merged together; see `catching_up`. It may change between runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: ChangeRules,
        *,
        merge_each_batch: bool = True,
        **options,
    ):
        super().__init__(spark, path, rules, **options)
        self._merge_each_batch = merge_each_batch
        self._is_catching_up = False

    @contextmanager
    def catching_up(self) -> Iterator[None]:
        """Stage the batches written in the block and merge them together on exit, unless ``merge_each_batch`` is set.

        Otherwise, every batch with widely distributed keys would rewrite the table. Each batch is still committed,
        so an interrupted run leaves the previous versions visible and the next run resumes from there.
        """
        self._is_catching_up = True
        try:
            yield
        finally:
            self._is_catching_up = False
        with self.folder.commit():
            self._merge_staged()

    def remove(self, owners_df: DataFrame) -> None:
        with self.folder.commit():
            self._merge_staged()
            super().remove(owners_df)

    @property
    def visible(self) -> tuple[Sequence[str], str]:
        return [ROWS], "true"

    def read(self, ranges: Collection[str] | None = None) -> DataFrame:
        return self.folder.read(ROWS, partitions=ranges)

    @property
    def _kept_per(self) -> Sequence[str]:
        return [self.rules.sequence]

    def _screen(self, batch_df: DataFrame) -> DataFrame:
        """Validate the batch only. Deduplication happens in the shuffle that builds the versions."""
        return KeyedDestination._screen(self, batch_df)

    def _store(self, validated_df: DataFrame) -> None:
        self._stage(validated_df)
        if self._merge_each_batch or not self._is_catching_up:
            self._merge_staged()

    def _stage(self, validated_df: DataFrame) -> None:
        """Materialize a batch, evolve the table schema to include its fields and quarantine distinct invalid rows."""
        store = self.folder
        first_rejected_index = len(self.folder.paths(REJECTED))
        store.declare(RECEIVED, validated_df.schema)
        for dataset in (REJECTED, _STAGED):
            store.declare(dataset, store.schema(RECEIVED))
        staged_df = store.append_whole(_STAGED, validated_df)
        sequence = self.rules.sequence
        validity_exprs = (
            f"{sequence} AS {VALID_FROM}",
            f"{sequence} AS {VALID_TO}",
            f"true AS {IS_CURRENT}",
        )
        store.declare(
            ROWS,
            drop_deletes(staged_df.drop(ERRORS_COLUMN, RAW_COLUMN))
            .selectExpr("*", *validity_exprs)
            .schema,
        )
        if not (rejected_df := staged_df.filter(IS_REJECTED)).isEmpty():
            store.append(REJECTED, self._winners(rejected_df, self._kept_per))
        self._report_rejected(first_rejected_index)

    def _merge_staged(self) -> None:
        store = self.folder
        if not (staged_paths := store.paths(_STAGED)):
            return
        batch_bytes = sum(
            store.sizes(_STAGED, [_UNASSIGNED_PARTITION])[_UNASSIGNED_PARTITION]
        )
        batch_df = (
            store.detach(_STAGED, staged_paths)
            .filter(IS_VALID)
            .drop(ERRORS_COLUMN, RAW_COLUMN)
        )
        changes_df = self._take_parts(batch_df, batch_bytes).unionByName(batch_df)
        # Ordering by key stops each task from writing a file to every range. It is unnecessary with a single range.
        history_df = build_history_with_changes(
            changes_df, self.rules, in_key_order=bool(self.ranges.cuts)
        )
        dataset_expr = f"IF({IS_CURRENT} IS NULL, '{RECEIVED}', '{ROWS}')"
        first_new_index = len(store.paths(ROWS))
        store.distribute(
            history_df, dataset_expr, self._range(history_df.schema), compression="zstd"
        )
        store.share(RECEIVED, ROWS, slice(first_new_index, None))

    def _take_parts(self, batch_df: DataFrame, batch_bytes: int) -> DataFrame:
        """Detach the parts that the batch will rewrite, including paired version parts, and return their changes."""
        store, schema = self.folder, batch_df.schema
        batch_keys_df = batch_df.selectExpr(
            f"{self.rules.key(schema)} AS {KEY}", f"{self._range(schema)} AS name"
        )
        row_counts = (
            dict(batch_keys_df.groupBy("name").count().collect())
            if self.ranges.cuts
            else {self.ranges.names[0]: 1}
        )
        stored_sizes = self._part_sizes(row_counts)
        total_rows = sum(row_counts.values())

        def get_keys(ranges: set[str]) -> DataFrame:
            return self._stored_keys(ranges).union(
                batch_keys_df.filter(is_in("name", sorted(ranges))).select(KEY)
            )

        def filter_to_batch_keys(df: DataFrame) -> DataFrame:
            return split_by_keys(df, batch_df, self.rules)[0]

        rewrite_ranges = self._due(
            {
                name: [*stored_sizes[name], batch_bytes * count // total_rows]
                for name, count in row_counts.items()
            },
            get_keys,
        )
        change_writes = store.writes(RECEIVED)
        version_writes = store.writes(ROWS)
        # Rows written without a paired part, as `remove` does, could originate from any part of their range.
        rewrite_ranges |= {
            name
            for _, name in set(version_writes.values()) ^ set(change_writes.values())
            if name in row_counts
        }
        stale_paths = store.paths(RECEIVED, partitions=rewrite_ranges)
        stale_paths += store.holding(
            RECEIVED,
            filter_to_batch_keys,
            partitions=row_counts.keys() - rewrite_ranges,
        )
        stale_writes = {change_writes[path] for path in stale_paths}
        store.drop(ROWS, partitions=rewrite_ranges)
        store.detach(
            ROWS,
            [path for path, write in version_writes.items() if write in stale_writes],
        )
        return store.detach(
            RECEIVED,
            [path for path, write in change_writes.items() if write in stale_writes],
        ).drop(ERRORS_COLUMN, RAW_COLUMN)

    def _part_sizes(self, ranges: Collection[str]) -> dict[str, list[int]]:
        """Return the byte sizes of each range's change parts, summing directories that belong to the same write."""
        dir_sizes = self.folder.sizes(RECEIVED, ranges)
        write_sizes = {name: Counter() for name in ranges}
        for write, name in self.folder.writes(RECEIVED).values():
            if name in ranges:
                write_sizes[name][write] += dir_sizes[name].pop(0)
        return {name: list(sizes.values()) for name, sizes in write_sizes.items()}


class AuditedScd1Table(Scd1Table):
    """An `Scd1Table` that merges one sync at a time and records each sync's change counts in the same commit."""

    def __init__(self, spark: SparkSession, path: str, rules: ChangeRules, **options):
        super().__init__(spark, path, rules, **options)
        self._last_merged: tuple[DataFrame, DataFrame] | None = None

    def merge_syncs(
        self,
        changes_df: DataFrame,
        sync_column: str,
        row_counts: Mapping[int, int] | None = None,
    ) -> None:
        """Merge the new or grown syncs of the full change feed ``changes_df``, in ascending order of ``sync_column``.

        Late rows for a sync invalidate its change counts and those of all later syncs. The table is then rolled
        back to the state before that sync in a single commit, and replayed from there. Pass ``row_counts`` from
        `RowCountIndex.sizes` to avoid counting the rows of each sync.
        """
        row_counts = row_counts or count_rows_by_version(changes_df, sync_column)
        pending_syncs = self.pending_syncs(row_counts)
        completed_syncs = {
            sync_number: count
            for sync_number, count in row_counts.items()
            if sync_number not in pending_syncs
        }
        if (
            not self.is_loaded
            or self.progress.keys() & build_sync_progress(pending_syncs).keys()
        ):
            self.check_still_landed(row_counts)
            self._restart(
                changes_df.filter(is_in(field_path(sync_column), completed_syncs)),
                completed_syncs,
                pending_syncs,
            )
        for sync_number, count in pending_syncs.items():
            batch_df = changes_df.filter(f"{field_path(sync_column)} = {sync_number}")
            with self.folder.commit():
                self.apply(batch_df, build_sync_progress({sync_number: count}))
                self.folder.append(
                    _MERGES,
                    self._counts(batch_df.columns, sync_number),
                    partition="sync",
                )

    def merges(self) -> DataFrame:
        """Return the ``inserted``, ``updated`` and ``deleted`` key counts and resulting ``live_rows`` per ``sync``."""
        return self.folder.read(_MERGES).selectExpr(
            "*", "sum(inserted - deleted) OVER (ORDER BY sync) AS live_rows"
        )

    def _merge(self, first_new_index: int) -> None:
        """Save the merge's target and source, then merge. Both stay readable, as replaced parts are never deleted."""
        incoming_df = self.received(slice(first_new_index, None))
        self._last_merged = (
            self.received(slice(first_new_index), self.ranges_of(incoming_df)),
            incoming_df,
        )
        super()._merge(first_new_index)

    def _counts(self, columns: Sequence[str], sync_number: int) -> DataFrame:
        """Count the last batch's changes to ``columns``. Only its deduplicated rows, one per key, are read."""
        stored_df, incoming_df = self._last_merged
        counts_df = compute_merge_counts(
            stored_df, incoming_df.selectExpr(*map(quoted, columns)), self.rules
        )
        return counts_df.selectExpr(f"{sync_number}L AS sync", "*")

    def _restart(
        self,
        completed_df: DataFrame,
        completed_syncs: Mapping[int, int],
        pending_syncs: Mapping[int, int],
    ) -> None:
        with self.folder.commit():
            self.folder.drop(RECEIVED)
            self.folder.drop(REJECTED)
            self.folder.drop(_MERGES, partitions=set(map(str, pending_syncs)))
            self.folder.notes["progress"] = {}
            self.apply(completed_df, build_sync_progress(completed_syncs))
            self.folder.declare(_MERGES, self._counts(completed_df.columns, 0).schema)
