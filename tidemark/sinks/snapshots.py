"""Destinations for full snapshots, where a key missing from a snapshot is treated as deleted."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from tidemark.functions.faults import ERRORS_COLUMN, IS_REJECTED
from tidemark.functions.sql import literal
from tidemark.operators.changes import (
    IS_CURRENT,
    KEY,
    VALID_FROM,
    VALID_TO,
    ChangeRules,
    distinct_keys,
    get_latest_changes,
    split_by_keys,
)
from tidemark.operators.joins import IS_PARENT, lookup
from tidemark.operators.snapshots import (
    validate_snapshots,
    diff_snapshots,
    build_snapshot_intervals,
    count_rows_by_version,
    list_versions,
)
from tidemark.runtime import materialize
from tidemark.sinks.census import RowCountIndex
from tidemark.sinks.destination import (
    RECEIVED,
    REJECTED,
    ROWS,
    KeyedDestination,
    build_sync_progress,
)

_OPEN = "open"
_CLOSED = "closed"
_INCOMPLETE = "incomplete"
# Metadata key for the index of the first received part that has not been merged into the table yet.
_PENDING = "unsettled"


class RejectedSnapshotError(ValueError):
    """Raised when a snapshot is not applied because it is empty, truncated or out of order."""


class SnapshotScd1Table(KeyedDestination):
    """SCD type 1 table where each batch is one full snapshot that overwrites the current rows.

    allow_empty: accept a snapshot with no valid rows, which empties the table.
    max_deleted_share: reject a snapshot that would delete more than this fraction of the stored keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: ChangeRules,
        *,
        allow_empty: bool = False,
        max_deleted_share: float | None = None,
        **options,
    ):
        super().__init__(spark, path, rules, **options)
        self._allow_empty = allow_empty
        self._max_deleted_share = max_deleted_share

    def read(self) -> DataFrame:
        return self.received(slice(self.folder.notes.get("previous_parts", 0), None))

    def last_changes(self) -> DataFrame:
        """Return the per-key changes between the last two snapshots; see `diff_snapshots`."""
        previous_df = self.received(slice(self.folder.notes.get("previous_parts", 0)))
        return diff_snapshots(previous_df, self.read(), self.rules)

    def catch_up(
        self, snapshots_df: DataFrame, row_counts: Mapping[int, int] | None = None
    ) -> None:
        """Apply the latest two landed snapshots in one commit, unless they are already stored and unchanged.

        Pass ``row_counts`` from a `RowCountIndex` to avoid counting the rows of each snapshot.
        """
        last_two = dict(
            list(
                (
                    row_counts
                    or count_rows_by_version(snapshots_df, self.rules.sequence_by)
                ).items()
            )[-2:]
        )
        pending = self.pending_syncs(last_two)
        if self.progress.keys() & build_sync_progress(pending).keys():
            pending = last_two
        with self.folder.commit():
            self.folder.drop(REJECTED, partitions=set(map(str, pending)))
            for version in pending:
                self.apply(snapshots_df.filter(f"{self.rules.sequence} = {version}"))
                self.folder.notes["progress"] = build_sync_progress(last_two)

    def _screen(self, batch_df: DataFrame) -> DataFrame:
        return self._winners(validate_snapshots(batch_df, self.rules))

    def _partition(self, schema: StructType) -> str:
        return self.rules.sequence

    def _merge(self, first_new_part: int) -> None:
        if first_new_part == self.part_count and not self._allow_empty:
            raise RejectedSnapshotError(
                "the snapshot is empty; pass allow_empty to clear the table"
            )
        first_stored_part = self.folder.notes.get("previous_parts", 0)
        if self._max_deleted_share is not None:
            stored_df = self.received(slice(first_stored_part, first_new_part))
            snapshot_df = self.received(slice(first_new_part, None))
            _check_delete_threshold(
                stored_df, snapshot_df, self.rules, self._max_deleted_share
            )
        self.folder.drop(RECEIVED, slice(first_stored_part))
        self.folder.notes["previous_parts"] = first_new_part - first_stored_part


class _SnapshotHistoryMixin(KeyedDestination):
    """Stores open and closed SCD type 2 rows separately, so a new snapshot only appends to the closed rows."""

    @property
    def last_version(self) -> int | None:
        """The version of the latest applied snapshot."""
        return self.folder.notes.get("version")

    @property
    def visible(self) -> tuple[Sequence[str], str]:
        return [_OPEN, _CLOSED], "true"

    def read(self) -> DataFrame:
        return (
            self.folder.read(_CLOSED).union(self.folder.read(_OPEN)).drop(ERRORS_COLUMN)
        )

    def _extend(self, snapshots_df: DataFrame, versions: Sequence[int]) -> None:
        open_df = (
            self.folder.read(_OPEN).drop(ERRORS_COLUMN)
            if self.folder.paths(_OPEN)
            else None
        )
        self._write(
            build_snapshot_intervals(snapshots_df, self.rules, versions, open_df)
        )
        self.folder.notes["version"] = max(versions, default=self.last_version)

    def _take_back_keys(self, keys_df: DataFrame, version: int) -> DataFrame | None:
        """Roll back the given keys to just before ``version``, removing and returning the rows open at that point."""
        join_keys = {
            KEY: f"IF({VALID_TO} < {version}, NULL, {self.rules.key(self.folder.schema(_OPEN))})"
        }
        removed_dfs = [
            df
            for name in (_OPEN, _CLOSED)
            if (df := self._take(name, keys_df, join_keys)) is not None
        ]
        return (
            _before(reduce(DataFrame.unionByName, removed_dfs), version).drop(
                ERRORS_COLUMN
            )
            if removed_dfs
            else None
        )

    def _write(self, validated_df: DataFrame) -> None:
        self.folder.drop(_OPEN)
        self._add(validated_df)

    def _add(self, validated_df: DataFrame) -> None:
        for name in (_OPEN, _CLOSED):
            self.folder.declare(name, validated_df.schema)
        route_expr = f"CASE WHEN {IS_REJECTED} THEN '{REJECTED}' WHEN {IS_CURRENT} THEN '{_OPEN}' ELSE '{_CLOSED}' END"
        self.folder.distribute(
            validated_df, route_expr, f"IF({IS_REJECTED}, {self.rules.sequence}, NULL)"
        )


class SnapshotScd2Table(_SnapshotHistoryMixin):
    """SCD type 2 table where each batch contains one or more full snapshots, identified by version."""

    _new_versions: Sequence[int] = ()

    def apply(
        self, batch_df: DataFrame, progress: Mapping[str, int] | None = None
    ) -> bool:
        """Apply snapshots in ascending version order. The last applied version is skipped; older ones are rejected."""
        versions = list_versions(batch_df, self.rules.sequence_by)
        last_version = self.last_version
        if last_version is not None:
            if versions and versions[0] < last_version:
                raise RejectedSnapshotError(
                    f"snapshot {versions[0]} is older than the last one applied, {last_version}"
                )
            batch_df = batch_df.filter(f"NOT {self.rules.sequence} <=> {last_version}")
        self._new_versions = [
            version for version in versions if version != last_version
        ]
        if self.is_loaded and not self._new_versions:
            return False
        return super().apply(batch_df, progress)

    def catch_up(
        self,
        snapshots_df: DataFrame,
        accept_older: bool = False,
        census: RowCountIndex | None = None,
    ) -> None:
        """Apply the landed snapshots that are new or have gained rows since they were applied.

        If given, ``census`` identifies the late-arriving rows, and only the intervals of their keys are recomputed.
        Otherwise the whole history is rolled back to just before the changed snapshot and replayed in the same
        commit. A new snapshot that is older than the last applied one affects every key. It is rejected unless
        ``accept_older`` is set, which triggers the same rollback and replay.
        """
        row_counts = (
            census.sizes()
            if census
            else count_rows_by_version(snapshots_df, self.rules.sequence_by)
        )
        pending = self.pending_syncs(row_counts)
        last_version = self.last_version
        if self.is_loaded and not pending:
            return
        replay_versions = [
            version
            for version in pending
            if last_version is not None and version <= last_version
        ]
        out_of_order = [
            version
            for version in replay_versions
            if not self.has_applied(build_sync_progress({version: 0}))
        ]
        if out_of_order and not accept_older:
            raise RejectedSnapshotError(
                f"snapshot {out_of_order[0]} is older than the last one applied, {last_version}"
            )
        with self.folder.commit():
            if replay_versions:
                self.check_still_landed(row_counts, since=replay_versions[0])
                if census and not out_of_order:
                    self._repair(
                        snapshots_df,
                        census.rows_since(self.folder.notes.get("census", [])),
                        replay_versions,
                    )
                    self.advance(
                        build_sync_progress(
                            {
                                version: pending.pop(version)
                                for version in replay_versions
                            }
                        )
                    )
                else:
                    self._take_back(replay_versions)
            if pending or not self.is_loaded:
                self._new_versions = list(pending)
                pending_filter = (
                    f"{self.rules.sequence} >= {min(pending)}"
                    if self.is_loaded
                    else "true"
                )
                super().apply(
                    snapshots_df.filter(pending_filter), build_sync_progress(pending)
                )
            if census:
                self.folder.notes["census"] = census.edition

    def _take_back(self, versions: Sequence[int]) -> None:
        rolled_back_df = _before(
            self.folder.read(_CLOSED).union(self.folder.read(_OPEN)), versions[0]
        )
        self.folder.drop(_CLOSED)
        self.folder.drop(REJECTED, partitions=set(map(str, versions)))
        self._write(rolled_back_df)

    def _repair(
        self,
        snapshots_df: DataFrame,
        unprocessed_df: DataFrame,
        versions: Sequence[int],
    ) -> None:
        """Replay the last applied ``versions`` for the keys that have late rows in ``unprocessed_df``."""
        replay_filter = (
            f"{self.rules.sequence} BETWEEN {versions[0]} AND {versions[-1]}"
        )
        key_expr = self.rules.key(snapshots_df.schema)
        keys_df = materialize(
            distinct_keys(unprocessed_df.filter(replay_filter), self.rules)
        )
        self._take(REJECTED, keys_df, {KEY: f"IF({replay_filter}, {key_expr}, NULL)"})
        affected_df = lookup(
            snapshots_df.filter(replay_filter), keys_df, {KEY: key_expr}, "left_semi"
        )
        first_rejected_part = self._rejected_parts
        self._add(
            build_snapshot_intervals(
                affected_df,
                self.rules,
                versions,
                self._take_back_keys(keys_df, versions[0]),
            )
        )
        self._report_rejected(first_rejected_part)

    @property
    def _rejected_parts(self) -> int:
        return len(self.folder.paths(REJECTED))

    def _partition(self, schema: StructType) -> str:
        return self.rules.sequence

    def _screen(self, batch_df: DataFrame) -> DataFrame:
        return batch_df

    def _store(self, snapshots_df: DataFrame) -> None:
        """Write only history rows and rejected rows, without keeping a copy of the snapshots."""
        first_rejected_part = self._rejected_parts
        self._extend(snapshots_df, self._new_versions)
        self.folder.declare(
            REJECTED,
            StructType(
                [*snapshots_df.schema, self.folder.schema(_OPEN)[ERRORS_COLUMN]]
            ),
        )
        self._report_rejected(first_rejected_part)


class SnapshotAssembler(Protocol):
    """Assembles snapshots from paginated records."""

    def snapshot_versions(self, records_df: DataFrame) -> list[int]: ...

    def assemble(self, records_df: DataFrame) -> DataFrame: ...

    def latest_snapshot(self, records_df: DataFrame) -> DataFrame: ...

    def incomplete(self, records_df: DataFrame) -> DataFrame | None: ...


class _PagedSnapshotMixin(KeyedDestination, ABC):
    """Ingests paginated snapshots. A batch may contain any pages of any snapshots, in any order."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: ChangeRules,
        assembler: SnapshotAssembler,
        **options,
    ):
        super().__init__(spark, path, rules, **options)
        self._listing = assembler
        self._is_catching_up = False

    @contextmanager
    def catching_up(self) -> Iterator[None]:
        """Stage the batches applied in the block and merge them into the table once, on exit.

        A batch may end partway through a snapshot, whose remaining keys would look deleted. Each batch is still
        committed, so an interrupted or rejected run leaves the previous rows visible and the next run resumes there.
        """
        self._is_catching_up = True
        try:
            yield
        finally:
            self._is_catching_up = False
        with self.folder.commit():
            self._settle()

    def quarantine(self) -> DataFrame:
        """Return invalid rows, plus snapshot entries whose detail records have not arrived yet."""
        rejected_df = super().quarantine()
        if self.folder.schema(_INCOMPLETE) is None:
            return rejected_df
        return rejected_df.unionByName(
            self.folder.read(_INCOMPLETE), allowMissingColumns=True
        )

    def _screen(self, batch_df: DataFrame) -> DataFrame:
        """Validate keys, except for linked records, whose full key is only available after assembly."""
        return batch_df if IS_PARENT in batch_df.columns else super()._screen(batch_df)

    def _partition(self, schema: StructType) -> str:
        return self.rules.sequence

    def _merge(self, first_new_part: int) -> None:
        if first_new_part < self.part_count or not self.is_loaded:
            self.folder.notes.setdefault(_PENDING, first_new_part)
        if not self._is_catching_up:
            self._settle()

    def _settle(self) -> None:
        if (first_new_part := self.folder.notes.pop(_PENDING, None)) is None:
            return
        records_df = self.received()
        self._update(records_df, first_new_part)
        if (incomplete_df := self._listing.incomplete(records_df)) is not None:
            self.folder.replace(_INCOMPLETE, incomplete_df)

    @abstractmethod
    def _update(self, records_df: DataFrame, first_new_part: int) -> None:
        """Update the table from ``records_df``, which contains all received records."""


class PagedSnapshotScd1Table(_PagedSnapshotMixin):
    """SCD type 1 table holding the latest snapshot that has a valid record. Empty snapshots are ignored."""

    def __init__(self, *args, max_deleted_share: float | None = None, **options):
        super().__init__(*args, **options)
        self._max_deleted_share = max_deleted_share

    @property
    def visible(self) -> tuple[Sequence[str], str]:
        return [ROWS], "true"

    def read(self) -> DataFrame:
        return self.folder.read(ROWS)

    def _update(self, records_df: DataFrame, first_new_part: int) -> None:
        snapshot_df = get_latest_changes(
            self._listing.latest_snapshot(records_df), self.rules
        )
        if self.folder.paths(ROWS) and self._max_deleted_share is not None:
            _check_delete_threshold(
                self.read(), snapshot_df, self.rules, self._max_deleted_share
            )
        self.folder.replace(ROWS, snapshot_df)
        if IS_PARENT not in records_df.columns:
            # Older snapshots can never become current again. Linked tables keep them to join across syncs.
            self.folder.drop(
                RECEIVED,
                partitions=sorted(
                    filter(None, self.folder.partitions(RECEIVED)), key=int
                )[:-1],
            )


class PagedSnapshotScd2Table(_PagedSnapshotMixin, _SnapshotHistoryMixin):
    """SCD type 2 table. New snapshots extend the history; a late page of an applied one recomputes only its keys.

    A previously unseen older snapshot affects every key, so it triggers a full rebuild of the history.
    """

    def _update(self, records_df: DataFrame, first_new_part: int) -> None:
        applied_versions, sequence_expr = (
            self.folder.notes.get("versions", []),
            self.rules.sequence,
        )
        late_df = self.received(slice(first_new_part, None)).filter(
            f"{sequence_expr} <= {literal(self.last_version)}"
        )
        if applied_versions and set(self._listing.snapshot_versions(late_df)) <= set(
            applied_versions
        ):
            changed_versions = [
                int(version) for version in self._touched(first_new_part) if version
            ]
            if replay_versions := [
                version
                for version in applied_versions
                if version >= min(changed_versions, default=math.inf)
            ]:
                self._repair(
                    self.received(partitions=set(map(str, replay_versions))),
                    late_df,
                    replay_versions,
                )
            received_versions = filter(None, self.folder.partitions(RECEIVED))
            records_df = self.received(
                partitions={
                    version
                    for version in received_versions
                    if int(version) > self.last_version
                }
            )
        else:
            applied_versions = []
            for name in (_OPEN, _CLOSED):
                self.folder.drop(name)
        if (
            versions := self._listing.snapshot_versions(records_df)
        ) or not applied_versions:
            self._extend(self._listed(self._listing.assemble(records_df)), versions)
        self.folder.notes["versions"] = applied_versions + versions

    def _listed(self, df: DataFrame) -> DataFrame:
        return get_latest_changes(df, self.rules, per=[self.rules.sequence])

    def _repair(
        self, records_df: DataFrame, late_df: DataFrame, versions: Sequence[int]
    ) -> None:
        keys_df = materialize(
            distinct_keys(self._listing.affected(records_df, late_df), self.rules)
        )
        snapshots_df = self._listing.assemble(records_df)
        affected_df = self._listed(
            lookup(
                snapshots_df,
                keys_df,
                {KEY: self.rules.key(snapshots_df.schema)},
                "left_semi",
            )
        )
        self._add(
            build_snapshot_intervals(
                affected_df,
                self.rules,
                versions,
                self._take_back_keys(keys_df, versions[0]),
            )
        )


def _before(history_df: DataFrame, version: int) -> DataFrame:
    """Return the history as it was just before snapshot ``version``."""
    valid_to = when(col(VALID_TO) < version, col(VALID_TO))
    return history_df.filter(f"{VALID_FROM} < {version}").withColumns(
        {VALID_TO: valid_to, IS_CURRENT: valid_to.isNull()}
    )


def _check_delete_threshold(
    stored_df: DataFrame,
    snapshot_df: DataFrame,
    rules: ChangeRules,
    max_fraction: float,
) -> None:
    _, deleted_df = split_by_keys(stored_df, snapshot_df, rules)
    deleted_count = deleted_df.count()
    total_count = stored_df.count()
    if deleted_count > max_fraction * total_count:
        raise RejectedSnapshotError(
            f"the snapshot would delete {deleted_count} of {total_count} rows; it may be cut short"
        )
