"""Base classes for destinations: exactly-once batch writes, quarantine, schema evolution and full refresh."""

from __future__ import annotations

import dataclasses
import itertools
import json
import logging
import math
from collections.abc import Collection, Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemark.functions.faults import ERRORS_COLUMN, IS_REJECTED, RAW_COLUMN, missing
from tidemark.functions.nested import widened
from tidemark.operators.changes import ROW_TEXT_EXPR, ChangeRules
from tidemark.operators.conform import add_validation_errors
from tidemark.operators.joins import lookup
from tidemark.operators.timeline import get_max_row_per_group
from tidemark.sinks.folder import ALL_FOLDERS, TableFolder

RECEIVED = "received"
REJECTED = "rejected"
ROWS = "rows"
WAITING = "waiting"

_SYNC_KEY_PREFIX = "sync "

_log = logging.getLogger(__name__)


class RejectedRowsError(ValueError):
    """Raised when a destination in strict mode receives invalid rows."""


class InconsistentProgressError(RuntimeError):
    """Stored rows, saved progress and landed input are out of sync, so continuing would skip or duplicate rows."""


def build_sync_progress(row_counts: Mapping[int, int]) -> dict[str, int]:
    """Build progress entries holding the row count of each sync, so that late-arriving rows can be detected."""
    return {
        f"{_SYNC_KEY_PREFIX}{sync_id}": row_count
        for sync_id, row_count in row_counts.items()
    }


class Destination:
    """A table that is loaded incrementally in batches. The base implementation appends every valid row.

    A batch's valid rows, quarantined rows and feed progress are committed atomically, so a run can be
    interrupted at any point and restarted. Subclasses define how to validate and filter a batch
    (`_screen`), how to merge it into the table (`_merge`) and how to `read` the result.

    strict: fail on the first batch with an invalid row, writing none of that batch, instead of quarantining.
    settings: any other configuration that affects the stored rows. If it differs from that of the initial
        load, the table rejects new batches until it is `reset`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        strict: bool = False,
        settings: Mapping[str, Any] | None = None,
    ):
        self.folder = TableFolder(spark, path)
        self._strict = strict
        self._settings = {"kind": type(self).__name__, **(settings or {})}

    @property
    def progress(self) -> dict[str, int]:
        """The last applied offset of each feed."""
        return dict(self.folder.notes.get("progress", {}))

    @property
    def is_loaded(self) -> bool:
        """Whether a batch, even an empty one, has been applied since the last `reset`."""
        return "settings" in self.folder.notes

    @property
    def part_count(self) -> int:
        """The number of parts in the `received` dataset."""
        return len(self.folder.paths(RECEIVED))

    def checkpoint(self, feed: str) -> str:
        """Return the checkpoint location for a stream writing to this table. The location changes on `reset`."""
        return f"{self.folder.path}/checkpoints/{self.folder.notes.get('generation', 0)}/{feed}"

    def check_settings(self) -> None:
        """Raise if the table was loaded with different settings."""
        if self.is_loaded and self.folder.notes["settings"] != self._stored_settings():
            saved = self.folder.notes["settings"]
            current = self._stored_settings()
            raise ValueError(
                f"{self.folder.path} was loaded with {saved}, not {current}; it needs a full refresh"
            )

    def has_applied(self, progress: Mapping[str, int]) -> bool:
        """Return whether ``progress`` is non-empty and every feed in it has already reached the given offset."""
        saved = self.progress
        return bool(progress) and all(
            feed in saved and saved[feed] >= offset for feed, offset in progress.items()
        )

    def pending_syncs(self, row_counts: Mapping[int, int]) -> dict[int, int]:
        """Given row counts in ascending sync order, return the first new or grown sync and all later ones."""
        return dict(
            itertools.dropwhile(
                lambda sync: self.has_applied(build_sync_progress(dict([sync]))),
                row_counts.items(),
            )
        )

    def check_still_landed(
        self, row_counts: Mapping[int, int], since: float = -math.inf
    ) -> None:
        """Raise if any applied sync from ``since`` onward has lost landed rows and so cannot be replayed."""
        for feed, applied_count in self.progress.items():
            sync_id = int(feed.removeprefix(_SYNC_KEY_PREFIX))
            if sync_id >= since and row_counts.get(sync_id, 0) < applied_count:
                raise InconsistentProgressError(
                    f"late rows need {feed} to be applied again, but rows of it have been removed"
                )

    def holds(self, schema: StructType) -> bool:
        """Return whether the table has been loaded and already has every field of ``schema``."""
        stored_schema = self.folder.schema(RECEIVED)
        return (
            stored_schema is not None
            and widened(stored_schema, schema) == stored_schema
        )

    def apply(
        self, batch_df: DataFrame, progress: Mapping[str, int] | None = None
    ) -> bool:
        """Write a batch of validated or unvalidated rows. Return False if ``progress`` shows it was already applied."""
        self.check_settings()
        if self.has_applied(progress or {}):
            _log.info("%s already holds the batch at %s", self.folder.path, progress)
            return False
        validated_df = self._screen(batch_df)
        with self.folder.commit():
            self._store(validated_df)
            self.advance(progress or {})
        _log.info(
            "%s is at version %d, progress %s",
            self.folder.path,
            self.folder.version,
            self.progress,
        )
        return True

    def catching_up(self) -> AbstractContextManager[None]:
        """Return a context for processing a backlog split into arbitrary batches. Only snapshot tables need it."""
        return nullcontext()

    def advance(self, progress: Mapping[str, int]) -> None:
        """Record progress. Must be called in the same commit that writes the corresponding rows."""
        self.folder.notes["progress"] = {**self.progress, **progress}
        self.folder.notes["settings"] = self._stored_settings()

    def remove(self, keys_df: DataFrame) -> None:
        """Delete every stored or quarantined row that matches ``keys_df``, joining on all of its columns.

        Only the parts that contain matching rows are rewritten.
        """
        with self.folder.commit():
            for name in (RECEIVED, REJECTED, ROWS, WAITING):
                self._take(name, keys_df, keys_df.columns)

    def release(self, keys_df: DataFrame) -> DataFrame | None:
        """Remove and return the waiting rows that match ``keys_df``, or None if none match. Call within a commit."""
        return self._take(WAITING, keys_df, keys_df.columns)

    @property
    def visible(self) -> tuple[Sequence[str], str]:
        """The datasets that `read` scans, and the filter predicate it applies to them."""
        return [RECEIVED if self.folder.schema(ROWS) is None else ROWS], "true"

    def read(self) -> DataFrame:
        """Return the table as of the last commit."""
        return self.received()

    def received(
        self, parts: slice = ALL_FOLDERS, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Return the valid rows retained from the batches applied so far."""
        return self.folder.read(RECEIVED, parts, partitions).drop(
            ERRORS_COLUMN, RAW_COLUMN
        )

    def quarantine(self) -> DataFrame:
        """Return the quarantined rows with their validation errors."""
        return self.folder.read(REJECTED)

    def reset(self) -> None:
        """Discard all rows and progress, so that the next run does a full refresh."""
        with self.folder.commit():
            generation = self.folder.notes.get("generation", 0)
            self.folder.forget()
            self.folder.notes["generation"] = generation + 1

    def _screen(self, batch_df: DataFrame) -> DataFrame:
        return (
            batch_df
            if ERRORS_COLUMN in batch_df.columns
            else add_validation_errors(batch_df, [])
        )

    def _partition(self, schema: StructType) -> str | None:
        """Return the partition expression for received rows, if any."""
        return None

    def _store(self, validated_df: DataFrame) -> None:
        first_new_part = self.part_count
        self._receive(validated_df, self._partition(validated_df.schema))
        self._merge(first_new_part)

    def _merge(self, first_new_part: int) -> None:
        """Merge the batch, stored as the received parts from ``first_new_part`` onward. Runs within the commit."""

    def _take(
        self, name: str, keys_df: DataFrame, on: Sequence[str] | Mapping[str, str]
    ) -> DataFrame | None:
        """Remove and return a dataset's rows that match ``keys_df`` (see `lookup`), or None if none match."""
        if not (
            matched_paths := self.folder.holding(
                name, lambda df: lookup(df, keys_df, on, "left_semi")
            )
        ):
            return None
        detached_df = self.folder.detach(name, matched_paths)
        self._put_back(name, lookup(detached_df, keys_df, on, "left_anti"))
        return lookup(detached_df, keys_df, on, "left_semi")

    def _put_back(self, name: str, df: DataFrame) -> None:
        self.folder.append(
            name,
            df,
            self._partition(df.schema) if name in (RECEIVED, REJECTED) else None,
        )

    def _touched(self, first_new_part: int) -> set[str]:
        return self.folder.partitions(RECEIVED, slice(first_new_part, None))

    def _receive(self, validated_df: DataFrame, partition_expr: str | None) -> None:
        first_rejected_part = len(self.folder.paths(REJECTED))
        for name in (RECEIVED, REJECTED):
            self.folder.declare(name, validated_df.schema)
        route_expr = f"IF({IS_REJECTED}, '{REJECTED}', '{RECEIVED}')"
        self.folder.distribute(validated_df, route_expr, partition_expr)
        self._report_rejected(first_rejected_part)

    def _report_rejected(self, first_rejected_part: int) -> None:
        if len(self.folder.paths(REJECTED)) == first_rejected_part:
            return
        _log.info(
            "%s quarantines rows in %s",
            self.folder.path,
            self.folder.paths(REJECTED)[-1],
        )
        if self._strict:
            error = self.folder.read(
                REJECTED, slice(first_rejected_part, None)
            ).first()[ERRORS_COLUMN][0]
            raise RejectedRowsError(
                f"the batch has faulty rows, such as {error.field}: {error.reason}"
            )

    def _stored_settings(self) -> dict[str, Any]:
        return json.loads(json.dumps(self._settings, default=str))


class KeyedDestination(Destination):
    """A destination whose rows are keyed and ordered by `ChangeRules`. Rows with null keys are quarantined."""

    def __init__(self, spark: SparkSession, path: str, rules: ChangeRules, **options):
        super().__init__(spark, path, **options)
        self.rules = rules
        self._settings |= dataclasses.asdict(rules)

    def _screen(self, batch_df: DataFrame) -> DataFrame:
        return add_validation_errors(batch_df, missing(self.rules.keys))

    def _winners(
        self,
        df: DataFrame,
        extra_keys: Sequence[str] = (),
        preferring: Sequence[str] = (),
    ) -> DataFrame:
        """Deduplicate valid rows by key and ``extra_keys``. Each distinct rejected row is kept as its own group.

        Rows are ranked by ``preferring`` first (highest wins), then by the precedence defined in the rules.
        """
        schema = df.schema
        group_exprs = [
            *self.rules.key_values(schema),
            *extra_keys,
            f"IF({IS_REJECTED}, {ROW_TEXT_EXPR}, NULL)",
        ]
        return get_max_row_per_group(
            df, group_exprs, [*preferring, *self.rules.precedence(schema)]
        )
