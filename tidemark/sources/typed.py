"""Feeds that land as typed rows and need no parsing."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from tidemark.functions.faults import missing
from tidemark.functions.sql import quoted
from tidemark.operators.changes import ChangeRules, union_feeds
from tidemark.operators.conform import add_validation_errors
from tidemark.sources.landing import LandedFeed, Landing
from tidemark.sources.table import LINEAGE, Mode, SourceTable


@dataclass(frozen=True, kw_only=True, eq=False)
class TypedFeed(SourceTable):
    """A source that reads upserts from the landing table ``name`` and deletes from ``deletes``.

    Delete rows need at least the key and cursor. When streaming, the two tables are separate sources,
    each with its own offsets in the checkpoint.

    version: in snapshot mode, the integer column identifying the snapshot that a row belongs to.
    """

    deletes: str | None = None
    version: str = "sync_no"

    @property
    def rules(self) -> ChangeRules:
        rules = super().rules
        return (
            replace(rules, uncompared=[*rules.uncompared, self.version, LINEAGE])
            if self._is_listed
            else rules
        )

    @property
    def landed_feeds(self) -> list[LandedFeed]:
        return list(
            map(
                LandedFeed,
                (
                    [self.name, self.deletes]
                    if self.mode is Mode.CDC_WITH_DELETES
                    else [self.name]
                ),
            )
        )

    def checked(self, landing: Landing, streaming: bool = False) -> DataFrame:
        changes = landing.scan(self.name, streaming)
        if self.mode is Mode.CDC_WITH_DELETES:
            changes = union_feeds(changes, landing.scan(self.deletes, streaming))
        if self._is_listed:
            versioned_df = changes.selectExpr(
                "*", f"struct({quoted(self.version)} AS sync_no) AS {LINEAGE}"
            )
            return add_validation_errors(versioned_df, missing([self.version]))
        return add_validation_errors(changes, [])

    @property
    def _is_listed(self) -> bool:
        return self.mode is Mode.SNAPSHOT
