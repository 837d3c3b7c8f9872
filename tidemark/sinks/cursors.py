"""A progress table with one cursor per connection, for when there are too many to store in a checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.cursors import NEXT_CURSOR
from tidemark.sinks.destination import ROWS
from tidemark.sinks.folder import TableFolder


class CursorTable:
    """Stores the ``next_cursor`` of each scope. Cursors never move backwards, so saving is idempotent."""

    def __init__(self, spark: SparkSession, path: str, scope: str):
        self.folder = TableFolder(spark, path)
        self.scope = scope

    @property
    def last_run(self) -> int | str | None:
        """The ID of the run that last saved cursors."""
        return self.folder.notes.get("run")

    def read(self) -> DataFrame:
        return self.folder.read(ROWS)

    def save(self, cursors_df: DataFrame, run_id: int | str) -> None:
        """Advance the cursors of the scopes in ``cursors_df``, leaving other scopes unchanged."""
        updated_df = cursors_df.select(self.scope, NEXT_CURSOR)
        if self.last_run is not None:
            updated_df = (
                updated_df.union(self.read())
                .groupBy(self.scope)
                .agg(F.max(NEXT_CURSOR).alias(NEXT_CURSOR))
            )
        with self.folder.commit():
            self.folder.replace(ROWS, updated_df)
            self.folder.notes["run"] = run_id

    def remove(self, scopes_df: DataFrame) -> None:
        """Delete the cursors of the given scopes, so that they can restart from an earlier position."""
        if self.last_run is not None:
            with self.folder.commit():
                self.folder.replace(
                    ROWS, self.read().join(scopes_df, self.scope, "left_anti")
                )

    def reset(self) -> None:
        """Delete all cursors."""
        with self.folder.commit():
            self.folder.forget()
