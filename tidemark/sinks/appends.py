"""Append-style destinations."""

from __future__ import annotations

import itertools
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import IntegralType, StructType, TimestampType

from tidemark.functions.faults import ERRORS_COLUMN, RAW_COLUMN, missing
from tidemark.functions.nested import get_field_type
from tidemark.functions.sql import any_of, is_in
from tidemark.functions.times import SECONDS_PER_DAY
from tidemark.operators.conform import add_validation_errors, nullify_columns
from tidemark.operators.joins import (
    IS_PARENT,
    ParentLink,
    join_to_parents,
    lookup,
    build_pushdown_filter,
)
from tidemark.runtime import materialize
from tidemark.sinks.destination import (
    RECEIVED,
    ROWS,
    WAITING,
    Destination,
    KeyedDestination,
)

_PARENTS, _CHILDREN = "parents", "children"

# A batch's timestamps are grouped into buckets of this length, then merged into at most this many intervals.
_TIME_BUCKET_SECONDS = 600
_MAX_INTERVALS = 32


class AppendTable(Destination):
    """Appends every valid row of every batch. Keys are ignored and duplicates are retained."""

    @property
    def bookmark(self) -> str:
        """A marker for the current end of the table, to pass to `read_after`."""
        return ["", *self.folder.paths(RECEIVED)][-1]

    def read_after(self, bookmark: str | None) -> DataFrame:
        """Return the rows appended since a `bookmark`, or all rows if the table has been reset since then."""
        paths = self.folder.paths(RECEIVED)
        return self.received(
            slice(paths.index(bookmark) + 1 if bookmark in paths else 0, None)
        )


class TimeSliceTable(Destination):
    """Stores records partitioned by time slice. Refetching a slice overwrites its partition."""

    def _partition(self, schema: StructType) -> str:
        return "unix_seconds(slice_start)"

    def _merge(self, first_new_index: int) -> None:
        self.folder.drop(
            RECEIVED, slice(first_new_index), self._touched(first_new_index)
        )


class DeduplicatedTable(KeyedDestination):
    """Stores each distinct change once. Rows with the same key, sequence and payload are duplicates.

    The table itself is the deduplication state, so no watermark is needed and late rows are never dropped.
    A duplicate has the same sequence (a timestamp or epoch seconds) as the original. The table is therefore
    partitioned by day, and each batch is compared only with the time intervals it covers before being written.
    """

    def stored_beside(self, batch_df: DataFrame) -> DataFrame:
        """Return the stored rows a batch could duplicate, pruning other days and skipping other times in the scan."""
        day_expr = self._partition(batch_df.schema)
        sequence = self.rules.sequence
        seconds_expr = f"try_cast({sequence} AS BIGINT)"
        sequence_type = get_field_type(batch_df.schema, self.rules.sequence_by)
        overlapping_df = batch_df.filter(
            is_in(day_expr, self.folder.partitions(RECEIVED))
        )
        buckets = overlapping_df.groupBy(
            expr(day_expr), expr(f"{seconds_expr} DIV {_TIME_BUCKET_SECONDS}")
        )
        buckets = buckets.agg(
            expr(f"min({seconds_expr})"), expr(f"max({seconds_expr})")
        ).collect()
        stored_df = self.received(partitions={bucket[0] for bucket in buckets})
        if not isinstance(sequence_type, (TimestampType, IntegralType)):
            return stored_df
        bound_template = (
            "timestamp_seconds({})"
            if isinstance(sequence_type, TimestampType)
            else "{}"
        )
        intervals = _merge_intervals(
            (first, last + 1) for *_, first, last in buckets if first is not None
        )
        predicates = (
            f"{sequence} >= {bound_template.format(start)} AND {sequence} < {bound_template.format(end)}"
            for start, end in intervals
        )
        return stored_df.filter(any_of(predicates))

    def _identity(self, schema: StructType) -> list[str]:
        """Return the expressions that, together with the key, identify duplicates."""
        return [self.rules.sequence, *self.rules.payload_values(schema)]

    def _partition(self, schema: StructType) -> str:
        return f"string(zeroifnull(try_cast({self.rules.sequence} AS BIGINT) DIV {SECONDS_PER_DAY}))"

    def _screen(self, batch_df: DataFrame) -> DataFrame:
        """Deduplicate within the batch and against stored rows in one shuffle. Stored rows take precedence."""
        rules = self.rules
        required_fields = [*self.rules.keys, self.rules.sequence_by]
        df = add_validation_errors(batch_df, missing(required_fields))
        is_stored = f"{ERRORS_COLUMN} IS NULL"
        if self.is_loaded:
            stored_df = self.stored_beside(df)
            unused_columns = {*rules.tie_breakers, *rules.uncompared} - {
                path.partition(".")[0] for path in required_fields
            }
            # Either side may have fields that the other lacks. Only batch rows have a non-null errors column.
            df = nullify_columns(
                stored_df, "true", set(stored_df.columns) - unused_columns
            ).unionByName(df, allowMissingColumns=True)
        dedup_exprs = self._identity(df.drop(ERRORS_COLUMN, RAW_COLUMN).schema)
        return self._winners(df, dedup_exprs, preferring=[is_stored]).filter(
            f"NOT ({is_stored})"
        )


class ChildTable(Destination):
    """Stores child rows that have a qualifying parent. Unmatched children are buffered until one arrives.

    The join is maintained incrementally. Each batch joins its own children and any buffered children whose parent
    it contains. If the link selects among parents, it also retracts stored children whose parent no longer
    qualifies. Other children are rewritten only if they share a part with the affected rows.
    """

    def __init__(self, spark: SparkSession, path: str, link: ParentLink, **options):
        super().__init__(spark, path, **options)
        self._link = link
        self._settings["layout"] = "parents apart"

    def read(self) -> DataFrame:
        return self._link.finish(self.folder.read(ROWS))

    def waiting(self) -> DataFrame:
        """Return the children that have no qualifying parent yet."""
        return self.folder.read(WAITING).drop(IS_PARENT, *self._link.carry)

    def _partition(self, schema: StructType) -> str:
        return f"IF({IS_PARENT}, '{_PARENTS}', '{_CHILDREN}')"

    def _merge(self, first_new_index: int) -> None:
        link = self._link
        new_parts = slice(first_new_index, None)
        has_new_parents = _PARENTS in self._touched(first_new_index)
        children_df = link.children(self.received(new_parts, [_CHILDREN]))
        new_parents_df = self.received(new_parts, [_PARENTS])
        self.folder.drop(RECEIVED, partitions=[_CHILDREN])
        known_parents_df = self.received()
        if self.folder.schema(ROWS) is None:
            parents_df = link.parents(known_parents_df)
        else:
            known_parents_df = known_parents_df.filter(
                build_pushdown_filter(
                    link.keys(new_parents_df).union(link.keys(children_df)),
                    link.lasting,
                )
            )
            changed_keys_df = link.keys(link.versions(new_parents_df, known_parents_df))
            affected_keys_df = materialize(
                changed_keys_df.union(link.keys(children_df))
            )
            parents_df = materialize(
                link.parents(
                    link.versions(
                        link.sharing_keys(known_parents_df, affected_keys_df),
                        known_parents_df,
                    )
                )
            )
            for detached_df in (
                self._reconsidered(affected_keys_df, parents_df)
                if has_new_parents
                else ()
            ):
                children_df = children_df.unionByName(
                    detached_df.drop(IS_PARENT, *link.carry), allowMissingColumns=True
                )
        joined_df = join_to_parents(
            children_df, parents_df, link.on, [*link.carry, IS_PARENT], "left"
        )
        for dataset in (ROWS, WAITING):
            self.folder.declare(dataset, joined_df.schema)
        self.folder.distribute(joined_df, f"IF({IS_PARENT}, '{ROWS}', '{WAITING}')")

    def _reconsidered(
        self, affected_keys_df: DataFrame, parents_df: DataFrame
    ) -> list[DataFrame]:
        """Remove and return buffered children that now have a parent and stored children that no longer have one."""
        link = self._link
        parent_keys_df = self._link.keys(parents_df)
        detached_dfs = [self._take(WAITING, parent_keys_df, link.on)]
        if link.choose:
            detached_dfs.append(
                self._take(
                    ROWS,
                    lookup(affected_keys_df, parent_keys_df, link.on, "left_anti"),
                    link.on,
                )
            )
        return [df for df in detached_dfs if df is not None]


def _merge_intervals(intervals: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge disjoint intervals across all but the widest gaps, to keep the resulting filter short."""
    intervals = sorted(intervals)
    indices_by_gap = sorted(
        range(1, len(intervals)),
        key=lambda index: intervals[index - 1][1] - intervals[index][0],
    )
    boundaries = sorted({0, len(intervals), *indices_by_gap[: _MAX_INTERVALS - 1]})
    return [
        (intervals[start][0], intervals[stop - 1][1])
        for start, stop in itertools.pairwise(boundaries)
    ]
