"""Skew-tolerant joins between synced tables. None fans out rows or routes a hot key through a single task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import IntegralType, StringType

from tidemark.functions.sql import (
    all_of,
    field_path,
    is_in,
    quoted,
    struct_of,
    tuple_of,
)
from tidemark.operators.timeline import apply_keyed_window
from tidemark.runtime import materialize

IS_PARENT = "_is_parent"

# A longer IN list would skip little data and slow down query planning.
MAX_IN_LIST_KEYS = 1000

# Maximum Bloom filter size in 64-bit words. With three million keys the false positive rate is under 2%.
_FILTER_WORDS = 1 << 19


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str] | Mapping[str, str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a lookup table that is unique on its ``on`` columns, using null-safe equality.

    ``on`` lists shared columns, or maps the table's columns to expressions over ``rows``. The join key
    is a struct, so Spark shuffles both sides instead of reusing the partitioning of the aggregate
    that built the table. Only then can adaptive query execution split a skewed partition.
    A table that turns out to be small is broadcast as usual.
    """
    key_exprs = on if isinstance(on, Mapping) else {name: quoted(name) for name in on}
    value_cols = [quoted(name) for name in table.columns if name not in key_exprs]
    keyed_df = table.selectExpr(
        f"{tuple_of(map(quoted, key_exprs))} AS _lookup", *value_cols
    )
    return rows.join(
        keyed_df, expr(f"{tuple_of(key_exprs.values())} = _lookup"), how
    ).drop("_lookup")


def build_pushdown_filter(keys_df: DataFrame, columns: Sequence[str]) -> str:
    """Build a predicate that keeps every row whose ``columns`` match a row of ``keys_df``, and possibly others.

    A join reads every row before dropping any, whereas predicate pushdown lets Parquet skip whole row groups. Apply it
    before the join, never instead of it: it is just ``true`` if there are too many keys or no string or integer column.
    """
    cols = [
        quoted(c)
        for c in columns
        if isinstance(keys_df.schema[c].dataType, (StringType, IntegralType))
    ]
    if (
        not cols
        or len(keys := keys_df.selectExpr(*cols).distinct().take(MAX_IN_LIST_KEYS + 1))
        > MAX_IN_LIST_KEYS
    ):
        return "true"
    value_sets = ({key[i] for key in keys} - {None} for i in range(len(cols)))
    return all_of(
        f"({c} IS NULL OR {is_in(c, sorted(values))})"
        for c, values in zip(cols, value_sets, strict=True)
    )


def prefilter_by_keys(
    rows: DataFrame, value_expr: str, keys_df: DataFrame
) -> DataFrame:
    """Keep the rows whose ``value_expr`` occurs in the single column of ``keys_df``, plus some false positives.

    Apply it before a join, never instead of it. With too many keys to broadcast, a join shuffles and sorts
    every row, whereas a Bloom filter of the keys has a bounded size and drops rows before the shuffle.
    """
    (key_col, key_type), (_, value_type) = (
        *keys_df.dtypes,
        *rows.selectExpr(value_expr).dtypes,
    )
    # Equal values may hash differently if their types differ or a collation applies.
    if key_type != value_type or " collate " in key_type:
        return rows

    def build_bloom_exprs(key_expr: str) -> tuple[str, str]:
        bit_exprs = (
            f"shiftleft(1L, int(shiftright(xxhash64({key_expr}), {shift}) & 63))"
            for shift in (40, 46, 52)
        )
        return (
            f"pmod(xxhash64({key_expr}), {_FILTER_WORDS})",
            f"({' | '.join(bit_exprs)})",
        )

    word_index, bitmask = build_bloom_exprs(quoted(key_col))
    bloom_df = keys_df.groupBy(expr(word_index).alias("_word")).agg(
        expr(f"bit_or({bitmask}) AS _bits")
    )
    word_index, bitmask = build_bloom_exprs(value_expr)
    return rows.join(
        broadcast(bloom_df),
        expr(f"{word_index} = _word AND ({bitmask} & ~_bits) = 0"),
        "left_semi",
    )


def disable_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a join side that comes straight from parsed JSON.

    Spark estimates its size from the compressed pages and ignores that each holds many records, so it
    could underestimate a very large side and broadcast it.
    """
    return rows.hint("merge")


def join_to_parents(
    children_df: DataFrame,
    parents_df: DataFrame,
    on: Sequence[str],
    carry_cols: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Return each child row that has a parent, once, with the parent's ``carry_cols``.

    Parent versions are deduplicated by taking the minimum of each column; null keys never match.
    ``how="left"`` also keeps orphaned children, and ``"left_anti"`` returns only the orphans.
    """
    keyed_df = parents_df.filter(all_of(f"{quoted(name)} IS NOT NULL" for name in on))
    if carry_cols:
        deduped_df = keyed_df.groupBy(*map(quoted, on)).agg(
            *(F.min(quoted(name)).alias(name) for name in carry_cols)
        )
    else:
        deduped_df = keyed_df.selectExpr(*map(quoted, on)).distinct()
    return lookup(children_df, deduped_df, on, how)


@dataclass(frozen=True)
class ParentLink:
    """A parent-child relationship between rows of one table, distinguished by the `IS_PARENT` flag.

    choose: selects the eligible parents, e.g. those currently open, from all their versions. By default all qualify.
    chosen_by: the parent columns that are only needed by ``choose``.
    parent_id: the columns or dotted paths that identify a parent across versions, if ``on`` may differ between them.
    """

    on: Sequence[str]
    carry: Sequence[str] = ()
    choose: Callable[[DataFrame], DataFrame] | None = None
    chosen_by: Sequence[str] = ()
    parent_id: Sequence[str] = ()

    @property
    def lasting(self) -> list[str]:
        """The stable join keys, on which a child matches every parent row that can affect it."""
        return [
            name
            for name in self.on
            if not self.choose or name in (self.parent_id or self.on)
        ]

    def children(self, df: DataFrame) -> DataFrame:
        return df.filter(f"NOT {IS_PARENT}").drop(
            IS_PARENT, *self.carry, *self.chosen_by
        )

    def parents(self, df: DataFrame) -> DataFrame:
        parents_df = df.filter(IS_PARENT)
        return self.choose(parents_df) if self.choose else parents_df

    def keys(self, rows: DataFrame) -> DataFrame:
        return rows.selectExpr(*map(quoted, self.on)).distinct()

    def sharing_keys(self, rows: DataFrame, other_df: DataFrame) -> DataFrame:
        """Return the rows whose join key occurs in ``other_df``."""
        return lookup(rows, self.keys(other_df), self.on, "left_semi")

    def versions(self, subset_df: DataFrame, parents_df: DataFrame) -> DataFrame:
        """Return all versions of the parents in ``subset_df`` if ``choose`` needs them, otherwise ``subset_df``."""
        if not self.choose:
            return subset_df
        id_expr = tuple_of(map(field_path, self.parent_id or self.on))
        return lookup(
            parents_df,
            subset_df.selectExpr(f"{id_expr} AS _id").distinct(),
            {"_id": id_expr},
            "left_semi",
        )

    def attach(self, children_df: DataFrame, parents_df: DataFrame) -> DataFrame:
        """Inner-join children to their parents and drop the helper columns."""
        return self.finish(
            join_to_parents(children_df, parents_df, self.on, self.carry)
        )

    def finish(self, joined_df: DataFrame) -> DataFrame:
        """Drop the parent flag and the temporary join keys, whose names start with an underscore."""
        return joined_df.drop(
            IS_PARENT, *(name for name in self.on if name.startswith("_"))
        )


def reconcile_rows(
    expected_df: DataFrame, actual_df: DataFrame, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Return the expected rows that no actual row matches on all mapped columns, using null-safe equality.

    ``column_mapping`` maps columns of ``expected_df`` to columns or dotted paths in ``actual_df``.
    """
    mapped_df = actual_df.selectExpr(
        *(f"{field_path(path)} AS {quoted(c)}" for c, path in column_mapping.items())
    )
    return lookup(expected_df, mapped_df.distinct(), list(column_mapping), "left_anti")


def as_of_join(
    rows: DataFrame,
    versions_df: DataFrame,
    key_col: str,
    at: str,
    valid_from: str,
    tie_breaker: str,
) -> DataFrame:
    """Join each row to the latest version of its key with ``valid_from`` at or before the row's time ``at``.

    Both sides have ``key_col``. Among versions with the same ``valid_from``, the greatest ``tie_breaker``
    wins. The added columns are null if there is no such version, or if the key or time is null.
    Rows and versions are unioned into one timeline per key, which avoids the fan-out of a range join.
    """

    def pack_columns(df: DataFrame, exclude: Sequence[str] = ()) -> str:
        return struct_of(
            {name: quoted(name) for name in df.columns if name not in exclude}
        )

    right_df = versions_df.filter(
        f"{quoted(key_col)} IS NOT NULL AND {quoted(valid_from)} IS NOT NULL"
    ).selectExpr(
        f"{quoted(key_col)} AS _id",
        f"{quoted(valid_from)} AS _time",
        f"{quoted(tie_breaker)} AS _tie",
        f"{pack_columns(versions_df, [key_col, tie_breaker])} AS _version",
    )
    left_df = rows.selectExpr(
        f"{quoted(key_col)} AS _id",
        f"{quoted(at)} AS _time",
        f"{pack_columns(rows)} AS _row",
        f"xxhash64(to_json({pack_columns(rows)})) AS _spread",
    )
    events_df = materialize(right_df.unionByName(left_df, allowMissingColumns=True))
    # _spread salts rows with the same timestamp across ranges. It is null for versions, so they sort before those rows.
    filled_df = apply_keyed_window(
        events_df,
        ["_id"],
        ["_time", "_spread", "_tie"],
        lambda df, timeline: timeline.last_known(df, "_then", "_version"),
    )
    return filled_df.filter("_row IS NOT NULL").select("_row.*", "_then.*")
