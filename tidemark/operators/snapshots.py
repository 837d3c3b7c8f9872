"""Diff and version full snapshots of a table, where a missing key means a deletion.

The rules' ``sequence_by`` column holds the snapshot version, such as its sync number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.faults import ROOT_PATH, ValidationCheck, missing
from tidemark.functions.sql import (
    array_of,
    field_path,
    literal,
    is_in,
    struct_of,
    tuple_of,
)
from tidemark.operators.changes import IS_CURRENT, VALID_FROM, VALID_TO, ChangeRules
from tidemark.operators.conform import add_validation_errors
from tidemark.operators.joins import lookup

# Sync numbers are collected to the driver for iteration. This limit raises an error if the wrong column is used.
MAX_VERSIONS = 100_000

_DUPLICATE_KEY = "repeated_key"


def count_rows_by_version(
    df: DataFrame, version_col: str, weight: str = "1"
) -> dict[int, int]:
    """Return the row count of each version (one per sync) in version order, counting each row ``weight`` times."""
    counts = (
        df.groupBy(F.expr(field_path(version_col)))
        .agg(F.expr(f"sum({weight})"))
        .take(MAX_VERSIONS + 1)
    )
    if len(counts) > MAX_VERSIONS:
        raise ValueError(
            f"{version_col} has more than {MAX_VERSIONS} values, which is too many for sync numbers"
        )
    return dict(
        sorted(
            (version, row_count) for version, row_count in counts if version is not None
        )
    )


def list_versions(df: DataFrame, version_col: str) -> list[int]:
    """Return the distinct versions in ascending order."""
    return list(count_rows_by_version(df, version_col))


def get_latest_snapshot(
    df: DataFrame, version_col: str, among: DataFrame | None = None
) -> DataFrame:
    """Return the rows of the latest version, or of the latest version in ``among`` if given."""
    (latest_version,) = (
        (df if among is None else among)
        .selectExpr(f"max({field_path(version_col)})")
        .first()
    )
    return df.filter(f"{field_path(version_col)} = {literal(latest_version)}")


def validate_snapshots(df: DataFrame, rules: ChangeRules) -> DataFrame:
    """Add validation errors for null keys or versions, and for lower-precedence duplicates of a key in a snapshot."""
    schema = df.schema
    dedup_key = tuple_of([*rules.key_values(schema), rules.sequence])
    precedence = tuple_of(rules.precedence(schema)[1:])
    duplicates_df = (
        df.selectExpr(f"{dedup_key} AS _listing", f"{precedence} AS _precedence")
        .groupBy("_listing")
        .agg(F.expr("max(_precedence) AS _winner"), F.expr("count(*) AS _copies"))
        .filter("_copies > 1")
        .drop("_copies")
    )
    joined_df = lookup(
        df.selectExpr("*", f"{precedence} AS _own"),
        duplicates_df,
        {"_listing": dedup_key},
        "left",
    )
    duplicate_check = ValidationCheck(
        ROOT_PATH, _DUPLICATE_KEY, f"{rules.has_key} AND _own < _winner"
    )
    return add_validation_errors(
        joined_df, [*missing([*rules.keys, rules.sequence_by]), duplicate_check]
    ).drop("_own", "_winner")


def diff_snapshots(
    stored_df: DataFrame, snapshot_df: DataFrame, rules: ChangeRules
) -> DataFrame:
    """Classify every key of two tables with unique keys as inserted, updated, deleted or unchanged.

    The other columns come from the snapshot, or from the stored table for a deleted key.
    """

    def pack_rows(df: DataFrame, alias: str) -> DataFrame:
        row_struct = struct_of(
            {"payload": rules.payload(df.schema), "row": "struct(*)"}
        )
        return df.selectExpr(
            f"{tuple_of(rules.key_values(df.schema))} AS key",
            f"{row_struct} AS {alias}",
        )

    change_type = """CASE
        WHEN old IS NULL THEN 'inserted'
        WHEN new IS NULL THEN 'deleted'
        WHEN old.payload <=> new.payload THEN 'unchanged'
        ELSE 'updated' END"""
    joined_df = pack_rows(stored_df, "old").join(
        pack_rows(snapshot_df, "new"), "key", "full_outer"
    )
    return joined_df.selectExpr(
        f"{change_type} AS change", "coalesce(new.row, old.row) AS row"
    ).select("change", "row.*")


def build_snapshot_intervals(
    df: DataFrame,
    rules: ChangeRules,
    versions: Sequence[int],
    open_rows_df: DataFrame | None = None,
) -> DataFrame:
    """Build validated SCD Type 2 rows with validity intervals from the successive snapshots in ``versions``.

    A row stays valid while consecutive snapshots contain its key with the same payload. ``open_rows_df``, the
    current rows of an existing history, are extended or closed. Rows with a null key or version, and
    lower-precedence duplicates of a key, are returned with a validation error. Requires a single shuffle.
    """
    schema = df.schema
    versions_expr = array_of(map(literal, versions))
    indexed_df = df.filter(
        f"{rules.has_key} AND {is_in(rules.sequence, versions)}"
    ).selectExpr(
        "*",
        f"{rules.sequence} AS {VALID_FROM}",
        f"int(array_position({versions_expr}, {rules.sequence})) AS _turn",
    )
    if open_rows_df is not None:
        existing_df = open_rows_df.selectExpr(
            f"* EXCEPT ({VALID_TO}, {IS_CURRENT})", "0 AS _turn"
        )
        indexed_df = indexed_df.unionByName(existing_df, allowMissingColumns=True)

    key_exprs = rules.key_values(schema)
    order_by = ", ".join(f"{expr} DESC" for expr in rules.precedence(schema))
    dedup_window = (
        f"OVER (PARTITION BY {', '.join(key_exprs)}, _turn ORDER BY {order_by})"
    )
    ranked_df = indexed_df.repartition(*map(F.expr, key_exprs)).selectExpr(
        "*",
        f"rank() {dedup_window} > 1 AS _loses",
        f"row_number() {dedup_window} = 1 AS _wins",
    )
    payload = rules.payload(schema)
    partition_by = f"PARTITION BY {', '.join(key_exprs)}, _loses"
    version_window = f"OVER ({partition_by} ORDER BY _turn)"
    interval_starts_df = (
        ranked_df.filter("_wins OR _loses")
        .selectExpr(
            "* EXCEPT (_wins)",
            f"lag(_turn) {version_window} AS _turn_before",
            f"lag({payload}) {version_window} <=> {payload} AS _same",
            f"max(_turn) OVER ({partition_by}) AS _last_turn",
        )
        .filter("_loses OR NOT (_same AND _turn_before = _turn - 1)")
    )
    # `_turn` is 1-based and `get` is 0-based, so an interval's last `_turn` indexes the snapshot after it.
    valid_to_expr = f"get({versions_expr}, coalesce(lead(_turn_before) {version_window}, _last_turn))"
    version_type = indexed_df.schema[VALID_FROM].dataType.simpleString()
    intervals_df = interval_starts_df.selectExpr(
        "* EXCEPT (_turn, _turn_before, _same, _last_turn)",
        f"CAST({valid_to_expr} AS {version_type}) AS {VALID_TO}",
    ).selectExpr("*", f"{VALID_TO} IS NULL AS {IS_CURRENT}")
    validated_df = add_validation_errors(
        intervals_df, [ValidationCheck(ROOT_PATH, _DUPLICATE_KEY, "_loses")]
    ).drop("_loses")
    invalid_df = df.filter(f"NOT {rules.has_key} OR {rules.sequence} IS NULL")
    invalid_df = add_validation_errors(
        invalid_df, missing([*rules.keys, rules.sequence_by])
    )
    return validated_df.unionByName(invalid_df, allowMissingColumns=True)
