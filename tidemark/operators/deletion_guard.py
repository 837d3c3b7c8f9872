"""Distinguish truncated snapshots from real deletions, per scope, across a sequence of snapshots.

Each decision depends on the previous one, but only needs counts. So every member is reduced to a bitmask
of the snapshots that contain it, with bit 0 for the stored set, and every scope to a count per bitmask,
over which the decisions are folded. No task ever has to hold all the members of a scope in memory.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tidemark.functions.sql import array_of, let, literal, is_in, quoted
from tidemark.operators.joins import lookup
from tidemark.operators.snapshots import list_versions
from tidemark.runtime import materialize

# With this many versions evaluated per pass, a scope has at most 2**11 distinct bitmasks.
VERSIONS_PER_PASS = 10


def guard_deletions(
    df: DataFrame,
    scope: Sequence[str],
    member_col: str,
    version_col: str,
    max_deleted_ratio: float = 0.5,
    versions_per_pass: int = VERSIONS_PER_PASS,
) -> DataFrame:
    """Validate each version of a scope's snapshot against the last accepted snapshot.

    A snapshot is rejected if it is empty or is missing more than ``max_deleted_ratio`` of the stored members.
    The result has ``listed``, ``would_delete``, ``accepted`` and ``stored`` per scope and version.
    """
    scope_cols = [quoted(name) for name in scope]
    version_type = df.schema[version_col].dataType.simpleString()
    members_df = df.selectExpr(
        *scope_cols,
        f"{quoted(member_col)} AS _member",
        f"{quoted(version_col)} AS _version",
    )
    version_batches = list(
        itertools.batched(list_versions(df, version_col), versions_per_pass)
    ) or [()]

    # A null placeholder member with no bits set keeps every scope present, even in passes where it has no rows.
    stored_df = members_df.selectExpr(*scope_cols, "NULL AS _member", "0 AS bits")
    verdict_dfs = []
    for versions in version_batches:
        versions_expr = (
            f"CAST({array_of(map(literal, versions))} AS ARRAY<{version_type}>)"
        )
        batch_df = members_df.filter(
            f"{is_in('_version', versions)} AND _member IS NOT NULL"
        ).selectExpr(
            *scope_cols,
            "_member",
            f"shiftleft(1, int(array_position({versions_expr}, _version))) AS bits",
        )
        bitmasks_df = (
            stored_df.union(batch_df)
            .groupBy(*scope_cols, "_member")
            .agg(expr("bit_or(bits) AS bits"))
        )
        outcome_df = (
            bitmasks_df.groupBy(*scope_cols, "bits")
            .count()
            .groupBy(*scope_cols)
            .agg(expr("collect_list(struct(bits, count)) AS patterns"))
            .selectExpr(
                *scope_cols,
                f"{_fold_verdicts_expr(versions_expr, version_type, max_deleted_ratio)} AS outcome",
            )
        )
        if versions != version_batches[-1]:
            outcome_df = materialize(outcome_df)
            stored_df = materialize(
                lookup(
                    bitmasks_df,
                    outcome_df.selectExpr(*scope_cols, "outcome.stored_bit"),
                    scope,
                )
                .filter("_member IS NULL OR bits & stored_bit != 0")
                .selectExpr(*scope_cols, "_member", "least(bits, 1) AS bits")
            )
        verdict_dfs.append(
            outcome_df.selectExpr(*scope_cols, "inline(outcome.verdicts)")
        )
    return reduce(DataFrame.union, verdict_dfs).withColumnRenamed(
        "_version", version_col
    )


def _fold_verdicts_expr(
    versions_expr: str, version_type: str, max_deleted_ratio: float
) -> str:
    """Build SQL that folds a scope's ``patterns`` into ``verdicts`` and the last accepted snapshot's ``stored_bit``."""
    is_listed = "pattern.bits & state.next_bit != 0"
    is_stored = "pattern.bits & state.stored_bit != 0"
    counts_expr = f"""struct(
        {_count_members_expr(is_listed)} AS listed,
        {_count_members_expr(is_stored)} AS stored,
        {_count_members_expr(f"{is_stored} AND NOT {is_listed}")} AS gone)"""
    is_accepted = f"(n.listed > 0 AND n.gone <= {max_deleted_ratio} * n.stored)"
    next_state = f"""struct(
        IF({is_accepted}, state.next_bit, state.stored_bit) AS stored_bit,
        state.next_bit * 2 AS next_bit,
        array_append(state.verdicts, struct(
            _version AS _version,
            n.listed AS listed,
            n.gone AS would_delete,
            {is_accepted} AS accepted,
            IF({is_accepted}, n.listed, n.stored) AS stored)) AS verdicts)"""
    verdict_ddl = f"_version: {version_type}, listed: BIGINT, would_delete: BIGINT, accepted: BOOLEAN, stored: BIGINT"
    initial_state = f"struct(1 AS stored_bit, 2 AS next_bit, CAST(array() AS ARRAY<STRUCT<{verdict_ddl}>>) AS verdicts)"
    return f"aggregate({versions_expr}, {initial_state}, (state, _version) -> {let('n', counts_expr, next_state)})"


def _count_members_expr(condition: str) -> str:
    return f"aggregate(patterns, 0L, (total, pattern) -> total + IF({condition}, pattern.count, 0))"
