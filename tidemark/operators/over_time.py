"""Temporal queries on a change feed sequenced by timestamp, computed without building its history table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tidemark.functions.sql import field_path, literal, quoted, tuple_of
from tidemark.functions.times import SECONDS_PER_DAY, micros_between, parse_instant
from tidemark.operators.changes import (
    ChangeRules,
    is_delete,
    get_latest_changes,
    apply_change_window,
    drop_deletes,
)
from tidemark.operators.timeline import Timeline


def get_state_as_of(
    changes_df: DataFrame, rules: ChangeRules, as_of: datetime, landed_at_col: str
) -> DataFrame:
    """Return the rows that were current at ``as_of``, with ``known_then`` false for versions that landed later."""
    schema = changes_df.schema
    as_of_expr = literal(as_of)
    had_landed = f"NOT {is_delete(schema)} AND {quoted(landed_at_col)} <= {as_of_expr}"
    prior_df = changes_df.filter(
        f"{rules.has_key} AND ({rules.sequence} IS NULL OR {rules.sequence} <= {as_of_expr})"
    )
    latest_df = prior_df.groupBy(*map(expr, rules.key_values(schema))).agg(
        expr(f"max_by(struct(*), {tuple_of(rules.precedence(schema))}) AS change"),
        # Among the changes with the latest sequence value, one that had landed by `as_of` sorts last.
        expr(
            f"max(struct({rules.sequence}, {had_landed} AS known)).known AS known_then"
        ),
    )
    return drop_deletes(latest_df.select("change.*", "known_then"))


def count_daily_live_keys(
    changes_df: DataFrame,
    rules: ChangeRules,
    by: Sequence[str],
    first_day: date,
    days: int,
) -> DataFrame:
    """Count the keys that were ``live`` at the end of each UTC ``day``, grouped by the ``by`` columns.

    Only a key's last change of each day matters, so even a hot key has at most ``days`` rows in the
    window. Identical date intervals are aggregated before they are exploded into days.
    """
    elapsed_micros = micros_between(literal(parse_instant(first_day)), rules.sequence)
    df = changes_df.selectExpr(
        "*",
        f"int(greatest({elapsed_micros} div {SECONDS_PER_DAY * 1_000_000}, 0)) AS _first",
    )
    key_window = (
        f"PARTITION BY {', '.join(rules.key_values(changes_df.schema))} ORDER BY _first"
    )
    intervals_df = get_latest_changes(
        df.filter(f"_first < {days}"), rules, per=["_first"]
    ).selectExpr("*", f"lead(_first, 1, {days}) OVER ({key_window}) - 1 AS _last")
    return (
        drop_deletes(intervals_df)
        .groupBy(*by, "_first", "_last")
        .agg(expr("count(*) AS live"))
        .selectExpr("*", "explode(sequence(_first, _last)) AS _offset")
        .groupBy(expr(f"date_add({literal(first_day)}, _offset) AS day"), *by)
        .agg(expr("sum(live) AS live"))
    )


def compute_time_in_state(
    changes_df: DataFrame, rules: ChangeRules, state_col: str, cutoff: datetime
) -> DataFrame:
    """Compute the duration (``micros``) and number of stays (``spells``) per key and state before the cutoff.

    Time while a key is deleted is excluded, and changes without a timestamp are ignored.
    """
    end_time = literal(cutoff)
    state_expr = (
        f"IF({is_delete(changes_df.schema)}, NULL, struct({quoted(state_col)}))"
    )

    def add_lag_and_lead(df: DataFrame, timeline: Timeline) -> DataFrame:
        return timeline.following(
            timeline.previous(df, "_held_before", state_expr), "_until", rules.sequence
        )

    return (
        drop_deletes(
            apply_change_window(
                changes_df.filter(f"{rules.sequence} < {end_time}"),
                rules,
                add_lag_and_lead,
            )
        )
        .groupBy(*map(field_path, rules.keys), state_col)
        .agg(
            expr(
                f"sum({micros_between(rules.sequence, f'coalesce(_until, {end_time})')}) AS micros"
            ),
            expr(
                f"count_if(NOT (_held_before <=> struct({quoted(state_col)}))) AS spells"
            ),
        )
    )
