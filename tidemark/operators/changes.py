"""Convert a CDC feed of full after-images into current rows (SCD type 1) or version history (SCD type 2).

Changes for a key are ordered by sequence, nulls first. On a tie a delete wins, then the row with
the greatest tie-breakers. This ordering is independent of arrival order, so the result is the same
however the changes are batched, reordered or redelivered.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tidemark.functions.nested import (
    to_comparable,
    comparable_columns,
    comparable_row,
    to_canonical_json,
    get_field_type,
)
from tidemark.functions.sql import (
    alias_exprs,
    all_of,
    any_of,
    array_of,
    field_path,
    literal,
    quoted,
    struct_of,
    tuple_of,
)
from tidemark.operators.joins import lookup, prefilter_by_keys
from tidemark.operators.timeline import (
    Timeline,
    WindowTransform,
    apply_keyed_window,
    get_max_row_per_group,
)

KEY = "key"
IS_DELETE = "is_delete"
# Flags an upsert that moves its key out of a table's scope. It acts as a delete, but does not win ties like one.
OUT_OF_SCOPE = "_out_of_scope"
VALID_FROM, VALID_TO, IS_CURRENT = INTERVAL = ("valid_from", "valid_to", "is_current")

# Deterministic fallback tie-breaker, based on the row's content.
ROW_TEXT_EXPR = to_canonical_json("struct(*)")


@dataclass(frozen=True)
class ChangeRules:
    """Defines how the rows of a change feed are keyed, ordered and compared. Column names may be dotted paths.

    keys: columns that identify the entity a row describes; they may include maps.
    sequence_by: column that orders the changes for a key; for snapshots, the snapshot version.
    tie_breakers: columns that identify a delivery and break ties between equal sequences. If empty,
        ties are broken by row content.
    uncompared: columns excluded from change detection, such as fetch timestamps. The sequence and
        tie-breaker columns are always excluded.
    """

    keys: Sequence[str]
    sequence_by: str
    tie_breakers: Sequence[str] = ()
    uncompared: Sequence[str] = ()

    def __post_init__(self) -> None:
        if not self.keys or isinstance(self.keys, str):
            raise ValueError("keys must be a non-empty list of column names")

    @property
    def sequence(self) -> str:
        return field_path(self.sequence_by)

    @property
    def has_key(self) -> str:
        return all_of(f"{field_path(key)} IS NOT NULL" for key in self.keys)

    def key_values(self, schema: StructType) -> list[str]:
        return [
            to_comparable(field_path(key), get_field_type(schema, key))
            for key in self.keys
        ]

    def key(self, schema: StructType) -> str:
        """Return a struct expression of all key values."""
        return tuple_of(self.key_values(schema))

    def precedence(self, schema: StructType) -> list[str]:
        """Return the expressions that order the changes for a key; the greatest change wins."""
        delete_flag = [IS_DELETE] if IS_DELETE in schema.names else []
        return [
            self.sequence,
            *delete_flag,
            *(
                map(field_path, self.tie_breakers)
                if self.tie_breakers
                else [ROW_TEXT_EXPR]
            ),
        ]

    def payload(self, schema: StructType) -> str:
        """Return an expression of the tracked columns for comparison with ``<=>``; it is null for a delete."""
        return f"IF({is_delete(schema)}, NULL, {comparable_row(schema, self._outside_payload)})"

    def payload_values(self, schema: StructType) -> list[str]:
        """Return grouping expressions equivalent to `payload`. Plain columns stay unwrapped, so they shuffle only once."""
        if {IS_DELETE, OUT_OF_SCOPE} & set(schema.names):
            return [self.payload(schema)]
        return comparable_columns(schema, self._outside_payload)

    @property
    def _outside_payload(self) -> set[str]:
        return {
            *self.keys,
            self.sequence_by,
            *self.tie_breakers,
            *self.uncompared,
            IS_DELETE,
        }


def is_delete(schema: StructType) -> str:
    """Return a SQL predicate for changes that remove their key. A feed without flag columns contains only upserts."""
    return any_of(flag for flag in (IS_DELETE, OUT_OF_SCOPE) if flag in schema.names)


def union_feeds(upserts: DataFrame, deletes: DataFrame) -> DataFrame:
    """Union upserts and deletes with an ``is_delete`` flag. Missing columns are null and duplicates are kept."""
    flagged = upserts.selectExpr("*", f"false AS {IS_DELETE}")
    return flagged.unionByName(
        deletes.selectExpr("*", f"true AS {IS_DELETE}"), allowMissingColumns=True
    )


def drop_deletes(changes: DataFrame) -> DataFrame:
    """Filter a change table to its upserts and drop the flag columns."""
    flags = [flag for flag in (IS_DELETE, OUT_OF_SCOPE) if flag in changes.columns]
    return changes.filter(f"NOT {any_of(flags)}").drop(*flags) if flags else changes


def get_latest_changes(
    changes: DataFrame, rules: ChangeRules, per: Sequence[str] = ()
) -> DataFrame:
    """Return the latest change for each key, including deletes. ``per`` adds further grouping expressions."""
    schema = changes.schema
    return get_max_row_per_group(
        changes.filter(rules.has_key),
        [*rules.key_values(schema), *per],
        rules.precedence(schema),
    )


def latest_state(changes: DataFrame, rules: ChangeRules) -> DataFrame:
    """Return one row per key whose latest change is an upsert. Rows with a null key are dropped."""
    return drop_deletes(get_latest_changes(changes, rules))


def apply_change_window(
    changes: DataFrame,
    rules: ChangeRules,
    transform: WindowTransform,
    in_key_order: bool = False,
) -> DataFrame:
    """Run `apply_keyed_window` over the changes, deduplicated by precedence to one per key and sequence."""
    keyed, (sequence, *tie_breakers) = changes.filter(rules.has_key), rules.precedence(
        changes.schema
    )
    return apply_keyed_window(
        keyed,
        rules.key_values(changes.schema),
        [sequence],
        transform,
        tie_breakers,
        in_key_order,
    )


def history(changes: DataFrame, rules: ChangeRules) -> DataFrame:
    """Build the SCD type 2 history, with versions valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive).

    An upsert opens a version unless the previous change is an upsert with the same payload. A delete
    closes the open version and produces no row.
    """
    return apply_change_window(
        changes, rules, _make_version_transform(changes.schema, rules)
    )


def build_history_with_changes(
    changes: DataFrame, rules: ChangeRules, in_key_order: bool = True
) -> DataFrame:
    """Return the deduplicated changes. Rows with a non-null ``is_current`` are the versions returned by `history`.

    With ``in_key_order`` the shuffle colocates adjacent keys, at the cost of an extra scan of ``changes``.
    """
    return apply_change_window(
        changes,
        rules,
        _make_version_transform(changes.schema, rules, keep_others=True),
        in_key_order,
    )


def _make_version_transform(
    schema: StructType, rules: ChangeRules, keep_others: bool = False
) -> WindowTransform:
    """Build a transform that adds a validity interval to each change that opens a version.

    Other changes are dropped, or kept with a null interval if ``keep_others`` is set.
    """
    payload = rules.payload(schema)
    has_changed = f"NOT (_before <=> {payload})"
    interval = {
        VALID_FROM: rules.sequence,
        VALID_TO: VALID_TO,
        IS_CURRENT: f"{VALID_TO} IS NULL",
    }

    def build_versions(df: DataFrame, timeline: Timeline) -> DataFrame:
        changed = timeline.previous(df, "_before", payload).filter(has_changed)
        with_valid_to = timeline.following(
            changed.drop("_before"), VALID_TO, rules.sequence
        )
        return drop_deletes(with_valid_to).selectExpr(
            f"* EXCEPT ({VALID_TO})", *alias_exprs(interval)
        )

    def annotate_versions(df: DataFrame, timeline: Timeline) -> DataFrame:
        timeline = timeline.spread(df.sparkSession)
        flagged = timeline.previous(df, "_before", payload).selectExpr(
            "* EXCEPT (_before)", f"{has_changed} AS _differs"
        )
        with_valid_to = timeline.following(
            flagged,
            VALID_TO,
            f"IF(_differs, {rules.sequence}, NULL)",
            ignore_nulls=True,
        )
        opens_version = f"_differs AND NOT {is_delete(schema)}"
        nullable_interval = {
            name: f"IF({opens_version}, {value}, NULL)"
            for name, value in interval.items()
        }
        return with_valid_to.selectExpr(
            f"* EXCEPT (_differs, {VALID_TO})", *alias_exprs(nullable_interval)
        )

    return annotate_versions if keep_others else build_versions


def compute_field_changes(
    changes: DataFrame, rules: ChangeRules, fields: Sequence[str]
) -> DataFrame:
    """Return the old and new value, as strings, of each field that differs between consecutive upserts."""
    current = f"IF({is_delete(changes.schema)}, NULL, {struct_of({name: quoted(name) for name in fields})})"
    with_previous = apply_change_window(
        changes, rules, lambda df, timeline: timeline.previous(df, "_before", current)
    )
    value_pairs = array_of(
        struct_of(
            {
                "field": literal(name),
                "old_value": f"CAST(_before.{quoted(name)} AS STRING)",
                "new_value": f"CAST({quoted(name)} AS STRING)",
            }
        )
        for name in fields
    )
    return (
        with_previous.filter(f"_before IS NOT NULL AND NOT {is_delete(changes.schema)}")
        .selectExpr(
            *map(field_path, rules.keys), rules.sequence, f"inline({value_pairs})"
        )
        .filter("NOT (old_value <=> new_value)")
    )


def distinct_keys(df: DataFrame, rules: ChangeRules) -> DataFrame:
    """Return the distinct keys as a single `KEY` column."""
    return df.selectExpr(f"{rules.key(df.schema)} AS {KEY}").distinct()


def split_by_keys(
    df: DataFrame, incoming: DataFrame, rules: ChangeRules
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the rows whose key appears in ``incoming`` and the rows whose key does not.

    Spark broadcasts a small key set, so ``df`` is scanned but never shuffled. With a large key set,
    computing the matched side shuffles little more than the matched rows.
    """
    keys = distinct_keys(incoming, rules)
    join_on = {KEY: rules.key(df.schema)}
    return lookup(
        prefilter_by_keys(df, join_on[KEY], keys), keys, join_on, "left_semi"
    ), lookup(df, keys, join_on, "left_anti")


def compute_merge_counts(
    stored: DataFrame, incoming: DataFrame, rules: ChangeRules
) -> DataFrame:
    """Return one row counting the keys inserted, updated and deleted by merging ``incoming`` into ``stored``."""
    matched, _ = split_by_keys(stored, incoming, rules)
    schema = incoming.schema
    columns = (
        f"{tuple_of(rules.key_values(schema))} AS key",
        f"{tuple_of(rules.precedence(schema))} AS precedence",
        f"{rules.payload(schema)} AS payload",
    )
    combined = matched.selectExpr(*columns, "true AS is_stored").union(
        incoming.selectExpr(*columns, "false")
    )
    states = combined.groupBy("key").agg(
        expr("max_by(payload, IF(is_stored, precedence, NULL)) AS before"),
        expr("max_by(payload, precedence) AS after"),
    )
    return states.selectExpr(
        "count_if(before IS NULL AND after IS NOT NULL) AS inserted",
        "count_if(before != after) AS updated",
        "count_if(before IS NOT NULL AND after IS NULL) AS deleted",
    )
