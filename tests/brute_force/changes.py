"""Reference implementations of latest state, version history and the delete guard on Python lists."""

from __future__ import annotations

from collections import defaultdict
from typing import Any, NamedTuple


class Change(NamedTuple):
    key: Any
    sequence: Any
    is_delete: bool
    tie: Any
    payload: Any
    row: Any = None


def null_first(value) -> tuple:
    return (False,) if value is None else (True, value)


def sort_changes(changes) -> list[Change]:
    keyed_changes = (change for change in changes if change.key is not None)
    return sorted(
        keyed_changes,
        key=lambda change: (
            null_first(change.sequence),
            change.is_delete,
            null_first(change.tie),
        ),
    )


def latest_changes(changes) -> list[Change]:
    return [
        change
        for change in {change.key: change for change in sort_changes(changes)}.values()
        if not change.is_delete
    ]


def history(changes) -> list[tuple[Change, Any]]:
    """Return each change that opens a version, paired with the version's end sequence (None if still open)."""
    closed_versions, open_versions = [], {}
    for change in {
        (change.key, change.sequence): change for change in sort_changes(changes)
    }.values():
        previous = open_versions.get(change.key)
        if previous and (change.is_delete or change.payload != previous.payload):
            closed_versions.append((open_versions.pop(change.key), change.sequence))
        if not change.is_delete:
            open_versions.setdefault(change.key, change)
    return closed_versions + [(change, None) for change in open_versions.values()]


def snapshot_history(changes, versions) -> list[tuple[Change, Any]]:
    """Return the version history, treating a key that is missing from a snapshot as deleted."""
    present = {(change.key, change.sequence) for change in changes}
    missing = {(key, version) for key, _ in present for version in versions} - present
    return history(
        [
            *changes,
            *(Change(key, version, True, None, None) for key, version in missing),
        ]
    )


def check_delete_guard(listings, max_deleted_share: float = 0.5) -> list[tuple]:
    """Return the delete guard result per scope and version, given ``(scope, version, member)`` triples."""
    members = defaultdict(set)
    for scope, version, member in listings:
        members[scope, version] |= {member} - {None}
    results = []
    versions = sorted({version for _, version in members})
    for scope in {scope for scope, _ in members}:
        stored = set()
        for version in versions:
            incoming = members.get((scope, version), set())
            deleted_count = len(stored - incoming)
            accepted = bool(incoming) and deleted_count <= max_deleted_share * len(
                stored
            )
            stored = incoming if accepted else stored
            results.append(
                (*scope, version, len(incoming), deleted_count, accepted, len(stored))
            )
    return results


def connected_components(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if (
            src in components
            and dst in components
            and components[src] is not components[dst]
        ):
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components
