"""Register a destination in the Spark catalog, so that any query can read its files by name.

The name refers to a view over an external table with one partition per destination directory. The view selects
the partitions of the latest commit and filters out tombstones. Replacing the view is the only step visible to readers,
so they see either the old state or the new one, never a mix. No data is copied and no catalog entry is dropped.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Sequence

from tidemark.files import Files
from tidemark.functions.sql import literal, is_in, quoted
from tidemark.sinks.destination import Destination

_DESCRIPTION_PREFIX = "Synced into "
_PARTITIONS_PER_STATEMENT = 500


class CatalogIdentifier:
    """A destination's ``[catalog, schema,] table`` identifier. Names used by non-destination objects are rejected."""

    def __init__(self, destination: Destination, parts: Sequence[str]):
        self._destination = destination
        self._spark = destination.folder.spark
        *self._schema, self._table = parts
        self._name = _quote_qualified_name(parts)
        self._registered = set()
        catalog = self._spark.catalog
        if catalog.tableExists(self._name):
            existing_table = catalog.getTable(self._name)
            if existing_table.tableType != "VIEW" or not (
                existing_table.description or ""
            ).startswith(_DESCRIPTION_PREFIX):
                raise ValueError(
                    f"{self._name} already names something that is not a synced table"
                )

    def follow(self) -> None:
        """Create the view now if the destination is loaded, and refresh it after every commit."""
        if self._schema:
            self._spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {_quote_qualified_name(self._schema)}"
            )
        self._destination.folder.after_commit = self._point
        self._point()

    def _point(self) -> None:
        store, (datasets, condition) = (
            self._destination.folder,
            self._destination.visible,
        )
        if (schema := store.schema(datasets[0])) is None:
            return
        root = Files(self._spark, store.path).qualified(store.path)
        external_table = _quote_qualified_name(
            [*self._schema, f"{self._table}__files_{_digest(root + schema.json())[:8]}"]
        )
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {external_table} ({schema.toDDL()}, _part STRING) "
            f"USING parquet PARTITIONED BY (_part) LOCATION {literal(f'{root}/data')}"
        )
        paths = [
            root + path.removeprefix(store.path)
            for dataset in datasets
            for path in store.paths(dataset)
        ]
        new_paths = [
            path for path in paths if (external_table, path) not in self._registered
        ]
        for chunk in itertools.batched(new_paths, _PARTITIONS_PER_STATEMENT):
            partition_specs = " ".join(
                f"PARTITION (_part = '{_digest(path)}') LOCATION {literal(path)}"
                for path in chunk
            )
            self._spark.sql(
                f"ALTER TABLE {external_table} ADD IF NOT EXISTS {partition_specs}"
            )
        self._registered = {(external_table, path) for path in paths}
        columns = ", ".join(map(quoted, self._destination.read().columns))
        self._spark.sql(
            f"CREATE OR REPLACE VIEW {self._name} COMMENT {literal(_DESCRIPTION_PREFIX + root)} AS "
            f"SELECT {columns} FROM {external_table} WHERE {is_in('_part', map(_digest, paths))} AND {condition}"
        )


def _quote_qualified_name(parts: Sequence[str]) -> str:
    return ".".join(map(quoted, parts))


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:24]
