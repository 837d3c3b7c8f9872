"""Atomic commits for plain Parquet.

Parquet files cannot be updated in place, and a job that overwrites them loses the table if it fails
midway. Every write therefore goes to a new folder, and a small JSON manifest then lists the folders of
the latest committed state. Files are never deleted or overwritten, so readers are isolated from writes.
A single writer at a time is assumed.
"""

from __future__ import annotations

import copy
import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator
from contextlib import contextmanager
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemark.files import Files
from tidemark.functions.nested import widened
from tidemark.functions.sql import literal

ALL_FOLDERS = slice(None)


class TableFolder:
    """Named datasets of Parquet folders (parts) and free-form metadata (``notes``), updated atomically by `commit`.

    A dataset can be partitioned by an expression, so that partitions can be read or overwritten independently.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._files = Files(spark, self.path)
        self._committing = False
        self.after_commit: Callable[[], object] = lambda: None
        manifests = [
            name
            for name in self._files.names(f"{self.path}/commits")
            if name.endswith(".json")
        ]
        self.version = int(manifests[-1].removesuffix(".json")) if manifests else 0
        self.forget()
        if manifests:
            self._state = json.loads(
                self._files.read_text(self._pointer_path(self.version))
            )

    @property
    def notes(self) -> dict[str, Any]:
        return self._state["notes"]

    @contextmanager
    def commit(self) -> Iterator[None]:
        """Commit the block's changes atomically, or roll back if it raises. Nested blocks join the outer commit."""
        previous_state, is_nested, self._committing = (
            copy.deepcopy(self._state),
            self._committing,
            True,
        )
        try:
            yield
            if is_new_version := self._state != previous_state and not is_nested:
                self._files.create_text(
                    self._pointer_path(self.version + 1), json.dumps(self._state)
                )
                self.version += 1
        except BaseException:
            self._state = previous_state
            raise
        finally:
            self._committing = is_nested
        if is_new_version:
            self.after_commit()

    def paths(
        self,
        name: str,
        parts: slice = ALL_FOLDERS,
        partitions: Collection[str] | None = None,
    ) -> list[str]:
        """Return the folder paths of a dataset, oldest first."""
        selected = (
            part
            for part in self._parts(name)[parts]
            if partitions is None or _partition(part) in partitions
        )
        return list(map(self._path, selected))

    def partitions(self, name: str, parts: slice = ALL_FOLDERS) -> set[str]:
        """Return the values of the non-empty partitions as strings."""
        return set(map(_partition, self._parts(name)[parts]))

    def sizes(self, name: str, partitions: Collection[str]) -> dict[str, list[int]]:
        """Return the folder sizes in bytes for each given partition, oldest first."""
        sizes = defaultdict(list)
        for part in self._parts(name):
            if _partition(part) in partitions:
                sizes[_partition(part)].append(self._files.size(self._path(part)))
        return sizes

    def writes(self, name: str) -> dict[str, tuple[str, str]]:
        """Map each folder of a dataset to its write ID and partition. Datasets written together share both."""
        return {
            self._path(part): (part.partition("/")[0], _partition(part))
            for part in self._parts(name)
        }

    def exists(self, path: str) -> bool:
        """Return whether a folder previously returned by `paths` still exists, even if no longer referenced."""
        return self._files.exists(path)

    def schema(self, name: str) -> StructType | None:
        schema_json = self._state["schemas"].get(name)
        return StructType.fromJson(schema_json) if schema_json else None

    def read(
        self,
        name: str,
        parts: slice = ALL_FOLDERS,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Scan all or part of a dataset. Fields added after a folder was written are null for its rows."""
        if (schema := self.schema(name)) is None:
            raise LookupError(f"nothing has been loaded into {self.path} yet")
        return self.spark.read.schema(schema).parquet(
            *self.paths(name, parts, partitions)
        )

    def declare(self, name: str, schema: StructType) -> None:
        """Register ``schema`` for a dataset, merging it with any existing schema."""
        self._state["schemas"][name] = widened(
            self.schema(name) or schema, schema
        ).jsonValue()

    def append(self, name: str, df: DataFrame, partition: str | None = None) -> None:
        """Append ``df`` to a dataset."""
        self.declare(name, df.schema)
        self.distribute(df, literal(name), partition)

    def append_whole(self, name: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to a dataset as a single folder, even if it is empty, and return a scan of that folder.

        This avoids the sort that Spark by default adds to the write in `distribute`, which spills in large tasks.
        """
        self.declare(name, df.schema)
        part = f"{uuid.uuid4().hex}/_set={name}"
        df.write.parquet(self._path(part))
        self._state["parts"].setdefault(name, []).append(part)
        return self.read(name, slice(-1, None))

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition: str | None = None,
        partitions: Collection[str] | None = None,
    ) -> None:
        """Overwrite a dataset, or only the given partitions, with ``df``, which may read from the same dataset."""
        self.drop(name, partitions=partitions)
        self.append(name, df, partition)

    def distribute(
        self,
        df: DataFrame,
        route_expr: str,
        partition: str | None = None,
        **options: str,
    ) -> None:
        """Append each row to the declared dataset named by ``route_expr``, in one write with the given options."""
        write_id = uuid.uuid4().hex
        routed_df = df.selectExpr(
            "*", f"concat_ws('-', {route_expr}, string({partition or 'NULL'})) AS _set"
        )
        routed_df.write.options(**options).partitionBy("_set").parquet(
            f"{self.path}/data/{write_id}"
        )
        for child in self._files.names(f"{self.path}/data/{write_id}"):
            if child.startswith("_set="):
                name = child.removeprefix("_set=").partition("-")[0]
                self._state["parts"].setdefault(name, []).append(f"{write_id}/{child}")

    def share(self, name: str, source: str, parts: slice = ALL_FOLDERS) -> None:
        """Add folders of ``source`` to a dataset by reference. Each dataset reads them with its own schema."""
        self._state["parts"].setdefault(name, []).extend(self._parts(source)[parts])

    def drop(
        self,
        name: str,
        parts: slice = ALL_FOLDERS,
        partitions: Collection[str] | None = None,
    ) -> None:
        """Remove all or some of a dataset's folders from the manifest, without deleting files."""
        if dropped_paths := set(self.paths(name, parts, partitions)):
            self._state["parts"][name] = [
                part
                for part in self._parts(name)
                if self._path(part) not in dropped_paths
            ]

    def holding(
        self,
        name: str,
        filter_fn: Callable[[DataFrame], DataFrame],
        parts: slice = ALL_FOLDERS,
        partitions: Collection[str] | None = None,
    ) -> dict[str, str]:
        """Map each selected folder of a dataset that contains a row matching ``filter_fn`` to its partition."""
        if not self.paths(name, parts, partitions):
            return {}
        part_expr = (
            "regexp_extract(_metadata.file_path, '([^/]+/[^/]+)/[^/]+$') AS _part"
        )
        parts_df = (
            filter_fn(self.read(name, parts, partitions).selectExpr("*", part_expr))
            .select("_part")
            .distinct()
        )
        return {
            self._path(part): _partition(part)
            for part in (unquote(row[0]) for row in parts_df.collect())
        }

    def detach(self, name: str, paths: Iterable[str]) -> DataFrame:
        """Remove the given folders of a dataset from the manifest and return their rows."""
        paths = set(paths)
        self._state["parts"][name] = [
            part for part in self._parts(name) if self._path(part) not in paths
        ]
        return self.spark.read.schema(self.schema(name)).parquet(*paths)

    def forget(self) -> None:
        """Drop all datasets and metadata."""
        self._state: dict[str, Any] = {"notes": {}, "parts": {}, "schemas": {}}

    def _parts(self, name: str) -> list[str]:
        return self._state["parts"].get(name, [])

    def _path(self, part: str) -> str:
        return f"{self.path}/data/{part}"

    def _pointer_path(self, version: int) -> str:
        return f"{self.path}/commits/{version:010d}.json"


def _partition(part: str) -> str:
    return unquote(part.partition("-")[2])
