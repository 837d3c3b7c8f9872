"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import importlib
import inspect
import io
import itertools
import json
import math
import pkgutil
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tidemark import jobs
from tidemark.files import Files
from tidemark.operators.conform import as_schema
from tidemark.sinks.folder import TableFolder
from tidemark.sources.landing import LANDED_SCHEMAS, Landing

START = datetime(2025, 3, 1, tzinfo=UTC)


def at(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def all_jobs() -> list[Callable]:
    """Return every function in `tidemark.jobs` that takes a `data_dir` of landed tables and returns a DataFrame."""
    module_names = (
        module_info.name
        for module_info in pkgutil.iter_modules(jobs.__path__, f"{jobs.__name__}.")
    )
    modules = map(importlib.import_module, module_names)
    return [
        function
        for module in modules
        for function in vars(module).values()
        if inspect.isfunction(function) and function.__module__ == module.__name__
        if "data_dir" in function.__annotations__
        and function.__annotations__["return"] == "DataFrame"
    ]


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from tuples in column order, or from dicts that may omit columns."""
    arrow_schema = to_arrow_schema(as_schema(schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), as_schema(schema))


def collect_rows(result: DataFrame | pa.Table | Iterable, *columns: str) -> list[tuple]:
    """Collect a result as sorted tuples, converting structs and maps to dicts."""
    if isinstance(result, DataFrame):
        result = (result.selectExpr(*columns) if columns else result).toArrow()
    if isinstance(result, pa.Table):
        result = zip(
            *(column.to_pylist(maps_as_pydicts="strict") for column in result.columns),
            strict=True,
        )
    return sorted((_in_utc(tuple(row)) for row in result), key=_sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that two results are equal as multisets of rows. Floats get a tolerance, as summation order varies."""
    actual = collect_rows(actual)
    expected = collect_rows(expected)
    for actual_row, expected_row in itertools.zip_longest(actual, expected):
        assert _same(
            actual_row, expected_row
        ), f"{len(actual)} rows against {len(expected)} expected; got {actual_row}, expected {expected_row}"


@contextmanager
def plans_written() -> Iterator[io.StringIO]:
    """Capture the query plan of every DataFrame written to a stored table inside the block."""
    original_distribute = TableFolder.distribute
    plans = io.StringIO()

    def explain_then_write(
        store: TableFolder, df: DataFrame, *args: str | None, **options: str
    ) -> None:
        with redirect_stdout(plans):
            df.explain()
        original_distribute(store, df, *args, **options)

    with mock.patch.object(TableFolder, "distribute", explain_then_write):
        yield plans


class Stopped(RuntimeError):
    """Raised to simulate a run being killed."""


@contextmanager
def stop_at_commit(path_part: str, count: int) -> Iterator[None]:
    """Raise `Stopped` right after `count` commits to tables whose path contains the `path_part` segment."""
    original_create_text = Files.create_text
    commit_counter = itertools.count(1)

    def create_then_crash(fs: Files, path: str, text: str) -> None:
        original_create_text(fs, path, text)
        if (
            f"/{path_part}/" in path.rpartition("commits/")[0]
            and next(commit_counter) == count
        ):
            raise Stopped

    with mock.patch.object(Files, "create_text", create_then_crash):
        yield


class LandingZone(Landing):
    """A writable landing zone for tests. Each `land` call writes one Parquet file."""

    def __init__(self, spark, root: Path):
        super().__init__(spark, str(root / "landing"))
        self.workspace = str(root / "workspace")
        self._numbers = itertools.count(1)
        for name in LANDED_SCHEMAS:
            Path(self.path(name)).mkdir(parents=True)

    def land(self, name: str, rows, schema: str | None = None) -> None:
        table_dir = Path(self.path(name))
        table_dir.mkdir(exist_ok=True)
        temp_file = table_dir / "_draft"
        pq.write_table(
            make_arrow_table(schema or LANDED_SCHEMAS[name], rows), temp_file
        )
        temp_file.rename(table_dir / f"{next(self._numbers):05d}.parquet")

    def page(self, table: str, body, sync_no: int = 1, **columns) -> dict:
        """Build an ``api_pages`` row ordered after all earlier ones. A non-null, non-string body is JSON-encoded."""
        page_id, (service, source_table) = next(self._numbers), table.split(".")
        return {
            **{
                "page_id": page_id,
                "read_id": page_id,
                "page_no": 1,
                "has_more": False,
                "account": "acme",
                "feed": "live",
            },
            **{
                "service": service,
                "source_table": source_table,
                "sync_no": sync_no,
                "fetched_at": at(page_id),
            },
            **{"repository_owner": "acme", "repository_name": "site"},
            "body": body if body is None or isinstance(body, str) else json.dumps(body),
            **columns,
        }

    def land_pages(self, *pages: dict) -> None:
        self.land("api_pages", pages)


def _in_utc(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    if isinstance(value, dict):
        return {key: _in_utc(item) for key, item in value.items()}
    return (
        type(value)(map(_in_utc, value)) if isinstance(value, (list, tuple)) else value
    )


def _sort_key(value):
    if isinstance(value, dict):
        return 1, sorted((key, _sort_key(item)) for key, item in value.items())
    if isinstance(value, (list, tuple)):
        return 1, [_sort_key(item) for item in value]
    if isinstance(value, float) and math.isnan(value):
        return 2, 0
    return (0, 0) if value is None else (1, value)


def _same(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, (int, float)):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    if isinstance(one, tuple) and isinstance(other, tuple):
        return len(one) == len(other) and all(map(_same, one, other))
    return one == other
