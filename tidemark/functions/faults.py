"""Columns and expressions for row-level validation errors.

Readers never drop or fail on an invalid record. They return *validated* rows: cast to the schema
where possible, with an array of errors and, if there are any, the raw input text. Destinations
store the valid rows and quarantine the rest in the same write.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from tidemark.functions.sql import array_of, field_path, literal, struct_of

ERRORS_COLUMN = "_faults"
RAW_COLUMN = "_raw"

IS_VALID = f"size({ERRORS_COLUMN}) = 0"
IS_REJECTED = f"size({ERRORS_COLUMN}) > 0"
NO_ERRORS = "CAST(array() AS ARRAY<STRUCT<field: STRING, reason: STRING>>)"

ROOT_PATH = "$"


class ValidationCheck(NamedTuple):
    """A row-level check that reports an error when ``condition`` is true."""

    field: str
    reason: str
    condition: str = "true"


TOO_LARGE = ValidationCheck(ROOT_PATH, "too_large")


def collect_errors(checks: Iterable[ValidationCheck]) -> str:
    """Build an expression listing the checks a row fails, as ``array<struct<field, reason>>``."""
    error_arrays = [
        f"IF({condition}, array({struct_of({'field': literal(field), 'reason': literal(reason)})}), array())"
        for field, reason, condition in checks
    ]
    # `flatten` is much cheaper than `concat` when Spark evaluates the expression in interpreted mode.
    return f"flatten({array_of(error_arrays)})" if error_arrays else NO_ERRORS


def missing(paths: Iterable[str]) -> list[ValidationCheck]:
    """Return one check per column path that reports a ``missing`` error when the value is null."""
    return [
        ValidationCheck(path, "missing", f"{field_path(path)} IS NULL")
        for path in paths
    ]
