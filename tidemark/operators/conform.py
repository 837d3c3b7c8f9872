"""Cast semi-structured JSON records to a declared schema and separate the rows that fail validation.

The schema is compiled to column expressions, so casting needs no shuffle or Python worker and
works the same in batch and streaming queries.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Collection, Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tidemark.functions.faults import (
    ERRORS_COLUMN,
    IS_REJECTED,
    IS_VALID,
    RAW_COLUMN,
    TOO_LARGE,
    ValidationCheck,
    collect_errors,
)
from tidemark.functions.json_text import JsonPath, is_too_large, parse_json
from tidemark.functions.sql import alias_exprs, let, quoted, struct_of
from tidemark.functions.typed_json import read_record

# Path to the temporary column that holds the parsed JSON record during casting.
RECORD = JsonPath("_json")

Columns = dict[str, str]

# Builds the output projection from the declared columns (name -> expression) and the parsed record.
Shape = Callable[[Columns, JsonPath], Columns]


def as_declared(columns: Columns, _: JsonPath) -> Columns:
    """Return the columns unchanged (the identity `Shape`)."""
    return columns


def with_columns_evaluated_once(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add expensive columns so that each is evaluated exactly once per row.

    Catalyst pushes a filter through a projection by inlining the projected expression, which would
    re-parse a document for every predicate on it. It does not push such filters through a generator.
    """
    return df.selectExpr("*", f"inline(array({struct_of(columns)}))")


def as_schema(fields: StructType | str) -> StructType:
    """Parse a DDL string into a schema, or return an existing schema unchanged."""
    return _parse_ddl(fields) if isinstance(fields, str) else fields


_parse_ddl = functools.cache(StructType.fromDDL)


def get_declared_columns(record: str, schema: StructType) -> Columns:
    """Map each declared field to the expression that selects it from the typed struct ``record``."""
    return {name: f"{record}.{quoted(name)}" for name in schema.names}


def conform(
    df: DataFrame, json_col: str, fields: StructType | str, shape: Shape | None = None
) -> DataFrame:
    """Parse and validate the JSON in ``json_col``, returning one typed row per input row with its validation errors.

    Fields declared ``NOT NULL`` are required. The result has the other input columns plus one column
    per declared field or, if ``shape`` is given, the columns it derives from the declared ones.
    """
    schema, record_col = as_schema(fields), "_record"
    columns = get_declared_columns(record_col, schema)
    if shape:
        columns = shape(columns, RECORD)
    else:
        passthrough_cols = {
            name: quoted(name) for name in df.columns if name != json_col
        }
        if conflicts := passthrough_cols.keys() & columns.keys():
            raise ValueError(
                f"declared fields clash with input columns: {sorted(conflicts)}"
            )
        columns = passthrough_cols | columns
    is_oversized = f"_typed.record IS NULL AND {RECORD.root} IS NULL AND {is_too_large(quoted(json_col))}"
    results = {
        record_col: "_typed.record",
        ERRORS_COLUMN: f"IF({is_oversized}, {collect_errors([TOO_LARGE])}, _typed.faults)",
    }
    parsed = with_columns_evaluated_once(
        df, {RECORD.root: parse_json(quoted(json_col))}
    )
    validated = parsed.selectExpr(
        "*",
        f"inline(array({let('_typed', read_record(RECORD, schema), struct_of(results))}))",
    )
    return validated.selectExpr(
        *alias_exprs(columns),
        ERRORS_COLUMN,
        f"IF({IS_REJECTED}, {quoted(json_col)}, NULL) AS {RAW_COLUMN}",
    )


def add_validation_errors(
    df: DataFrame, checks: Iterable[ValidationCheck]
) -> DataFrame:
    """Apply additional validation checks. Rows that are already rejected keep their original errors."""
    errors = collect_errors(checks)
    if ERRORS_COLUMN not in df.columns:
        return df.selectExpr("*", f"{errors} AS {ERRORS_COLUMN}")
    return df.selectExpr(
        f"* EXCEPT ({ERRORS_COLUMN})",
        f"IF({IS_VALID}, {errors}, {ERRORS_COLUMN}) AS {ERRORS_COLUMN}",
    )


def nullify_columns(df: DataFrame, condition: str, keep: Collection[str]) -> DataFrame:
    """Set all columns except ``keep`` to null in rows that match ``condition``, to save space."""
    values = {
        name: quoted(name) if name in keep else f"IF({condition}, NULL, {quoted(name)})"
        for name in df.columns
    }
    return df.selectExpr(*alias_exprs(values))


def valid_rows(validated: DataFrame) -> DataFrame:
    """Return the rows with no validation errors, dropping the error and raw columns."""
    return validated.filter(IS_VALID).drop(ERRORS_COLUMN, RAW_COLUMN)


def rejected_rows(validated: DataFrame) -> DataFrame:
    """Return the rows with at least one validation error."""
    return validated.filter(IS_REJECTED)
