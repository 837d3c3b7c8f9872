"""Helpers for quoting and composing SQL expression strings."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def quoted(name: str) -> str:
    """Quote a column or field name so that it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def field_path(path: str) -> str:
    """A column or a dotted path into structs, such as ``$properties.$email``."""
    return ".".join(quoted(name) for name in path.split("."))


def literal(value: str | float | bool | date | None) -> str:
    """Render a Python value as a SQL literal. Naive datetimes are treated as UTC."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        escaped = (
            value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\u007B")
        )
        return f"'{escaped}'"
    if isinstance(value, datetime):
        timestamp = value if value.tzinfo else value.replace(tzinfo=UTC)
        return f"timestamp_micros({(timestamp - _EPOCH) // timedelta(microseconds=1)}L)"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, (bool, int, float)):
        return str(value)
    raise TypeError(f"cannot write {type(value).__name__} as a SQL constant")


def alias_exprs(columns: Mapping[str, str]) -> list[str]:
    """Build ``selectExpr`` arguments from a mapping of names to expressions."""
    return [f"{value} AS {quoted(name)}" for name, value in columns.items()]


def struct_of(fields: Mapping[str, str]) -> str:
    """Build a struct with the given field names."""
    return f"named_struct({', '.join(f'{literal(name)}, {value}' for name, value in fields.items())})"


def tuple_of(values: Iterable[str]) -> str:
    """Build a non-null struct for use as a sort or join key. Null fields sort first and compare equal."""
    return struct_of({f"_{index}": value for index, value in enumerate(values)})


def array_of(values: Iterable[str]) -> str:
    """Build an array of the given expressions."""
    return f"array({', '.join(values)})"


def all_of(conditions: Iterable[str]) -> str:
    """Combine the conditions with AND; true if there are none."""
    return f"({' AND '.join(f'({condition})' for condition in conditions) or 'true'})"


def any_of(conditions: Iterable[str]) -> str:
    """Combine the conditions with OR; false if there are none."""
    return f"({' OR '.join(conditions) or 'false'})"


def is_in(value: str, constants: Iterable[str | int]) -> str:
    """Check whether ``value`` equals one of the Python constants; false if there are none."""
    literals = ", ".join(map(literal, constants))
    return f"({value} IN ({literals}))" if literals else "false"


def regex_full_match(text: str, pattern: str) -> str:
    """Check whether all of ``text`` matches a Java regular expression."""
    return rf"{text} RLIKE r'^(?:{pattern})\z'"


def parse_canonical_int(text: str) -> str:
    """Parse ``text`` as a BIGINT; null unless it round-trips to exactly the same string."""
    number = f"try_cast({text} AS BIGINT)"
    return f"IF(CAST({number} AS STRING) = {text}, {number}, NULL)"


def case_when(cases: Mapping[str, str]) -> str:
    """Build a CASE expression that returns the value of the first true condition, or null."""
    branches = " ".join(
        f"WHEN {condition} THEN {value}" for condition, value in cases.items()
    )
    return f"CASE {branches} END" if cases else "NULL"


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``, so that ``value`` is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def bisect_right_expr(sorted_array: str, size: int, value: str) -> str:
    """Count the elements ``<= value`` in a sorted constant array of length ``size``, using binary search."""
    steps = array_of(str(2**power) for power in range(size.bit_length(), -1, -1))
    can_advance = f"get({sorted_array}, _count + _step - 1) <= {value}"
    return f"aggregate({steps}, 0, (_count, _step) -> IF({can_advance}, _count + _step, _count))"
