"""Reading one JSON value as a declared type."""

from __future__ import annotations

import base64
import json
import math
import re
from datetime import UTC, date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructType,
    TimestampType,
    VariantType,
)

NOT_JSON = object()
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


class Number:
    """A JSON number, kept as it was written."""

    def __init__(self, text: str):
        self.text = text


def parse(text: str | None):
    def unique(pairs):
        if len(dict(pairs)) < len(pairs):
            raise ValueError("a key is given twice")
        return dict(pairs)

    try:
        return json.loads(
            text,
            parse_int=Number,
            parse_float=Number,
            parse_constant=int,
            object_pairs_hook=unique,
        )
    except (ValueError, TypeError):
        return NOT_JSON


def compact(value) -> str:
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{compact(key)}:{compact(value[key])}" for key in sorted(value))
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(compact, value)) + "]"
    return (
        value.text
        if isinstance(value, Number)
        else json.dumps(value, ensure_ascii=False)
    )


def as_string(value) -> str | None:
    return (
        value
        if value is None
        else str(value) if isinstance(value, (str, bool)) else compact(value)
    )


def parse_timestamp(text: str | None) -> datetime | None:
    iso = r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?"
    if text is None or not re.fullmatch(
        rf"{iso}|\d{{4}}/\d\d/\d\d \d\d:\d\d:\d\d", text, re.ASCII
    ):
        return None
    try:
        moment = datetime.fromisoformat(text.replace("/", "-"))
    except ValueError:
        return None
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def read(value, data_type: DataType):
    """The typed value; ``ValueError`` if it is unreadable."""
    if value is None or isinstance(data_type, VariantType):
        return value
    match data_type:
        case StringType():
            return as_string(value)
        case LongType() | IntegerType():
            whole = int(_number(value, r"\d+(\.\d*)?"))
            limit = 2**63 if isinstance(data_type, LongType) else 2**31
            return _require_valid(whole, -limit <= whole < limit)
        case DoubleType():
            number = float(_number(value))
            return _require_valid(number, math.isfinite(number))
        case DecimalType() if not isinstance(value, bool):
            with localcontext(prec=1000):
                rounded = _number(value).quantize(
                    Decimal(1).scaleb(-data_type.scale), ROUND_HALF_UP
                )
            return _require_valid(
                rounded, abs(rounded) < 10 ** (data_type.precision - data_type.scale)
            )
        case BooleanType():
            if isinstance(value, str):
                return value.lower() not in ("", "false", "f", "no", "n", "0")
            return bool(Decimal(value.text) if isinstance(value, Number) else value)
        case TimestampType() if isinstance(value, Number):
            seconds = Decimal(value.text)
            return EPOCH + timedelta(
                microseconds=round(
                    _require_valid(seconds, -6.2e10 < seconds < 2.534e11) * 1_000_000
                )
            )
        case TimestampType() if isinstance(value, str) and parse_timestamp(value):
            return parse_timestamp(value)
        case DateType() if isinstance(value, str):
            return _parse_date(value)
        case BinaryType():
            return _parse_binary(value)
        case ArrayType():
            return [
                read(item, data_type.elementType)
                for item in (value if isinstance(value, list) else [value])
            ]
        case MapType() if isinstance(value, dict):
            return {key: read(item, data_type.valueType) for key, item in value.items()}
        case StructType() if isinstance(value, dict) and value:
            if all(
                field.nullable or value.get(field.name) is not None
                for field in data_type
            ):
                return {
                    field.name: read(value.get(field.name), field.dataType)
                    for field in data_type
                }
    raise ValueError(f"unreadable as {data_type.simpleString()}")


def try_read(value, data_type: DataType):
    try:
        return read(value, data_type)
    except ValueError:
        return None


def faults(value, schema: StructType) -> list[tuple[str, str]]:
    if value is NOT_JSON:
        return [("$", "not_json")]
    if not isinstance(value, dict) or not value:
        return [("$", "not_object")]
    found = []
    for field in schema:
        if value.get(field.name) is None:
            found += [] if field.nullable else [(field.name, "missing")]
        elif try_read(value[field.name], field.dataType) is None:
            found.append((field.name, "unreadable"))
    return found


def _require_valid(value, fits: bool):
    if not fits:
        raise ValueError("out of range")
    return value


def _number(value, pattern: str = r"(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?") -> Decimal:
    if isinstance(value, (bool, Number)):
        return Decimal(value.text if isinstance(value, Number) else value)
    if isinstance(value, str) and re.fullmatch(rf" *[+-]?{pattern} *", value, re.ASCII):
        return Decimal(value.strip())
    raise ValueError("not a number")


def _parse_date(text: str) -> date:
    for layout in ("%Y-%m-%d", "%m/%d/%Y", "%d-%m-%Y", "%Y/%m/%d"):
        try:
            return datetime.strptime(text, layout).date()
        except ValueError:
            continue
    return date.fromisoformat(
        _require_valid(text[:10], parse_timestamp(text) is not None)
    )


def _parse_binary(value) -> bytes:
    if isinstance(value, list):
        return bytes(
            int(_require_valid(item, isinstance(item, Number)).text) for item in value
        )
    if (
        isinstance(value, str)
        and len(value) % 4 == 0
        and re.fullmatch(r"[A-Za-z0-9+/]*={0,2}", value)
    ):
        return base64.b64decode(value)
    if isinstance(value, str) and re.fullmatch(r"([0-9a-fA-F]{2})*", value):
        return bytes.fromhex(value)
    return as_string(value).encode()
