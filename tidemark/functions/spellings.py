"""Lenient parsing of JSON values into each scalar type.

Each parser maps a `RawValue` to an expression that is null when the value is null or unparseable.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    TimestampType,
)

from tidemark.functions.json_text import (
    MARK_START,
    NUMBER_MARKER,
    JsonPath,
    strip_markers,
)
from tidemark.functions.sql import regex_full_match
from tidemark.functions.times import YEAR, instant

# Strings parsed as false (case-insensitive). The empty string is also false.
FALSE_STRINGS = ("false", "f", "no", "n", "0")

# Epoch seconds at the start of the years 1 and 10000.
EPOCH_RANGE = (-62_135_596_800, 253_402_300_800)

_PADDING = f"[ {NUMBER_MARKER}]*"
_DIGITS = rf"{_PADDING}[+-]?\d+(?:\.\d*)?{_PADDING}"
_NUMBER = rf"{_PADDING}[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?{_PADDING}"
_MARKED_ZERO = rf"{NUMBER_MARKER}-?0(?:\.0+)?(?:e.*)?{NUMBER_MARKER}"
_YEAR_FIRST = rf"{YEAR}([-/])\d\d?\1\d\d?"
_MONTH_FIRST = rf"(\d\d?)/(\d\d?)/({YEAR})"
_DAY_FIRST = rf"(\d\d?)-(\d\d?)-({YEAR})"
_BASE64 = "[A-Za-z0-9+/]*+={0,2}"
_HEX = "[0-9A-Fa-f]*+"
_INTEGER_LIST = r"\[(?:[\d,]++|-0)*+\]"


@dataclass(frozen=True)
class RawValue:
    """A JSON value that has not yet been converted to its target type.

    ``text`` is the value cast to a string and is cheap to reuse. ``place`` is the path to the original
    value; parsers read it only when the text is ambiguous, such as ``true`` versus ``"true"``.
    """

    text: str
    place: JsonPath

    @property
    def is_boolean(self) -> str:
        return f"({self.text} = 'true' OR {self.text} = 'false') AND NOT {self.place.is_string}"

    @property
    def is_plain_digits(self) -> str:
        """Whether the text is only digits, the common case that Spark can cast directly."""
        return regex_full_match(self.text, r"\d++")

    @property
    def is_marked_number(self) -> str:
        return f"startswith({self.text}, '{NUMBER_MARKER}')"

    @property
    def is_text(self) -> str:
        return f"{self.place.is_string} AND NOT {self.is_marked_number}"

    @property
    def digits(self) -> str:
        return f"replace({self.text}, '{NUMBER_MARKER}')"


def _parse_string(value: RawValue, _: str) -> str:
    """Keep strings and numbers as written; render booleans as True or False and other values as compact JSON."""
    text = value.text
    return f"""CASE
        WHEN {value.is_boolean} THEN IF({text} = 'true', 'True', 'False')
        WHEN contains({text}, '{MARK_START}') THEN {strip_markers(text)}
        ELSE {text} END"""


def _parse_integer(value: RawValue, target: str) -> str:
    """Truncate toward zero. Only JSON numbers may have an exponent; values are never cast through a double."""
    return f"""CASE
        WHEN {value.is_plain_digits} THEN try_cast({value.text} AS {target})
        WHEN {regex_full_match(value.text, _DIGITS)} THEN try_cast(substring_index({value.digits}, '.', 1) AS {target})
        WHEN {value.is_marked_number} THEN try_cast(try_cast({value.digits} AS DECIMAL(38, 18)) AS {target})
        WHEN {value.is_boolean} THEN CAST({value.text} = 'true' AS {target}) END"""


def _parse_float(value: RawValue, target: str) -> str:
    number = f"try_cast({value.digits} AS {target})"
    return f"""CASE
        WHEN {regex_full_match(value.text, _NUMBER)} AND abs({number}) < {target}('inf') THEN {number}
        WHEN {value.is_boolean} THEN CAST({value.text} = 'true' AS {target}) END"""


def _parse_decimal(value: RawValue, target: str) -> str:
    return f"IF({regex_full_match(value.text, _NUMBER)}, try_cast({value.digits} AS {target}), NULL)"


def _parse_boolean(value: RawValue, _: str) -> str:
    """Parse `FALSE_STRINGS`, zero and empty values as false, and everything else as true."""
    is_false = regex_full_match(
        value.text, f"(?i)|{'|'.join(FALSE_STRINGS)}|{_MARKED_ZERO}"
    )
    is_empty = f"{value.text} IN ('[]', '{{}}') AND NOT {value.place.is_string}"
    return f"({value.text} = 'true' OR NOT ({value.text} = 'false' OR {is_false} OR {is_empty}))"


def _parse_timestamp(value: RawValue, _: str) -> str:
    """Parse a timestamp string, or a JSON number as epoch seconds. Numeric strings are not epoch seconds."""
    seconds = f"try_cast({value.digits} AS DECIMAL(18, 6))"
    lower_bound, upper_bound = EPOCH_RANGE
    return f"""CASE
        WHEN {value.is_text} THEN {instant(value.text)}
        WHEN {seconds} >= {lower_bound} AND {seconds} < {upper_bound} THEN timestamp_seconds({seconds}) END"""


def _parse_date(value: RawValue, _: str) -> str:
    """Parse Y-m-d, Y/m/d, m/d/Y or d-m-Y, or take the date part of a datetime, ignoring its offset."""
    text = value.text
    return f"""try_cast(CASE
        WHEN {regex_full_match(text, _YEAR_FIRST)} THEN replace({text}, '/', '-')
        WHEN {regex_full_match(text, _MONTH_FIRST)} THEN regexp_replace({text}, r'{_MONTH_FIRST}', '$3-$1-$2')
        WHEN {regex_full_match(text, _DAY_FIRST)} THEN regexp_replace({text}, r'{_DAY_FIRST}', '$3-$2-$1')
        WHEN {instant(text)} IS NOT NULL THEN left({text}, 10) END AS DATE)"""


def _parse_binary(value: RawValue, target: str) -> str:
    """Read strings as base64, else hex, else UTF-8; integer arrays as bytes; non-arrays via their string form."""
    text = value.text
    byte_values = f"from_json({strip_markers(text)}, 'ARRAY<INT>')"
    return f"""CASE
        WHEN {value.is_text} THEN CASE
            WHEN length({text}) % 4 = 0 AND {regex_full_match(text, _BASE64)} THEN unbase64({text})
            WHEN length({text}) % 2 = 0 AND {regex_full_match(text, _HEX)} THEN unhex({text})
            ELSE CAST({text} AS BINARY) END
        WHEN NOT startswith({text}, '[') THEN CAST({_parse_string(value, target)} AS BINARY)
        WHEN {regex_full_match(strip_markers(text), _INTEGER_LIST)} AND forall({byte_values}, _byte -> _byte <= 255)
            THEN unhex(array_join(transform({byte_values}, _byte -> lpad(hex(_byte), 2, '0')), '')) END"""


_SCALAR_PARSERS = {
    StringType: _parse_string,
    ByteType: _parse_integer,
    ShortType: _parse_integer,
    IntegerType: _parse_integer,
    LongType: _parse_integer,
    FloatType: _parse_float,
    DoubleType: _parse_float,
    DecimalType: _parse_decimal,
    BooleanType: _parse_boolean,
    DateType: _parse_date,
    TimestampType: _parse_timestamp,
    BinaryType: _parse_binary,
}


def parse_scalar(value: RawValue, data_type: DataType) -> str:
    """Parse ``value`` as the given scalar type."""
    parser = _SCALAR_PARSERS.get(type(data_type))
    if parser is None:
        raise TypeError(f"no rule reads JSON as {data_type.simpleString()}")
    return f"IF({value.text} IS NULL, NULL, {parser(value, data_type.simpleString())})"
