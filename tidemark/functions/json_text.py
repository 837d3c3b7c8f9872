"""Strict JSON parsing into Spark's ``VARIANT`` type.

``try_parse_json`` alone has two limitations. It stops after the first value, so a line with trailing
garbage is accepted, and it normalises numbers, so a version ``1.10`` would be read as the string
``1.1``. Documents are therefore wrapped in an array that ends with a sentinel, and the rare numbers
that would not round-trip are stored in the variant as marker-delimited strings.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from tidemark.functions.sql import any_of, let, literal, quoted

# Two Unicode noncharacters, which are reserved for internal use and not meant for data interchange.
NUMBER_MARKER = "\ufdd0\ufdef"

# If a source string contains the first one anyway, it is escaped inside the variant by appending a third.
MARK_START, _ESCAPE = NUMBER_MARKER[0], "\ufdee"

# Spark's JSON parser rejects any document that contains a longer string.
MAX_STRING_LENGTH = 20_000_000

_LOSSY_NUMBER = r"-0|-?\d++(?:\.\d*0|(?:\.\d++)?[eE][+-]?\d++)|-?[\d.]{38,}+"
_HAS_LOSSY_NUMBER = rf"[:,\[]\s*+(?=[-\d])(?:{_LOSSY_NUMBER})\s*+[,}}\]]"
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_VALID_NUMBER_LOOKAHEAD = r"(?=-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?[\s,}\]])"
_NUMBER_TO_MARK = rf"{_VALID_NUMBER_LOOKAHEAD}(?:{_LOSSY_NUMBER})(?=[\s,}}\]])"
_UP_TO_LOSSY_NUMBER = rf'\G((?:{_STRING}|[^"\d-]++|(?!{_NUMBER_TO_MARK})[-+.\deE]++)*+)({_NUMBER_TO_MARK})'
_SOURCE_MARKER = rf"(?:{MARK_START}|\\u(?i:fdd0))"
_IN_KEY_LOOKAHEAD = r'(?=(?:[^"\\]++|\\.)*+"\s*+:)'
_UP_TO_MARKER_IN_VALUE = rf"\G((?:[^\\{MARK_START}]++|\\(?!u(?i:fdd0)).|{_SOURCE_MARKER}{_IN_KEY_LOOKAHEAD})*+{_SOURCE_MARKER})"


@dataclass(frozen=True)
class JsonPath:
    """A lazy path into a variant. Indexing copies no data until a value is extracted."""

    root: str
    start: str = "$"
    steps: tuple[str, ...] = ()

    def __getitem__(self, key: str) -> JsonPath:
        return JsonPath(self.root, self.start, (*self.steps, key))

    def cast(self, data_type: str) -> str:
        """Cast the value to ``data_type``; null if it is missing or has an incompatible type.

        Keys are resolved by casting to nested structs rather than with a JSON path. This supports any
        key, and avoids the exception Spark throws and catches for every missing path segment, which
        doubles the cost of parsing a sparse record.
        """
        for key in reversed(self.steps):
            data_type = f"struct<{quoted(key)}:{data_type}>"
        root_cast = (
            f"try_variant_get({self.root}, '{self.start}', {literal(data_type)})"
        )
        return ".".join([root_cast, *map(quoted, self.steps)])

    @property
    def variant(self) -> str:
        return (
            self.root if self.start == "$" and not self.steps else self.cast("variant")
        )

    @property
    def text(self) -> str:
        """The value as text: strings unchanged, other types as JSON; null if missing or JSON null."""
        return self.cast("string")

    @property
    def is_string(self) -> str:
        """Whether a value known to be present is a string, the only JSON type that casts to binary."""
        if not all(re.fullmatch(r"[\w$]+", key, re.ASCII) for key in self.steps):
            return f"({self.cast('binary')} IS NOT NULL)"
        # A JSON path lookup avoids decoding the object's other keys.
        return f"({JsonPath(self.root, '.'.join([self.start, *self.steps])).cast('binary')} IS NOT NULL)"

    @property
    def items(self) -> str:
        """The elements of an array; null for any other type."""
        return self.cast("array<variant>")

    @property
    def fields(self) -> str:
        """The fields of an object as a map; null for any other type."""
        return self.cast("map<string,variant>")

    @property
    def keys(self) -> str:
        """The keys of an object, without copying its values; null for any other type."""
        return f"map_keys({self.cast('map<string,struct<>>')})"

    @property
    def is_object(self) -> str:
        return f"({self.cast('struct<>')} IS NOT NULL)"


def parse_json(
    text: str, extract: Callable[[JsonPath], str] = lambda document: document.variant
) -> str:
    """Parse ``text`` once; null unless it is exactly one JSON value with no duplicate keys.

    Returns the whole value as a variant by default, or the expression that ``extract`` builds from it.
    """
    escaped = _wrap_in_array(
        f"regexp_replace({text}, r'{_UP_TO_MARKER_IN_VALUE}', '$1{_ESCAPE}')"
    )
    marked = f"""regexp_replace({escaped}, r'{_UP_TO_LOSSY_NUMBER}', '$1"{NUMBER_MARKER}$2{NUMBER_MARKER}"')"""
    marker_checks = (
        f"contains({text}, r'{prefix}')" for prefix in (MARK_START, r"\uf", r"\uF")
    )
    needs_markers = any_of(
        [*marker_checks, f"{_wrap_in_array(text)} RLIKE r'{_HAS_LOSSY_NUMBER}'"]
    )
    parsed = f"try_parse_json(IF({needs_markers}, {marked}, {_wrap_in_array(text)}))"
    reached_end = f"{JsonPath('_box', '$[1]').text} = '{NUMBER_MARKER}'"
    return let(
        "_box", parsed, f"IF({reached_end}, {extract(JsonPath('_box', '$[0]'))}, NULL)"
    )


def is_too_large(text: str) -> str:
    """Check whether unparseable text is long enough to have exceeded `MAX_STRING_LENGTH`."""
    return f"octet_length({text}) > {MAX_STRING_LENGTH}"


def strip_markers(text: str) -> str:
    """Remove markers from a value's text or from JSON text, restoring the original numbers and strings."""
    return _unescape_markers(f"""regexp_replace({text}, '"?{NUMBER_MARKER}"?', '')""")


def to_json_text(variant: str) -> str:
    """Serialize a parsed value as compact JSON with sorted keys."""
    return _unescape_markers(
        f"""replace(replace(to_json({variant}), '"{NUMBER_MARKER}'), '{NUMBER_MARKER}"')"""
    )


def json_type_of(variant: str) -> str:
    """Return the JSON type of a parsed value: null, bool, number, text, array or object."""
    is_marked = f"startswith(CAST({variant} AS STRING), '{NUMBER_MARKER}')"
    json_type = f"""CASE _type
        WHEN 'STRING' THEN IF({is_marked}, 'number', 'text')
        WHEN 'VOID' THEN 'null'
        WHEN 'BOOLEAN' THEN 'bool'
        WHEN 'OBJECT' THEN 'object'
        WHEN 'ARRAY' THEN 'array'
        ELSE 'number' END"""
    return let(
        "_type", f"substring_index(schema_of_variant({variant}), '<', 1)", json_type
    )


def _wrap_in_array(text: str) -> str:
    return f"""concat_ws('', '[', {text}, ',"{NUMBER_MARKER}"]')"""


def _unescape_markers(text: str) -> str:
    return f"replace({text}, '{MARK_START}{_ESCAPE}', '{MARK_START}')"
