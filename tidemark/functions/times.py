"""Timestamp parsing and date arithmetic in UTC."""

from __future__ import annotations

from datetime import UTC, date, datetime

from tidemark.functions.sql import regex_full_match

SECONDS_PER_DAY = 86_400

YEAR = r"(?!0000)\d{4}"
_DATE = rf"{YEAR}-\d\d-\d\d"
_TIME_OF_DAY = r"\d\d:\d\d:\d\d"
_LOCAL_TIME = rf"{_DATE}[T ]{_TIME_OF_DAY}(?:\.\d+)?"
_SLASHED_TIME = rf"{YEAR}/\d\d/\d\d {_TIME_OF_DAY}"
_ZONE = r"(?:Z|[+-]\d\d:\d\d)"
_UTC_TIME = rf"{_DATE}(?: {_TIME_OF_DAY}|T{_TIME_OF_DAY}(?:\.\d{{1,6}})?Z?)"


def instant(text: str) -> str:
    """Parse a string as a timestamp; null if the format is unsupported or the date or time is invalid.

    Accepts ``YYYY/MM/DD HH:MM:SS`` and ``YYYY-MM-DD``, the latter optionally followed by ``T`` or a
    space, ``HH:MM:SS``, fractional seconds, and ``Z`` or an offset. The time zone defaults to UTC.
    """
    return f"""try_cast(CASE
        WHEN {regex_full_match(text, _LOCAL_TIME + _ZONE)} THEN {text}
        WHEN {regex_full_match(text, f"{_LOCAL_TIME}|{_SLASHED_TIME}")} THEN concat(replace({text}, '/', '-'), 'Z')
        WHEN {regex_full_match(text, _DATE)} THEN concat({text}, 'T00:00:00Z') END AS TIMESTAMP_LTZ)"""


def utc_instant(text: str) -> str:
    """Like `instant`, for sources that only emit full UTC timestamps: offsets and date-only values yield null."""
    with_zone = f"concat(replace({text}, 'Z'), 'Z')"
    return f"try_cast(IF({regex_full_match(text, _UTC_TIME)}, {with_zone}, NULL) AS TIMESTAMP_LTZ)"


def parse_instant(value: str | date) -> datetime:
    """Parse an ISO date or timestamp config value as a datetime. The time zone defaults to UTC."""
    parsed = datetime.fromisoformat(str(value))
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def epoch_date(seconds: str) -> str:
    """Convert epoch seconds to a UTC date."""
    return f"date_from_unix_date(try_cast(floor({seconds} / {SECONDS_PER_DAY}) AS INT))"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return epoch_date(f"unix_seconds({timestamp})")


def add_seconds(timestamp: str, seconds: str | int) -> str:
    """Add a whole number of seconds, which may be negative, to a timestamp."""
    return f"timestamp_micros(unix_micros({timestamp}) + ({seconds}) * 1000000L)"


def micros_between(start: str, end: str) -> str:
    """Return the exact duration from ``start`` to ``end`` in microseconds."""
    return f"(unix_micros({end}) - unix_micros({start}))"


def period_start(timestamp: str, seconds: int) -> str:
    """Floor a timestamp to the start of its epoch-aligned window of length ``seconds``."""
    return f"timestamp_seconds(unix_seconds({timestamp}) - pmod(unix_seconds({timestamp}), {seconds}))"
