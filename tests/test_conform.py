"""Tests for conforming loosely typed JSON to a schema. All malformed input in this file is synthetic."""

from __future__ import annotations

import json
import random
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from tests.brute_force import values
from tests.support import assert_same_rows, make_df, collect_rows
from tidemark.functions.json_text import (
    MAX_STRING_LENGTH,
    NUMBER_MARKER,
    json_type_of,
    to_json_text,
    parse_json,
)
from tidemark.jobs.custom import RECORDS
from tidemark.operators.conform import conform, rejected_rows, valid_rows

UNREADABLE = "unreadable"
MID_MORNING = datetime(2024, 1, 15, 10, 30, tzinfo=UTC)

CONVERSION_CASES = {
    "STRING": {
        '" x "': " x ",
        '""': "",
        '"true"': "true",
        "true": "True",
        "false": "False",
        "123": "123",
        "3.14": "3.14",
        "1.10": "1.10",
        "3.0": "3.0",
        "1e3": "1e3",
        "-0": "-0",
        "9" * 45: "9" * 45,
        '"a:1.0,"': "a:1.0,",
        '{"b": [true, null, 2.50], "a": "é"}': '{"a":"é","b":[true,null,2.50]}',
        "{}": "{}",
    },
    "BIGINT": {
        '"123"': 123,
        '" +7 "': 7,
        '"3.7"': 3,
        "-2.5": -2,
        '"-0.9"': 0,
        "4.0": 4,
        "1e3": 1000,
        "true": 1,
        "false": 0,
        "9007199254740993": 9007199254740993,
        '"9223372036854775807.9"': 2**63 - 1,
        **dict.fromkeys(
            [
                '""',
                '"1e3"',
                '"true"',
                '"12\\n"',
                "9223372036854775808",
                "1e30",
                "[1]",
                "{}",
            ],
            UNREADABLE,
        ),
    },
    "INT": {"2147483647": 2**31 - 1, "2147483648": UNREADABLE},
    "DOUBLE": {
        "42": 42.0,
        '" 1.5e-3"': 0.0015,
        "2.50": 2.5,
        "true": 1.0,
        **dict.fromkeys(
            ['""', '"NaN"', '"Infinity"', '"1,5"', '"1d"', "1e999"], UNREADABLE
        ),
    },
    "DECIMAL(10, 2)": {
        '"7.005"': Decimal("7.01"),
        '"-2.005"': Decimal("-2.01"),
        "100": Decimal("100"),
        "1e2": Decimal("100"),
        **dict.fromkeys(["true", '""', "100000000", '"99999999.995"'], UNREADABLE),
    },
    "BOOLEAN": {
        **dict.fromkeys(
            [
                "false",
                "0",
                "0.0",
                '""',
                "[]",
                "{}",
                '"F"',
                '"No"',
                '"n"',
                '"0"',
                '"FALSE"',
            ],
            False,
        ),
        **dict.fromkeys(
            ["true", "42", "0.10", '"T"', '"maybe"', '" no"', '"0.0"', '"[]"', "[0]"],
            True,
        ),
    },
    "DATE": {
        **dict.fromkeys(
            ['"2025-04-05"', '"2025/4/5"', '"4/5/2025"', '"05-04-2025"'],
            date(2025, 4, 5),
        ),
        '"2025-04-05T23:30:00-08:00"': date(2025, 4, 5),
        **dict.fromkeys(
            [
                '"2025-02-30"',
                '"2025"',
                "20250405",
                '"2025-04/05"',
                '"2025-04-05T25:00:00"',
            ],
            UNREADABLE,
        ),
    },
    "TIMESTAMP": {
        **dict.fromkeys(
            [
                '"2024-01-15T10:30:00"',
                '"2024-01-15 10:30:00Z"',
                '"2024/01/15 10:30:00"',
            ],
            MID_MORNING,
        ),
        **dict.fromkeys(
            ['"2024-01-15T15:30:00+05:00"', "1705314600", "1705314600.0"], MID_MORNING
        ),
        "1705314600.5": MID_MORNING.replace(microsecond=500_000),
        '"2024-01-15"': datetime(2024, 1, 15, tzinfo=UTC),
        '"2025-03-09 02:30:00"': datetime(2025, 3, 9, 2, 30, tzinfo=UTC),
        **dict.fromkeys(
            ['"2024"', '"1705314600"', '"2024-01-15T10:30:60"', "true", "1e15", '""'],
            UNREADABLE,
        ),
    },
    "BINARY": {
        '"SGVsbG8gV29ybGQ="': b"Hello World",
        '"48656c6c6f"': b"Hello",
        '"abcd"': b"i\xb7\x1d",
        "[72, 0, 255]": b"H\x00\xff",
        '"plain text!"': b"plain text!",
        "1234": b"1234",
        "true": b"True",
        "[]": b"",
        "[-0]": b"\x00",
        **dict.fromkeys(
            ["[256]", "[-1]", "[1.0]", '["1"]', "[null]", "[99999999999]"], UNREADABLE
        ),
    },
    "ARRAY<INT>": {
        '[1, "2", null]': [1, 2, None],
        '"7"': [7],
        "[]": [],
        '[1, "x"]': UNREADABLE,
        '"x"': UNREADABLE,
    },
    "ARRAY<ARRAY<INT>>": {"[[1], 2]": [[1], [2]], "3": [[3]], '[[1, "x"]]': UNREADABLE},
    "MAP<STRING, ARRAY<INT>>": {
        '{"a": 1, "A": [2], "b": null}': {"a": [1], "A": [2], "b": None},
        "{}": {},
        **dict.fromkeys(["[]", '"{}"', '{"a": ["x"]}'], UNREADABLE),
    },
    "MAP<INT, STRING>": {
        '{"1": 2}': {1: "2"},
        '{"x": 2}': UNREADABLE,
        '{"1": 2, "01": 3}': UNREADABLE,
    },
    "STRUCT<a: INT NOT NULL, b: STRUCT<c: STRING>>": {
        '{"a": "1", "b": {"other": 1}, "extra": 2}': {"a": 1, "b": {"c": None}},
        '{"a": 1, "B": {"c": 1}}': {"a": 1, "b": None},
        **dict.fromkeys(
            ["{}", "[]", '"x"', '{"a": null}', '{"a": 1, "b": {}}', '{"a": 1, "b": 2}'],
            UNREADABLE,
        ),
    },
    "ARRAY<STRUCT<n: INT>>": {
        '{"n": 1}': [{"n": 1}],
        '[null, {"m": 1}]': [None, {"n": None}],
        "[{}]": UNREADABLE,
    },
}


def make_text_df(spark, texts):
    return make_df(spark, "line INT, text STRING", enumerate(texts))


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("data_type", CONVERSION_CASES)
def test_converts_json_literals_to_declared_type(
    spark, data_type, ansi, session_settings
):
    session_settings({"spark.sql.ansi.enabled": ansi})
    cases = {**CONVERSION_CASES[data_type], "null": None}
    conformed_df = conform(
        make_text_df(spark, [f'{{"v": {literal}}}' for literal in cases]),
        "text",
        f"v {data_type}",
    )
    actual = [
        UNREADABLE if errors else value
        for _, value, errors in collect_rows(conformed_df, "line", "v", "_faults")
    ]
    assert dict(zip(cases, actual, strict=True)) == cases


def test_rejected_rows_report_invalid_field_and_keep_raw_text(spark):
    invalid_json = [
        None,
        "",
        " ",
        '{"id": 1',
        '{"id": 1} x',
        '{"id": 1}{"id": 2}',
        '{"id": 1},{"id": 2}',
        "{'id': 1}",
    ]
    cases = {
        **dict.fromkeys(
            [*invalid_json, '{"id": 1, "id": 2}', '{"id": 01.0}', '{"id": NaN}'],
            ["$ not_json"],
        ),
        **dict.fromkeys(
            ["{}", "[]", "null", "7", '"{}"', '[{"id": 1}]'], ["$ not_object"]
        ),
        '{"ID": 1}': ["id missing"],
        '{"id": null, "n": ["x", "y"]}': ["id missing", "n unreadable"],
        '{"id": "x"}': ["id unreadable"],
    }
    conformed_df = conform(
        make_text_df(spark, [*cases, ' {"id": 1}\r\n']),
        "text",
        "id BIGINT NOT NULL, n ARRAY<INT>",
    )
    errors_expr = (
        "transform(_faults, fault -> concat_ws(' ', fault.field, fault.reason))"
    )
    assert dict(collect_rows(rejected_rows(conformed_df), "_raw", errors_expr)) == cases
    assert collect_rows(valid_rows(conformed_df)) == [(len(cases), 1, None)]


def test_supports_special_characters_in_field_names(spark):
    text = r"""{"a.b": "1", "it's \"x\"?": [2], "`": {"${env:HOME}": true}}"""
    schema = """`a.b` INT, `it's "x"?` ARRAY<INT>, ```` MAP<STRING, STRING>"""
    assert collect_rows(
        valid_rows(conform(make_text_df(spark, [text]), "text", schema))
    ) == [(0, 1, [2], {"${env:HOME}": "True"})]


def test_long_strings_are_not_truncated(spark):
    long_text = 'say \\"1.0\\", ' * 100_000
    conformed_df = conform(
        make_text_df(
            spark, [f'{{"a": "{long_text}", "b": {[1.5] * 50_000}, "c": 1.0}}']
        ),
        "text",
        "a STRING, c STRING",
    )
    assert collect_rows(valid_rows(conformed_df)) == [
        (0, long_text.replace("\\", ""), "1.0")
    ]


def test_string_over_parser_limit_is_rejected_as_too_large(spark):
    value_expr = f"repeat('x', int(id) + {MAX_STRING_LENGTH + 100_000})"
    json_df = spark.range(1).selectExpr(
        f"""'{{"a": "' || {value_expr} || '"}}' AS json"""
    )
    assert collect_rows(conform(json_df, "json", "a STRING"), "_faults.reason") == [
        (["too_large"],)
    ]


@pytest.mark.parametrize("as_escapes", [False, True])
def test_preserves_text_resembling_number_marker(spark, as_escapes):
    texts = [
        f"{NUMBER_MARKER}1{NUMBER_MARKER}",
        f"a\\{NUMBER_MARKER}",
        "\ufdd0\ufdee\ufdd0",
        "\\ufdd0",
    ]
    records = [
        (json.dumps({"a": text, "b": {text: text}, "c": 1.0}, ensure_ascii=as_escapes),)
        for text in texts
    ]
    conformed_df = conform(
        make_df(spark, "json STRING", records),
        "json",
        "a STRING, b MAP<STRING, STRING>, c STRING",
    )
    assert_same_rows(
        valid_rows(conformed_df), [(text, {text: text}, "1.0") for text in texts]
    )


def test_rejects_unsupported_types_and_conflicting_column_names(spark):
    with pytest.raises(TypeError, match="interval"):
        conform(make_text_df(spark, []), "text", "gap INTERVAL DAY")
    with pytest.raises(ValueError, match="clash"):
        conform(make_text_df(spark, []), "text", "line INT")


def test_to_json_text_and_json_type_of_preserve_number_literals(spark):
    expected_types = {
        "1.50": "number",
        "7": "number",
        '"1.50"': "text",
        "null": "null",
        "true": "bool",
        "[1E2]": "array",
        "{}": "object",
    }
    parsed_df = make_text_df(spark, expected_types).selectExpr(
        f"{parse_json('text')} AS value"
    )
    assert (
        dict(collect_rows(parsed_df, to_json_text("value"), json_type_of("value")))
        == expected_types
    )


def test_random_records_match_brute_force(spark):
    rng, schema = random.Random(7), RECORDS.schema
    literals = (
        sorted({literal for cases in CONVERSION_CASES.values() for literal in cases})
        + ["null"] * 20
    )

    def make_value(depth):
        draw = rng.random() if depth else 1
        if draw < 0.2:
            return make_record(["name", "qty", "address", "city"], depth - 1)
        if draw < 0.35:
            return (
                f"[{','.join(make_value(depth - 1) for _ in range(rng.randrange(3)))}]"
            )
        return rng.choice(literals)

    def make_record(names, depth, fixed_fields=()):
        return (
            "{"
            + ",".join(
                [
                    *fixed_fields,
                    *(
                        f'"{name}":{make_value(depth)}'
                        for name in rng.sample(names, rng.randrange(3))
                    ),
                ]
            )
            + "}"
        )

    lines = [make_record(schema.names[1:], 3, ['"id":1']) for _ in range(3000)]
    conformed_df = conform(make_text_df(spark, lines), "text", schema)
    parsed = list(enumerate(map(values.parse, lines)))
    expected_errors = [
        (line, *error) for line, raw in parsed for error in values.faults(raw, schema)
    ]
    expected_rows = [
        (line, *values.read(raw, schema).values())
        for line, raw in parsed
        if not values.faults(raw, schema)
    ]
    assert len(expected_errors) > 500 and len(expected_rows) > 500
    assert_same_rows(
        conformed_df.selectExpr("line", "inline(_faults)"), expected_errors
    )
    assert_same_rows(valid_rows(conformed_df), expected_rows)
