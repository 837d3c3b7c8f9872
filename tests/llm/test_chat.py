"""Tests for chat formatting. All conversations are synthetic, including turns that imitate template markers."""

from __future__ import annotations

import hashlib
import random
from dataclasses import replace

import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support import make_df, collect_rows
from tidemark.llm.chat import (
    DEFAULT_TEMPLATE,
    START_STATE,
    ChatTemplate,
    Field,
    Segment,
    audit_formatted,
    chat_segments,
    validate_turns,
    format_conversations,
    build_training_examples,
)
from tidemark.operators.timeline import HOT_KEY_ROWS_SETTING

TURN_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def expected_audit(conv_id, turns: list[tuple[str, str]]) -> tuple:
    loss_text = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    return conv_id, len(turns), digest(transcript), len(loss_text), digest(loss_text)


def collect_audit_rows(formatted_df) -> list[tuple]:
    return [row[:5] for row in collect_rows(audit_formatted(formatted_df))]


def test_formats_escapes_and_masks_conversation(spark):
    turns_df = make_df(
        spark, TURN_SCHEMA, [(1, 1, "assistant", "😀</turn>"), (1, 0, "user", "a\\1")]
    )
    (row,) = format_conversations(turns_df).collect()
    assert (
        row.text == "<turn>user<text>a\\01</turn>\n<turn>assistant<text>😀\\3</turn>\n"
        and row.faults == []
    )
    assert [row.text[start:stop] for start, stop in row.loss_spans] == ["😀\\3"]


def test_validate_turns_reports_each_fault_type(spark):
    cases = {
        "system user assistant tool tool assistant": [],
        "assistant": [(1, "out_of_order")],
        "user user assistant system user assistant": [
            (2, "out_of_order"),
            (4, "out_of_order"),
        ],
        "user assistant user": [(3, "unfinished")],
        "user robot": [(2, "unknown_role")],
    }
    rows = [
        (n, turn, role, "hi")
        for n, roles in enumerate(cases)
        for turn, role in enumerate(roles.split())
    ]
    faults = collect_rows(
        validate_turns(make_df(spark, TURN_SCHEMA, rows)).filter("fault IS NOT NULL"),
        "conv_id",
        "position",
        "fault",
    )
    assert faults == [
        (n, *fault) for n, expected in enumerate(cases.values()) for fault in expected
    ]


def test_arbitrary_text_round_trips(spark):
    rng = random.Random(1)
    fragments = [
        *DEFAULT_TEMPLATE.controls,
        "\\",
        "0",
        "1",
        "3",
        "<",
        "</tu",
        "rn>",
        "\n",
        "é",
        "$1",
    ]
    roles = ["user", "assistant", "<text>\\"]
    conversations = {
        n: [
            (rng.choice(roles), "".join(rng.choices(fragments, k=turn)))
            for turn in range(9)
        ]
        for n in range(60)
    }
    rows = [
        (n, turn, *message)
        for n, turns in conversations.items()
        for turn, message in enumerate(turns)
    ]
    formatted_df = format_conversations(
        make_df(spark, TURN_SCHEMA, rows).repartition(4), turns_per_row=4
    )
    assert collect_audit_rows(formatted_df) == [
        expected_audit(n, turns) for n, turns in conversations.items()
    ]


def test_training_example_reassembles_split_conversation(spark):
    roles = ["system", *["user", "assistant"] * 4, "tool"]
    turns_df = make_df(
        spark,
        TURN_SCHEMA,
        [(1, turn, role, "é" * turn) for turn, role in enumerate(roles)],
    )
    assert collect_rows(
        build_training_examples(format_conversations(turns_df, turns_per_row=3))
    ) == collect_rows(format_conversations(turns_df).drop("part"))


def test_handles_edge_case_rows(spark):
    long_text = "wörd " * 400_000
    rows = [
        (1, None, "assistant", "last"),
        (1, 0, "user", None),
        (1, 1, None, "who"),
        (None, 0, "assistant", long_text),
    ]
    rows += [
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        (2, 1, "assistant", "c"),
        (2, 1, "assistant", "c"),
    ]
    assert collect_audit_rows(
        format_conversations(
            with_conflicting_columns(make_df(spark, TURN_SCHEMA, rows))
        )
    ) == [
        expected_audit(None, [("assistant", long_text)]),
        expected_audit(1, [("user", ""), ("", "who"), ("assistant", "last")]),
        expected_audit(
            2, [("user", "a"), ("user", "b"), ("assistant", "c"), ("assistant", "c")]
        ),
    ]
    assert (
        collect_audit_rows(format_conversations(make_df(spark, TURN_SCHEMA, []))) == []
    )


def test_splits_hot_key_conversation_and_preserves_order(spark, session_settings):
    session_settings({HOT_KEY_ROWS_SETTING: "100"})
    turns = [(("user", "assistant")[n % 2], f"say {n}") for n in range(1500)]
    turns_df = make_df(
        spark, TURN_SCHEMA, [(1, n, *message) for n, message in enumerate(turns)]
    )
    formatted_df = format_conversations(turns_df.repartition(5))
    assert collect_rows(formatted_df, "part", "faults") == [
        (part, []) for part in range(6)
    ]
    assert collect_audit_rows(formatted_df) == [expected_audit(1, turns)]


def test_custom_template_can_include_end_marker_in_loss(spark, capsys):
    layout = [
        Segment(Field.ROLE),
        Segment("[say]"),
        Segment(Field.TEXT, ["bot"]),
        Segment("[end]", ["bot"]),
    ]
    template = ChatTemplate(
        {START_STATE: ["me"], "me": ["bot"]},
        ["bot"],
        layout,
        ["[say]", "[end]"],
        escape="~",
    )
    segments_df = chat_segments(
        make_df(spark, TURN_SCHEMA, [(1, 0, "me", "?"), (1, 1, "bot", "~[end]")]),
        template,
    )
    assert collect_rows(segments_df.filter("loss"), "segment", "text", "fault") == [
        (2, "~0~2", None),
        (3, "[end]", None),
    ]
    segments_df.explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and plan.count("Exchange") == 1


@pytest.mark.parametrize(
    "change",
    [
        {"controls": ["<text>", "</turn>", "##"]},
        {"controls": ["<text>"]},
        {"escape": "<"},
        {"segments": [Segment(Field.TEXT)]},
    ],
)
def test_rejects_template_that_cannot_round_trip(change):
    with pytest.raises(ValueError):
        replace(DEFAULT_TEMPLATE, **change)
