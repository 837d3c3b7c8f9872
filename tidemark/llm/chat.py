"""Format conversations for fine-tuning using a declarative chat template. Everything runs in the JVM.

A finite-state machine validates the turn order. Its state is the previous turn's role, so each turn can be
validated against its neighbour alone and arbitrarily long conversations can be distributed across tasks. Each
turn is then expanded into the template's segments, each flagged with whether it counts toward the loss.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from tidemark.functions.sql import (
    any_of,
    array_of,
    case_when,
    literal,
    is_in,
    struct_of,
)
from tidemark.operators.timeline import Timeline, apply_keyed_window

START_STATE = None


class Field(Enum):
    """A turn column that a segment renders with control strings escaped."""

    ROLE = "role"
    TEXT = "text"


@dataclass(frozen=True)
class Segment:
    """Literal text or a field, with the roles for which it counts toward the loss."""

    content: str | Field
    loss_roles: Sequence[str] = ()


@dataclass(frozen=True)
class ChatTemplate:
    """The allowed turn order and output format of conversations.

    transitions: maps `START_STATE` and each role to the roles allowed in the next turn.
    final_roles: the roles that a complete conversation may end with.
    segments: the segments rendered for each turn. Every field must be followed by a control string.
    controls: up to nine strings reserved for the template. Inside a field, the first is encoded as the ``escape``
        character followed by 1, the second by 2, and so on. The escape character itself is followed by 0.
    """

    transitions: Mapping[str | None, Sequence[str]]
    final_roles: Sequence[str]
    segments: Sequence[Segment]
    controls: Sequence[str]
    escape: str = "\\"

    def __post_init__(self):
        if len(self.escape) != 1 or self.escape.isdigit() or len(self.controls) > 9:
            raise ValueError(
                "a template needs one escape character that is no digit, and at most nine controls"
            )
        if any(
            not control or control[0].isdigit() or self.escape in control
            for control in self.controls
        ):
            raise ValueError(
                "a control string must not be empty, start with a digit or hold the escape character"
            )
        for left, right in itertools.product(self.controls, repeat=2):
            if (left != right and left in right) or any(
                right.startswith(left[i:]) for i in range(1, len(left))
            ):
                raise ValueError(
                    f"the control strings {left!r} and {right!r} can overlap"
                )
        for content, next_content in itertools.pairwise(
            [*(segment.content for segment in self.segments), ""]
        ):
            is_delimited = isinstance(next_content, str) and next_content.startswith(
                tuple(self.controls)
            )
            if isinstance(content, Field) and not is_delimited:
                raise ValueError(
                    f"a control string must follow the {content.value}, or its end could not be found"
                )

    def shown(self, content: str | Field) -> str:
        """Return a SQL expression that renders a segment's content for a turn."""
        return (
            self.escaped(content.value)
            if isinstance(content, Field)
            else literal(content)
        )

    def escaped(self, expr: str) -> str:
        """Return a SQL expression that escapes every control string in ``expr``."""
        for code, control in enumerate([self.escape, *self.controls]):
            expr = f"replace({expr}, {literal(control)}, {literal(f'{self.escape}{code}')})"
        return expr

    def unescaped(self, expr: str) -> str:
        """Return a SQL expression that reverses `escaped`."""
        for code, control in reversed(list(enumerate([self.escape, *self.controls]))):
            expr = f"replace({expr}, {literal(f'{self.escape}{code}')}, {literal(control)})"
        return expr

    def parsed(self, expr: str) -> str:
        """Return a SQL expression that parses the formatted text in ``expr`` into an array of turn structs."""
        contents = [segment.content for segment in self.segments]
        regex_parts = (
            (
                "(.*?)"
                if isinstance(c, Field)
                else "".join(rf"\x{{{ord(x):x}}}" for x in c)
            )
            for c in contents
        )
        pattern = literal("(?s)" + "".join(regex_parts))
        groups = {
            field.value: group
            for group, field in enumerate(
                (c for c in contents if isinstance(c, Field)), 1
            )
        }
        fields = {
            name: self.unescaped(f"regexp_extract(turn, {pattern}, {group})")
            for name, group in groups.items()
        }
        return f"transform(regexp_extract_all({expr}, {pattern}, 0), turn -> {struct_of(fields)})"


DEFAULT_TEMPLATE = ChatTemplate(
    transitions={
        START_STATE: ["system", "user"],
        "system": ["user"],
        "user": ["assistant"],
        "assistant": ["user", "tool"],
        "tool": ["assistant", "tool"],
    },
    final_roles=["assistant"],
    segments=[
        Segment("<turn>"),
        Segment(Field.ROLE),
        Segment("<text>"),
        Segment(Field.TEXT, loss_roles=["assistant"]),
        Segment("</turn>\n"),
    ],
    controls=["<turn>", "<text>", "</turn>"],
)


def validate_turns(
    turns: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Validate rows of ``conv_id``, ``turn``, ``role`` and ``text`` against the template's state machine.

    Adds each turn's 1-based ``position`` and its ``fault``: null, ``unknown_role``, ``out_of_order``, or
    ``unfinished`` if the last turn has a non-final role. After a fault, validation resumes from that turn's role.

    No rows are dropped. A null role or text becomes an empty string, and rows with a null ``conv_id`` form one
    conversation. Null turn numbers sort last. Ties are broken by role and text, and duplicate rows count as
    separate turns. Other columns are ignored, and empty input returns no rows.
    """

    def add_window_columns(df: DataFrame, timeline: Timeline) -> DataFrame:
        df = timeline.previous(timeline.number(df, "position"), "state", "role")
        return timeline.following(df, "next_role", "role")

    filled_df = turns.selectExpr(
        "conv_id", "turn", "coalesce(role, '') AS role", "coalesce(text, '') AS text"
    )
    windowed_df = apply_keyed_window(
        filled_df,
        ["conv_id"],
        ["turn IS NULL", "turn", "role", "text"],
        add_window_columns,
    )
    transitions = template.transitions.items()
    transition_checks = (
        f"state <=> {literal(state)} AND {is_in('role', roles)}"
        for state, roles in transitions
    )
    known_roles = sorted(
        {role for roles in template.transitions.values() for role in roles}
    )
    fault_cases = {
        f"NOT {is_in('role', known_roles)}": "'unknown_role'",
        f"NOT {any_of(transition_checks)}": "'out_of_order'",
        f"next_role IS NULL AND NOT {is_in('role', template.final_roles)}": "'unfinished'",
    }
    return windowed_df.selectExpr(
        "conv_id", "position", "role", "text", f"{case_when(fault_cases)} AS fault"
    )


def chat_segments(
    turns: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Explode each turn from `validate_turns` into one row per segment, with ``segment`` index, ``text`` and ``loss``."""
    segment_structs = (
        struct_of(
            {
                "segment": str(index),
                "text": template.shown(segment.content),
                "loss": is_in("role", segment.loss_roles),
            }
        )
        for index, segment in enumerate(template.segments)
    )
    validated_df = validate_turns(turns, template)
    return validated_df.selectExpr(
        "conv_id", "position", "role", "fault", f"inline({array_of(segment_structs)})"
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    turns_per_row: int = 256,
) -> DataFrame:
    """Concatenate `chat_segments` into bounded-size rows: ``conv_id``, ``part``, ``text``, ``loss_spans``, ``faults``.

    Spans are half-open code point ranges into ``text``. Turns are never split or truncated. A conversation with more
    than ``turns_per_row`` turns is split into parts numbered from 0. A part is not a standalone training example:
    read the parts in order, or use `build_training_examples`. Invalid conversations are also formatted, and
    ``faults`` lists the position and reason of each fault.
    """
    segments_df = chat_segments(turns, template).withColumn(
        "part", F.expr(f"(position - 1) DIV {turns_per_row}")
    )
    part_window = Window.partitionBy("conv_id", "part").orderBy("position", "segment")
    offsets_df = segments_df.withColumn("stop", F.sum(length("text")).over(part_window))
    return offsets_df.groupBy("conv_id", "part").agg(
        F.expr(
            "array_join(sort_array(collect_list(struct(position, segment, text))).text, '') AS text"
        ),
        F.expr(
            "sort_array(collect_list(IF(loss, struct(stop - length(text) AS start, stop), NULL))) AS loss_spans"
        ),
        F.expr(
            "sort_array(collect_set(IF(fault IS NULL, NULL, struct(position, fault)))) AS faults"
        ),
    )


def build_training_examples(formatted_df: DataFrame) -> DataFrame:
    """Merge the parts from `format_conversations` into one row per conversation, regardless of how they were split."""
    text_length = length("text")
    part_offset = (
        F.sum(text_length).over(Window.partitionBy("conv_id").orderBy("part"))
        - text_length
    )
    shifted_spans = "transform(loss_spans, span -> struct(before + span.start AS start, before + span.stop AS stop))"
    parts = F.expr(
        f"sort_array(collect_list(struct(part, text, {shifted_spans} AS loss_spans, faults))) AS parts"
    )
    conversations_df = (
        formatted_df.withColumn("before", part_offset).groupBy("conv_id").agg(parts)
    )
    flattened_cols = (
        f"flatten(parts.{name}) AS {name}" for name in ("loss_spans", "faults")
    )
    return conversations_df.selectExpr(
        "conv_id", "array_join(parts.text, '') AS text", *flattened_cols
    )


def audit_formatted(
    formatted_df: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Compute checksums from only the text and spans of `format_conversations`, for reconciliation with the source.

    Returns, per ``conv_id``: ``n_turns``; ``turns_sha256`` over each turn's role, newline, text and newline;
    ``loss_chars`` and ``loss_sha256`` of the unescaped text under the loss mask; ``formatted_chars``; and a
    ``valid`` flag. SHA-256 digests cannot be merged across parts, so each conversation must fit in a single row.
    """
    loss_text = template.unescaped(
        "substr(text, int(span.start) + 1, int(span.stop - span.start))"
    )
    parts_df = formatted_df.selectExpr(
        "conv_id",
        "part",
        f"{template.parsed('text')} AS turns",
        f"array_join(transform(loss_spans, span -> {loss_text}), '') AS learned",
        "length(text) AS chars",
        "size(faults) = 0 AS valid",
    )
    conversations_df = parts_df.groupBy("conv_id").agg(
        F.expr("flatten(sort_array(collect_list(struct(part, turns))).turns) AS turns"),
        F.expr(
            "array_join(sort_array(collect_list(struct(part, learned))).learned, '') AS learned"
        ),
        F.expr("sum(chars) AS formatted_chars"),
        F.expr("bool_and(valid) AS valid"),
    )
    return conversations_df.selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        r"sha2(array_join(transform(turns, turn -> turn.role || '\n' || turn.text || '\n'), ''), 256) AS turns_sha256",
        "bigint(length(learned)) AS loss_chars",
        "sha2(learned, 256) AS loss_sha256",
        "formatted_chars",
        "valid",
    )
