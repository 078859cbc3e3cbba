"""Tests for chat formatting. All conversations defined here are synthetic."""

from collections import defaultdict
from hashlib import sha256

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlake.llm.chat import format_conversations, render_with_spans
from ledgerlake.llm.chat_templates import (
    CONTROL_STRINGS,
    escape,
    parse_instructions,
    render_instructions,
    unescape,
)
from ledgerlake.llm.queries import build_conversation_report
from tests.llm.corpus import prose, table, count_row_tuples
from tests.support import read_rows

edge_case_texts = st.lists(
    st.sampled_from([*CONTROL_STRINGS, *"ab \n\\[</😀"]), max_size=8
).map("".join)
roles = st.sampled_from(["system", "user", "assistant"]) | edge_case_texts
DIALOGUE = [
    ("user", "Sum?"),
    ("assistant", "<think>1+1</think>2"),
    ("user", "Twice?"),
    ("assistant", "<think>2*2</think>4"),
]


def make_turns_df(spark, rows):
    return table(
        spark,
        rows,
        conv_id=pa.int64(),
        turn=pa.int64(),
        role=pa.string(),
        text=pa.string(),
    )


def extract_span_texts(rendered: dict, span_field: str) -> list[str]:
    return [
        rendered["text"][span["start"] : span["end"]] for span in rendered[span_field]
    ]


def reference_report(rows) -> dict:
    conversations, report = defaultdict(list), {}
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn, role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        turns_digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        )
        report[conv_id, len(turns), turns_digest, len(loss_text), loss_digest] = 1
    return report


@given(st.lists(st.tuples(roles, edge_case_texts), min_size=1, max_size=5))
@settings(deadline=None, database=None, max_examples=300)
def test_any_conversation_round_trips(turns):
    rendered = render_with_spans(render_instructions, turns, 0, {"assistant"})
    assert not any(
        control in escape(text) for _, text in turns for control in CONTROL_STRINGS
    )
    assert parse_instructions(rendered["text"]) == turns
    assert [
        parse_instructions(text) for text in extract_span_texts(rendered, "turn_spans")
    ] == [[turn] for turn in turns]
    assert [*map(unescape, extract_span_texts(rendered, "loss_spans"))] == [
        text for role, text in turns if role == "assistant"
    ]
    assert not rendered["rewrites_history"]


def test_finds_spans_when_custom_template_transforms_text():
    def render_numbered(turns):
        return "".join(
            f"{index}. {role}: {text.strip().upper()};\n"
            for index, (role, text) in enumerate(turns)
        )

    rendered = render_with_spans(
        render_numbered,
        [("user", "a"), ("assistant", " assistant: a; ")],
        0,
        {"assistant"},
    )
    assert extract_span_texts(rendered, "turn_spans") == [
        "0. user: A;\n",
        "1. assistant: ASSISTANT: A;;\n",
    ]
    assert extract_span_texts(rendered, "loss_spans") == ["ASSISTANT: A;"]


def test_detects_template_that_drops_earlier_reasoning(spark):
    def render_stripped(turns):
        stripped_turns = [
            (role, text.rpartition("</think>")[2]) for role, text in turns[:-1]
        ] + [*turns[-1:]]
        return "".join(f"<{role}>{text}</{role}>" for role, text in stripped_turns)

    rows = [(1, index, *turn) for index, turn in enumerate(DIALOGUE)] + [
        (2, 0, "user", "x"),
        (2, 1, "assistant", "y"),
    ]
    results = {
        row.conv_id: row.asDict()
        for row in format_conversations(
            make_turns_df(spark, rows), render_stripped
        ).collect()
    }
    assert [results[conv_id]["rewrites_history"] for conv_id in (1, 2)] == [True, False]
    assert (
        results[1]["text"]
        == render_stripped(DIALOGUE)
        == "".join(extract_span_texts(results[1], "turn_spans"))
    )
    assert extract_span_texts(results[1], "loss_spans") == ["2", "<think>2*2</think>4"]


def test_long_conversation_parts_concatenate_to_full_text(spark):
    turns = DIALOGUE * 5
    rows = [(1, 10 * index, *turn) for index, turn in enumerate(turns)]
    parts = (
        format_conversations(make_turns_df(spark, rows), part_turns=5, context_turns=2)
        .orderBy("part")
        .collect()
    )
    assert [len(part.turn_spans) for part in parts] == [5, 5, 5, 5]
    assert "".join(part.text for part in parts) == render_instructions(turns)


def test_sample_and_edge_case_rows_round_trip(spark, sample):
    rows = [
        (row["conv_id"], row["turn"], row["role"], row["text"])
        for row in read_rows(sample, "conversations")
    ]
    rows += [
        (-1, 0, "user", None),
        (-1, None, "assistant", "last"),
        (-1, 1, None, ""),
        (None, 0, "tool", "[INST]"),
    ]
    rows += [
        (-2, 1, "assistant", "b"),
        (-2, 1, "assistant", "a"),
        (-2, 1, "assistant", "a"),
    ]
    rows += [(-3, 0, "assistant", prose(1, 100_000))]
    rows += [(-4, index, *turn) for index, turn in enumerate(DIALOGUE * 300)]
    report_df = build_conversation_report(make_turns_df(spark, rows))
    assert count_row_tuples(
        report_df, "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"
    ) == reference_report(rows)


def test_empty_input_returns_empty_report(spark):
    assert build_conversation_report(make_turns_df(spark, [])).collect() == []
