"""Tests for replaying chat event logs and rendering conversations. All conversations are synthetic."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparison import assert_same_rows, collect_rows
from tests.llm.samples import sha256, with_passthrough_columns
from trailmart.llm import chat
from trailmart.llm.chat import (
    INSTRUCT_TEMPLATE,
    ChatTemplate,
    events_from_turns,
    format_conversations,
)
from trailmart.llm.queries import chat_digests

EVENT_SCHEMA = (
    "conv_id long, turn long, seq long, kind string, role string, text string"
)
TURN_SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    "</s>",
    "<s>",
    "[INST]",
    "[/INST]",
    "[TEXT]",
    "[ROLE]",
    "<",
    "[",
    "\\",
    "/s>",
    "INST]",
    "a",
    "\n",
    "😀",
]
adversarial_texts = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)


def expected_digests(conv_id: int | None, messages: list[tuple[str, str]]) -> tuple:
    transcript = "".join(f"{r}\n{t}\n" for r, t in messages)
    assistant_text = "".join(t for r, t in messages if r == "assistant")
    rendered_length = sum(
        len(part) for message in messages for part in INSTRUCT_TEMPLATE.render(*message)
    )
    return (
        conv_id,
        len(messages),
        sha256(transcript),
        len(assistant_text),
        sha256(assistant_text),
        rendered_length,
    )


@given(
    st.lists(
        st.tuples(
            st.sampled_from(["system", "user", "assistant"]) | adversarial_texts,
            adversarial_texts,
        )
    )
)
def test_render_and_parse_round_trip(messages):
    assert (
        list(
            INSTRUCT_TEMPLATE.parse(
                "".join(
                    part
                    for message in messages
                    for part in INSTRUCT_TEMPLATE.render(*message)
                )
            )
        )
        == messages
    )


def test_escapes_only_control_strings():
    assert (
        INSTRUCT_TEMPLATE.escape(r"a\b <b> [x] </s> <\/s>")
        == r"a\b <b> [x] <\/s> <\\/s>"
    )


@pytest.mark.parametrize(
    "markers",
    [{"user": ("USER:", "[/U]")}, {"user": ("[A]", "[/A]"), "bot": ("[A]", "[/B]")}],
)
def test_rejects_ambiguous_templates(markers):
    with pytest.raises(ValueError):
        ChatTemplate(markers, ("[ROLE]", "[TEXT]", "[/TEXT]"))


def test_applies_deltas_edits_and_regenerations_in_sequence_order(spark):
    event_log = [
        (0, 1, "message", "user", "Helo"),
        (1, 2, "message", "assistant", ""),
        (1, 3, "delta", None, "Wh"),
        (1, 4, "delta", None, "at?"),
        (0, 5, "edit", None, "Hello</s>"),
        (1, 6, "regenerate", None, None),
        (1, 7, "delta", None, "ha"),
        (1, 7, "delta", None, "ha"),
        (1, 8, "delta", None, "ha"),
        (1, 9, "reaction", "user", "ignored"),
        (2, 10, None, "user", "oops"),
        (2, 11, "delete", None, None),
        (2, 12, "delta", None, " late"),
        (3, 13, "delta", "tool", "42"),
    ]
    events = [(1, *event) for event in event_log] + [
        (2, 0, 1, "message", "user", "gone"),
        (2, 0, 2, "delete", None, None),
    ]
    random.Random(0).shuffle(events)
    events = with_passthrough_columns(spark.createDataFrame(events, EVENT_SCHEMA))
    expected_text = r"[INST]Hello<\/s>[/INST]<s>haha</s>[ROLE]tool[TEXT]42[/TEXT]"
    assert collect_rows(format_conversations(events)) == [
        (1, 0, 0, 3, expected_text, [{"start": 26, "end": 30}])
    ]
    assert collect_rows(format_conversations(events, train_on_closing=True))[0][-1] == [
        {"start": 26, "end": 34}
    ]


def test_preserves_edge_case_rows_as_separate_turns(spark):
    long_text = "long </s> " * 300_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
    ]
    rows += [
        (1, -5, None, None),
        (1, 7, "assistant", long_text),
        (None, 0, "assistant", ""),
        (None, 1, "assistant", "é"),
    ]
    expected_messages = [
        ("", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("assistant", long_text),
        ("user", "last"),
    ]
    result = chat_digests(
        events_from_turns(
            with_passthrough_columns(spark.createDataFrame(rows, TURN_SCHEMA))
        )
    )
    assert_same_rows(
        result,
        [
            expected_digests(1, expected_messages),
            expected_digests(None, [("assistant", ""), ("assistant", "é")]),
        ],
    )


def test_splits_large_conversation_into_bounded_chunks(spark, monkeypatch):
    monkeypatch.setattr(chat, "PIECE_CHARS", 2000)
    messages = [
        ("assistant" if turn % 2 else "user", f"message {turn}") for turn in range(5000)
    ]
    events = events_from_turns(
        spark.createDataFrame(
            [(1, n, *message) for n, message in enumerate(messages)], TURN_SCHEMA
        )
    )
    chunks = collect_rows(format_conversations(events).select("block", "text"))
    assert {block for block, _ in chunks} == set(range(5)) and max(
        len(text) for _, text in chunks
    ) < 2050
    assert collect_rows(chat_digests(events)) == [expected_digests(1, messages)]


def test_handles_empty_event_log(spark):
    assert collect_rows(chat_digests(spark.createDataFrame([], EVENT_SCHEMA))) == []
