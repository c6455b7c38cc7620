"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from labtrail.llm.chat import ChatTemplate, digest_conversations, format_conversations
from tests.llm.corpus import table

EVENT_SCHEMA = {
    "conv_id": pa.int64(),
    "turn": pa.int64(),
    "message_id": pa.string(),
    "seq": pa.int64(),
}
EVENT_SCHEMA |= dict.fromkeys(("action", "role", "text"), pa.string())
TEXT_FRAGMENTS = [
    "<s>",
    "</s>",
    "[/ROLE]",
    "[INST]",
    "\\",
    "<",
    "/s>",
    "s>",
    "\n",
    "😀",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)


def test_applies_deltas_edits_and_regenerations(spark):
    events = [
        (1, 0, "q", 1, "start", "user", "Helo"),
        (1, 1, "a", 2, "start", "assistant", None),
        (1, 1, "a", 3, "delta", None, "Wrong"),
        (1, 0, "q", 4, "edit", None, "Hello 😀"),
        (1, 1, "a", 5, "regenerate", None, None),
        (1, 1, "a", 6, "delta", None, "Hi <"),
        (1, 1, "a", 6, "delta", None, "Hi <"),
        (1, 1, "a", 7, "delta", None, "/s>"),
        (1, 2, "x", 8, "start", "user", "Oops"),
        (1, 2, "x", 9, "delete", None, None),
        (1, 2, "x", 10, "delta", None, "late"),
        (2, 0, "y", 1, "start", "user", "Gone"),
        (2, 0, "y", 2, "delete", None, None),
    ]
    random.Random(14).shuffle(events)
    (row,) = format_conversations(table(spark, events, EVENT_SCHEMA)).collect()
    assert row.text == r"<s>user[/ROLE]Hello 😀</s><s>assistant[/ROLE]Hi <\/s></s>"
    assert [row.text[start:end] for start, end in row.loss_spans] == [r"Hi <\/s>"]


def test_nulls_and_ties(spark):
    events = [
        (None, 0, "b", 1, "start", "user", "first"),
        (None, 0, "a", 1, "start", "user", "second"),
        (None, 0, "c", 1, "start", "user", "second"),
        (None, None, None, None, "start", None, None),
        (None, 1, "d", 2, None, "user", "ignored"),
    ]
    (row,) = format_conversations(table(spark, events, EVENT_SCHEMA)).collect()
    assert ChatTemplate().parse(row.text) == [
        ("", ""),
        ("user", "first"),
        ("user", "second"),
        ("user", "second"),
    ]


def test_long_conversation_is_split_and_digest_covers_all_sections(spark):
    turns = [
        ("assistant" if turn % 2 else "user", f"[INST] {turn} \\" * (turn or 300_000))
        for turn in range(50)
    ]
    events = [
        (5, turn, "m", 0, "start", *message) for turn, message in enumerate(turns)
    ]
    formatted = format_conversations(
        table(spark, events, EVENT_SCHEMA), section_turns=8
    )
    assert formatted.count() == 7
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    assistant_text = "".join(text for _, text in turns[1::2])
    assert tuple(digest_conversations(formatted).first()) == (
        5,
        50,
        hashlib.sha256(transcript.encode()).hexdigest(),
        len(assistant_text),
        hashlib.sha256(assistant_text.encode()).hexdigest(),
        len(ChatTemplate().render(turns)[0]),
    )


def test_empty_log(spark):
    assert digest_conversations(
        format_conversations(table(spark, [], EVENT_SCHEMA))
    ).isEmpty()


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.just("assistant") | ADVERSARIAL_TEXT, ADVERSARIAL_TEXT)))
def test_render_parse_round_trip(messages):
    template = ChatTemplate()
    text, spans = template.render(messages)
    assert template.parse(text) == messages
    assert (
        text.count("</s>") == text.count("<s>") == len(messages)
        and "[INST]" not in text
    )
    assistant_texts = [content for role, content in messages if role == "assistant"]
    assert [
        template.unescape(text[start:end]) for start, end in spans
    ] == assistant_texts


@pytest.mark.parametrize("marker", ["\n", "##", "<s>", "a\\b", "<s>>"])
def test_rejects_ambiguous_templates(marker):
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(turn_end=marker)
