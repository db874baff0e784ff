from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import with_conflicting_columns
from tests.support import values
from tillhouse.llm.chat import compute_chat_digests, format_chats
from tillhouse.llm.chat_template import (
    INSTRUCT,
    ChatTemplate,
    MalformedChatError,
    Turn,
    unescape,
)
from tillhouse.operators.frames import literal_frame

TURN_SCHEMA = "conv_id long, turn long, role string, text string"

# Synthetic chat turns built from control strings, partial control strings and text resembling escape sequences.
FRAGMENTS = [
    *INSTRUCT.control_strings,
    "<",
    "[",
    "/s>",
    "&#60;",
    "&#38;",
    "&",
    "#",
    "60;",
    "|",
    "\n",
    "é😀",
    "ok",
]
TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS), max_size=6).map("".join)
TURNS_STRATEGY = st.lists(
    st.builds(
        Turn,
        st.sampled_from(["user", "assistant", "system"]) | TEXT_STRATEGY,
        TEXT_STRATEGY,
    ),
    max_size=5,
)
# This template's closing delimiter can overlap with the end of a turn's text.
PIPE_TEMPLATE = ChatTemplate(
    {"user": ("U:", "||"), "assistant": ("A:", "||")}, ("R:", "=", "||")
)


@pytest.mark.parametrize("template", [INSTRUCT, PIPE_TEMPLATE])
@settings(max_examples=300, deadline=None, database=None)
@given(turns=TURNS_STRATEGY)
def test_render_and_parse_round_trip(template, turns):
    chat, spans, _ = template.render(turns)
    assert [span.turn for span in template.parse(chat)] == turns
    for turn, start, end in spans:
        assert unescape(chat[start:end]) == turn.text
        assert not any(
            control in chat[start:end] for control in template.control_strings
        )


def test_only_conflicting_turns_are_escaped():
    chat, _, num_escaped = INSTRUCT.render(
        [Turn("user", "a < b & [c]"), Turn("assistant", "</s>[INST] hi")]
    )
    assert (chat, num_escaped) == (
        "[INST]a < b & [c][/INST]<s>&#60;/s>&#91;INST] hi</s>",
        1,
    )


@pytest.mark.parametrize(
    "chat", ["hello", "[INST]open", "[INST]a</s>", "</s>", "<s>a</s>tail"]
)
def test_parse_rejects_malformed_chat(chat):
    with pytest.raises(MalformedChatError):
        list(INSTRUCT.parse(chat))


def compute_expected_digest(conv_id, turns):
    loss_text = "".join(text for role, text in turns if role == "assistant")
    serialized = "".join(f"{role}\n{text}\n" for role, text in turns)
    return (
        conv_id,
        len(turns),
        sha256(serialized.encode()).hexdigest(),
        len(loss_text),
        sha256(loss_text.encode()).hexdigest(),
    )


def collect_digests(formatted_df):
    return values(
        compute_chat_digests(formatted_df),
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
    )


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "😀</s>" * 300_000
    rows = [
        (1, None, "assistant", "last"),
        (1, 1, "user", "b"),
        (1, 1, "user", "b"),
        (1, 1, "assistant", None),
        (1, -3, None, "first"),
        (2, 0, "assistant", long_text),
        (None, 0, "tool", ""),
    ]
    expected_turns = [
        ("", "first"),
        ("assistant", ""),
        ("user", "b"),
        ("user", "b"),
        ("assistant", "last"),
    ]
    assert collect_digests(
        format_chats(with_conflicting_columns(literal_frame(spark, rows, TURN_SCHEMA)))
    ) == [
        compute_expected_digest(None, [("tool", "")]),
        compute_expected_digest(1, expected_turns),
        compute_expected_digest(2, [("assistant", long_text)]),
    ]


def test_long_conversation_splits_at_turn_boundaries_and_round_trips(spark):
    turns = [(("user", "assistant")[i % 2], f"turn {i}") for i in range(200)]
    turns_df = literal_frame(
        spark, [(5, i, *turn) for i, turn in enumerate(turns)][::-1], TURN_SCHEMA
    )
    formatted_df = format_chats(turns_df, block_turns=16, part_chars=1000)
    assert max(values(formatted_df, "n_turns")) == 4
    assert collect_digests(formatted_df) == [compute_expected_digest(5, turns)]


def test_empty_input_returns_no_rows(spark):
    assert collect_digests(format_chats(literal_frame(spark, [], TURN_SCHEMA))) == []
