"""Tests for chat reconstruction and formatting. All chat turns are synthetic."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from habitscope.llm.chat_events import audit_chats, reconstruct_messages, format_chats
from habitscope.llm.chat_template import CHATML, ChatTemplate
from tests.frames import create_df, physical_plan, collect_sorted
from tests.llm.corpus import EDGE_CASE_TEXTS, add_conflicting_columns

EVENT_SCHEMA = {
    "conv_id": "bigint",
    "turn": "bigint",
    "message_id": "bigint",
    "seq": "bigint",
    "kind": "string",
    "role": "string",
    "text": "string",
}


def create_event_log(spark, rows):
    return add_conflicting_columns(create_df(spark, rows, **EVENT_SCHEMA))


def test_reconstructs_conversation_with_loss_mask(spark):
    rows = [
        (1, 0, 0, 1, "message", "user", "Hi?"),
        (1, 1, 1, 2, "message", "assistant", None),
        (1, 1, 1, 3, "delta", None, "Wrong"),
        (1, 0, 0, 4, "edit", None, "Hi 🙂"),
        (1, 1, 1, 5, "regenerate", None, None),
        (1, 1, 1, 6, "delta", None, "Hello </tu"),
        (1, 1, 1, 7, "delta", None, "rn>"),
        (1, 2, 2, 8, "message", "user", "Oops"),
        (1, 2, 2, 9, "delete", None, None),
    ]
    formatted_df = format_chats(create_event_log(spark, rows[::-1] + rows))
    plan = physical_plan(formatted_df)
    assert plan.count("Exchange") == 1 and "Python" not in plan
    (chat,) = formatted_df.collect()
    assert chat.text == "### user\nHi 🙂</turn>\n### assistant\nHello \\2</turn>\n"
    assert [chat.text[start : start + length] for start, length in chat.loss_spans] == [
        "Hello \\2"
    ]


def test_reconstruction_matches_sequential_log_replay(spark):
    rng, rows, roles, texts, deleted = random.Random(0), [], {}, {}, set()
    for seq in range(1500):
        key = rng.choice([0, 0, 1, 2, None]), rng.randrange(40)
        kind = rng.choice(
            ["message", "edit", "regenerate", "delete", None, *["delta"] * 6]
        )
        role = rng.choice(["user", "assistant", None])
        text = rng.choice([f"{seq} ", None])
        rows += [(*key, 0, seq, kind, role, text)] * rng.choice([1, 2])
        if kind:
            roles[key] = role or roles.get(key, "")
            texts[key] = (texts.get(key, "") if kind == "delta" else "") + (text or "")
        if kind and kind != "delta":
            deleted = deleted | {key} if kind == "delete" else deleted - {key}
    rng.shuffle(rows)
    messages = collect_sorted(
        reconstruct_messages(create_event_log(spark, rows), 8),
        "conv_id",
        "turn",
        "role",
        "text",
    )
    assert set(messages) == {
        (*key, roles[key], texts[key]) for key in texts.keys() - deleted
    }
    assert len(messages) == len(texts) - len(deleted)


def test_orders_events_with_tied_or_null_sequence_numbers(spark):
    events = [
        (None, "message", "lost"),
        (1, "delta", "c"),
        (1, "edit", "a"),
        (1, "delta", "b"),
    ]
    events_df = create_event_log(
        spark, [(1, None, None, seq, kind, None, text) for seq, kind, text in events]
    )
    assert collect_sorted(reconstruct_messages(events_df), "role", "text") == [
        ("", "abc")
    ]


@pytest.mark.parametrize("template", [ChatTemplate(), CHATML])
def test_multipart_conversation_round_trips_arbitrary_text_and_roles(spark, template):
    rng = random.Random(1)
    fragments = [
        template.opening,
        template.closing,
        template.closing[:3],
        *"\\\n#0123 é",
        "assistant",
    ]

    def make_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    messages = [
        (
            rng.choice(["assistant", None, make_adversarial_text()]),
            make_adversarial_text(),
        )
        for _ in range(300)
    ]
    messages += [("assistant", text) for text in EDGE_CASE_TEXTS]
    turns = [None, None, *(i // 2 - 9 for i in range(len(messages) - 2))]
    rows = [
        (5, turn, i, 0, "message", *message)
        for i, (turn, message) in enumerate(zip(turns, messages))
    ]
    parts_df = format_chats(create_event_log(spark, rows), template, turns_per_part=16)
    assert parts_df.count() > 10

    ordered = sorted(
        (turn is None, turn, role or "", text or "")
        for turn, (role, text) in zip(turns, messages)
    )
    transcript = "".join(f"{role}\n{text}\n" for *_, role, text in ordered)
    loss_text = "".join(text for *_, role, text in ordered if role == "assistant")
    digests = [sha256(text.encode()).hexdigest() for text in (transcript, loss_text)]
    assert audit_chats(parts_df, template).first()[:5] == (
        5,
        len(messages),
        digests[0],
        len(loss_text),
        digests[1],
    )


@pytest.mark.parametrize(
    "markers", [("", "x"), ("a\\", "x"), ("<t>", "1>"), ("<t", "<t>")]
)
def test_rejects_markers_vulnerable_to_injection(markers):
    with pytest.raises(ValueError):
        ChatTemplate(*markers)


def test_empty_event_log_returns_no_rows(spark):
    assert audit_chats(format_chats(create_event_log(spark, []))).collect() == []
