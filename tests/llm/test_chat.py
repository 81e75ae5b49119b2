"""Tests for chat event replay and render/parse round trips. All conversations are synthetic."""

from __future__ import annotations

import hashlib
import itertools
import re

import pytest

from matchmart.llm import chat
from tests.llm.support import get_physical_plan, table
from tests.support import to_multiset

EVENT_SCHEMA = (
    "conv_id long, seq long, turn long, kind string, role string, text string"
)
MESSAGE_SCHEMA = "conv_id long, turn long, role string, text string"


def test_replay_applies_deltas_edits_and_regenerations(spark):
    events = [
        (1, 1, 0, "message", "user", "Hi"),
        (1, 2, 1, "message", "assistant", None),
        (1, 4, 1, "delta", None, "lo"),
        (1, 3, 1, "delta", None, "Hel"),
        (1, 3, 1, "delta", None, "Hel"),
        (1, 5, 0, "edit", None, "Hi!"),
        (2, 1, 0, "message", "assistant", "first try"),
        (2, 2, 1, "message", "user", "abandoned"),
        (2, 3, 2, "message", "assistant", "abandoned too"),
        (2, 4, 0, "regenerate", None, None),
        (2, 4, 0, "delta", None, "second try"),
        (2, 6, 1, "message", "user", "thanks"),
        (3, 1, 0, "message", "user", "deleted"),
        (3, 2, 0, "delete", None, None),
        (3, 3, 0, "delta", None, " still"),
        (3, 4, 1, "reaction", "user", "unknown kind"),
        (3, 5, 1, None, "user", "no kind"),
        (None, 1, None, "delta", None, "b"),
        (None, None, None, "delta", None, "a"),
    ]
    assert to_multiset(
        chat.replay_events(table(spark, events, EVENT_SCHEMA))
    ) == to_multiset(
        [
            (1, 0, "user", "Hi!"),
            (1, 1, "assistant", "Hello"),
            (2, 0, "assistant", "second try"),
            (2, 1, "user", "thanks"),
            (None, None, "", "ab"),
        ]
    )


def test_render_applies_template_and_computes_loss_mask(spark):
    messages = [(1, None, "assistant", "𝔡</s>"), (1, 0, None, None), (1, 0, None, None)]
    (row,) = chat.render_conversations(table(spark, messages, MESSAGE_SCHEMA)).collect()
    empty_turn = "<|im_start|><|im_sep|><|im_end|>"
    assert (
        row.formatted
        == empty_turn * 2 + "<|im_start|>assistant<|im_sep|>𝔡<␛/s><|im_end|>"
    )
    assert [
        row.formatted[start : start + length] for start, length in row.loss_spans
    ] == ["𝔡<␛/s>"]


@pytest.mark.parametrize(
    "template",
    [
        chat.DEFAULT_TEMPLATE,
        chat.ChatTemplate("[INST]", "[/INST]", "</s>", (), escape_mark="\\"),
    ],
    ids=["default", "custom"],
)
def test_adversarial_text_round_trips_without_injecting_turns(spark, template):
    fragments = [*template.controls, template.escape_mark, "<", "$0", "\n", "é𝔡", ""]
    texts = [*map("".join, itertools.product(fragments, repeat=2)), "long " * 60_000]
    roles = itertools.cycle(["user", "assistant", template.turn_end])
    turns = list(zip(roles, texts, strict=False))
    messages_df = table(
        spark, [(1, i, *turn) for i, turn in enumerate(turns)], MESSAGE_SCHEMA
    )
    rendered_df = chat.render_conversations(messages_df, template, part_chars=1_000)

    parts = chat.parse_rendered(rendered_df, template).orderBy("part").collect()
    loss_text = "".join(text for role, text in turns if role == "assistant")
    formatted = "".join(part.formatted for part in parts)
    assert len(parts) > 1
    assert [tuple(turn) for part in parts for turn in part.turns] == turns
    assert "".join(part.loss_text for part in parts) == loss_text
    control_counts = [formatted.count(control) for control in template.controls]
    assert control_counts == [len(turns)] * 3 + [0] * len(template.reserved)

    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    digests = [
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    ]
    expected = (1, len(turns), digests[0], len(loss_text), digests[1], len(formatted))
    assert to_multiset(
        chat.compute_conversation_digests(rendered_df, template)
    ) == to_multiset([expected])


def test_empty_log_returns_no_rows_and_plan_has_no_python_udfs(spark):
    digests_df = chat.compute_conversation_digests(
        chat.render_conversations(chat.replay_events(table(spark, [], EVENT_SCHEMA)))
    )
    assert digests_df.isEmpty()
    single_event_df = table(spark, [(1, 1, 1, "message", "user", "")], EVENT_SCHEMA)
    assert not re.search(
        "Python|Arrow",
        get_physical_plan(
            chat.render_conversations(chat.replay_events(single_event_df))
        ),
    )


@pytest.mark.parametrize(
    "options", [{"turn_end": "##"}, {"role_end": ":"}, {"escape_mark": "|"}]
)
def test_rejects_templates_vulnerable_to_injection(options):
    with pytest.raises(ValueError, match="(?i)control strings"):
        chat.ChatTemplate(**options)
