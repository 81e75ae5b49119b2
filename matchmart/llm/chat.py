"""Convert chat event logs into training text with loss masks, using only built-in Spark functions.

:func:`replay_events` reconstructs the final messages from an event log,
:func:`render_conversations` formats them with a chat template, and :func:`parse_rendered` parses
that output back into turns and supervised text.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchmart.llm.corpus import null_to_empty

MESSAGE = "message"
DELTA = "delta"
EDIT = "edit"
REGENERATE = "regenerate"
DELETE = "delete"
EVENT_KINDS = (MESSAGE, DELTA, EDIT, REGENERATE, DELETE)


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as ``turn_start``, role, ``role_end``, text, ``turn_end``.

    Within roles and text, these markers and the ``reserved`` strings are escaped by inserting
    ``escape_mark`` after their first character; the escape mark itself is doubled. This prevents
    message content from injecting a turn and is fully reversible.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    escape_mark: str = "\N{SYMBOL FOR ESCAPE}"

    def __post_init__(self) -> None:
        if len(self.escape_mark) != 1:
            raise ValueError("The escape mark must be one character")
        if any(
            len(control) < 2 or self.escape_mark in control for control in self.controls
        ):
            raise ValueError(
                "Control strings need two characters and can't hold the escape mark"
            )
        for left, right in itertools.product(self.controls, repeat=2):
            suffixes = (left[start:] for start in range(1, len(left)))
            if any(map(right.startswith, suffixes)) or (
                left != right and left in right
            ):
                raise ValueError(
                    f"The control strings {left!r} and {right!r} can overlap"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings, which must not appear unescaped in message content."""
        return (self.turn_start, self.role_end, self.turn_end, *self.reserved)

    def escape(self, text: Column) -> Column:
        """Escape all control strings and escape marks in ``text``."""
        mark_pattern = re.escape(self.escape_mark)
        control_patterns = [
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        ]
        return F.regexp_replace(
            text, "|".join([mark_pattern, *control_patterns]), f"$0\\{self.escape_mark}"
        )

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape`, restoring the original text."""
        return F.regexp_replace(text, f"(?s){re.escape(self.escape_mark)}(.)", "$1")


DEFAULT_TEMPLATE = ChatTemplate()


def replay_events(events: DataFrame) -> DataFrame:
    """Replay each conversation's events and return its final messages (conv_id, turn, role, text).

    ``events`` has the columns ``conv_id``, ``seq``, ``turn``, ``kind``, ``role`` and ``text``:

    - ``message`` and ``edit`` overwrite the turn's text, and ``delta`` appends to it.
    - ``regenerate`` resets the turn and discards everything written to later turns so far.
    - ``delete`` removes the turn until a later event overwrites it.

    Events are applied in ``seq`` order, nulls first. Ties put deltas last, then sort by kind and
    text. A turn takes the last non-null role among its events. Null text and roles become empty
    strings, and text length is unlimited. Duplicate events are applied once, and events with an
    unknown or null kind are ignored. A null ``conv_id`` or ``turn`` is a valid key that sorts last.
    Extra columns are ignored, and empty input returns no rows.

    Events are partitioned by conversation and turn, so a skewed conversation is spread across all
    tasks. Only three numbers per turn are sorted by conversation, to find superseded turns.
    """
    valid_events = events.where(F.col("kind").isin(*EVENT_KINDS))
    event_log = valid_events.select(
        "conv_id", "turn", "seq", "kind", "role", null_to_empty("text").alias("text")
    )
    event_log = event_log.withColumn("message", F.struct("conv_id", "turn"))
    events_with_cutoff = event_log.distinct().join(
        _find_superseded_turns(event_log), "message", "left"
    )

    is_delta = F.col("kind") == DELTA
    event_window = Window.partitionBy("message").orderBy(
        "seq", is_delta, "kind", "text", "role"
    )
    full_window = event_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ordered_events = events_with_cutoff.withColumn(
        "step", F.row_number().over(event_window)
    ).withColumns(
        {
            "last_reset": F.zeroifnull(
                F.max(F.when(~is_delta, F.col("step"))).over(full_window)
            ),
            "role": null_to_empty(F.last("role", ignorenulls=True).over(full_window)),
        }
    )
    active_events = ordered_events.where(
        "step >= last_reset AND (abandoned_at IS NULL OR seq >= abandoned_at)"
    )
    messages = active_events.groupBy("message", "role").agg(
        F.sort_array(F.collect_list(F.struct("step", "text"))).alias("pieces"),
        F.bool_or(F.col("kind") == DELETE).alias("deleted"),
    )
    return messages.where("NOT deleted").select(
        "message.*", "role", F.array_join("pieces.text", "").alias("text")
    )


def _find_superseded_turns(event_log: DataFrame) -> DataFrame:
    """Return each ``message`` that follows a regenerated turn, with the latest regeneration seq."""
    turns = event_log.groupBy("conv_id", "turn").agg(
        F.max(F.when(F.col("kind") == REGENERATE, F.col("seq"))).alias("regenerated_at")
    )
    turn_window = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"))
    preceding_window = turn_window.rowsBetween(Window.unboundedPreceding, -1)
    return turns.select(
        F.struct("conv_id", "turn").alias("message"),
        F.max("regenerated_at").over(preceding_window).alias("abandoned_at"),
    ).where("abandoned_at IS NOT NULL")


def render_conversations(
    messages: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    supervised_roles: Sequence[str] = ("assistant",),
    part_chars: int = 1 << 18,
) -> DataFrame:
    """Render messages with a template, returning conv_id, part, formatted and loss_spans.

    Each loss span holds the zero-based ``start`` and the ``length``, in code points, of the text of
    one turn with a supervised role. To keep row size independent of conversation length, output is
    split into a new part every ``part_chars`` characters, always at a turn boundary. Concatenating
    the parts in order gives the full conversation.

    Each input row is one turn; duplicates are kept. Turns are ordered by ``turn`` (nulls last),
    then by role and text. Null roles and text become empty strings. Extra columns are ignored, and
    empty input returns no rows.
    """
    role = null_to_empty("role")
    text = null_to_empty("text")
    header = F.concat(
        F.lit(template.turn_start), template.escape(role), F.lit(template.role_end)
    )
    turns = messages.select(
        "conv_id",
        "turn",
        role.alias("role"),
        F.length(header).alias("head_chars"),
        F.concat(header, template.escape(text)).alias("opened"),
    )
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "opened"
    )
    preceding_window = turn_window.rowsBetween(Window.unboundedPreceding, -1)
    offset = F.zeroifnull(
        F.sum(F.length("opened") + len(template.turn_end)).over(preceding_window)
    )
    turn_struct = F.struct("offset", "role", "head_chars", "opened")
    parts = (
        turns.withColumn("offset", offset)
        .groupBy("conv_id", F.floor(F.col("offset") / part_chars).alias("part"))
        .agg(
            F.sort_array(F.collect_list(turn_struct)).alias("turns"),
            F.min("offset").alias("origin"),
        )
    )

    def build_loss_span(turn: Column) -> Column:
        start = turn.offset - F.col("origin") + turn.head_chars
        length = F.length(turn.opened) - turn.head_chars
        return F.struct(start.cast("int").alias("start"), length.alias("length"))

    rendered_turns = F.transform(
        "turns", lambda turn: F.concat(turn.opened, F.lit(template.turn_end))
    )
    supervised_turns = F.filter("turns", lambda turn: turn.role.isin(*supervised_roles))
    return parts.select(
        "conv_id",
        "part",
        F.array_join(rendered_turns, "").alias("formatted"),
        F.transform(supervised_turns, build_loss_span).alias("loss_spans"),
    )


def parse_rendered(
    rendered: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Parse each rendered part, adding ``turns`` (role, text) and ``loss_text`` columns."""

    def parse_turn(raw_turn: Column) -> Column:
        fields = F.split(
            F.substring_index(raw_turn, template.turn_end, 1), role_end_pattern, 2
        )
        role, text = (template.unescape(fields[index]) for index in (0, 1))
        return F.struct(role.alias("role"), text.alias("text"))

    def extract_span_text(span: Column) -> Column:
        return template.unescape(F.substr("formatted", span.start + 1, span.length))

    role_end_pattern = re.escape(template.role_end)
    raw_turns = F.filter(
        F.split("formatted", re.escape(template.turn_start)), lambda _, i: i > 0
    )
    return rendered.withColumns(
        {
            "turns": F.transform(raw_turns, parse_turn),
            "loss_text": F.array_join(F.transform("loss_spans", extract_span_text), ""),
        }
    )


def compute_conversation_digests(
    rendered: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Parse rendered output and compute per-conversation counts and digests for auditing.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_sha256``
    hashes all text under the loss mask. Partial SHA-256 digests can't be merged, so unlike
    rendering, this aggregates each conversation into a single row.
    """
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    part_struct = F.struct("part", F.array_join(lines, "").alias("lines"), "loss_text")
    conversations = (
        parse_rendered(rendered, template)
        .groupBy("conv_id")
        .agg(
            F.sum(F.size("turns")).alias("n_turns"),
            F.sum(F.length("formatted")).alias("formatted_chars"),
            F.sort_array(F.collect_list(part_struct)).alias("parts"),
        )
    )
    loss_text = F.array_join("parts.loss_text", "")
    return conversations.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("parts.lines", ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )
