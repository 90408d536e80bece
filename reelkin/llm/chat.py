"""Reconstruct conversations from an event log and render them as training text with a loss mask.

A chat service logs change events rather than final messages: responses are streamed in chunks, and
messages are edited, regenerated or deleted. Each event has these columns:

* ``conv_id`` and ``turn``, the message's position in that conversation;
* ``message_id``, which distinguishes messages with the same turn;
* ``seq``, the event order, and ``kind``, the event type (see ``APPEND_KINDS`` and ``RESET_KINDS``);
* ``role``, which only needs to be set on one event per message, and ``text``.

The log is shuffled once. A long conversation is split into parts of ``turns_per_part`` turns, which are
aggregated and rendered independently. Concatenating their texts in order gives the full conversation.
If duplicate or null turns skew a part beyond that many messages, its events are aggregated per message
across the cluster, and the messages are numbered in order and rendered as several *pieces* of the part.
"""

from __future__ import annotations

import operator
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.llm.arrays import let, prefix_scan
from reelkin.llm.words import or_empty
from reelkin.operators.joins import skew_join
from reelkin.operators.ranking import add_row_numbers
from reelkin.runtime.scratch import materialize_with_metrics

# Event kinds that append their text to the message.
APPEND_KINDS = ("start", "delta")
# Event kinds that overwrite the accumulated text. A deleted message stays hidden until another reset.
RESET_KINDS = ("edit", "regenerate", "delete")

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TURNS_PER_PART = 1_024


def escape(text: Column) -> Column:
    """Escape control tokens by inserting a backslash into ``<|``, including sequences that already look escaped."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Reverse ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def part_for_turn(turn: Column | str, turns_per_part: int = TURNS_PER_PART) -> Column:
    """Return the index of the conversation part that contains ``turn``."""
    return F.call_function("div", turn, F.lit(turns_per_part).cast("long"))


def reconstruct_messages(
    events: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return each message's final state: ``conv_id``, ``part``, ``turn``, ``message_id``, ``role`` and ``text``.

    Events may arrive out of order and are deduplicated. Events with an unknown or null kind are
    ignored. A null ``seq`` sorts first, and ties are broken by kind, role and text.
    A null text or role is treated as empty. Null ids and turns are valid keys; a null turn has a null part.
    Messages are never truncated, extra columns are ignored, and an empty log returns no rows.
    """
    return _aggregate_message_events(
        _assign_parts(events, turns_per_part).repartition("conv_id", "part")
    )


def _assign_parts(events: DataFrame, turns_per_part: int) -> DataFrame:
    return (
        events.filter(F.col("kind").isin(*APPEND_KINDS, *RESET_KINDS))
        .select("conv_id", "turn", "message_id", "seq", "kind", "role", "text")
        .withColumn("part", part_for_turn("turn", turns_per_part))
    )


def _aggregate_message_events(events: DataFrame) -> DataFrame:
    history = F.sort_array(
        F.collect_set(F.struct("seq", "kind", "role", "text"))
    ).alias("history")
    reset_indices = F.transform(
        "history",
        lambda event, i: F.when(event.kind.isin(*RESET_KINDS), i).otherwise(0),
    )
    return (
        events.groupBy("conv_id", "part", "turn", "message_id")
        .agg(history)
        .withColumn(
            "live",
            F.slice("history", F.array_max(reset_indices) + 1, F.size("history")),
        )
        .filter(F.col("live")[0].kind != "delete")
        .select(
            "conv_id",
            "part",
            "turn",
            "message_id",
            or_empty(
                F.try_element_at(F.array_compact("history.role"), F.lit(-1))
            ).alias("role"),
            F.concat_ws("", "live.text").alias("text"),
        )
    )


def render(
    messages: DataFrame, trained_role: str = "assistant", piece: Column | int = 0
) -> DataFrame:
    """Render one row per ``conv_id``, ``part`` and ``piece``, with its ``formatted`` text and ``loss_spans``.

    Each turn consists of ``TURN_START``, the URL-encoded role, a newline, the escaped text and
    ``TURN_END``. The spans (``start`` inclusive, ``end`` exclusive, in code points) cover the texts of
    ``trained_role``. Messages that share a turn are all kept, ordered by role and text.
    """

    def render_message(message: Column) -> Column:
        header = F.concat(F.lit(TURN_START), F.url_encode(message.role), F.lit("\n"))
        is_trained = message.role == trained_role
        return F.struct(
            header.alias("head"),
            escape(message.text).alias("body"),
            is_trained.alias("trained"),
        )

    def build_loss_span(turn: Column, turn_end: Column) -> Column:
        end = turn_end - len(TURN_END)
        return F.when(
            turn.trained,
            F.struct((end - F.length(turn.body)).alias("start"), end.alias("end")),
        )

    sorted_messages = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    texts = F.transform(
        "turns", lambda turn: F.concat(turn["head"], turn.body, F.lit(TURN_END))
    )
    turn_ends = prefix_scan(
        F.transform("texts", lambda text: F.length(text)), operator.add
    )
    return (
        messages.withColumn("piece", F.lit(piece).cast("long"))
        .groupBy("conv_id", "part", "piece")
        .agg(F.transform(sorted_messages, render_message).alias("turns"))
        .withColumn("texts", texts)
        .select(
            "conv_id",
            "part",
            "piece",
            F.concat_ws("", "texts").alias("formatted"),
            F.array_compact(F.zip_with("turns", turn_ends, build_loss_span)).alias(
                "loss_spans"
            ),
        )
    )


def format_conversations(
    events: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Apply ``reconstruct_messages`` and ``render``, with at most ``turns_per_part`` messages per row.

    Sort a conversation's rows by ``part`` and then ``piece`` to read it in order. A conversation whose messages
    were all deleted produces no rows.
    """
    # A struct join key makes the joins null-safe for both id and part.
    keyed_events = _assign_parts(events, turns_per_part).withColumn(
        "home", F.struct("conv_id", "part")
    )
    part_sizes = keyed_events.groupBy("home").agg(
        F.count_distinct(F.struct("turn", "message_id")).alias("n_messages")
    )
    skewed_parts, (n_skewed,) = materialize_with_metrics(
        part_sizes.filter(F.col("n_messages") > turns_per_part), n=F.count("*")
    )
    if not n_skewed:
        return render(reconstruct_messages(events, turns_per_part))
    regular_events, skewed_events = (
        skew_join(keyed_events, skewed_parts, "home", how)
        for how in ("left_anti", "left_semi")
    )
    messages = _aggregate_message_events(skewed_events).withColumn(
        "home", F.struct("conv_id", "part")
    )
    numbered = add_row_numbers(
        messages, ["home"], ["turn", "role", "text", "message_id"]
    )
    rendered_pieces = render(
        numbered, piece=part_for_turn(F.col("position") - 1, turns_per_part)
    )
    return render(reconstruct_messages(regular_events, turns_per_part)).unionByName(
        rendered_pieces
    )


def parse_turns(formatted: Column | str) -> Column:
    """Parse rendered text into the ``role`` and ``text`` of each turn."""

    def parse_turn(lines: Column) -> Column:
        role = F.url_decode(F.substr(lines[0], F.lit(len(TURN_START) + 1)))
        return F.struct(role.alias("role"), unescape(lines[1]).alias("text"))

    raw_turns = F.array_remove(F.split(formatted, re.escape(TURN_END)), "")
    return F.transform(
        raw_turns, lambda piece: let(F.split(piece, "\n", 2), parse_turn)
    )


def extract_loss_texts(formatted: Column | str, loss_spans: Column | str) -> Column:
    """Return the unescaped text covered by each span of the loss mask."""
    return F.transform(
        loss_spans,
        lambda span: unescape(
            F.substr(formatted, span.start + 1, span.end - span.start)
        ),
    )
