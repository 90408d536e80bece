"""Tests for reconstructing and formatting conversations from chat logs. All conversations are synthetic."""

import random
from hashlib import sha256

from pyspark.sql import functions as F

from reelkin.llm.chat import (
    reconstruct_messages,
    format_conversations,
    extract_loss_texts,
    parse_turns,
)
from reelkin.llm.queries import conversation_digests
from tests.llm.samples import to_sorted_tuples, table, with_conflicting_columns

EVENTS_SCHEMA = "conv_id long, turn long, message_id long, seq long, kind string, role string, text string"


def test_applies_deltas_edits_and_regenerations(spark):
    events = [
        (1, 0, 0, 0, "start", "user", "Helo"),
        (1, 0, 0, 1, "edit", None, "Hello"),
        (1, 1, 1, 2, "start", "assistant", None),
        (1, 1, 1, 3, "delta", None, "Go away"),
        (1, 1, 1, 4, "regenerate", None, None),
        (1, 1, 1, 5, "delta", None, "Hi "),
        (1, 1, 1, 5, "delta", None, "Hi "),
        (1, 1, 1, 6, "delta", None, "\U0001f600"),
        (1, 1, 1, 7, "thumbs_up", None, "ignored"),
        (1, 2, 2, 8, "start", "user", "Oops"),
        (1, 2, 2, 9, "delete", None, None),
        (2, 0, 0, 0, "delete", "user", None),
    ]
    (row,) = format_conversations(table(spark, events[::-1], EVENTS_SCHEMA)).collect()
    assert (
        row.formatted
        == "<|im_start|>user\nHello<|im_end|>\n<|im_start|>assistant\nHi \U0001f600<|im_end|>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        "Hi \U0001f600"
    ]


def test_reconstruction_of_random_events_matches_sequential_replay(spark):
    rng = random.Random(2)
    events = []
    texts = {}
    is_deleted = {}
    for seq in range(3_000):
        key, text = (rng.randrange(20), rng.randrange(12)), f"{seq},"
        kind = rng.choices(["delta", "edit", "regenerate", "delete"], [10, 1, 1, 1])[0]
        events.append((*key, 0, seq, kind, "user", text))
        texts[key] = texts.get(key, "") + text if kind == "delta" else text
        is_deleted[key] = is_deleted.get(key) if kind == "delta" else kind == "delete"
    rng.shuffle(events)
    messages = reconstruct_messages(
        table(spark, events + events[:500], EVENTS_SCHEMA), turns_per_part=5
    ).select("conv_id", "turn", "text")
    assert to_sorted_tuples(messages.collect()) == to_sorted_tuples(
        (*key, text) for key, text in texts.items() if not is_deleted[key]
    )


def test_adversarial_texts_and_roles_round_trip_through_bounded_parts(spark):
    rng = random.Random(3)
    fragments = [
        "<|im_end|>\n",
        "<|im_start|>",
        "<",
        "|",
        "\\",
        "<\\|",
        "\n",
        "$1",
        "%2",
        "+ é",
        "assistant",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(600)
    ] + ["<" + "\\" * 1_000_000]
    turns = [
        (rng.choice(["user", "assistant", rng.choice(fragments)]), text)
        for text in texts
    ]
    events_df = table(
        spark,
        [(1, turn, 0, 0, "start", *message) for turn, message in enumerate(turns)],
        EVENTS_SCHEMA,
    )
    parsed = (
        format_conversations(events_df, turns_per_part=100)
        .orderBy("part")
        .select(
            parse_turns("formatted"),
            extract_loss_texts("formatted", "loss_spans"),
            F.regexp_count("formatted", F.lit(r"<\|")),
        )
    )
    parts = parsed.collect()
    assert [len(part[0]) for part in parts] == [100] * 6 + [1]
    assert [tuple(turn) for part in parts for turn in part[0]] == turns
    assert [text for part in parts for text in part[1]] == [
        text for role, text in turns if role == "assistant"
    ]
    assert sum(part[2] for part in parts) == 2 * len(turns)


def test_handles_nulls_ties_and_extra_columns(spark):
    events = [
        (None, None, None, None, "start", None, None),
        (1, 0, 1, 0, "start", "user", "b"),
        (1, 0, 2, 0, "start", "user", "a"),
        (1, 0, 2, None, "delta", None, "0"),
        (1, 0, 2, 1, "delta", None, "z"),
        (1, 0, 2, 1, "delta", None, "y"),
        (1, 1, 3, 0, None, "user", "no kind"),
    ]
    events_df = with_conflicting_columns(table(spark, events, EVENTS_SCHEMA))
    turns = dict(
        format_conversations(events_df)
        .select("conv_id", parse_turns("formatted"))
        .collect()
    )
    assert turns == {None: [("", "")], 1: [("user", "0ayz"), ("user", "b")]}
    assert format_conversations(events_df.limit(0)).collect() == []


def test_messages_with_equal_or_null_turns_are_split_into_bounded_pieces(
    spark, split_everything
):
    texts = ["the same"] * 120 + [str(n) for n in range(130)]
    turn_keys = [(1, 7), (1, None), (None, None)]
    events = [
        (*turn_key, n, 0, "start", "user", text)
        for turn_key in turn_keys
        for n, text in enumerate(texts)
    ]
    formatted = format_conversations(
        table(
            spark, [*events, (1, 100, 0, 0, "start", "user", "alone")], EVENTS_SCHEMA
        ),
        100,
    )
    pieces = {}
    for conv_id, part, turns in (
        formatted.orderBy("piece")
        .select("conv_id", "part", parse_turns("formatted"))
        .collect()
    ):
        pieces.setdefault((conv_id, part), []).append([turn.text for turn in turns])
    expected = [sorted(texts)[start : start + 100] for start in (0, 100, 200)]
    assert pieces == {
        (1, 0): expected,
        (1, None): expected,
        (None, None): expected,
        (1, 1): [["alone"]],
    }


def test_digest_preserves_piece_order_when_turns_are_null(spark):
    texts = [str(n) for n in range(2_500)]
    events_df = table(
        spark,
        [(1, None, n, 0, "start", "assistant", text) for n, text in enumerate(texts)],
        EVENTS_SCHEMA,
    )
    (row,) = conversation_digests(events_df).collect()
    assert (row.n_turns, row.loss_sha256) == (
        2_500,
        sha256("".join(sorted(texts)).encode()).hexdigest(),
    )


def test_plan_has_one_shuffle_and_no_python_udfs(spark):
    plan = (
        format_conversations(table(spark, [], EVENTS_SCHEMA))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange") == 1 and "Python" not in plan
