"""Tests for reconstructing conversations from chat logs and parsing formatted output. All turns are synthetic."""

import random

from pyspark.sql.functions import col

from reelvotes.llm import chat
from tests.compare import assert_same_rows, physical_plan, collect_rows

EVENTS_SCHEMA = (
    "conv_id long, turn long, seq long, kind string, role string, text string"
)
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def collect_messages(events, **options):
    messages_by_conv = {}
    for part in (
        chat.reconstruct_conversations(events, **options).orderBy("part").collect()
    ):
        messages_by_conv.setdefault(part.conv_id, []).extend(map(tuple, part.messages))
    return messages_by_conv


def test_out_of_order_and_duplicate_events_match_in_order_replay(spark):
    rng, events, turns = random.Random(0), [], {}
    for seq in range(1500):
        conv_id = rng.randrange(20)
        turn = rng.randrange(-3, 12)
        text = rng.choice(["a", "b ", "", None, "é\n"])
        kind = rng.choice(
            ["delta"] * 4 + ["message", "edit", "regenerate", "delete", "typing", None]
        )
        events.append((conv_id, turn, seq, kind, f"role{turn % 2}", text))
        if kind in chat.MESSAGE_START_KINDS:
            turns[conv_id, turn] = text or ""
        elif kind == "delete":
            turns[conv_id, turn] = None
        elif kind == "delta" and turns.setdefault((conv_id, turn), "") is not None:
            turns[conv_id, turn] += text or ""
    expected = {}
    for (conv_id, turn), text in sorted(turns.items()):
        if text is not None:
            expected.setdefault(conv_id, []).append((f"role{turn % 2}", text))
    events += events[::3]
    rng.shuffle(events)
    events_df = spark.createDataFrame(events, EVENTS_SCHEMA).selectExpr(
        "*", "1 AS part", "2 AS event", "3 AS messages"
    )
    assert collect_messages(events_df, turns_per_part=4) == expected


def test_handles_nulls_and_sequence_ties(spark):
    events = [
        (None, None, 1, "message", None, "last"),
        (None, 5, 1, "delta", None, "b"),
        (None, 5, 1, "edit", None, "a"),
        (None, 5, None, "message", "user", "draft"),
        (2, 0, 0, "delete", "user", None),
    ]
    assert collect_messages(spark.createDataFrame(events, EVENTS_SCHEMA)) == {
        None: [("user", "ab"), ("", "last")]
    }


def test_rows_with_same_turn_remain_separate_messages(spark):
    turns = [
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
    ]
    expected = [("user", "a"), ("user", "a"), ("user", "b"), ("", "")]
    assert collect_messages(
        chat.events_from_turns(spark.createDataFrame(turns, TURNS_SCHEMA))
    ) == {1: expected}


def test_escaping_prevents_turn_injection_and_loss_mask_covers_only_assistant(spark):
    rng = random.Random(1)
    tokens = [
        "<",
        "|",
        "\\",
        ">",
        "\n",
        "$1",
        "😀",
        chat.TURN_START,
        chat.TURN_END,
        chat.ROLE_LINE_END,
        "assistant",
    ]

    def fuzz_text():
        return "".join(rng.choices(tokens, k=rng.randrange(9)))

    turns = [
        (n // 6, n % 6, rng.choice(["user", "assistant", fuzz_text()]), fuzz_text())
        for n in range(900)
    ]
    turns.append((-1, 0, "assistant", "<" + "\\" * 200_000 + "|"))
    formatted = chat.format_conversations(
        chat.events_from_turns(spark.createDataFrame(turns, TURNS_SCHEMA))
    )
    parsed_rows = formatted.select(
        "conv_id",
        "formatted",
        chat.parse_turns(col("formatted")),
        chat.text_under_loss("formatted", "loss_spans"),
    ).collect()
    assert len(parsed_rows) == 151
    for conv_id, text, parsed_turns, loss_text in parsed_rows:
        expected_turns = [
            (role, content)
            for turn_conv_id, _, role, content in turns
            if turn_conv_id == conv_id
        ]
        assert list(map(tuple, parsed_turns)) == expected_turns
        assert (
            text.count(chat.TURN_START)
            == text.count(chat.TURN_END.strip())
            == len(expected_turns)
        )
        assert loss_text == "".join(
            content for role, content in expected_turns if role == "assistant"
        )


def test_long_conversation_formatted_in_parts_matches_unsplit_output(spark):
    turns = spark.range(1000).selectExpr(
        "7L AS conv_id",
        "id AS turn",
        "if(id % 2 = 0, 'user', 'assistant') AS role",
        "string(id) AS text",
    )
    events = chat.events_from_turns(turns)
    parts = chat.format_conversations(events, turns_per_part=100)
    assert parts.count() == 10
    unsplit = chat.format_conversations(events, turns_per_part=1000)
    assert unsplit.first()["formatted"].startswith(
        "<|im_start|>user\n0<|im_end|>\n<|im_start|>assistant\n1<|im_end|>\n"
    )
    assert_same_rows(
        chat.digest_conversations(parts),
        collect_rows(chat.digest_conversations(unsplit)),
    )


def test_whole_flag_is_set_only_when_conversation_fits_in_first_part(spark):
    turns_by_conv = {1: [0, 3], 2: [0, 4], 3: [9], None: [1, None]}
    turns = [
        (conv_id, turn, "user", "hello")
        for conv_id, conv_turns in turns_by_conv.items()
        for turn in conv_turns
    ]
    parts = chat.format_conversations(
        chat.events_from_turns(spark.createDataFrame(turns, TURNS_SCHEMA)),
        turns_per_part=4,
    )
    expected = [
        (1, True),
        (2, False),
        (2, False),
        (3, False),
        (None, False),
        (None, False),
    ]
    assert_same_rows(parts.select("conv_id", "whole"), expected)


def test_finished_turns_are_formatted_with_one_shuffle(spark):
    turns = spark.createDataFrame(
        [(1, 0, "user", "hello"), (1, 1, "assistant", "hi")], TURNS_SCHEMA
    )
    plan = physical_plan(chat.format_conversations(chat.events_from_turns(turns)))
    assert plan.count("Exchange") == 1 and "partial_collect_set" in plan
