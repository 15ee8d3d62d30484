import random

import pytest
from pyspark.sql import functions as F

from stridelake.llm.chats import ChatTemplate, format_chats
from tests.support import assert_same_rows, make_df, physical_plan

# All chat turns in these tests are synthetic.
SHORT_TEMPLATE = ChatTemplate("<", ":", ">", reply_role="bot")


def make_turns_df(spark, rows):
    turns = make_df(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )
    return turns.withColumns(
        {name: F.lit(name) for name in ("part", "turns", "n_turns", "hash_0")}
    )


@pytest.mark.parametrize("part_turns", [3, 1024])
def test_drops_duplicate_and_prefix_conversations(spark, part_turns):
    rng = random.Random(0)
    turn_choices = [("user", "a"), ("user", "b"), ("bot", "a")]
    chats = {
        conv_id: rng.choices(turn_choices, [8, 1, 1], k=rng.randint(1, 9))
        for conv_id in range(300)
    }
    rows = [
        (conv_id, conv_id % 5 + turn_index * (1 + conv_id % 2), *turn)
        for conv_id, chat in chats.items()
        for turn_index, turn in enumerate(chat)
    ]
    rng.shuffle(rows)
    expected = {}
    for conv_id, chat in chats.items():
        matching_ids = [
            other_id for other_id, other in chats.items() if other[: len(chat)] == chat
        ]
        if conv_id == matching_ids[0] and all(
            chats[other_id] == chat for other_id in matching_ids
        ):
            expected[conv_id, len(matching_ids)] = "".join(
                f"<{role}:{text}>" for role, text in chat
            )

    actual = {}
    for row in (
        format_chats(make_turns_df(spark, rows), SHORT_TEMPLATE, part_turns)
        .orderBy("part")
        .collect()
    ):
        assert row.n_turns <= part_turns
        actual[row.conv_id, row.n_copies] = (
            actual.get((row.conv_id, row.n_copies), "") + row.text
        )
    assert actual == expected


def test_reply_spans_cover_assistant_replies(spark):
    rows = [
        (1, 0, "user", "Hi 😀"),
        (1, 1, "assistant", "Hello"),
        (2, 0, "user", "Hi 😀"),
    ]
    chats = format_chats(make_turns_df(spark, rows))
    (chat,) = chats.collect()
    assert (
        chat.text
        == "<|im_start|>user\nHi 😀<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
    )
    assert [chat.text[start:end] for start, end in chat.reply_spans] == [
        "Hello<|im_end|>\n"
    ]
    assert "Python" not in physical_plan(chats)


def test_handles_edge_case_turns(spark):
    long_text = "é" * 300_000
    rows = [
        (None, 0, "user", "lost"),
        *[
            (1, None, None, None),
            (1, 1, "user", "b"),
            (1, 1, "user", "a"),
            (1, 1, "user", "a"),
        ],
        *[
            (2, 0, "ab", "c"),
            (3, 0, "a", "bc"),
            (4, 0, "a", "b"),
            (5, 0, "bot", long_text),
        ],
    ]
    assert_same_rows(
        format_chats(make_turns_df(spark, rows), SHORT_TEMPLATE).select(
            "conv_id", "text", "reply_spans"
        ),
        [
            (1, "<:><user:a><user:b>", []),
            (2, "<ab:c>", []),
            (3, "<a:bc>", []),
            (4, "<a:b>", []),
            (5, f"<bot:{long_text}>", [(5, 300_006)]),
        ],
    )


def test_empty_table(spark):
    assert format_chats(make_turns_df(spark, [])).collect() == []
