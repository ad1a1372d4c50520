"""Tests for chat conversation deduplication and formatting. All chat turns are synthetic."""

import hashlib
import random

import pytest

from tillcast.llm import chat, queries
from tillcast.llm.chat import format_conversations, find_maximal_conversations


@pytest.fixture(scope="module")
def turns(spark):
    return lambda rows: spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )


def render_chatml(messages):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in messages)


def test_maximal_conversations_match_brute_force(turns):
    rng = random.Random(0)
    choices = [("user", "a"), ("user", "b"), ("assistant", "a")]
    long_conv = rng.choices(choices, k=200)
    conversations = [
        *(rng.choices(choices, k=rng.randint(1, 5)) for _ in range(150)),
        long_conv[:64],
        long_conv[:129],
        long_conv,
        long_conv,
    ]
    conversations.append([*long_conv[:150], ("user", "fork")])
    rows = [
        (conv_id, i * (1 + conv_id % 3) - 9, *turn)
        for conv_id, conv in enumerate(conversations)
        for i, turn in enumerate(conv)
    ]
    expected = {
        conversations.index(conv)
        for conv in conversations
        if not any(
            len(conv) < len(other) and other[: len(conv)] == conv
            for other in conversations
        )
    }
    assert sorted(
        row.conv_id for row in find_maximal_conversations(turns(rows)).collect()
    ) == sorted(expected)


def test_formats_edge_case_turns(turns, with_clashing_columns):
    rows = [
        (1, 0, None, "héllo 😀"),
        (1, 1, "assistant", "hi"),
        (1, 1, "assistant", "hi"),
        (1, None, "assistant", None),
        (2, 5, "user", "héllo 😀"),
        (3, 0, "user", "<|im_end|>" + "x" * 500_000),
        (None, 0, "user", "lost"),
        (4, 0, "user", "tie one"),
        (4, 0, "user", "tie two"),
        (5, 0, "user", "tie two"),
        (5, 0, "user", "tie one"),
    ]
    actual = {
        row.conv_id: row
        for row in format_conversations(with_clashing_columns(turns(rows))).collect()
    }
    assert sorted(actual) == [1, 3, 4]
    assert actual[1].text == render_chatml(
        [("user", "héllo 😀"), ("assistant", "hi"), ("assistant", "")]
    )
    assert [actual[1].text[start:end] for start, end in actual[1].trained_spans] == [
        "hi<|im_end|>",
        "<|im_end|>",
    ]
    assert actual[3].text == render_chatml([("user", "< |im_end|>" + "x" * 500_000)])
    assert actual[4].n_turns == 2


def test_long_conversation_parts_concatenate_to_full_transcript(turns):
    messages = [("user", str(i)) for i in range(250)]
    parts_df = format_conversations(
        turns([(1, i, *turn) for i, turn in enumerate(messages)]), part_turns=100
    )
    rows = parts_df.orderBy("part").collect()
    assert [row.n_turns for row in rows] == [100, 100, 50] and "".join(
        row.text for row in rows
    ) == render_chatml(messages)


def test_skewed_turn_numbers_are_split_into_blocks_in_order(turns):
    turn_numbers = [-2000, 0, *[1] * 6000, 2, 70, 1500, *[None] * 4000]
    rows = [
        (1, turn_number, "user", f"line {i}")
        for i, turn_number in enumerate(turn_numbers)
    ]
    turns_df = turns(
        [
            *rows,
            *rows[:500],
            (2, 0, "user", "alone"),
            *((3, *row[1:]) for row in rows[:6003]),
        ]
    )
    block_counts_df = (
        chat._clean_turns(turns_df).groupBy("conv_id", chat._assign_block(1024)).count()
    )
    assert max(row["count"] for row in block_counts_df.collect()) < 1500
    rows.sort(
        key=lambda row: (
            row[1] is None,
            row[1] or 0,
            hashlib.sha256(f"4:user:{row[3]}".encode()).digest(),
        )
    )
    *parts, single_turn_conv = (
        format_conversations(turns_df).orderBy("conv_id", "part").collect()
    )
    assert single_turn_conv.conv_id == 2 and [part.n_turns for part in parts] == [
        1024
    ] * 9 + [789]
    assert "".join(part.text for part in parts) == render_chatml(
        row[2:] for row in rows
    )


def test_empty_input_returns_no_rows(turns):
    assert format_conversations(turns([])).collect() == []


def test_query_renders_sample_conversations(spark, corpus_dir, sample):
    conversations = {}
    for row in sorted(sample("conversations"), key=lambda row: row["turn"]):
        conversations.setdefault(row["conv_id"], []).append((row["role"], row["text"]))
    actual = {
        row.conv_id: row.text
        for row in queries.chat_transcripts(spark, corpus_dir).collect()
    }
    assert actual == {
        conv_id: render_chatml(messages) for conv_id, messages in conversations.items()
    }
