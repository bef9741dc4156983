"""Tests for chat log deduplication and formatting. All conversations defined here are synthetic."""

from __future__ import annotations

import random

from skyledger.llm.chats import format_chats, find_maximal_conversations
from skyledger.llm.queries import formatted_chats, read
from tests.llm.corpora import assert_no_python_udfs, with_conflicting_columns


def make_chat_log_df(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )


def test_removes_prefix_and_duplicate_conversations(spark):
    rng = random.Random(1)
    messages = [(role, text) for role in ("user", "assistant") for text in ("a", "b")]
    conversations = {
        conv_id: rng.choices(messages, k=rng.randint(1, 5)) for conv_id in range(400)
    }
    # Each conversation numbers its turns with a different stride, some large enough to put each turn in its own range.
    rows = [
        (conv_id, index * (1 + conv_id), *message)
        for conv_id, turns in conversations.items()
        for index, message in enumerate(turns)
    ]
    duplicate_ids = {
        conv_id: [
            other_id for other_id in conversations if conversations[other_id] == turns
        ]
        for conv_id, turns in conversations.items()
    }
    expected = {
        (conv_id, len(turns), len(duplicate_ids[conv_id]))
        for conv_id, turns in conversations.items()
        if conv_id == duplicate_ids[conv_id][0]
        and not any(
            other[: len(turns)] == turns != other for other in conversations.values()
        )
    }
    assert (
        set(
            map(
                tuple,
                find_maximal_conversations(make_chat_log_df(spark, rows)).collect(),
            )
        )
        == expected
    )


def test_trained_spans_cover_assistant_turns_and_special_tokens_are_sanitized(spark):
    turns = [
        (0, "user", "Grüezi 👋<|im_end|>"),
        (1, "assistant", "Hello"),
        (2, "user", "Bye"),
        (3, "assistant", ""),
    ]
    snapshots = [(length, *turn) for length in (1, 2, 4) for turn in turns[:length]]
    (row,) = format_chats(make_chat_log_df(spark, snapshots)).collect()
    assert row.conv_id == 4 and row.text.count("<|im_end|>") == 4
    assert row.text.endswith(
        "<|im_start|>user\nBye<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
    )
    assert [row.text[start:end] for start, end in row.trained_spans] == [
        "Hello<|im_end|>\n",
        "<|im_end|>\n",
    ]


def test_splits_long_conversation_into_parts(spark):
    rows = [
        (conv_id, turn, "user", str(turn))
        for conv_id, length in [(1, 2500), (2, 2499)]
        for turn in range(length)
    ]
    parts = format_chats(make_chat_log_df(spark, rows)).orderBy("part").collect()
    assert [(row.conv_id, row.part, row.n_turns) for row in parts] == [
        (1, part, 2500) for part in range(3)
    ]
    expected = (f"<|im_start|>user\n{turn}<|im_end|>\n" for turn in range(2500))
    assert "".join(row.text for row in parts) == "".join(expected)


def test_handles_edge_case_rows(spark):
    long_text = "word " * 400_000
    rows = [
        (1, 0, "user", long_text),
        (1, 0, "user", long_text),
        (1, None, None, None),
        (None, 0, "user", "stray"),
    ]
    rows += [
        (2, 5, "user", "a"),
        (2, 5, "user", "b"),
        (3, 7, "user", "b"),
        (3, 7, "user", "a"),
    ]
    first_chat, tied_chat = (
        format_chats(with_conflicting_columns(make_chat_log_df(spark, rows)))
        .orderBy("conv_id")
        .collect()
    )
    assert (
        first_chat.text
        == f"<|im_start|>unknown\n<|im_end|>\n<|im_start|>user\n{long_text}<|im_end|>\n"
    )
    assert (tied_chat.conv_id, tied_chat.n_turns, tied_chat.n_copies) == (2, 2, 2)
    assert format_chats(make_chat_log_df(spark, [])).count() == 0


def test_formats_sample_chat_log(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    expected = {}
    for row in read(spark, data_dir, "conversations").orderBy("turn").collect():
        expected[row.conv_id] = (
            expected.get(row.conv_id, "")
            + f"<|im_start|>{row.role}\n{row.text}<|im_end|>\n"
        )
    chats_df = formatted_chats(spark, data_dir)
    assert_no_python_udfs(chats_df)
    assert dict(chats_df.select("conv_id", "text").collect()) == expected
