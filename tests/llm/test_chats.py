"""Tests for prefix deduplication and formatting of logged conversations. All chats are synthetic."""

import random
from collections import defaultdict

import pytest

from feedmart.frames import create_df_from_records
from feedmart.llm.chats import ChatTemplate, format_chats, deduplicate_conversations
from feedmart.llm.inputs import TEXT_TABLE_SCHEMAS
from feedmart.llm.queries import formatted_chats
from tests.llm.support import with_clashing_columns
from tests.support import large_data_paths, read_records, sorted_tuples, collect_tuples

PLAIN_TEMPLATE = ChatTemplate("<", ">", ";", " ")


def turns(spark, rows):
    fields = ("conv_id", "turn", "role", "text")
    return create_df_from_records(
        spark,
        (dict(zip(fields, row, strict=True)) for row in rows),
        TEXT_TABLE_SCHEMAS["conversations"],
    )


def test_deduplication_matches_brute_force_on_skewed_random_logs(spark):
    rng = random.Random(5)
    choices = [("user", "hi"), ("assistant", "hi"), ("user", "yes")]
    chats = [tuple(rng.choices(choices, k=rng.randint(1, 6))) for _ in range(300)]
    long_chat = tuple(rng.choices(choices, k=1500))
    chats += [long_chat[:700], long_chat, long_chat[:699] + (("user", "branch"),)]
    rows = [
        (conv_id, 10 * index + conv_id % 3, *turn)
        for conv_id, chat in enumerate(chats)
        for index, turn in enumerate(chat)
    ]
    rng.shuffle(rows)

    maximal_chats = set(chats) - {
        chat[:length] for chat in chats for length in range(len(chat))
    }
    with large_data_paths(spark):
        result = sorted_tuples(deduplicate_conversations(turns(spark, rows)))
    assert result == sorted(
        (chats.index(chat), len(chat), chats.count(chat)) for chat in maximal_chats
    )


def test_renders_sample_conversations_in_full(spark, data_dir):
    expected = defaultdict(str)
    for row in sorted(
        read_records(data_dir, "conversations"), key=lambda row: row["turn"]
    ):
        expected[row["conv_id"]] += "<|im_start|>{role}\n{text}<|im_end|>\n".format(
            **row
        )
    assert (
        dict(collect_tuples(formatted_chats(spark, data_dir), "conv_id", "text"))
        == expected
    )


def test_trained_spans_cover_assistant_text_in_each_part(spark):
    long_answer = "é" * 2_000_000
    turn_texts = ["a😀", "b😀", "c", long_answer, "e", "f"]
    rows = [
        (1, index, ("user", "assistant")[index % 2], text)
        for index, text in enumerate(turn_texts)
    ]
    parts = sorted(
        collect_tuples(
            format_chats(turns(spark, rows), PLAIN_TEMPLATE, part_turns=4),
            "part",
            "text",
            "trained_spans",
        )
    )
    assert [
        (part, [text[span["start"] : span["end"]] for span in spans])
        for part, text, spans in parts
    ] == [
        (0, ["b😀;", f"{long_answer};"]),
        (1, ["f;"]),
    ]


@pytest.mark.usefixtures("any_size")
def test_part_sizes_are_independent_of_turn_numbering(spark):
    turn_numbers = {
        1: [0] * 10,
        2: [None] * 10,
        3: range(0, 10**13, 10**12),
        None: [0, 1] * 5,
    }
    rows = [
        (conv_id, turn, "user", f"{conv_id}.{index}")
        for conv_id in turn_numbers
        for index, turn in enumerate(turn_numbers[conv_id])
    ]
    parts = sorted_tuples(
        format_chats(turns(spark, rows * 3), PLAIN_TEMPLATE, part_turns=4),
        "conv_id",
        "part",
        "text",
    )
    assert [(conv_id, part, text.count(";")) for conv_id, part, text in parts] == [
        (conv_id, part, size)
        for conv_id in turn_numbers
        for part, size in enumerate([4, 4, 2])
    ]
    full_texts = {
        conv_id: "".join(
            text for part_conv_id, _, text in parts if part_conv_id == conv_id
        )
        for conv_id in turn_numbers
    }
    assert full_texts == dict(
        collect_tuples(
            format_chats(turns(spark, rows), PLAIN_TEMPLATE), "conv_id", "text"
        )
    )


def test_handles_nulls_ties_duplicate_rows_and_extra_columns(spark):
    rows = [
        (1, 0, "user", "q"),
        (1, 0, "user", "q"),
        (1, 0, "system", "s"),
        (1, None, "user", "late"),
        (1, 1, None, None),
        (2, 7, "system", "s"),
        (None, 0, "user", ""),
    ]
    result = format_chats(with_clashing_columns(turns(spark, rows)), PLAIN_TEMPLATE)
    assert sorted_tuples(result, "conv_id", "n_turns", "part", "text") == [
        (1, 4, 0, "<system>s; <user>q; <unknown>; <user>late; "),
        (None, 1, 0, "<user>; "),
    ]
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()
