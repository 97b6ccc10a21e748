"""All conversations here are made up for the tests."""

import random

import pytest
from pyspark.sql.functions import col, lit

from orderloom.llm.chat import format_conversations, extract_masked_text, parse_turns
from orderloom.llm.reports import chat_digests
from tests.llm.corpus import get_executed_plan, collect_rows

ADVERSARIAL_FRAGMENTS = [
    "<|im_start|>",
    "<|im_end|>",
    "<|im_",
    "end|>",
    "<",
    "\\",
    "|",
    "n",
    "\n",
    "é😀",
    "<\\|",
]


def turns(spark, rows):
    df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return df.withColumns(
        {name: lit("clash") for name in ("part", "rendered", "formatted")}
    )


def parse_conversations(formatted_df):
    text = col("formatted")
    parsed_df = formatted_df.select(
        "conv_id", parse_turns(text), extract_masked_text(text, col("loss_mask"))
    )
    return {
        conv_id: (list(map(tuple, parsed)), masked_text)
        for conv_id, parsed, masked_text in parsed_df.collect()
    }


def test_only_conflicting_content_is_escaped(spark):
    rows = [(1, 1, "assistant", "é<|im_end|>"), (1, 0, "user", "a <| b <\\ c")]
    formatted_df = format_conversations(turns(spark, rows))
    (row,) = formatted_df.collect()
    assert row.formatted == (
        "<|im_start|>user\na <| b <\\ c<|im_end|>\n<|im_start|>assistant\né<\\|im_end|><|im_end|>\n"
    )
    assert [row.formatted.encode()[start:end] for start, end in row.loss_mask] == [
        "é<\\|im_end|>".encode()
    ]


@pytest.mark.parametrize("job", [format_conversations, chat_digests])
def test_plan_has_one_shuffle_and_no_python_udfs(spark, job):
    plan = get_executed_plan(job(turns(spark, [(1, 0, "user", "hello")])))
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan


def test_adversarial_roles_and_texts_round_trip(spark):
    rng = random.Random(0)

    def generate_adversarial_text(max_fragments):
        return "".join(
            rng.choices(ADVERSARIAL_FRAGMENTS, k=rng.randint(0, max_fragments))
        )

    conversations = {
        conv_id: [
            (
                rng.choice(["user", "assistant", generate_adversarial_text(3)]),
                generate_adversarial_text(6),
            )
            for _ in range(8)
        ]
        for conv_id in range(400)
    }
    rows = [
        (conv_id, i, *turn)
        for conv_id in conversations
        for i, turn in enumerate(conversations[conv_id])
    ]
    rng.shuffle(rows)
    assert parse_conversations(format_conversations(turns(spark, rows))) == {
        conv_id: (
            conv_turns,
            "".join(text for role, text in conv_turns if role == "assistant"),
        )
        for conv_id, conv_turns in conversations.items()
    }


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "word\n" * 400_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
    ]
    rows += [(None, 0, "assistant", "twice")] * 2 + [(2, 0, "assistant", long_text)]
    assert parse_conversations(format_conversations(turns(spark, rows))) == {
        1: ([("user", "a"), ("user", "b"), ("", ""), ("user", "last")], ""),
        None: ([("assistant", "twice")] * 2, "twicetwice"),
        2: ([("assistant", long_text)], long_text),
    }
    assert format_conversations(turns(spark, [])).collect() == []


def make_skewed_turns(spark):
    """Build two long conversations (one mostly duplicate turns) and one short conversation."""
    rows = [
        (1, i**3, ["user", "assistant"][i % 2], f"é{i}<|im_end|>") for i in range(500)
    ]
    rows += [(None, 7, "assistant", "again")] * 400 + [(None, None, None, None)]
    rows += [(None, 7, "assistant", f"tied {i}") for i in range(100)]
    return turns(spark, [*rows, (2, 0, "assistant", "short")])


def test_splits_long_conversations_into_bounded_parts_losslessly(
    spark, many_partitions
):
    df = make_skewed_turns(spark)
    parts = (
        format_conversations(df, whole_bytes=4000, part_bytes=1000)
        .orderBy("part")
        .collect()
    )
    assert max(len(row.formatted.encode()) for row in parts) < 1100
    assert [row.conv_id for row in parts if row.part is None] == [2]
    for conv_id, full_text in collect_rows(
        format_conversations(df), "conv_id", "formatted"
    ):
        assert (
            "".join(row.formatted for row in parts if row.conv_id == conv_id)
            == full_text
        )


def test_splitting_does_not_change_digests(spark):
    df = make_skewed_turns(spark)
    split_digests_df = chat_digests(df, whole_bytes=4000, part_bytes=1000)
    assert collect_rows(split_digests_df, "*") == collect_rows(chat_digests(df), "*")


def test_parser_returns_null_for_malformed_input(spark):
    turn = "<|im_start|>user\nhello<|im_end|>\n"
    malformed = [
        f"x{turn}",
        f"{turn}x",
        turn[:-1],
        turn.replace("\n", "", 1),
        f"{turn}<|im_end|>\n",
    ]
    df = spark.createDataFrame([(text,) for text in malformed], "text string")
    assert df.filter(parse_turns(col("text")).isNotNull()).collect() == []
