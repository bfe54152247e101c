"""Test chat formatting (turn merging, escaping and loss masking) on synthetic conversations."""

import random

import pytest
from pyspark.sql.functions import col

from riskstream.llm.chat import audit_chats, escape, format_chats, unescape
from riskstream.llm.tables import CONVERSATIONS
from riskstream.sources.tables import create_small_dataframe
from tests.llm.corpus import generate_prose, sha256, with_colliding_columns
from tests.support import physical_plan, spark_rows

CONTROL_STRINGS = [
    "<|im_start|>",
    "<|im_sep|>",
    "<|im_next|>",
    "<|im_end|>",
    "</s>",
    "[/INST]",
]


def messages(spark, rows):
    return with_colliding_columns(
        create_small_dataframe(spark, rows, CONVERSATIONS.schema)
    ).repartition(3)


def generate_adversarial_text(rng: random.Random) -> str:
    parts = [
        *CONTROL_STRINGS,
        "<",
        "|",
        "\\",
        "[",
        "INST]",
        "s>",
        "/",
        "\n",
        "😀",
        "$1",
        "a",
    ]
    return "".join(rng.choices(parts, k=rng.randrange(8)))


def test_merges_consecutive_same_role_messages_into_one_turn(spark):
    rows = [
        (1, 2, "assistant", "😀"),
        (1, 0, "user", "Hi </s>"),
        (1, 1, "assistant", "Hello"),
    ]

    formatted_df = format_chats(messages(spark, rows))

    (chat,) = spark_rows(formatted_df)
    assert chat["formatted"] == (
        r"<|im_start|>user<|im_sep|>Hi <\/s><|im_end|>"
        "<|im_start|>assistant<|im_sep|>Hello<|im_next|>😀<|im_end|>"
    )
    loss_texts = [
        chat["formatted"][span["start"] : span["end"]] for span in chat["loss_spans"]
    ]
    assert loss_texts == ["Hello", "😀"]
    assert "Python" not in physical_plan(formatted_df)


def test_escaping_covers_all_control_strings_and_is_reversible(spark):
    rng = random.Random(0)
    texts_df = create_small_dataframe(
        spark, [(generate_adversarial_text(rng),) for _ in range(3_000)], "text string"
    )

    escaped_col = escape(col("text"))
    for text, escaped, restored in texts_df.select(
        "text", escaped_col, unescape(escaped_col)
    ).collect():
        assert restored == text
        assert not any(control in escaped for control in CONTROL_STRINGS)


@pytest.mark.parametrize("turns_per_part", [3, 512])
def test_round_trip_recovers_source_messages(spark, turns_per_part):
    rng = random.Random(1)
    roles = ["user", "assistant", "assistant", None, "<|im_sep|>\n"]
    turns = [*range(-4, 9), None]
    rows = [
        (
            rng.choice([*range(40), None]),
            rng.choice(turns),
            rng.choice(roles),
            generate_adversarial_text(rng),
        )
        for _ in range(400)
    ]
    rows += [
        *rows[:20],
        (50, 0, "assistant", None),
        (51, 0, "assistant", generate_prose(0, 50_000)),
    ]

    audit = spark_rows(
        audit_chats(format_chats(messages(spark, rows), "assistant", turns_per_part))
    )

    assert len(audit) == len({row[0] for row in rows})
    for chat in audit:
        source_messages = sorted(
            (turn is None, turn or 0, role or "", text or "")
            for conv_id, turn, role, text in rows
            if conv_id == chat["conv_id"]
        )
        loss_text = "".join(
            text for *_, role, text in source_messages if role == "assistant"
        )
        assert chat["n_turns"] == len(source_messages)
        assert chat["turns_sha256"] == sha256(
            "".join(f"{role}\n{text}\n" for *_, role, text in source_messages)
        )
        assert (chat["loss_chars"], chat["loss_sha256"]) == (
            len(loss_text),
            sha256(loss_text),
        )


def test_long_conversation_is_split_into_parts(spark):
    rows = [(1, turn, "assistant", "x") for turn in range(1_200)]

    parts = spark_rows(format_chats(messages(spark, rows)), "part")

    assert [len(part["loss_spans"]) for part in parts] == [512, 512, 176]


def test_empty_input_returns_no_chats(spark):
    assert audit_chats(format_chats(messages(spark, []))).collect() == []
