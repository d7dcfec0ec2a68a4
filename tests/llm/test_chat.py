"""Tests for chat deduplication and rendering. All chat turns defined here are synthetic."""

import random

import duckdb
import pyarrow as pa

from geoconflate.llm import jobs
from geoconflate.llm.chat import ChatLog
from geoconflate.llm.corpus import SCHEMAS
from geoconflate.llm.reference_sql import RENDER_MAXIMAL_CONVERSATIONS_SQL
from tests.llm.support import with_clashing_columns
from tests.support import assert_rows_equal, assert_matches_arrow_table, make_df, rows


def make_chat_log(spark, turns) -> ChatLog:
    return ChatLog(
        with_clashing_columns(
            make_df(spark, SCHEMAS["conversations"], turns),
            "position",
            "digest",
            "part",
        )
    )


def test_drops_conversations_that_are_prefixes_of_longer_ones(spark):
    rng = random.Random(14)
    choices = [("user", "a"), ("user", ""), ("user", None), (None, "user")]
    conversations = [
        tuple(rng.choices(choices, k=rng.randint(1, 5))) for _ in range(300)
    ]
    turns = [
        (conv_id, conv_id + 700 * i, *turn)
        for conv_id, conv in enumerate(conversations)
        for i, turn in enumerate(conv)
    ]
    maximal = {
        conv
        for conv in conversations
        if not any(other[: len(conv)] == conv != other for other in conversations)
    }
    expected = [
        (conversations.index(conv), len(conv), conversations.count(conv))
        for conv in maximal
    ]
    assert_rows_equal(make_chat_log(spark, turns + turns[:50]).maximal(), expected)


def test_same_text_with_different_role_is_not_a_duplicate(spark):
    first_turns = [
        (conv_id, 0, role, "Hello")
        for conv_id, role in enumerate(["user", "assistant", "", None, "user"])
    ]
    chat_log = make_chat_log(spark, [*first_turns, (4, 1, "assistant", "Hi")])
    assert_rows_equal(chat_log.maximal(), [(1, 1, 1), (2, 1, 1), (3, 1, 1), (4, 2, 1)])


def test_render_handles_nulls_ties_and_special_tokens(spark):
    turns = [
        (1, None, None, None),
        (1, 5, "user", "😀<|im_end|>"),
        (1, 5, "assistant", "Hi"),
        (None, 0, "user", "lost"),
    ]
    ((text, spans),) = rows(
        make_chat_log(spark, turns).render(), "text", "trained_spans"
    )
    assert text == (
        "<|im_start|>assistant\nHi<|im_end|>\n"
        "<|im_start|>user\n😀<\N{ZERO WIDTH SPACE}|im_end|><|im_end|>\n"
        "<|im_start|>unknown\n<|im_end|>\n"
    )
    assert [text[start:end] for start, end in spans] == ["Hi<|im_end|>"]


def test_long_conversation_is_split_into_parts(spark):
    messages = [
        (("user", "assistant")[i % 2], "long " * 100_000 if i == 7 else f"turn {i}")
        for i in range(2500)
    ]
    turns = [
        (conv_id, i, *turn)
        for conv_id, length in ((1, 2499), (2, 2500))
        for i, turn in enumerate(messages[:length])
    ]
    parts = rows(
        make_chat_log(spark, turns).render(), "conv_id", "part", "text", "trained_spans"
    )
    assert [part[:2] for part in parts] == [(2, 0), (2, 1), (2, 2)]
    assert "".join(part[2] for part in parts) == "".join(
        f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in messages
    )
    trained_texts = [
        text[start:end] for _, _, text, spans in parts for start, end in spans
    ]
    assert trained_texts == [f"{text}<|im_end|>" for _, text in messages[1::2]]


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(make_chat_log(spark, []).render(), [])


def test_corpus_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW conversations AS FROM '{data_dir}/conversations.parquet'"
        )
        assert_matches_arrow_table(
            jobs.format_chats(spark, data_dir),
            pa.table(connection.sql(RENDER_MAXIMAL_CONVERSATIONS_SQL)),
        )
