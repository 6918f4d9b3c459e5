"""Tests for quote-based message threading. All messages are synthetic."""

import random

import pytest

from clickmill.llm.quotations import conversations, thread_messages
from clickmill.operators.joins import BROADCAST_LIMIT_KEY
from clickmill.sources.tables import create_local_dataframe
from clickmill.sources.workspace import materialize
from tests.comparison import get_physical_plan
from tests.llm.corpora import generate_text, with_clashing_columns

MESSAGE_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
QUESTION = "Where is the red kite? I left it\nby the gate."
LONG_MESSAGE = "\n".join(
    f"{generate_text(random.Random(seed), 12)}." for seed in range(5000)
)
MAILING_LIST_MESSAGES = [
    QUESTION,
    "On Monday, Kim wrote:\r\n> WHERE is the red\r\n> kite?\r\n\r\nIn the shed.",
    "Unrelated: 3 > 2, as she wrote:\n\nmany times.",
    "Thanks!\n\nLee wrote:\n\n> Kim wrote:\n> > Where is the red kite? "
    "I left it by the gate.\n>\n> In the shed.",
    "> I left it by the gate.\nWhich gate?\n> Where is the red kite?\nWhich kite?",
    "> Nobody said this.\n>> In the shed.\nIt is locked.",
    "> See you later.\nThanks!",
    "See you later.",
]
EDGE_CASE_ROWS = [
    (None, None, None, None),
    (None, 1, "user", ""),
    (None, 1, "user", ""),
    (None, 1, "bot", "> x"),
]
ROWS = [
    (1, 10 * i, "user", text) for i, text in enumerate(MAILING_LIST_MESSAGES)
] + EDGE_CASE_ROWS
ROWS += [
    (2, 0, "user", LONG_MESSAGE),
    (2, 1, "bot", "> In the shed.\nNo."),
    (2, 2, "bot", f"> {LONG_MESSAGE.splitlines()[-1]}\nYes."),
]


@pytest.fixture(scope="module")
def threaded(spark):
    messages_df = with_clashing_columns(
        create_local_dataframe(spark, ROWS[::-1], MESSAGE_SCHEMA)
    ).repartition(3)
    threaded_df = thread_messages(messages_df)
    assert not any(
        node in get_physical_plan(threaded_df) for node in ("Python", "Arrow", "Pandas")
    )
    return materialize(threaded_df, "test")


def of(threaded_df, condition, *columns):
    return threaded_df.where(condition).orderBy("message").select(*columns).collect()


def test_parent_is_source_of_shallowest_matched_quote(threaded):
    assert of(
        threaded, "conv_id = 1", "parent", "quote_depth", "thread", "position"
    ) == [
        (None, None, 0, 0),
        (0, 1, 0, 1),
        (1, None, 0, 2),
        (1, 1, 3, 0),
        (0, 1, 4, 0),
        (1, 2, 5, 0),
        (5, None, 5, 1),
        (6, None, 5, 2),
    ]


def test_strips_only_quotes_and_attributions(threaded):
    assert [text for (text,) in of(threaded, "conv_id = 1", "text")] == [
        QUESTION,
        "In the shed.",
        MAILING_LIST_MESSAGES[2],
        "Thanks!",
        "Which gate?\nWhich kite?",
        "It is locked.",
        "Thanks!",
        "See you later.",
    ]


def test_quotes_match_end_of_long_message_but_not_other_conversations(threaded):
    rows = of(threaded, "conv_id = 2", "parent", "quote_depth", "text")
    assert [row[:2] for row in rows] == [(None, None), (0, None), (0, 1)] and rows[
        0
    ].text == LONG_MESSAGE


def test_handles_nulls_ties_and_duplicates(threaded):
    rows = of(threaded, "conv_id IS NULL", "turn", "text", "parent")
    assert rows == [(None, "", None), (1, "", 0), (1, "", 1)]


def test_threads_are_formatted_in_reply_order_and_split_at_max_messages(threaded):
    result_df = conversations(threaded, max_messages=2).where(
        "conv_id = 1 AND thread = 5"
    )
    assert sorted(result_df.drop("conv_id", "thread").collect()) == [
        (
            0,
            1,
            2,
            1,
            [50, 60],
            "<|user|>\nIt is locked.\n<|end|>\n<|user|>\nThanks!\n<|end|>",
        ),
        (1, 6, 1, 0, [70], "<|user|>\nSee you later.\n<|end|>"),
    ]


def test_handles_long_reply_chain_and_high_fan_out_without_broadcast(table, configure):
    configure(BROADCAST_LIMIT_KEY, 0)
    texts = [
        "Step 0",
        *(f"> Step {i}\nStep {i + 1}" for i in range(69)),
        *["> Step 0\nYes"] * 50,
    ]
    threaded_df = thread_messages(
        table(
            [(1, turn, "user", text) for turn, text in enumerate(texts)], MESSAGE_SCHEMA
        )
    )
    expected = [*((0, i) for i in range(70)), *((i, 0) for i in range(70, 120))]
    assert of(threaded_df, "true", "thread", "position") == expected


def test_empty_input_returns_no_conversations(table):
    assert conversations(thread_messages(table([], MESSAGE_SCHEMA))).collect() == []
