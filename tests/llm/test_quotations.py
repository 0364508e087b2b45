from __future__ import annotations

import random
import textwrap

from balancete.llm import queries
from balancete.llm.quotations import link_replies, parse_message, build_transcripts
from tests.helpers import assert_same_rows, read_rows
from tests.llm.corpora import generate_random_text, with_clashing_columns


def make_messages_df(spark, rows):
    """Build a messages DataFrame. All chat turns in this file are synthetic test data."""
    return spark.createDataFrame(
        rows, "conv_id bigint, turn bigint, role string, text string"
    )


def quote_text(text: str) -> str:
    return textwrap.indent(text, "> ")


def test_removes_quotes_and_attributions():
    text = "Hello\nOn Monday, Kim wrote:\n> Sam wrote:\n>> first\n> second\n\n    code\na > b"
    body, passages = parse_message(text)
    assert body == "Hello\n    code\na > b"
    assert sorted((level, size) for _, level, size in passages if level) == [
        (1, 6),
        (2, 5),
    ]


def test_reconstructs_random_reply_trees_from_quotes(spark, as_if_large):
    rng, rows, expected = random.Random(3), [], []
    topologies = {
        "chain": lambda turn: turn - 1,
        "star": lambda turn: 0,
        "forest": lambda turn: rng.choice([None, *range(turn)]),
    }
    for conv_id, choose_parent in enumerate(topologies.values()):
        paths = []
        bodies = [f"{generate_random_text((conv_id, turn), 20)}." for turn in range(60)]
        for turn in range(60):
            parent = choose_parent(turn) if turn else None
            paths.append([turn] if parent is None else [*paths[parent], turn])
            quote = ""
            for ancestor in paths[turn][-3:-1]:
                quote = (
                    quote_text(quote + textwrap.fill(bodies[ancestor].upper(), 40))
                    + "\n"
                )
            rows.append((conv_id, turn, "user", quote + bodies[turn]))
        for position, (*ancestors, turn) in enumerate(sorted(paths)):
            parent = ancestors[-1] if ancestors else None
            expected.append(
                (conv_id, position, len(ancestors), turn, parent, "user", bodies[turn])
            )
    assert_same_rows(link_replies(make_messages_df(spark, rows)), expected)


def test_handles_edge_case_messages_and_long_conversations(spark):
    long_text = generate_random_text("long", 50_000)
    rows = [
        (1, 0, "user", "> Is it late?\nWhat is two and two?"),
        (1, 1, "user", "Is it late?"),
        (1, 2, "assistant", "> what is two and two\nFour."),
        (1, 2, "assistant", "> what is two and two\nFour."),
        (1, None, None, long_text),
        (2, 0, "user", "> What is two and two?\n> From elsewhere."),
        (None, 5, "user", None),
        (None, 5, "system", ""),
    ]
    transcripts = build_transcripts(
        with_clashing_columns(make_messages_df(spark, rows)), "%s: %s;", 3
    )
    in_reply_order = "user: What is two and two?;assistant: Four.;user: Is it late?;"
    assert_same_rows(
        transcripts.select("conv_id", "part", "messages.parent_turn", "transcript"),
        [
            (1, 0, [None, 0, None], in_reply_order),
            (1, 1, [None], f"unknown: {long_text};"),
            (2, 0, [None], ""),
            (None, 0, [None, None], ""),
        ],
    )


def test_conversations_without_quotes_preserve_order_and_text(spark, sample):
    transcripts = queries.chat_transcripts(spark, sample)
    messages = transcripts.selectExpr("conv_id", "inline(messages)").select(
        "conv_id", "position", "text"
    )
    rows = read_rows(sample, "conversations")
    assert_same_rows(
        messages, [(row["conv_id"], row["turn"], row["text"].strip()) for row in rows]
    )
