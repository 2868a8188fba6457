"""Tests for quotation linking. All chat turns are synthetic."""

import random
import textwrap

import pytest

from furrow.llm.conversations import link_quotations
from tests.llm.corpus import generate_prose

MESSAGES_SCHEMA = "conv_id long, turn long, role string, text string, position string"


def linked(table, rows, **kwargs):
    return (
        link_quotations(table(MESSAGES_SCHEMA, rows), **kwargs)
        .orderBy("conv_id", "position")
        .collect()
    )


def test_links_nested_trimmed_and_rewrapped_quotes_to_source_turns(table):
    texts = [
        "Which seed suits clay? I have two fields.",
        "Unrelated: the market is shut on Monday.",
        "On Sunday, Ana wrote:\n> which SEED\n> suits clay\n\nTry sorghum.",
        "> Ana wrote:\n> > Which seed suits clay?\n>\n> Try sorghum.\n"
        "Thanks!\n> lost original\nSee:\n```\n> prompt\n```",
        "Noted.",
    ]
    rows = linked(
        table,
        [(1, turn, "user", text) for turn, text in enumerate(texts)]
        + [(2, 0, "user", "> Try sorghum.")],
    )
    assert [
        (row.turn, row.depth, row.reply_to, row.quoted_turns, row.text) for row in rows
    ] == [
        (0, 0, None, [], texts[0]),
        (1, 1, 0, [], texts[1]),
        (2, 1, 0, [0], "Try sorghum."),
        (3, 2, 2, [2, 0], "Thanks!\nSee:\n```\n> prompt\n```"),
        (4, 3, 3, [], "Noted."),
        (0, 0, None, [], ""),
    ]


@pytest.mark.parametrize("messages_per_task", [1000, 10])
def test_orders_random_reply_trees_depth_first(table, messages_per_task):
    rng, rows, expected = random.Random(3), [], []
    for conv_id, size in ((None, 30), (1, 1), (2, 8)):
        paths = [[0]]
        for turn in range(1, size):
            paths.append([*rng.choice(paths[-4:]), turn])
        for turn, path in enumerate(paths):
            needs_quote = turn and path[-2] != turn - 1
            quote = (
                textwrap.indent(textwrap.fill(generate_prose(path[-2], 30), 40), "> ")
                if needs_quote
                else ""
            )
            rows.append((conv_id, turn, "user", f"{quote}\n{generate_prose(turn, 30)}"))
        for position, path in enumerate(sorted(paths)):
            expected.append(
                (
                    conv_id,
                    position,
                    len(path) - 1,
                    path[-1],
                    path[-2] if path[1:] else None,
                    generate_prose(path[-1], 30),
                )
            )
    actual = linked(table, rows + rows[::5], messages_per_task=messages_per_task)
    assert [
        (row.conv_id, row.position, row.depth, row.turn, row.reply_to, row.text)
        for row in actual
    ] == expected


def test_handles_nulls_duplicates_and_long_messages(table):
    long_text = generate_prose(1, 30_000)
    rows = [
        (1, 0, "user", "Yes."),
        (1, 1, None, "Yes."),
        (1, 1, None, "Yes."),
        (1, 2, "user", None),
        (1, 3, "user", long_text),
        (1, 4, "user", "> yes"),
        (1, None, "user", f"> {long_text}\nLast."),
        (2, 0, "a", "x"),
        (2, 0, "b", "y"),
    ]
    actual = linked(table, rows)
    assert [
        (row.turn, row.role, row.reply_to, row.text)
        for row in actual
        if row.conv_id == 1
    ] == [
        (0, "user", None, "Yes."),
        (1, None, 0, "Yes."),
        (2, "user", 1, ""),
        (3, "user", 2, long_text),
        (None, "user", 3, "Last."),
        (4, "user", 1, ""),
    ]
    assert [row.position for row in actual if row.conv_id == 2] == [0, 1]


def test_empty_input_returns_no_rows(table):
    assert linked(table, []) == []
