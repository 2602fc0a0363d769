"""Tests for quote-based reply threading and chat formatting. All chat turns are synthetic."""

import random

import pytest
from pyspark.sql.functions import inline

from tests.compare import assert_rows
from tests.llm.prose import generate_text
from wardlens.llm import reply_trees
from wardlens.llm.chat_format import format_conversations, thread_messages
from wardlens.llm.quotations import hash_passages, link_quotations, split_quotes
from wardlens.llm.reply_trees import depth_first_order, order_conversations

EMAILS = [
    "Which pump should we buy? It has to lift water ten metres.",
    "On Monday, Kim wrote:\r\n> It has to lift\r\n> WATER ten metres.\r\n\r\nTake the blue one.",
    "> Which pump should we buy?\nNone, rent one.",
    "Sam wrote:\n> Kim wrote:\n> > It has to lift water ten metres.\n> Take the blue one.\nGone.",
    "> Nobody here said this.\nLunch, anyone?",
]


@pytest.fixture
def chat(table):
    return lambda *rows: table(
        "conv_id long, turn long, role string, text string", *rows
    )


def reference_depth_first_order(parents: list[int | None]) -> list[tuple]:
    """Recursively compute each message's root, depth and depth-first position."""

    def walk(message: int, depth: int = 0):
        yield message, depth
        for reply in (n for n, parent in enumerate(parents) if parent == message):
            yield from walk(reply, depth + 1)

    roots = [n for n, parent in enumerate(parents) if parent is None]
    return [
        (n, root, depth, pos)
        for root in roots
        for pos, (n, depth) in enumerate(walk(root))
    ]


def test_splits_quote_levels_from_unquoted_text(table):
    text = "A wrote:\n> a\n>> b\nmine > yours\n > c\nI wrote:\nthis"
    email_df = table("scope int, message long, text string", (1, 1, text))
    assert_rows(
        split_quotes(email_df).select(inline("quotes")), [(1, "a\nc\n"), (2, "b\n")]
    )
    assert_rows(
        split_quotes(email_df).select("text"), [("mine > yours\nI wrote:\nthis",)]
    )


def test_links_each_quote_level_to_source_message(table):
    rows = [(1, n, text) for n, text in enumerate(EMAILS)] + [(2, 9, EMAILS[2])]
    emails_df = table("scope int, message long, text string", *rows)
    links = link_quotations(hash_passages(split_quotes(emails_df)))
    assert_rows(links, [(1, 1, 0), (2, 1, 0), (3, 1, 1), (3, 2, 0)])


def test_quote_matching_ignores_case_and_line_wrapping(table):
    texts = [
        "Η οδός είναι κλειστή! Wait… why?",
        ">\tΗ ΟΔΌΣ\n> ΕΊΝΑΙ, ΚΛΕΙΣΤΉ",
        "> wait: WHY",
    ]
    emails_df = table(
        "scope int, message long, text string", *[(1, *row) for row in enumerate(texts)]
    )
    assert_rows(
        link_quotations(hash_passages(split_quotes(emails_df))), [(1, 1, 0), (2, 1, 0)]
    )


def test_threads_reply_under_quoted_message(chat, as_if_large):
    emails_df = chat(*[(1, n, "user", text) for n, text in enumerate(EMAILS)])
    threads = format_conversations(
        thread_messages(emails_df, follow_turns=False), "%s: %s", 3
    )
    assert_rows(
        threads.select(
            "thread", "part", "messages.turn", "messages.reply_to", "n_quote_links"
        ),
        [
            (0, 0, [0, 1, 3], [None, 0, 1], 2),
            (0, 1, [2], [0], 1),
            (4, 0, [4], [None], 0),
        ],
    )
    first_part = threads.filter("thread = 0 AND part = 0").first().text
    assert first_part == f"user: {EMAILS[0]}\nuser: Take the blue one.\nuser: Gone."


def test_depth_first_order_of_wide_and_deep_trees(table):
    rng = random.Random(1)
    parents = [None] + [
        rng.choice([None, 0, 0, 0, rng.randrange(n), n - 1]) for n in range(1, 150)
    ]
    parents += range(149, 250)
    replies = table("message long, parent long", *enumerate(parents))
    assert_rows(depth_first_order(replies), reference_depth_first_order(parents))


@pytest.mark.parametrize("short", [12, reply_trees.SHORT_CONVERSATION])
def test_short_and_long_conversations_match_reference_order(table, monkeypatch, short):
    monkeypatch.setattr(reply_trees, "SHORT_CONVERSATION", short)
    rng, rows = random.Random(2), []
    for size in (1, 12, 13, 2, 90, 7):
        first_id = len(rows)
        rows.append((first_id, None, first_id, size))
        for n in range(first_id + 1, first_id + size):
            parent = rng.choice(
                [None, first_id, rng.randrange(first_id, n), n - 1, n - 1]
            )
            rows.append((n, parent, first_id, size))
    replies = table("message long, parent long, opener long, messages long", *rows)
    assert_rows(
        order_conversations(replies),
        reference_depth_first_order([parent for _, parent, *_ in rows]),
    )


def test_edge_case_rows(chat, cluttered):
    long_text = "\n".join(generate_text(n, 8) for n in range(20_000))
    quoted = "> " + long_text.replace("\n", "\n> ")
    rows = [
        (None, None, None, "last"),
        (None, 1, "user", None),
        *[(None, 2, "bot", "same")] * 2,
    ]
    rows += [(7, 0, "user", long_text), (7, 1, "bot", ""), (7, 2, "user", quoted)]
    threads = format_conversations(thread_messages(cluttered(chat(*rows))), "%s:%s")
    assert_rows(
        threads.select("conv_id", "messages.turn", "messages.depth", "text"),
        [
            (None, [1, 2, 2, None], [0, 1, 2, 3], "bot:same\nbot:same\nunknown:last"),
            (7, [0, 1, 2], [0, 1, 1], f"user:{long_text}"),
        ],
    )


def test_empty_input(chat):
    assert format_conversations(thread_messages(chat())).isEmpty()
