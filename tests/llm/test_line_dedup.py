"""Tests that line deduplication keeps first occurrences and records offsets of removed text."""

import random

from pyspark.sql.functions import col

from tests.compare import assert_rows
from tests.llm.prose import generate_text
from wardlens.llm import line_dedup
from wardlens.llm.line_dedup import PARAGRAPH_SEPARATOR, deduplicate_text_units
from wardlens.llm.rows import look_up

LONG_LINE = generate_text(1, 12)


def test_keeps_first_occurrences_and_offsets_restore_original_text(
    documents, as_if_large
):
    rng = random.Random(1)
    lines = [f"😀 {generate_text(n, 3)}\n" for n in range(150)] + [
        "Accept all cookies\n"
    ] * 75
    texts = ["".join(rng.choices(lines, k=rng.randrange(8))) for _ in range(200)]
    result = deduplicate_text_units(
        documents(*enumerate(texts)).repartition(4), min_chars=1
    )
    rows = result.orderBy("doc_id").collect()
    seen = set()
    for row, text in zip(rows, texts, strict=True):
        doc_lines = text.splitlines(keepends=True)
        assert row.text == "".join(
            line for line in dict.fromkeys(doc_lines) if line not in seen
        )
        seen.update(doc_lines)
        restored = row.text
        for start, end, kept_doc_id, kept_start in row.removed:
            line = texts[kept_doc_id][kept_start : kept_start + end - start]
            restored = restored[:start] + line + restored[start:]
        assert restored == text and row.removed_chars == len(text) - len(row.text)


def test_removes_rare_short_lines_only_within_duplicate_passages(documents):
    passage = "one two three four\nfive six seven\neight nine ten eleven\n"
    rows = [
        (1, f"Yes.\n{passage}"),
        (2, LONG_LINE),
        (3, f"new\n{passage}also new\nYes.\n{LONG_LINE}"),
    ]
    isolated_row = (4, "Really?\nYes.\nGood.")
    result = deduplicate_text_units(documents(*rows, isolated_row)).select(
        "doc_id", "text", "n_removed"
    )
    assert_rows(
        result,
        [(*rows[0], 0), (*rows[1], 0), (3, "new\nalso new\n", 5), (*isolated_row, 0)],
    )


def test_removes_frequent_short_line_even_when_isolated(documents, as_if_large):
    rows = [(n, f"above {n}\nAll rights reserved.\nbelow {n}") for n in range(4)]
    result = (
        deduplicate_text_units(documents(*rows).repartition(4))
        .orderBy("doc_id")
        .collect()
    )
    deduplicated = [f"above {n}\nbelow {n}" for n in range(1, 4)]
    assert [row.text for row in result] == [rows[0][1], *deduplicated]
    assert [row.removed for row in result] == [[], *[[(8, 29, 0, 8)]] * 3]


def test_combines_lengths_of_adjacent_duplicates_from_different_documents(documents):
    left = "a line from the first text"
    right = "a line from the second text"
    result = deduplicate_text_units(
        documents((1, left), (2, right), (3, f"{left}\n{right}\nown"))
    )
    assert_rows(result.select("doc_id", "text"), [(1, left), (2, right), (3, "own")])


def test_duplicate_rows_do_not_inflate_line_frequency(documents):
    rows = [(1, "Yes.\none"), (2, "Yes.\ntwo")] * 20
    assert_rows(deduplicate_text_units(documents(*rows)).select("doc_id", "text"), rows)


def test_computes_first_occurrences_and_counts_in_one_shuffle(
    documents, monkeypatch, capsys
):
    def look_up_with_explain(df, lookup_df, *join_keys, how):
        lookup_df.explain()
        return look_up(df, lookup_df, *join_keys, how=how)

    monkeypatch.setattr(line_dedup, "look_up", look_up_with_explain)
    rows = [(n, "ten chars.") for n in range(6)] + [
        (n, "just rare.") for n in range(6, 11)
    ]
    result = deduplicate_text_units(documents(*rows, *rows), passage_words=None)
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Join" not in plan
    expected = [(n, "" if 1 <= n <= 5 else text) for n, text in rows]
    assert_rows(result.select("doc_id", "text"), expected * 2)


def test_duplicate_rows_use_their_minimum_rank(table):
    docs = table(
        "doc_id long, text string, tier int",
        (1, LONG_LINE, 2),
        (2, LONG_LINE, 3),
        (2, LONG_LINE, 1),
    )
    result = deduplicate_text_units(docs, rank=col("tier"), passage_words=None)
    assert_rows(
        result.select("doc_id", "text"), [(1, ""), (2, LONG_LINE), (2, LONG_LINE)]
    )


def test_matches_normalised_paragraphs_and_orders_by_rank_before_id(documents):
    docs = documents(
        (1, "The  ﬁrst\r\nSTRASSE\r\n\r\nmine"), (2, "yours\n\nthe first straße")
    )
    result = deduplicate_text_units(
        docs, PARAGRAPH_SEPARATOR, min_chars=17, rank=-col("doc_id")
    )
    assert_rows(
        result.select("doc_id", "text"), [(1, "mine"), (2, "yours\n\nthe first straße")]
    )


def test_removes_long_duplicate_passage_starting_mid_line(documents):
    words = [f"wörd{n}" for n in range(50)]
    passage = " ".join(words)
    rewrapped = "\n".join(words).upper()
    rows = [
        (1, f"first {passage} one"),
        (2, f"😀 {rewrapped} two"),
        (3, " ".join(words[1:])),
    ]
    result = deduplicate_text_units(documents(*rows)).orderBy("doc_id").collect()
    assert [row.text for row in result] == [rows[0][1], "😀  two", rows[2][1]]
    assert [row.removed for row in result] == [[], [(2, 2 + len(passage), 1, 6)], []]


def test_line_and_passage_deduplication_matches_brute_force(documents, as_if_large):
    rng, width = random.Random(2), 12
    word_pool = [f"w{n}" for n in range(120)] + ["again"] * 40 + ["to", "fro"] * 20

    def generate_line() -> str:
        starts = rng.choices(range(len(word_pool)), k=rng.randint(1, 3))
        return " ".join(
            word for i in starts for word in word_pool[i : i + rng.randint(1, 30)]
        )

    lines = [generate_line() for _ in range(150)]
    texts = ["echo " * 30] + [
        "\n".join(rng.choices(lines, k=rng.randrange(5))) for _ in range(90)
    ]
    seen_lines = set()
    first_by_ngram = {}
    expected = []
    for doc_id, text in enumerate(texts):
        words, in_dup_line, dup_positions = text.split(), [], set()
        for line in text.splitlines():
            in_dup_line += [line in seen_lines] * len(line.split())
            seen_lines.add(line)
        for i in range(len(words) - width + 1):
            if not all(in_dup_line[i : i + width]):
                first = first_by_ngram.setdefault(
                    tuple(words[i : i + width]), (doc_id, i)
                )
                dup_positions.update(
                    range(i, i + width) if first <= (doc_id, i - width) else ()
                )
        expected.append(
            [
                w
                for n, w in enumerate(words)
                if not (in_dup_line[n] or n in dup_positions)
            ]
        )

    docs = documents(*enumerate(texts)).repartition(4)
    rows = (
        deduplicate_text_units(docs, min_chars=1, passage_words=width)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text.split() for row in rows] == expected
    assert [len(row.text) + row.removed_chars for row in rows] == list(map(len, texts))


def test_handles_edge_case_rows(documents, cluttered):
    rows = [(1, None), (2, ""), (3, "\n \n\n"), (4, LONG_LINE), (4, LONG_LINE)]
    docs = documents(
        *rows, (None, f"\n{LONG_LINE}"), (5, f"{LONG_LINE}\n" * 20_000 + "end")
    )
    result = deduplicate_text_units(cluttered(docs)).select(
        "doc_id", "text", "n_removed"
    )
    assert_rows(
        result, [*[(*row, 0) for row in rows], (None, "\n", 1), (5, "end", 20_000)]
    )


def test_handles_empty_input(documents):
    assert deduplicate_text_units(documents()).isEmpty()
