"""Tests that winnowing finds exactly the same words as a brute-force n-gram lookup."""

import random

import pytest
from pyspark.sql.functions import col

from tests.compare import assert_rows, collect_rows
from tests.llm.brute_force import compute_contamination
from tests.llm.prose import apply_random_edits, generate_text, words
from wardlens.llm.decontamination import drop_contaminated, find_contamination, winnow

METRIC_COLUMNS = ["doc_id", "n_words", "n_hit", "item_ids"]


@pytest.fixture
def benchmark(table):
    return lambda *rows: table("item_id long, text string", *rows)


def make_contaminated_corpus(vocab_size: int) -> tuple[list, list]:
    """Generate benchmark items of varying lengths and documents containing fragments of them."""
    rng = random.Random(vocab_size)
    min_words = 1 if vocab_size > 100 else 7
    items = [
        (size, generate_text(size, size, vocab_size)) for size in range(min_words, 40)
    ]

    def make_leaked_line() -> str:
        filler = generate_text(rng.random(), rng.randrange(20), vocab_size)
        return f"{filler}, {apply_random_edits(rng.choice(items)[1], rng.randrange(3), rng).upper()}"

    return [
        (n, "\n".join(make_leaked_line() for _ in range(n % 4))) for n in range(300)
    ], items


@pytest.mark.parametrize("vocabulary", [2, 5_000])
def test_contamination_matches_brute_force(documents, benchmark, vocabulary):
    rows, items = make_contaminated_corpus(vocabulary)
    result = find_contamination(documents(*rows), benchmark(*items))
    assert_rows(result.select(METRIC_COLUMNS), compute_contamination(rows, items, 13))


def test_benchmark_too_large_to_broadcast(documents, benchmark, as_if_large):
    rows, items = make_contaminated_corpus(500)
    result = find_contamination(documents(*rows), benchmark(*items), window=8)
    assert_rows(result.select(METRIC_COLUMNS), compute_contamination(rows, items, 8))


def test_fingerprints_are_sparse_and_cover_every_window(table):
    texts = table("key int, span int, words array<string>", (1, 13, words(1, 5_000)))
    positions = sorted(
        row[0] for row in collect_rows(winnow(texts, 13).select("position"))
    )
    gaps = [curr - prev for prev, curr in zip(positions, positions[1:])]
    assert 1 <= min(gaps) and max(gaps) <= 6 and len(positions) < 5_000 / 3


def test_edge_case_rows_and_threshold_boundary(documents, benchmark, cluttered):
    items = benchmark(
        (10, "Ñu, b!"), (10, "Ñu b"), (9, "Ñu-B"), (None, "zz"), (2, None), (3, "?")
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "ñu b"),
        (None, "Ñu_B Ñu b"),
        (5, "zz"),
        (5, "zz"),
        (5, "z"),
    ]
    rows += [
        (6, "Ñu b" + " x" * 38),
        (7, "Ñu b" + " x" * 39),
        (8, generate_text(1, 200_000) + " zz"),
    ]
    docs = cluttered(documents(*rows))
    result = find_contamination(docs, cluttered(items))
    assert_rows(
        result.select(*METRIC_COLUMNS, "contaminated", col("spans").cast("string")),
        [
            (1, 0, 0, [], False, "[]"),
            (2, 0, 0, [], False, "[]"),
            (3, 2, 0, [], False, "[]"),
            (None, 4, 4, [9, 10], True, "[{0, 4}]"),
            *[(5, 1, 1, [], True, "[{0, 1}]")] * 2,
            (5, 1, 0, [], False, "[]"),
            (6, 40, 2, [9, 10], True, "[{0, 2}]"),
            (7, 41, 2, [9, 10], False, "[{0, 2}]"),
            (8, 200_001, 1, [], False, "[{200000, 200001}]"),
        ],
    )
    clean_df = drop_contaminated(docs, items)
    assert clean_df.columns == docs.columns
    assert_rows(clean_df.select("doc_id", "text"), [*rows[:3], rows[6], *rows[8:]])


def test_empty_input(documents, benchmark):
    assert find_contamination(documents(), benchmark((1, "a b"))).isEmpty()
    assert_rows(drop_contaminated(documents((1, "a b")), benchmark()), [(1, "a b")])
