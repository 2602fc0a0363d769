"""Tests that the Jaccard similarity join finds the same groups as an all-pairs comparison."""

import random
from collections import Counter

import pytest

from tests.compare import assert_rows, collect_rows
from tests.llm.brute_force import jaccard_groups
from tests.llm.prose import apply_random_edits, generate_text
from wardlens.llm import jaccard_join, shingles
from wardlens.llm.jaccard_join import drop_near_duplicates, find_near_duplicate_groups


def make_near_duplicate_texts(seed: int, vocab_size: int) -> list[tuple]:
    """Repeatedly mutate a few base texts so that many pairs fall near any similarity threshold."""
    rng = random.Random(seed)
    texts = [
        generate_text(seed + size, size, vocab_size) for size in (2, 6, 15, 40, 80, 150)
    ]
    while len(texts) < 400:
        texts.append(
            apply_random_edits(rng.choice(texts), rng.randrange(4), rng, vocab_size)
        )
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.fixture
def verified(monkeypatch):
    """Count how many times each candidate pair is verified."""
    pair_counts = Counter()
    original_verify = jaccard_join._verify

    def verify_spy(candidates, *args):
        pair_counts.update(collect_rows(candidates))
        return original_verify(candidates, *args)

    monkeypatch.setattr(jaccard_join, "_verify", verify_spy)
    return pair_counts


@pytest.mark.parametrize("width, percent, vocabulary", [(4, 85, 5_000), (2, 60, 12)])
def test_groups_match_brute_force(documents, verified, width, percent, vocabulary):
    rows = make_near_duplicate_texts(width, vocabulary)
    result = find_near_duplicate_groups(documents(*rows), width, percent)
    assert_rows(result, jaccard_groups(rows, width, percent))
    assert max(verified.values()) == 1


def test_groups_unchanged_by_blocks_tiles_and_salted_joins(
    documents, as_if_large, monkeypatch
):
    monkeypatch.setattr(shingles, "MAX_BLOCK_BYTES", 20_000)
    monkeypatch.setattr(jaccard_join, "TILE_ROWS", 7)
    rows = make_near_duplicate_texts(1, 50)
    assert_rows(
        find_near_duplicate_groups(documents(*rows)), jaccard_groups(rows, 5, 80)
    )


def test_comparisons_are_linear_for_large_near_duplicate_cluster(documents, verified):
    original = generate_text(1, 200)
    rows = [(n, f"{original} page{n}") for n in range(3_000)]
    assert {
        row[2] for row in collect_rows(find_near_duplicate_groups(documents(*rows)))
    } == {0}
    assert len(verified) < 2 * len(rows)


def test_comparisons_are_linear_when_initial_pivots_have_no_matches(
    documents, verified
):
    original = generate_text(1, 200).split()
    rows = [(n, " ".join([*original, f"page{n}"])) for n in range(1_000)]
    rows += [(-1, " ".join(original[:160])), (-2, " ".join(original[40:]))]
    assert {
        row[2] for row in collect_rows(find_near_duplicate_groups(documents(*rows)))
    } == {-2, -1, 0}
    assert len(verified) < 4 * len(rows)


def test_edge_case_rows_and_threshold_boundary(documents, cluttered):
    letters = "a b c d e f g h i j k l m n o p q r s t"
    long_text = generate_text(2, 200_000, 10**9)
    rows = [
        *[(1, None), (2, None), (3, ""), (4, " \t\n"), (None, None)],
        *[
            (5, "Hi É"),
            (6, "hi\x0bÉ "),
            (7, "hi é"),
            (7, "hi é"),
            (7, "other"),
            (8, "hi\xa0é"),
        ],
        *[(None, letters), (11, letters[:-6]), (12, letters[8:]), (None, "alone")],
        *[(21, long_text), (20, long_text + " more")],
    ]
    n_shingles = len(set(long_text.split()))
    expected = [
        *[(1, 0, 1), (2, 0, 2), (3, 0, 3), (4, 0, 4), (None, 0, None)],
        *[(5, 2, 5), (6, 2, 5), (7, 2, 7), (7, 2, 7), (7, 1, 7), (8, 1, 8)],
        *[(None, 20, 11), (11, 17, 11), (12, 16, 12), (None, 1, None)],
        *[(21, n_shingles, 20), (20, n_shingles + 1, 20)],
    ]
    assert_rows(
        find_near_duplicate_groups(cluttered(documents(*rows)), 1, 85), expected
    )


def test_keeps_one_row_per_group(documents, cluttered):
    text = generate_text(3, 100)
    other_text = generate_text(4, 100)
    expected = [
        (2, text + " x"),
        (7, other_text),
        (8, None),
        (9, ""),
        (10, ""),
        (None, "alone"),
    ]
    duplicates = [
        (5, text),
        (None, text),
        (2, text + " x"),
        (7, other_text),
        (7, other_text),
    ]
    docs = cluttered(documents(*duplicates, *expected))
    result = drop_near_duplicates(docs)
    assert result.schema.simpleString() == docs.schema.simpleString()
    assert_rows(result.select("doc_id", "text"), expected)


def test_empty_input(documents):
    assert find_near_duplicate_groups(documents()).isEmpty()
    assert drop_near_duplicates(documents()).isEmpty()
