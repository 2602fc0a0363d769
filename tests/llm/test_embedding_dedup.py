"""Tests that LSH deduplication finds the same links and components as an all-pairs comparison."""

import numpy as np
import pytest

from tests.compare import assert_rows
from tests.llm.brute_force import connected_components
from wardlens.llm import embedding_dedup
from wardlens.llm.embedding_dedup import SignHash, find_near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<double>, label int"


def make_clustered_vectors(stddevs: list[float], size: int) -> list[tuple]:
    rng = np.random.default_rng(len(stddevs))
    clusters = [
        rng.normal(rng.normal(size=24), stddev, (size, 24)) for stddev in stddevs
    ]
    vectors = np.concatenate(clusters).tolist()
    vectors += vectors[::17]
    return [(n, vector, int(n % 5 == 0)) for n, vector in enumerate(vectors)]


def brute_force_duplicates(rows: list[tuple]) -> list[tuple]:
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    roots = connected_components(ids.tolist(), np.argwhere(adjacency))
    degrees = (adjacency.sum(axis=1) - 1).tolist()
    return [
        (n, degree, root, n == root)
        for n, degree, root in zip(ids.tolist(), degrees, roots)
    ]


def test_links_match_brute_force(table):
    rows = make_clustered_vectors([0.01, 0.2, 0.25, 0.3, 0.35, 0.4, 0.5, 2], 40)
    assert_rows(
        find_near_duplicate_vectors(table(SCHEMA, *rows)), brute_force_duplicates(rows)
    )


def test_skewed_buckets_do_not_drop_or_duplicate_links(table, as_if_large, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE_ROWS", 25)
    rows = make_clustered_vectors([0.01, 0.17, 0.3], 120)
    result = find_near_duplicate_vectors(table(SCHEMA, *rows), miss_rate=1e-7)
    assert_rows(result, brute_force_duplicates(rows))


def test_counts_dense_cluster_links_without_pairwise_comparison(
    spark, table, monkeypatch
):
    rows_compared = spark.sparkContext.accumulator(0)
    original_compare = embedding_dedup._compare

    def compare_spy(tile, min_cosine):
        rows_compared.add(len(tile))
        return original_compare(tile, min_cosine)

    monkeypatch.setattr(embedding_dedup, "_compare", compare_spy)
    rows = [(n, vector, 1) for n, vector, _ in make_clustered_vectors([0.001], 20_000)]
    result = find_near_duplicate_vectors(table(SCHEMA, *rows)).select(
        "n_links", "component_id"
    )
    assert_rows(result.distinct(), [(len(rows) - 1, 0)])
    assert rows_compared.value < len(rows)


@pytest.mark.parametrize("rows", [0, 10**4, 10**9])
def test_miss_rate_is_bounded_across_input_sizes(rows):
    lsh = SignHash.sized_for(rows, 0.93, 1e-4)
    assert (1 - (1 - np.arccos(0.93) / np.pi) ** lsh.bits) ** lsh.tables <= 1e-4
    assert rows / 2**lsh.bits <= embedding_dedup.BUCKET_ROWS


def test_edge_case_rows(table, cluttered):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 0.0], None), (21, [1.0, 0.0], None), (22, [1.0, 0.0, 0.0], 1)]
    singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [(31, [1e300, 0.0], 1), (30, [1e-300, 0.0], 1), (30, [1e-300, 0.0], 1)]
    rows += [(None, [2.0, 0.1], 1)]
    linked = [
        (31, 3, 30, False),
        (30, 3, 30, True),
        (30, 3, 30, True),
        (None, 3, 30, False),
    ]
    assert_rows(
        find_near_duplicate_vectors(cluttered(table(SCHEMA, *rows))),
        singletons + linked,
    )


def test_empty_input(table):
    assert find_near_duplicate_vectors(table(SCHEMA)).isEmpty()
