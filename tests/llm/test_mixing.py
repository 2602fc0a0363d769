"""Tests that source mixing meets per-source targets and favours higher-quality documents."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import array, get, lit

from tests.compare import assert_rows, collect_rows
from tests.llm.brute_force import compute_source_targets
from tests.llm.prose import generate_text
from wardlens.llm.mixing import (
    MixConfig,
    mix_sources,
    named_weights,
    plan_mix,
    round_robin_weights,
)

RECIPE = MixConfig(round_robin_weights([3, 1, 2]), budget=1.5, max_epochs=2)
SORTED_SOURCES = ["", "Z", "a", "b10", "b2", "é", "￮", "😀", None]


@pytest.fixture
def corpus(table):
    return lambda *rows: table("doc_id long, source string, text string", *rows)


def make_skewed_rows() -> list[tuple]:
    rng = random.Random(1)
    sources = rng.choices(SORTED_SOURCES, [1, 30, 2, 9, 5, 14, 3, 6, 12], k=900)
    return [
        (n, source, generate_text(n, rng.randrange(40)))
        for n, source in enumerate(sources)
    ]


def test_source_targets_are_redistributed_and_met(corpus, as_if_large):
    by_source = defaultdict(list)
    for row in plan_mix(corpus(*make_skewed_rows()), RECIPE).collect():
        by_source[row.source].append(row)
    sizes = Counter()
    for _, source, text in make_skewed_rows():
        sizes[source] += len(text.split())
    targets = compute_source_targets(
        sizes, dict(zip(SORTED_SOURCES, [3, 1, 2] * 3)), 1.5, 2
    )
    assert by_source.keys() == targets.keys()
    for source, rows in by_source.items():
        epochs = targets[source] // sizes[source]
        assert_rows(
            {(r.source_size, r.target) for r in rows},
            [(sizes[source], targets[source])],
        )
        assert abs(sum(row.taken for row in rows) - targets[source]) <= 20
        assert {row.copies for row in rows} <= {epochs, min(epochs + 1, 2)}


def test_mix_matches_plan_regardless_of_partitioning(corpus):
    docs = corpus(*make_skewed_rows())
    plan = Counter(
        dict(collect_rows(plan_mix(docs, RECIPE).select("doc_id", "copies")))
    )
    assert (
        Counter(
            row[0] for row in collect_rows(mix_sources(docs.repartition(5), RECIPE))
        )
        == plan
    )


def test_sampling_probability_scales_with_quality_weight(corpus):
    docs = corpus(*[(n, "web", "word") for n in range(30_000)])
    weight = get(array(*map(lit, [1.0, 3.0, 0.0, None, float("nan")])), docs.doc_id % 5)
    plan = plan_mix(
        docs, MixConfig(named_weights({"web": 1}), budget=0.03), quality=weight
    )
    sampled = Counter(row.doc_id % 5 for row in plan.filter("copies = 1").collect())
    assert (
        set(sampled) == {0, 1}
        and sampled.total() == 900
        and 2.4 < sampled[1] / sampled[0] < 3.6
    )


def test_handles_edge_case_rows(corpus, cluttered):
    rows = [
        (1, "blank", None),
        (2, "blank", " \n"),
        (3, "unlisted", "a b"),
        (None, None, "a b"),
    ]
    rows += [(4, "copies", "a " * 100_000)] * 3
    docs = cluttered(corpus(*rows))
    weights = named_weights({"blank": 1, None: 1, "copies": 1})
    config = MixConfig(weights, budget=4 / 3)
    assert_rows(
        plan_mix(docs, config).select("doc_id", "size", "copies"),
        [
            (1, 0, 0),
            (2, 0, 0),
            (3, 2, 0),
            (None, 2, 2),
            *[(4, 100_000, n) for n in (1, 1, 2)],
        ],
    )
    mixed = mix_sources(docs, config)
    assert mixed.columns == docs.columns
    assert_rows(mixed.select("doc_id", "source", "text"), [rows[3]] * 2 + [rows[4]] * 4)


def test_handles_empty_input(corpus):
    assert plan_mix(corpus(), RECIPE).isEmpty()
