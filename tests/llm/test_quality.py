"""Tests that the quality classifier trains on a bounded sample and scores full texts."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_rows, collect_rows
from tests.llm.prose import generate_text, words
from wardlens.llm import quality
from wardlens.llm.quality import (
    TrainingConfig,
    drop_low_quality,
    fit_quality_model,
    score_quality,
)

TRAINING_CONFIG = TrainingConfig(buckets=2**16, steps=2_000)


def make_example_text(n: int) -> str:
    """Return synthetic prose for even n and deliberately corrupted text for odd n."""
    if n % 2 == 0:
        return generate_text(n, 60)
    return (
        "$$$ ".join(words(n, 40))
        if n % 4 == 1
        else "".join(f"{w} " * 9 for w in words(n, 6))
    )


@pytest.fixture
def labels(table):
    return lambda *rows: table("doc_id long, quality int", *rows)


@pytest.fixture
def corpus(documents):
    return documents(*[(n, make_example_text(n)) for n in range(300)])


@pytest.fixture
def model(corpus, labels):
    return fit_quality_model(
        corpus, labels(*[(n, 1 - n % 2) for n in range(100)]), TRAINING_CONFIG
    )


def test_classifies_unseen_texts(corpus, model, cluttered):
    docs = cluttered(corpus)
    filtered_df = drop_low_quality(docs, model)
    assert filtered_df.columns == docs.columns
    assert_rows(filtered_df.select("doc_id"), [(n,) for n in range(0, 300, 2)])


def test_score_is_softmax_of_projected_mean_embedding(documents, model):
    texts = ["w1 w1 é€😀 w1", "w1", "w1 w2$$$", ""]
    expected = []
    for n, text in enumerate(texts):
        features = quality._extract_features(
            pa.array([text]), TRAINING_CONFIG.buckets, TRAINING_CONFIG.gram_lengths
        )
        buckets, counts = features.bags()[0]
        exp_logits = np.exp(
            counts / counts.sum() @ model.embeddings[buckets] @ model.output
        )
        expected.append(exp_logits[1] / exp_logits.sum())
    scores = score_quality(documents(*enumerate(texts)).coalesce(1), model).orderBy(
        "doc_id"
    )
    assert [row.score for row in scores.collect()] == pytest.approx(expected, abs=1e-4)


def test_handles_edge_case_rows(documents, model, cluttered):
    text_with_corrupt_tail = generate_text(1, 20_000) + " w1$$$ w2$$$" * 400_000
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        *[(None, make_example_text(0))] * 2,
        (4, text_with_corrupt_tail),
    ]
    scored = collect_rows(score_quality(cluttered(documents(*rows)), model))
    assert len({score for doc_id, score, _ in scored if doc_id in (1, 2, 3)}) == 1
    assert all(0 <= score <= 1 for _, score, _ in scored)
    assert_rows(
        [(row[0], row[2]) for row in scored[3:]], [(None, 1), (None, 1), (4, 0)]
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(corpus, labels):
    labels_df = labels(*[(n, 1 - n % 2) for n in range(300)])
    assert (
        len(
            quality._sample_training_data(
                corpus, labels_df, replace(TRAINING_CONFIG, max_documents=20)
            )[0]
        )
        == 20
    )
    config = replace(TRAINING_CONFIG, max_bytes=3_000)
    texts = quality._sample_training_data(corpus, labels_df, config)[0].to_pylist()
    assert 2_500 < sum(map(len, texts)) <= 3_000
    assert (
        quality._sample_training_data(corpus.repartition(3), labels_df, config)[
            0
        ].to_pylist()
        == texts
    )


def test_score_defaults_to_half_without_valid_labels(corpus, documents, labels):
    invalid_labels_df = labels((1, None), (2, 7), (3, 0), (3, 1), (None, 1), (999, 1))
    for docs, labels_df in [(corpus, invalid_labels_df), (documents(), labels())]:
        model = fit_quality_model(docs, labels_df, TRAINING_CONFIG)
        assert_rows(score_quality(documents((1, "text")), model), [(1, 0.5, 1)])
    assert score_quality(documents(), model).isEmpty()
