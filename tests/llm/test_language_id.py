"""Tests that PPM code lengths are exact and that the shortest determines the predicted language."""

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_rows
from tests.llm.brute_force import ppm_code_length
from tests.llm.prose import generate_text
from wardlens.llm import language_id
from wardlens.llm.language_id import fit_language_model, identify_language

TRAINING_TEXTS = {
    "de": ["die Katze schläft auf der Straße", "der Hund und die Katze"],
    "en": [
        "the cat sleeps on the street",
        "the dog and the cat",
        "the dog and the cat",
    ],
}


@pytest.fixture
def labelled(table):
    return lambda *rows: table("lang string, text string", *rows)


@pytest.fixture
def examples(labelled):
    rows = [(lang, text) for lang, texts in TRAINING_TEXTS.items() for text in texts]
    return labelled(*rows, (None, "le chat dort"), ("fr", None), ("fr", ""))


@pytest.mark.parametrize("order", [0, 2, 4, 6])
def test_code_lengths_match_bytewise_reference(examples, order, monkeypatch):
    model = fit_language_model(examples, order)
    monkeypatch.setattr(language_id, "CHUNK_BYTES", 7)
    texts = ["the cat", "die Straße und the dog", "", "猫\x00!", "t" * 30]
    expected = [
        [ppm_code_length(TRAINING_TEXTS[lang], text, order) for lang in ("de", "en")]
        for text in texts
    ]
    assert model.code_lengths(pa.array(texts)) == pytest.approx(np.array(expected))


def test_model_too_large_to_broadcast_uses_all_ngram_counts(labelled, documents):
    training = {
        "aa": ["hei"],
        "ab": ["hoi"],
        "de": TRAINING_TEXTS["de"],
        "twin": TRAINING_TEXTS["de"],
    }
    examples = labelled(
        *[(lang, text) for lang, texts in training.items() for text in texts]
    )
    model = fit_language_model(examples, max_grams=120)
    rows = [
        (1, " ".join(TRAINING_TEXTS["de"])),
        (2, "hei"),
        *[(None, "die Straße 猫\x00 und")] * 2,
    ]
    predictions = identify_language(documents(*rows, (3, None)), model).collect()
    assert len(predictions) == 5 and (3, "und", 0.0, None) in predictions
    for row in (row for row in predictions if row.doc_id != 3):
        text = dict(rows)[row.doc_id]
        bits = {
            lang: ppm_code_length(texts, text, 4) for lang, texts in training.items()
        }
        best = min(bits, key=bits.get)
        assert row.lang_pred == best
        assert row.bits_per_byte == pytest.approx(bits[best] / len(text.encode()))
        assert row.score == pytest.approx(
            1 / sum(2 ** (bits[best] - b) for b in bits.values())
        )
    assert [list(paths) for paths in model.passes] == [
        ["aa", "ab"],
        *[["de"]] * 2,
        *[["twin"]] * 2,
    ]


def test_subtree_is_size_bounded_and_preserves_full_counts(labelled):
    text = generate_text(1, 5_000)
    model = fit_language_model(labelled(("xx", text)), max_grams=500)
    paths = next(
        paths for paths in model.passes if int.from_bytes(b"21w ") in paths["xx"]
    )
    tree = model.load(paths).trees["xx"]
    first_context = paths["xx"].start.to_bytes(4, "little")
    ancestor_keys = [int.from_bytes(b"\x01" + first_context[n:]) for n in range(5)]
    assert 100 < np.isin(tree.grams >> 8, ancestor_keys, invert=True).sum() <= 500
    assert tree.totals[0] == len(text)
    next_byte_grams = int.from_bytes(b"\x01 w12\x00") + np.arange(256)
    assert 0.9 < np.exp2(-tree.bits(next_byte_grams, 4)).sum() <= 1 + 1e-9


def test_edge_case_rows(examples, documents, cluttered):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3!"),
        (None, "die Katze"),
        (5, "the dog " * 400_000),
    ]
    docs = cluttered(documents(*rows, rows[3]))
    predictions = identify_language(docs, fit_language_model(cluttered(examples)))
    assert_rows(
        predictions.selectExpr("doc_id", "lang_pred", "round(score, 3)"),
        [
            *[(n, "und", 0.0) for n in (1, 2, 3)],
            *[(None, "de", 1.0)] * 2,
            (5, "en", 1.0),
        ],
    )


def test_breaks_ties_alphabetically(labelled, documents):
    model = fit_language_model(labelled(("nn", "hei"), ("nb", "hei")))
    predictions = identify_language(documents((1, "hei")), model)
    assert_rows(predictions.select("lang_pred", "score"), [("nb", 0.5)])
    assert identify_language(documents(), model).isEmpty()


def test_predicts_undetermined_without_training_data(labelled, documents):
    predictions = identify_language(
        documents((1, "the cat")), fit_language_model(labelled())
    )
    assert_rows(predictions, [(1, "und", 0.0, None)])
