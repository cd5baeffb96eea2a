"""Tests for the byte-level network and language identification, using synthetic languages."""

import random

import numpy as np
import pytest

from gangway.llm.byte_network import WINDOW_BYTES, ByteNetwork
from gangway.llm.language import LanguageModel
from gangway.runtime import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    add_conflicting_columns,
)

# The first two languages have identical letter frequencies, so only letter order distinguishes them.
SYLLABLES = {
    "up": ["abc", "def", "ghi"],
    "down": ["cba", "fed", "ihg"],
    "wide": ["жи", "ши", "ча"],
}
LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


def generate_sentence(language, seed, num_words=30):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    languages = ["up"] * 900 + ["down"] * 60 + ["wide"] * 10
    rows = [
        (i, generate_sentence(language, i), language)
        for i, language in enumerate(languages)
    ]
    rows += [
        (None, generate_sentence("up", 1), "up"),
        (5000, "no label", None),
        (5001, None, "void"),
        (5002, "1 2 3", "digits"),
    ]
    return LanguageModel.fit(
        add_conflicting_columns(create_small_dataframe(spark, rows, LABELLED_SCHEMA)),
        max_documents=120,
        steps=200,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(classes=3, filters_per_width=2)
    for name in ("embedding", "filters", "filter_bias", "output", "output_bias"):
        setattr(network, name, getattr(network, name).astype(float))
    windows = rng.integers(257, size=(5, WINDOW_BYTES))
    labels = rng.integers(3, size=5)

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(5), labels]).mean()

    for parameter, gradient in zip(
        network.parameters, network.gradients(windows, labels)
    ):
        step = 1e-3 * gradient / np.linalg.norm(gradient)
        parameter += step
        loss_plus = compute_loss()
        parameter -= 2 * step
        loss_minus = compute_loss()
        parameter += step
        assert (loss_plus - loss_minus) / 2e-3 == pytest.approx(
            np.linalg.norm(gradient), rel=0.01
        )


def test_identifies_unseen_texts_despite_class_imbalance(spark, model):
    rows = [
        (i, generate_sentence(lang, f"new {i}", 5 + i), lang)
        for lang in SYLLABLES
        for i in range(40)
    ]
    predictions = model.identify(
        create_small_dataframe(spark, rows, LABELLED_SCHEMA)
    ).collect()
    assert model.languages == ["down", "up", "wide"]
    assert all(
        row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in predictions
    )


def test_prediction_uses_full_text(spark, model):
    row = model.identify(
        create_documents_df(
            spark,
            [
                (
                    1,
                    f"{generate_sentence('up', 0, 3000)} {generate_sentence('down', 0, 7000)}",
                )
            ],
        )
    ).first()
    assert (row.lang_pred, row.score) == ("down", pytest.approx(0.7, abs=0.03))


def test_handles_edge_case_rows(spark, model):
    rows = [*EDGE_CASE_ROWS, (1, "12 + 30 = 42 🙂"), (2, "漢")]
    predictions = model.identify(
        add_conflicting_columns(create_documents_df(spark, rows), "score")
    ).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        if any(character.isalpha() for character in row.text or ""):
            assert row.lang_pred in SYLLABLES and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)
    assert model.identify(create_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0)), ([(1, "abc", "up")], ("up", 1))]
)
def test_empty_or_single_row_training_set(spark, rows, expected):
    row = (
        LanguageModel.fit(create_small_dataframe(spark, rows, LABELLED_SCHEMA))
        .identify(create_documents_df(spark, [(1, "text")]))
        .first()
    )
    assert (row.lang_pred, row.score) == expected
