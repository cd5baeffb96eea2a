"""Tests for the linear-chain CRF and the quality model. Low-quality samples are deliberately corrupted synthetic text."""

from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from gangway.llm.crf import LinearChainCRF
from gangway.llm.lines import FEATURE_COUNT, extract_line_features
from gangway.llm.quality import QualityModel
from gangway.runtime import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    to_text_array,
    add_conflicting_columns,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


def generate_high_quality_text(seed, num_lines=4):
    return "\n".join(
        generate_text(f"{seed} {i}", 8 + (seed + i) % 30).capitalize() + "."
        for i in range(num_lines)
    )


def generate_low_quality_text(seed, num_lines=4):
    text = generate_high_quality_text(seed, num_lines)
    return [
        text.upper().replace(" ", "!! "),
        text.replace(" ", "$$$ "),
        "\n".join(["buy " * 40] * num_lines),
    ][seed % 3]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            i,
            (
                generate_low_quality_text(i)
                if i % 4 == 0
                else generate_high_quality_text(i)
            ),
        )
        for i in range(400)
    ]
    labels = [(i, int(i % 4 > 0)) for i in range(400)]
    labels += [
        (1, 1),
        (2, 0),
        (3, None),
        (None, 0),
        (7777, 1),
        (9001, 1),
        (9006, 1),
        (9009, 1),
        (9010, 9),
    ]
    documents_df = add_conflicting_columns(
        create_documents_df(spark, rows + EDGE_CASE_ROWS)
    ).selectExpr("*", "0 AS quality")
    return QualityModel.fit(
        documents_df,
        create_small_dataframe(spark, labels, LABEL_SCHEMA),
        max_documents=300,
    )


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    lengths = np.array([1, 7, 2, 1, 9])
    crf = LinearChainCRF(rng.normal(size=3), np.array(0.3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(20, 3))
    expected_marginals = []
    expected_transition_counts = np.zeros((2, 2))
    for log_odds in np.split(features @ crf.weights + crf.bias, lengths.cumsum()[:-1]):
        labellings = np.array(list(product([0, 1], repeat=len(log_odds))))
        weights = np.exp(
            labellings @ log_odds
            + crf.transitions[labellings[:, :-1], labellings[:, 1:]].sum(axis=1)
        )
        expected_marginals.extend(weights @ labellings / weights.sum())
        for prev_labels, next_labels in pairwise(labellings.T):
            np.add.at(
                expected_transition_counts,
                (prev_labels, next_labels),
                weights / weights.sum(),
            )
    actual_marginals, actual_transition_counts = crf.posterior(features, lengths)
    assert actual_marginals == pytest.approx(np.array(expected_marginals))
    assert actual_transition_counts == pytest.approx(expected_transition_counts)


def test_posterior_is_numerically_stable_on_long_chain_with_extreme_scores():
    features = np.random.default_rng(0).choice([-500.0, 500.0], size=(200_000, 1))
    marginals, _ = LinearChainCRF(np.ones(1), np.zeros(()), 4 * np.eye(2)).posterior(
        features, np.array([200_000])
    )
    assert np.abs(marginals - (features[:, 0] > 0)).max() < 1e-6


def test_line_features_are_independent_of_batching():
    texts = to_text_array(EDGE_CASE_ROWS)
    batched = extract_line_features(texts)
    assert batched.counts.tolist() == [
        (text or "").count("\n") + 1 for _, text in EDGE_CASE_ROWS
    ]
    assert batched.features.shape[1] == FEATURE_COUNT
    assert (
        batched.features
        == np.vstack(
            [extract_line_features(pa.array([text])).features for text in texts]
        )
    ).all()


def test_classifies_unseen_documents(spark, model):
    rows = [
        (1, generate_high_quality_text(seed, 1 + seed % 9)) for seed in range(500, 530)
    ]
    rows += [
        (0, generate_low_quality_text(seed, 1 + seed % 9)) for seed in range(500, 530)
    ]
    assert all(
        abs(row.score - row.doc_id) < 0.2
        for row in model.score(create_documents_df(spark, rows)).collect()
    )


def test_lines_are_scored_individually_and_weighted_by_length(spark, model):
    text = "\n".join(
        [
            generate_high_quality_text(600, 6),
            generate_low_quality_text(600, 5),
            generate_high_quality_text(601, 6),
        ]
    )
    row = model.score(create_documents_df(spark, [(1, text)])).first()
    assert [round(score) for score in row.line_scores] == [1] * 6 + [0] * 5 + [1] * 6
    lengths = [len(line.replace(" ", "")) for line in text.split("\n")]
    assert row.score == pytest.approx(np.average(row.line_scores, weights=lengths))


def test_handles_edge_case_rows(spark, model):
    scored_rows = model.score(
        add_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS), "score")
    ).collect()
    assert len(scored_rows) == len(EDGE_CASE_ROWS)
    assert all(
        0 <= row.score <= 1 and ((row.text or "").strip() or row.score == 0)
        for row in scored_rows
    )
    assert model.score(create_documents_df(spark, [])).collect() == []


def test_score_is_neutral_without_training_labels(spark):
    documents_df = create_documents_df(spark, [(1, generate_high_quality_text(1))])
    assert (
        QualityModel.fit(documents_df, create_small_dataframe(spark, [], LABEL_SCHEMA))
        .score(documents_df)
        .first()
        .score
        == 0.5
    )
