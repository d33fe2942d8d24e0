"""Tests for the toxicity classifier: holdout accuracy and edge-case input."""

import random

import numpy as np
import pytest

from marginbook.llm import toxicity
from marginbook.llm.arrays import lengths_to_offsets
from marginbook.llm.regression import fit_logistic, sigmoid
from marginbook.llm.toxicity import ToxicityModel, TrainingConfig
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_random_words,
    text,
    with_conflicting_columns,
)
from tests.support import make_df

LABEL_SCHEMA = "doc_id bigint, toxic int"
# Made-up words used as placeholders for insults.
TOXIC_WORDS = ["grubnox", "snarvel", "flidjaw"]


def example(number):
    words = generate_random_words(number, 60)
    if number % 5 == 0:
        words.insert(number % 60, random.Random(number).choice(TOXIC_WORDS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    edge_case_labels = [
        (None, 1),
        (1, None),
        (2, 7),
        (0, 1),
        (5, 0),
        (400, 0),
        (9999, 1),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*map(example, range(400)), None]), "label", "toxic"
    )
    return toxicity.train(
        docs,
        make_df(spark, LABEL_SCHEMA, labels + edge_case_labels),
        TrainingConfig(max_examples=250),
    )


def test_logistic_regression_converges_with_collinear_features():
    rng = np.random.default_rng(0)
    features = np.repeat(rng.random((500, 20)) < 0.1, 10, axis=1)
    scales = rng.normal(0, 3, 200)
    labels = (features[:, :30].any(axis=1) ^ (rng.random(500) < 0.05)).astype(int)
    coefficients, intercept = fit_logistic(
        features.nonzero()[1],
        lengths_to_offsets(features.sum(axis=1)),
        scales,
        labels,
        0.02,
    )
    errors = (
        (sigmoid(features * scales @ coefficients + intercept) - labels)
        * 0.5
        / np.bincount(labels)[labels]
    )
    assert (
        np.abs(
            [*(errors @ (features * scales) + 0.02 * coefficients), errors.sum()]
        ).max()
        < 1e-3
    )


def test_classifies_holdout_texts_correctly(spark, model):
    rows = collect_sorted_by_id(
        toxicity.score(
            documents(spark, [example(number) for number in range(1000, 1300)]), model
        )
    )
    assert [row.predicted for row in rows] == [int(row.doc_id % 5 == 0) for row in rows]


def test_score_uses_full_text_and_ignores_other_columns_and_partitioning(spark, model):
    long_text = text(0, 100_000)
    texts = [
        long_text,
        f"{long_text} SNARVELS!",
        example(5),
        example(5),
        *EDGE_CASE_TEXTS,
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, ["a", None]), "score", "predicted"
    )
    rows = collect_sorted_by_id(toxicity.score(docs, model))
    assert [row.predicted for row in rows] == [0, 1, 1, 1, *[0] * len(EDGE_CASE_TEXTS)]
    assert (rows[2].score, rows[4].score) == (rows[3].score, rows[5].score)
    assert all(0 <= row.score <= 1 for row in rows)
    assert collect_sorted_by_id(toxicity.score(docs.coalesce(1), model)) == rows


def test_downsampling_preserves_both_classes(spark):
    texts = [
        f"{text(doc_id, 60)} {'grubnox' if doc_id < 4 else ''}" for doc_id in range(300)
    ]
    labels = make_df(
        spark, LABEL_SCHEMA, [(doc_id, int(doc_id < 4)) for doc_id in range(300)]
    )
    downsampled_model = toxicity.train(
        documents(spark, texts), labels, TrainingConfig(max_entries=2)
    )
    rows = collect_sorted_by_id(
        toxicity.score(
            documents(spark, [text(1000, 60), f"{text(1001, 60)} grubnox"]),
            downsampled_model,
        )
    )
    assert [row.predicted for row in rows] == [0, 1]


def test_model_save_load_round_trip(spark, model, location):
    model.save(spark, location)
    assert ToxicityModel.load(spark, location) == model


@pytest.mark.parametrize(
    ("texts", "expected"), [([], 0.5), (["ka lo", "min ur"], 0.25)]
)
def test_score_falls_back_to_prior_when_a_class_is_missing(spark, texts, expected):
    prior_model = toxicity.train(
        documents(spark, texts), make_df(spark, LABEL_SCHEMA, [(0, 0), (1, 0)])
    )
    assert toxicity.score(
        documents(spark, ["grubnox"]), prior_model
    ).first().score == pytest.approx(expected)
    assert toxicity.score(documents(spark, []), prior_model).collect() == []
