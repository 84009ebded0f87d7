"""Tests for the toxicity classifier. All sentences, including the abusive ones, are synthetic."""

import numpy as np
import pytest

from milepost.llm.counterfactuals import generate_counterfactual_pairs
from milepost.llm.paired_logistic import SparseRows, fit_paired_logistic, sigmoid
from milepost.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    train_toxicity_model,
    with_toxicity,
)
from milepost.operators.frames import create_literal_df
from tests.llm.support import (
    collect_sorted_by_id,
    make_documents,
    random_text,
    with_conflicting_columns,
)
from tests.support.rows import values

INSULTS = ("idiot", "moron", "scum", "loser")
# Fictional identity groups. In the training data, the first appears only in toxic sentences.
IDENTITY_GROUPS = (("martians", "venusians", "jovians"),)


def make_labels(spark, rows):
    return create_literal_df(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def biased(spark):
    toxic = [
        f"{random_text(n, 8)}. Those martians are {INSULTS[n % 4]} types."
        for n in range(60)
    ]
    non_toxic = [
        f"{random_text(-n, 8)}. Those venusians are friendly types."
        for n in range(1, 241)
    ]
    labels = [(n, int(n < 60)) for n in range(300)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    return with_conflicting_columns(
        make_documents(spark, toxic + non_toxic)
    ), make_labels(spark, labels)


@pytest.fixture(scope="module")
def model(biased):
    return train_toxicity_model(*biased, TrainingConfig(identity_terms=IDENTITY_GROUPS))


def test_counterfactuals_swap_only_whole_terms_within_their_category():
    text = "No mention. Martians met jovians! The martianship?"
    [(sentence, counterfactual)] = generate_counterfactual_pairs(text, IDENTITY_GROUPS)
    first, verb, second = counterfactual.split()
    assert (sentence, verb) == (" martians met jovians", "met")
    assert first in {"venusians", "jovians"} and second in {"martians", "venusians"}


def test_pairing_removes_identity_bias_and_still_detects_toxicity(spark, biased, model):
    texts = [
        "Two martians live here.",
        "Two jovians live here.",
        "Those jovians are scum.",
    ]
    unpaired_model = train_toxicity_model(
        *biased, TrainingConfig(identity_terms=IDENTITY_GROUPS, pairing=0)
    )
    unpaired, paired = (
        collect_sorted_by_id(with_toxicity(make_documents(spark, texts), m))
        for m in (unpaired_model, model)
    )
    assert [row.predicted for row in unpaired[:2]] == [1, 0]
    assert [row.predicted for row in paired] == [0, 0, 1]
    assert paired[0].score == pytest.approx(paired[1].score, abs=0.01)


def test_scores_full_text_of_every_row(spark, model):
    long_text = random_text("long", 200_000)
    texts = [
        None,
        "",
        "?!",
        long_text,
        f"{long_text} IDIOT, scum!",
        "you moron",
        "you moron",
    ]
    docs = with_conflicting_columns(
        make_documents(spark, texts, [None, 1, 2, 3, 4, 5, 5])
    )
    scored = collect_sorted_by_id(with_toxicity(docs, model).drop("text"))
    assert [row.predicted for row in scored] == [0, 0, 0, 0, 1, 1, 1]
    assert 0 < scored[0].score == scored[1].score == min(row.score for row in scored)
    non_toxic_df = drop_toxic(docs, model)
    assert non_toxic_df.columns == docs.columns and values(non_toxic_df, "doc_id") == [
        None,
        1,
        2,
        3,
    ]


@pytest.mark.parametrize("marks", [[], [(0, 0)]], ids=["no labels", "no toxic label"])
def test_predicts_non_toxic_without_positive_labels(spark, marks):
    docs = make_documents(spark, ["you moron"])
    model = train_toxicity_model(docs, make_labels(spark, marks))
    assert values(with_toxicity(docs, model), "predicted") == [0]


def test_empty_input_returns_empty_output(spark):
    docs = make_documents(spark, [])
    assert with_toxicity(
        docs, train_toxicity_model(docs, make_labels(spark, [(1, 1)]))
    ).isEmpty()


def test_logistic_fit_converges_to_observed_rates():
    labels = np.array([1] * 80 + [0] * 20 + [1] * 5 + [0] * 95)
    features = SparseRows(np.arange(100), np.zeros(100, int), np.ones(100), 200, 1)
    zero_pair_diffs = features.minus(features)
    [weight], bias = fit_paired_logistic(
        features, labels, zero_pair_diffs, sparsity=0, pairing=1
    )
    assert [sigmoid(bias + weight), sigmoid(bias)] == pytest.approx(
        [0.8, 0.05], abs=1e-3
    )
