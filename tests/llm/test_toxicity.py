"""Tests for the toxicity classifier chain, evaluated on held-out documents."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from scoresheet.llm import toxicity
from scoresheet.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from scoresheet.llm.tables import load_table
from scoresheet.llm.toxicity import drop_toxic, fit_chain, score_toxicity
from tests.llm.support import EDGE_CASE_TEXTS, random_text, table
from tests.support import assert_same_rows

LABELS_SCHEMA = "doc_id bigint, rude int, menacing int, toxic int"
CATEGORIES = ("rude", "menacing", "toxic")
# Synthetic toxic terms.
RUDE = ["blort", "snarg", "früm"]
MENACING = ["zarg", "kraz"]


def make_labelled_docs(count):
    rng, docs, labels = random.Random(count), [], []
    for doc_id in range(count):
        rude = int(rng.random() < 0.15)
        menacing = int(rng.random() < 0.1)
        toxic_terms = (
            rng.choices(RUDE, k=2) * rude + rng.choices(MENACING, k=2) * menacing
        )
        docs.append(
            (
                doc_id,
                " ".join(
                    [random_text(rng.random(), rng.randrange(5, 200)), *toxic_terms]
                ),
            )
        )
        labels.append((doc_id, rude, menacing, rude | menacing))
    return docs, labels


@pytest.fixture(scope="module")
def chain(spark):
    docs, labels = make_labelled_docs(900)
    docs += [(None, "no id"), (1000, None), (1001, "unsure"), docs[0], docs[0]]
    labels += [
        (None, 1, 1, 1),
        (1000, 1, 1, 1),
        (1001, None, 0, None),
        (5000, 1, 0, 1),
        labels[0],
    ]
    return fit_chain(
        table(spark, docs), table(spark, labels, LABELS_SCHEMA), CATEGORIES
    )


def test_fit_logistic_converges_to_map_estimate():
    rng = np.random.default_rng(0)
    dense = rng.random((300, 6)) * (rng.random((300, 6)) < 0.4)
    prior_stds = np.arange(1.0, 7.0)
    targets = rng.random(300) < sigmoid(dense @ rng.normal(0, 3, 6))
    train_mask = np.arange(300) < 250
    features = SparseMatrix(*np.nonzero(dense), dense[dense != 0], dense.shape)
    weights = fit_logistic(features, targets, train_mask, prior_stds)
    gradient = (
        dense.T @ (train_mask * (sigmoid(dense @ weights) - targets))
        + weights / prior_stds**2
    )
    assert np.abs(gradient).max() < 0.05


def test_predicts_every_category(spark, chain):
    docs, labels = make_labelled_docs(300)
    predictions = [
        (F.col(f"{name}_probability") > 0.5).cast("int") for name in CATEGORIES
    ]
    assert_same_rows(
        score_toxicity(table(spark, docs), chain).select("doc_id", *predictions), labels
    )


def test_final_model_uses_earlier_category_predictions(chain):
    assert (
        len(chain.weights[2]) == len(chain.weights[0]) + 2
        and min(chain.weights[2][-2:]) > 2
    )


def test_later_models_train_on_out_of_fold_predictions(spark, monkeypatch):
    # Random labels can be memorised from rare words, but not predicted.
    monkeypatch.setattr(toxicity, "_MIN_EVIDENCE", 0)
    fits = []

    def spy_fit_logistic(features, targets, train_mask, prior_stds):
        fits.append(
            (features, targets, fit_logistic(features, targets, train_mask, prior_stds))
        )
        return fits[-1][-1]

    monkeypatch.setattr(toxicity, "fit_logistic", spy_fit_logistic)
    docs = [(n, random_text(n, 4, vocabulary=10**9)) for n in range(200)]
    labels = [(n, n % 2, 0, n % 2) for n in range(200)]
    fit_chain(
        table(spark, docs), table(spark, labels, LABELS_SCHEMA), ("rude", "toxic")
    )
    (first_features, targets, weights), (second_features, _, _) = fits[3], fits[-1]
    oof_predictions = second_features.times(np.eye(second_features.shape[1])[-1])
    assert np.mean((first_features.times(weights) > 0) == targets) > 0.95
    assert np.mean((oof_predictions > np.median(oof_predictions)) == targets) < 0.65


def test_edge_case_rows(spark, chain):
    long_text = random_text(0, 300_000)
    clean_docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "w1 w2"),
        (4, "one"),
        (50, long_text),
    ]
    toxic_docs = [
        (None, "«BLORT»,FRÜM!"),
        (60, f"{long_text} zarg kraz"),
        *[(61, "snarg—blort")] * 2,
    ]
    docs_df = table(spark, clean_docs + toxic_docs)
    assert_same_rows(
        score_toxicity(docs_df, chain).select("doc_id", "is_toxic"),
        [*((n, False) for n, _ in clean_docs), *((n, True) for n, _ in toxic_docs)],
    )
    clean_df = drop_toxic(docs_df, chain)
    assert clean_df.columns == docs_df.columns
    assert_same_rows(clean_df.select("doc_id", "text"), clean_docs)


def test_untrained_chain_drops_no_documents(spark):
    docs_df = table(spark, [(1, "blort snarg")])
    untrained = fit_chain(docs_df, table(spark, [], "labels"))
    assert drop_toxic(docs_df, untrained).count() == 1
    assert score_toxicity(table(spark, []), untrained).collect() == []


def test_held_out_accuracy_with_single_category(spark, data_root):
    docs_df, labels_df = (
        load_table(spark, str(data_root / "sf0.1"), n) for n in ("documents", "labels")
    )
    held_out = F.col("doc_id") % 4 == 0
    scored_df = score_toxicity(docs_df, fit_chain(docs_df, labels_df.filter(~held_out)))
    counts = (
        scored_df.join(labels_df.filter(held_out), "doc_id")
        .groupBy("toxic", "is_toxic")
        .count()
    )
    counts = {
        (actual, predicted): count for actual, predicted, count in counts.collect()
    }
    # Recall is limited: many toxic terms in rarer languages occur only once or twice in 3,000 examples.
    assert counts[1, True] >= 0.9 * (counts[1, True] + counts.get((1, False), 0))
    assert counts.get((0, True), 0) <= 0.003 * counts[0, False]
