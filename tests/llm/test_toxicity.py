"""Tests for classifier chains on held-out texts. The insults and threats are made-up words."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedaudit.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from feedaudit.llm.toxicity import (
    ClassifierChain,
    Training,
    drop_toxic,
    score_toxicity,
    train_chain,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    prose,
    table,
)
from tests.support import collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, insult int, threat int, toxic int"
CATEGORIES = ["insult", "threat", "toxic"]


def example(number):
    """Return a synthetic text and its insult, threat and toxic labels, seeded by ``number``."""
    rng = random.Random(number)
    insult = rng.random() < 0.2
    threat = rng.random() < 0.1
    stems = ["blorg"] * 2 * insult + ["zwick"] * 2 * threat
    words = [stem + rng.choice(["", "s", "ing", "ed", "y", "er"]) for stem in stems]
    return (
        " ".join([prose(number), *words]),
        int(insult),
        int(threat),
        int(insult or threat),
    )


@pytest.fixture(scope="module")
def chain(spark):
    examples = list(map(example, range(400)))
    labels = [(n, *labels) for n, (_, *labels) in enumerate(examples)]
    labels += [labels[0], (1, None, None, None), (None, 1, 1, 1), (9999, 1, 1, 1)]
    docs = make_documents_df(spark, [text for text, *_ in examples])
    return train_chain(docs, table(spark, labels, LABELS_SCHEMA), CATEGORIES)


def test_fit_logistic_converges_to_optimum():
    rng = np.random.default_rng(0)
    dense = rng.normal(size=(200, 12)) * (rng.random((200, 12)) < 0.4)
    labels = (rng.random(200) < sigmoid(3 * dense[:, 0] - 2 * dense[:, 1])).astype(
        float
    )
    features = SparseMatrix(*np.nonzero(dense), dense[dense != 0], dense.shape)

    weights = fit_logistic(features, labels, l1=3, l2=0.1, tolerance=1e-8)

    gradient = dense.T @ (sigmoid(dense @ weights) - labels) + 0.1 * weights
    nonzero_mask = weights != 0
    assert gradient[nonzero_mask] == pytest.approx(
        -3 * np.sign(weights[nonzero_mask]), abs=1e-6
    )
    assert 2 <= nonzero_mask.sum() < 12 and abs(gradient[~nonzero_mask]).max() <= 3


def test_chain_save_load_round_trip(spark, chain, tmp_path):
    chain.save(spark, str(tmp_path / "chain"))

    loaded = ClassifierChain.load(spark, str(tmp_path / "chain"))

    assert (loaded.categories, loaded.terms) == (chain.categories, chain.terms)
    assert np.array_equal(loaded.weights, chain.weights)


def test_predicts_all_categories_correctly_on_held_out_texts(spark, chain):
    examples = list(map(example, range(1000, 1200)))

    scored = score_toxicity(
        make_documents_df(spark, [text for text, *_ in examples]), chain
    )

    for row in scored.collect():
        assert [int(p > 0.5) for p in row.probabilities] == list(
            examples[row.doc_id][1:]
        )
        assert row.kept != examples[row.doc_id][-1]


def test_classifier_uses_only_upstream_probabilities(chain):
    dependency_weights = chain.weights[:, len(chain.terms) + 1 :]

    assert not np.triu(dependency_weights).any()


def test_upstream_probability_propagates_to_next_classifier(spark):
    weights = np.array([[4.0, -2.0, 0.0, 0.0], [0.0, -3.0, 6.0, 0.0]])
    chain = ClassifierChain(("first", "second"), ("blorg",), weights)

    scores = collect_by_id(
        score_toxicity(make_documents_df(spark, ["BLORG!", None]), chain),
        "probabilities",
    )

    assert scores[1].first == pytest.approx(sigmoid(-2)) and scores[0].first > 0.99
    assert [p.second for p in scores.values()] == pytest.approx(
        [sigmoid(6 * p.first - 3) for p in scores.values()]
    )


def test_overfitted_classifier_gets_low_downstream_weight(spark):
    # The first two labels are identical random noise. If trained on the first classifier's
    # in-sample predictions, the second classifier would learn to copy them (target leakage).
    random_labels = random.Random(0).choices([0, 1], k=300)
    docs = make_documents_df(
        spark, [prose(n, 80, "abcdefgh", length=4) for n in range(300)]
    )
    labels = table(
        spark,
        [(n, label, label, 0) for n, label in enumerate(random_labels)],
        LABELS_SCHEMA,
    )

    chain = train_chain(docs, labels, CATEGORIES[:2])

    scores = collect_by_id(score_toxicity(docs, chain), "probabilities")
    assert (
        np.mean(
            [(scores[n].insult > 0.5) == label for n, label in enumerate(random_labels)]
        )
        > 0.95
    )
    assert chain.weights[1, len(chain.terms) + 1] < 1.5


def test_drop_toxic_preserves_clean_rows_and_all_columns(spark, chain):
    long_toxic_text = (
        f"{prose(0, 3000)} {' '.join(['blorg blorgs blorging blorged blorgy'] * 10)}"
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, prose(1)),
        (None, prose(1)),
        (50, long_toxic_text),
        (51, "zwick"),
    ]
    docs = make_documents_df(spark, rows).withColumns(
        {"kept": F.lit("x"), "row": F.lit("y")}
    )

    clean_docs = drop_toxic(docs, chain)

    assert collect_sorted_rows(clean_docs) == collect_sorted_rows(
        docs.filter("doc_id IS NULL OR doc_id < 50")
    )
    assert drop_toxic(docs, chain, reject=["insult"]).count() == len(rows) - 1


def test_capped_training_sample_is_independent_of_row_order(spark):
    rows = [(n, *example(n)) for n in range(200)]

    def fit(training_rows):
        docs = make_documents_df(spark, [row[:2] for row in training_rows])
        labels = table(
            spark, [(row[0], *row[2:]) for row in training_rows], LABELS_SCHEMA
        )
        return train_chain(docs, labels, ["toxic"], Training(max_documents=80))

    first, second = fit(rows), fit(rows[::-1])

    assert first.terms == second.terms and np.array_equal(first.weights, second.weights)


def test_chain_trained_without_labels_drops_no_rows(spark):
    docs = make_documents_df(spark, ["blorg", None])

    chain = train_chain(docs, table(spark, [], LABELS_SCHEMA), CATEGORIES)

    assert drop_toxic(docs, chain).count() == 2
