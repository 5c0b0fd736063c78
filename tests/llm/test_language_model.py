"""Tests for the hidden Markov model against brute force and the language model on held-out texts."""

import math
import random
from collections import Counter
from dataclasses import replace
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from feedaudit.llm.hmm import HiddenMarkovModel, SequenceBatch
from feedaudit.llm.language_model import LanguageModel, ModelSettings, score, train
from feedaudit.llm.vocabulary import tokenize
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, make_documents_df, prose

SEQUENCES = [
    np.array(symbols) for symbols in ([2], [0, 1, 3, 3, 2], [1, 0], [3, 1, 0, 0, 1])
]
SMALL_MODEL_SETTINGS = ModelSettings(
    states=4, own_symbols=20, ending_symbols=64, common_tokens=30
)
LANGUAGES = [prose(seed, 25).split() for seed in (1, 2)]


def make_sentence(language_index, seed, words=40):
    return " ".join(random.Random(seed).choices(LANGUAGES[language_index], k=words))


CORPUS = [*(make_sentence(seed % 2, seed) for seed in range(120)), *EDGE_CASE_TEXTS]


@pytest.fixture(scope="module")
def trained(spark):
    return train(make_documents_df(spark, CORPUS), SMALL_MODEL_SETTINGS)


def make_random_hmm():
    dirichlet = np.random.default_rng(0).dirichlet
    return HiddenMarkovModel(
        dirichlet(np.ones(3)), dirichlet(np.ones(3), 3), dirichlet(np.ones(4), 3).T
    )


def compute_path_probabilities(hmm, symbols):
    """Return the joint probability of the symbols and each hidden state path."""
    return {
        path: hmm.start[path[0]]
        * math.prod(hmm.transitions[transition] for transition in pairwise(path))
        * math.prod(hmm.emissions[symbols, path])
        for path in product(range(3), repeat=len(symbols))
    }


def test_forward_algorithm_matches_sum_over_all_paths():
    hmm = make_random_hmm()

    actual = hmm.log_likelihoods(SequenceBatch(SEQUENCES))

    assert actual == pytest.approx(
        [math.log(sum(compute_path_probabilities(hmm, s).values())) for s in SEQUENCES]
    )


def test_expected_counts_weight_paths_by_posterior():
    hmm = make_random_hmm()
    expected = np.zeros((1 + 3 + 4, 3))
    for symbols in SEQUENCES:
        joint_probs = compute_path_probabilities(hmm, symbols)
        for path, probability in joint_probs.items():
            row_indices = [0, *(1 + state for state in path[:-1]), *(4 + symbols)]
            np.add.at(
                expected,
                (row_indices, [*path, *path]),
                probability / sum(joint_probs.values()),
            )

    counts, log_likelihood = hmm.expected_counts(SequenceBatch(SEQUENCES))

    assert counts == pytest.approx(expected)
    assert log_likelihood == pytest.approx(
        hmm.log_likelihoods(SequenceBatch(SEQUENCES)).sum()
    )


def test_training_increases_likelihood_until_convergence(trained):
    assert trained.converged
    assert all(
        current > previous - 1e-3 for previous, current in pairwise(trained.history)
    )
    assert trained.history[-1] > trained.history[0] + 0.3


def test_token_probabilities_sum_to_one_per_state(trained):
    unknown_probs = (SMALL_MODEL_SETTINGS.smoothing / trained.masses)[
        : SMALL_MODEL_SETTINGS.ending_symbols
    ]
    total = unknown_probs @ trained.hmm.emissions[: SMALL_MODEL_SETTINGS.ending_symbols]
    for token, count in trained.vocabulary.collect():
        symbol = trained.alphabet.spell(token)[0][0]
        total += (
            trained.hmm.emissions[symbol]
            * (count + SMALL_MODEL_SETTINGS.smoothing)
            / trained.masses[symbol]
        )

    assert total == pytest.approx(np.ones(SMALL_MODEL_SETTINGS.states))


def test_scores_match_log_space_forward_pass(spark, trained):
    texts = [
        *EDGE_CASE_TEXTS,
        make_sentence(0, 500, words=20_000),
        prose(9),
        make_sentence(1, 501).upper(),
    ]
    corpus_counts = Counter(
        token for text in CORPUS for token in tokenize((text or "").encode())
    )
    smoothed_total = corpus_counts.total() + 0.1 * (len(corpus_counts) + 1)
    hmm = trained.hmm

    scored_rows = score(
        make_documents_df(spark, texts).withColumn("row", F.lit("x")), trained
    ).collect()

    assert len(scored_rows) == len(texts)
    for row in scored_rows:
        text = (texts[row.doc_id] or "").encode()
        token_counts = np.array([corpus_counts[token] for token in tokenize(text)])
        log_probs = np.log(hmm.start)
        for symbol, count in zip(trained.alphabet.spell(text)[0], token_counts):
            log_alpha = log_probs + np.log(
                hmm.emissions[symbol] * (count + 0.1) / trained.masses[symbol]
            )
            log_probs = np.logaddexp.reduce(
                log_alpha[:, None] + np.log(hmm.transitions)
            )
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row.base_score == pytest.approx(
            np.log10((token_counts + 0.1) / smoothed_total).sum(), rel=1e-12
        )
        assert row.score == pytest.approx(
            np.logaddexp.reduce(log_probs) / math.log(10), rel=1e-9
        )


def test_word_order_affects_hmm_score_but_not_unigram_score(spark, trained):
    first = make_sentence(0, 900).split()
    second = make_sentence(1, 901).split()
    interleaved = " ".join(word for pair in zip(first, second) for word in pair)

    result_df = score(
        make_documents_df(spark, [" ".join(first + second), interleaved]), trained
    )

    scores = collect_by_id(result_df, "score")
    base_scores = collect_by_id(result_df, "base_score")
    assert base_scores[0] == pytest.approx(base_scores[1])
    assert scores[1] < base_scores[0] < scores[0] - 10


def test_scores_are_independent_of_partitioning_and_common_token_limit(spark, trained):
    retrained = train(
        make_documents_df(spark, CORPUS[::-1]).repartition(5),
        replace(SMALL_MODEL_SETTINGS, common_tokens=999),
    )
    docs_df = make_documents_df(
        spark, [(None, CORPUS[0]), (1, CORPUS[1]), (1, CORPUS[1]), (2, prose(3))]
    )

    expected, actual = (
        sorted(row.score for row in score(docs_df, m).collect())
        for m in (trained, retrained)
    )

    assert len(expected) == 4 and expected == pytest.approx(actual, rel=1e-9)


def test_saved_model_preserves_scores_and_rejects_overwrite(spark, trained, tmp_path):
    docs_df = make_documents_df(
        spark, [*EDGE_CASE_TEXTS, make_sentence(0, 700), prose(5)]
    )
    path = str(tmp_path / "model")

    trained.save(path)
    loaded = LanguageModel.load(spark, path)

    assert (loaded.settings, loaded.history) == (trained.settings, trained.history)
    assert sorted(score(docs_df, loaded).collect()) == sorted(
        score(docs_df, trained).collect()
    )
    with pytest.raises(AnalysisException, match="already exists"):
        loaded.save(path)


def test_training_warns_when_stopped_before_convergence(spark):
    with pytest.warns(UserWarning, match="cut off"):
        model = train(
            make_documents_df(spark, CORPUS),
            replace(SMALL_MODEL_SETTINGS, max_passes=1, stretch_tokens=7),
        )

    assert not model.converged


def test_model_trained_on_empty_corpus_can_score(spark):
    model = train(make_documents_df(spark, []), SMALL_MODEL_SETTINGS)

    row = score(make_documents_df(spark, ["two words"]), model).first()

    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0)
    assert row.perplexity == pytest.approx(SMALL_MODEL_SETTINGS.ending_symbols)
