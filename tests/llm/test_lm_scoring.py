"""Test the hidden Markov model against brute-force path enumeration, and scoring on held-out texts."""

import math
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from flowtable.llm.hidden_markov import TRAINING_WINDOW, HiddenMarkovModel
from flowtable.llm.lm_scoring import (
    score_texts,
    train_language_model,
    assign_word_classes,
)
from flowtable.llm.queries import document_likelihoods
from tests.helpers import assert_same_rows
from tests.llm.corpus import make_documents_df

HMM = HiddenMarkovModel.start(np.array([5, 3, 2, 0]), states=3, seed=1)
SEQUENCES = [[0, 1], [2], [3, 0, 0, 1, 2], [1, 1, 0]]
FLATTENED_SEQUENCES = np.concatenate(SEQUENCES), np.array(list(map(len, SEQUENCES)))


def compute_path_probabilities(hmm: HiddenMarkovModel, symbols) -> dict[tuple, float]:
    return {
        path: hmm.initial[path[0]]
        * math.prod(hmm.transitions[transition] for transition in pairwise(path))
        * math.prod(hmm.emissions[emission] for emission in zip(path, symbols))
        for path in product(range(len(hmm.initial)), repeat=len(symbols))
    }


@pytest.fixture(scope="module")
def model():
    sentences = [
        " ".join(words)
        for words in product(["the", "a"], ["cat", "dog", "heron"], ["runs", "sleeps"])
    ]
    return train_language_model(
        make_documents_df(sentences * 10), states=6, iterations=12
    )


def test_forward_algorithm_matches_sum_over_all_paths():
    expected = [
        math.log10(sum(compute_path_probabilities(HMM, symbols).values()))
        for symbols in SEQUENCES
    ]
    assert HMM.log10_likelihoods(*FLATTENED_SEQUENCES) == pytest.approx(
        expected, rel=1e-12
    )


def test_expected_counts_weight_each_path_by_its_posterior():
    expected = np.zeros((1 + 3 + 4, 3))
    for symbols in SEQUENCES:
        path_probs = compute_path_probabilities(HMM, symbols)
        for path, prob in path_probs.items():
            cells = [(0, path[0]), *((1 + a, b) for a, b in pairwise(path))]
            for cell in cells + [
                (4 + symbol, state) for state, symbol in zip(path, symbols)
            ]:
                expected[cell] += prob / sum(path_probs.values())
    assert HMM.expected_counts(*FLATTENED_SEQUENCES) == pytest.approx(
        expected, abs=1e-5
    )


def test_long_sequences_are_fully_counted_without_underflow():
    lengths = np.array([40 * TRAINING_WINDOW + 1, TRAINING_WINDOW])
    symbols = np.arange(lengths.sum()) % 4
    counts = HMM.expected_counts(symbols, lengths)
    assert counts[0].sum() == pytest.approx(2, rel=1e-4)
    assert counts[4:].sum(axis=1) == pytest.approx(np.bincount(symbols), rel=1e-4)
    assert -np.inf < HMM.log10_likelihoods(symbols, lengths)[0] < -1_000


def test_score_combines_class_sequence_and_within_class_word_probabilities(model):
    tokens = ["the", "unseen", "runs", ""]
    counts = dict(model.vocabulary.collect())
    classes = assign_word_classes(pa.array(tokens))
    within_class_prob = math.prod(
        (counts.get(token, 0) + 1) / model.class_weights[class_id]
        for token, class_id in zip(tokens, classes)
    )
    row = score_texts(make_documents_df([" The unseen\tRUNS"]), model).first()
    assert row.score == pytest.approx(
        math.log10(
            sum(compute_path_probabilities(model.chain, classes).values())
            * within_class_prob
        )
    )
    assert (row.n_tokens, row.n_known, row.train_tokens) == (4, 3, 480)


def test_model_learns_word_order(model):
    in_order, reversed_order = sorted(
        score_texts(make_documents_df(["a dog runs", "runs dog a"]), model).collect()
    )
    assert in_order.base_score == pytest.approx(reversed_order.base_score)
    assert in_order.score > in_order.base_score > reversed_order.score


def test_scores_do_not_depend_on_which_tokens_are_joined(model, no_broadcast):
    docs_df = make_documents_df(["the heron sleeps", "a a unseen cat", None, ""])
    assert_same_rows(
        score_texts(docs_df, model, common_share=1),
        score_texts(docs_df, model, common_share=0),
    )


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, data_dir):
    held_out = (
        document_likelihoods(spark, str(data_dir / "sf0.01"))
        .where("held_out")
        .toPandas()
    )
    assert (held_out["score"] > held_out["base_score"]).mean() >= 0.85
    assert held_out["score"].sum() > 0.97 * held_out["base_score"].sum()


def test_long_sequence_scores_match_sequential_forward_algorithm():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 2_049, 2_048, 30_001, 1, 2_048 + 256])
    hmm = HiddenMarkovModel.start(np.arange(50.0) ** 4, 4, seed=1)
    symbols = rng.integers(50, size=lengths.sum())

    def compute_log10_likelihood(sequence: np.ndarray) -> float:
        log_state_probs = np.log(hmm.initial)
        for symbol in sequence:
            log_alpha = log_state_probs + np.log(hmm.emissions[:, symbol])
            log_state_probs = np.logaddexp.reduce(
                log_alpha[:, None] + np.log(hmm.transitions)
            )
        return np.logaddexp.reduce(log_state_probs) / np.log(10)

    expected = [
        compute_log10_likelihood(sequence)
        for sequence in np.split(symbols, np.cumsum(lengths)[:-1])
    ]
    assert hmm.log10_likelihoods(symbols, lengths) == pytest.approx(expected, rel=1e-10)
