"""Tests for the recurrent language model's numerics, token counts and training."""

import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import assert_same_rows, to_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    split_lowercase_words,
)
from twinprint.llm import recurrent
from twinprint.llm.language_model import (
    TrainingConfig,
    fit_language_model,
    score_documents,
)
from twinprint.llm.recurrent import Network
from twinprint.llm.words import Runs

END = 3


@pytest.fixture
def network() -> Network:
    initial = Network.start(np.arange(20.0, 0, -1) ** 3, END, hidden=5, seed=1)
    num_params = len(initial.parameters)
    return replace(
        initial, parameters=np.random.default_rng(1).normal(0, 0.7, num_params)
    )


def reference_log_likelihood(network: Network, symbols: list[int]) -> float:
    """Compute the log-likelihood with the standard GRU recurrence, one symbol at a time."""
    layers, state, total = network.layers(), np.zeros(network.hidden), 0
    for prev, symbol in zip([network.end, *symbols], symbols, strict=False):
        x_proj, h_proj = np.split(layers.inputs[:, prev], 3), np.split(
            layers.recurrent @ state, 3
        )
        update, reset = (1 / (1 + np.exp(-x_proj[i] - h_proj[i])) for i in (0, 1))
        state = update * state + (1 - update) * np.tanh(x_proj[2] + reset * h_proj[2])
        class_id = np.searchsorted(network.class_bounds, symbol, "right") - 1
        classes, symbols = (np.exp(layer @ np.append(state, 1)) for layer in layers[2:])
        in_class = symbols[slice(*network.class_bounds[class_id : class_id + 2])]
        total += math.log(
            classes[class_id] / classes.sum() * symbols[symbol] / in_class.sum()
        )
    return total


def test_hidden_state_is_carried_across_windows(network, monkeypatch):
    monkeypatch.setattr(recurrent, "MAX_STREAMS", 4)
    monkeypatch.setattr(recurrent, "WINDOW_SYMBOLS", 12)
    rng = np.random.default_rng(2)
    texts = [[*rng.integers(4, 20, size), END] for size in (5, 0, 90, 17, 17, 1, 33)]
    scores = network.log_likelihoods(
        Runs(np.concatenate(texts), np.array(list(map(len, texts))))
    )
    assert scores == pytest.approx(
        [reference_log_likelihood(network, text) for text in texts]
    )


def test_gradient_matches_finite_differences(network):
    texts = [[5, 0, 19, END], [7, END], [1, 1, 12, 4, 5, END]]
    targets = np.concatenate(texts).reshape(2, 6).T
    gradient, _ = network.gradient(
        np.roll(targets, 1, axis=0), targets, np.zeros((5, 2))
    )
    for seed in range(5):
        step = np.random.default_rng(seed).normal(0, 1e-7, len(gradient))
        perturbed = replace(network, parameters=network.parameters + step)
        loss_delta = sum(
            reference_log_likelihood(network, t)
            - reference_log_likelihood(perturbed, t)
            for t in texts
        )
        assert loss_delta == pytest.approx(gradient @ step, rel=1e-3)


def test_counts_are_exact_and_context_is_learned(spark):
    generator = TextGenerator(3)

    def make_bigram_text(size: int) -> str:
        return " ".join(f"{word} {word[:2].upper()}!" for word in generator.draw(size))

    training = [
        *enumerate([*(make_bigram_text(150) for _ in range(300)), *EDGE_CASE_TEXTS]),
        (None, "x"),
        (0, "x"),
    ]
    held_out = make_bigram_text(300)
    shuffled = " ".join(generator.random.sample(held_out.split(), 600))
    rows = [*training, (-1, held_out), (-2, shuffled), (-3, "unseen " * 500)]
    config = TrainingConfig(network_words=40, broadcast_words=200)
    model = fit_language_model(documents(spark, training), config)
    scored = to_sorted_rows(score_documents(documents(spark, rows), model))

    counts = Counter(
        token for _, text in training for token in [*split_lowercase_words(text), "end"]
    )
    expected = []
    for doc_id, text in rows:
        freqs = [counts[token] for token in [*split_lowercase_words(text), "end"]]
        baseline = sum(
            math.log10((c + 1) / (counts.total() + len(counts) + 1)) for c in freqs
        )
        expected.append(
            (doc_id, len(freqs), sum(map(bool, freqs)), counts.total(), baseline)
        )
    assert_same_rows([row[:5] for row in scored], expected)
    baseline, score = ({row[0]: row[column] for row in scored} for column in (4, 5))
    assert score[-2] < baseline[-1] < score[-1] - 100

    # A word outside the network vocabulary gets a proportional share of its suffix's probability.
    lexicon = model.lexicon.value
    vocabulary = [word.decode() for word in counts if word != "end"]
    entry_totals = Counter(range(lexicon.network_words, len(lexicon.symbols)))
    for word, entry in zip(
        vocabulary, lexicon.look_up(pa.array(vocabulary))[2], strict=True
    ):
        entry_totals[entry] += counts[word.encode()] + 1
    entries = lexicon.look_up(pa.array([held_out]))[2]
    emission_probs = np.divide(
        [counts[w] + 1 for w in split_lowercase_words(held_out)],
        [entry_totals[e] for e in entries],
    )
    log_prob = reference_log_likelihood(
        model.network, lexicon.symbols[[*entries, -1]].tolist()
    )
    assert score[-1] == pytest.approx(
        log_prob / math.log(10) + np.log10(emission_probs).sum(), rel=1e-5
    )


def test_model_fitted_on_empty_corpus_has_no_known_tokens(spark):
    empty_df = documents(spark, [])
    model = fit_language_model(empty_df, TrainingConfig(syncs=1))
    assert score_documents(empty_df, model).isEmpty()
    [row] = to_sorted_rows(score_documents(documents(spark, [(1, "ba ko")]), model))
    assert row[:5] == (1, 3, 0, 0, 0.0)
    assert -20 < row[5] < 0
