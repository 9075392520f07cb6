"""Tests for the language model's token counts, probability normalization and use of context."""

from __future__ import annotations

import math
from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pytest

from basketry.llm import language_model, word_network
from basketry.llm.arrays import lengths_to_bounds
from basketry.llm.language_model import (
    TrainingConfig,
    fit_language_model,
    score_documents,
)
from basketry.llm.word_network import WordNetwork
from tests.comparing import to_multiset
from tests.llm.corpora import make_documents, edge_case_rows, split_ascii_words, prose
from tests.llm.gradients import (
    assert_gradients_match_numerical,
    randomize_in_double_precision,
)

VOCAB_SIZE = 7


@pytest.fixture
def network():
    network = WordNetwork.untrained(
        np.array([40.0, 9, 5, 3, 2, 1, 1]), size=3, classes=3
    )
    randomize_in_double_precision(network.weights)
    return network


def test_backpropagation_matches_numerical_gradients(network):
    # A batch of two sequences of four time steps; a new document starts midway through the second.
    symbols = np.array([1, 4, 0, 6, 2, 5, 3, 3])
    bounds = lengths_to_bounds([4, 2, 2])
    inputs = np.array([[VOCAB_SIZE, 1, 4, 0], [VOCAB_SIZE, 2, VOCAB_SIZE, 3]]).T
    gradients, _ = network.gradients(inputs, symbols.reshape(2, 4).T, np.zeros((3, 2)))
    assert_gradients_match_numerical(
        gradients,
        network.weights,
        lambda: -network.log_probabilities(symbols, bounds).mean(),
    )


def test_sequence_probabilities_sum_to_one(network):
    sequences = np.array(list(product(range(VOCAB_SIZE), repeat=3)))
    log_probs = network.log_probabilities(
        sequences.ravel(), lengths_to_bounds([3] * len(sequences))
    )
    assert np.exp(log_probs.reshape(-1, 3).sum(axis=1)).sum() == pytest.approx(1)


def test_hidden_state_persists_across_windows_and_resets_per_document(
    network, monkeypatch
):
    symbols = np.random.default_rng(2).integers(VOCAB_SIZE, size=60)
    bounds = lengths_to_bounds([9, 50, 1])
    per_doc_log_probs = [
        network.log_probabilities(document, lengths_to_bounds([len(document)]))
        for document in np.split(symbols, bounds[1:-1])
    ]
    monkeypatch.setattr(word_network, "STATES_PER_WINDOW", 4)
    monkeypatch.setattr(word_network, "STATES_PER_SOFTMAX", 3)
    assert network.log_probabilities(symbols, bounds) == pytest.approx(
        np.concatenate(per_doc_log_probs)
    )


def test_counts_are_exact_for_edge_cases_and_tokens_outside_task_lookup(
    spark, monkeypatch
):
    monkeypatch.setattr(language_model, "MOST_CARRIED_TOKENS", 50)
    train_rows = edge_case_rows()
    rows = [*train_rows, (8, f"unseen KARI {prose(Random(3), 50)}")]
    counts = Counter(
        token for _, text in train_rows for token in [*split_ascii_words(text), "end"]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)

    def compute_expected_row(doc_id, text):
        token_counts = [counts[token] for token in [*split_ascii_words(text), "end"]]
        base_score = math.fsum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        return (
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            round(base_score, 5),
        )

    model = fit_language_model(make_documents(spark, train_rows))
    scored_rows = score_documents(make_documents(spark, rows), model).collect()
    assert (model.n_tokens, model.n_distinct) == (counts.total(), len(counts))
    assert to_multiset(
        [(*row[:3], round(row.base_score, 5)) for row in scored_rows]
    ) == to_multiset([compute_expected_row(*row) for row in rows])
    assert all(-math.inf < row.score < 0 for row in scored_rows)


def test_learns_word_order_across_partitions(spark):
    rng = Random(4)
    cycle = [f"step{n}" for n in range(12)] * 10
    train_sequences = [cycle[rng.randrange(12) :][:60] for _ in range(400)]
    model = fit_language_model(
        make_documents(spark, enumerate(map(" ".join, train_sequences)))
    )
    eval_rows = [(0, " ".join(cycle[:100])), (1, " ".join(rng.sample(cycle, 100)))]
    ordered, shuffled = sorted(
        score_documents(make_documents(spark, eval_rows), model).collect()
    )
    assert ordered.score > 0.2 * ordered.base_score
    assert shuffled.score < shuffled.base_score


def test_score_matches_unigram_baseline_when_all_tokens_are_rare(spark):
    docs_df = make_documents(spark, [(1, "a b a"), (2, "c")])
    model = fit_language_model(docs_df, TrainingConfig(min_count=10, stages=1))
    scored_row = score_documents(make_documents(spark, [(3, "a z")]), model).first()
    assert scored_row.score == pytest.approx(scored_row.base_score)
    assert scored_row.base_score == pytest.approx(math.log10(2.1 * 0.1 * 2.1 / 6.5**3))


def test_learns_word_order_for_out_of_vocabulary_tokens(spark):
    rng = Random(4)
    cycle = [f"step{n}" for n in range(12)] * 10
    train_texts = [" and ".join(cycle[rng.randrange(12) :][:30]) for _ in range(400)]
    model = fit_language_model(
        make_documents(spark, enumerate(train_texts)), TrainingConfig(vocabulary=2)
    )
    eval_rows = [
        (0, " and ".join(cycle[:100])),
        (1, " and ".join(rng.sample(cycle[:100], 100))),
    ]
    ordered, shuffled = sorted(
        score_documents(make_documents(spark, eval_rows), model).collect()
    )
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert ordered.score > shuffled.score + 10


def test_token_probabilities_are_normalized_per_symbol(spark, monkeypatch):
    monkeypatch.setattr(language_model, "MOST_CARRIED_TOKENS", 50)
    config = TrainingConfig(vocabulary=9, shared_symbols=7, stages=1)
    model = fit_language_model(
        make_documents(spark, [(1, prose(Random(5), 3_000))]), config
    )
    tokens, counts = (column.to_numpy() for column in model.counts.toArrow())
    symbols = model.lexicon.symbols(tokens, model.lexicon.tokens.get_indexer(tokens))
    unseen_mass = model.lexicon.masses - np.bincount(symbols, counts + 0.1)
    assert unseen_mass == pytest.approx([0] * 8 + [0.1] * 7)
