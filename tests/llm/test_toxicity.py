"""The toxicity classifier detects insults anywhere in a text. Test insults are nonsense words."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from basketry.llm.attention_network import PADDING, AttentionNetwork, WordFeatures
from basketry.llm.toxicity import (
    TrainingConfig,
    fit_toxicity_classifier,
    score_toxicity,
)
from basketry.sources.scratch import create_local_dataframe
from tests.comparing import to_multiset
from tests.llm.corpora import make_documents, edge_case_rows, prose, words
from tests.llm.gradients import (
    assert_gradients_match_numerical,
    randomize_in_double_precision,
)

INSULTS = ["zorblehead", "quaggwit", "fumphery"]
LABELS = "doc_id bigint, toxic int"


def insulting(random, count):
    doc_words = words(random, count)
    doc_words[random.randrange(count)] = random.choice(INSULTS)
    return " ".join(doc_words)


@pytest.fixture(scope="module")
def classifier(spark):
    random = Random(1)
    texts = [
        (prose if n % 4 else insulting)(random, random.randint(5, 200))
        for n in range(300)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(300)]
    labels += [(0, 0), (1, None), (None, 1), (2, 7), (999, 1), (300, 1)]
    docs_df = make_documents(
        spark, [*enumerate(texts), (300, None), (None, "nameless")]
    )
    return fit_toxicity_classifier(
        docs_df,
        create_local_dataframe(spark, labels, LABELS),
        TrainingConfig(updates=60),
    )


@pytest.fixture
def network():
    network = AttentionNetwork.untrained(np.zeros(3), np.zeros(4), size=2)
    randomize_in_double_precision(network.weights)
    return network


@pytest.fixture
def spellings():
    return WordFeatures(
        np.array([0, 1, -1]), np.array([0, 1, 3, 1, 2]), np.array([0, 3, 3, 5])
    )


def test_backpropagation_matches_numerical_cross_entropy_gradients(network, spellings):
    windows = np.array([[0, 1, 2, 0], [2, 1, PADDING, PADDING]]).T
    targets = np.array([0.9, 0.0])

    def compute_loss():
        logits = network.logits(spellings, windows)
        return np.mean(np.logaddexp(0, logits) - targets * logits)

    assert_gradients_match_numerical(
        network.gradients(spellings, windows, targets), network.weights, compute_loss
    )


def test_padding_does_not_change_logits(network, spellings):
    unpadded = np.array([[0, 1]]).T
    padded = np.array([[0, 1, PADDING, PADDING]]).T
    assert network.logits(spellings, padded) == pytest.approx(
        network.logits(spellings, unpadded)
    )


def test_classifies_held_out_documents_accurately(spark, classifier):
    random = Random(2)
    texts = [
        (insulting if n % 2 else prose)(random, random.randint(5, 400))
        for n in range(200)
    ]
    scored_rows = score_toxicity(
        make_documents(spark, enumerate(texts)), classifier
    ).collect()
    assert (
        np.mean([(row.score >= 0.5) == row.doc_id % 2 for row in scored_rows]) >= 0.98
    )


def test_detects_single_insult_at_any_position_and_unseen_spellings(spark, classifier):
    random, texts = Random(3), []
    for position in (0, 47, 48, 63, 64, 5_000, 9_999):
        doc_words = words(random, 10_000)
        doc_words[position] = "Zorblehead!"
        texts.append(" ".join(doc_words))
    texts.append(f"{prose(random, 30)} zorbleheaded {prose(random, 5)} megaquaggwits")
    scored_df = score_toxicity(make_documents(spark, enumerate(texts)), classifier)
    assert not scored_df.filter("score < 0.5").collect()


def test_edge_case_rows_are_non_toxic_and_blank_texts_score_zero(spark, classifier):
    scored_rows = score_toxicity(
        make_documents(spark, edge_case_rows()), classifier
    ).collect()
    expected = [(doc_id, not (text or "").strip()) for doc_id, text in edge_case_rows()]
    assert to_multiset(
        [(row.doc_id, row.score == 0) for row in scored_rows]
    ) == to_multiset(expected)
    assert all(0 <= row.score < 0.5 for row in scored_rows)


@pytest.mark.parametrize(("labels", "score"), [([], 0), ([(1, 0)], 0), ([(1, 1)], 1)])
def test_predicts_constant_score_with_fewer_than_two_classes(spark, labels, score):
    docs_df = make_documents(spark, [(1, "some words")])
    classifier = fit_toxicity_classifier(
        docs_df, create_local_dataframe(spark, labels, LABELS)
    )
    assert score_toxicity(docs_df, classifier).first().score == pytest.approx(
        score, abs=1e-6
    )
