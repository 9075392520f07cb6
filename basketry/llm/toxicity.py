"""Document-level toxicity classification using a bidirectional recurrent network with attention.

Documents are split into overlapping word windows and take their maximum window score, so a single
insult at the end of a long text is not diluted. Labels are per document, so each update trains on
the window that the network scores highest (multiple-instance learning).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.arrays import (
    lengths_to_bounds,
    chunks,
    get_parent_indices,
    ranges,
    iter_chunk_slices,
)
from basketry.llm.attention_network import PADDING, AttentionNetwork, WordFeatures
from basketry.llm.corpus import sample_within_byte_limit, doc_id, valid_utf8_text
from basketry.llm.recurrent import Adam, sigmoid
from basketry.llm.shingle_sets import build_shingle_sets
from basketry.llm.words import (
    LETTERS_AND_DIGITS,
    LOW_BYTE_MASKS,
    SPACE,
    sliding_uint64,
    mix64,
    split_words,
)
from basketry.operators.tables import union_all
from basketry.sources.scratch import materialize

GRAM_BYTES = 6
WORDS_PER_SHINGLE = 5
NUM_MINHASHES = 4
# About 1 in 100,000 features reaches this log-likelihood ratio by chance.
SIGNIFICANCE_THRESHOLD = 9.0


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits, network size and training hyperparameters.

    The sample is capped at ``sample_ids`` ids per label and ``sample_bytes`` of whole texts. Only
    the top ``frequent`` words and n-grams, plus discriminative ones, get embeddings; a larger
    vocabulary would overfit to individual documents. ``word_dropout`` is the fraction of words
    represented only by their character n-grams in each update.
    """

    sample_ids: int = 2000
    sample_bytes: int = 10 << 20
    frequent: int = 100
    size: int = 8
    window: int = 64
    stride: int = 48
    updates: int = 100
    clean_per_update: int = 48
    toxic_per_update: int = 12
    word_dropout: float = 0.25
    label_noise: float = 0.02
    rate: float = 0.015


class Tokens(NamedTuple):
    """Texts dictionary-encoded as ``codes`` into ``words``, with each word's character n-grams."""

    codes: np.ndarray
    bounds: np.ndarray
    words: np.ndarray
    grams: np.ndarray
    gram_bounds: np.ndarray


@dataclass(frozen=True)
class ToxicityClassifier:
    """A network with word and n-gram vocabularies. Unknown words use the last word embedding."""

    words: pd.Index
    grams: pd.Index
    network: AttentionNetwork
    window: int
    stride: int

    def scores(self, texts: pa.Array) -> np.ndarray:
        tokens = _tokenize(texts)
        windows, parent_indices = self.windows(tokens, np.arange(len(texts)))
        max_logits = np.full(len(texts), -np.inf)
        np.maximum.at(
            max_logits,
            parent_indices,
            self.network.logits(self.spellings(tokens), windows),
        )
        return sigmoid(max_logits)

    def spellings(self, tokens: Tokens) -> WordFeatures:
        gram_rows = self.grams.get_indexer(tokens.grams)
        in_vocab = np.flatnonzero(gram_rows >= 0)
        word_rows = self.words.get_indexer(tokens.words)
        return WordFeatures(
            word_rows, gram_rows[in_vocab], in_vocab.searchsorted(tokens.gram_bounds)
        )

    def windows(
        self, tokens: Tokens, text_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return sliding windows that fully cover the given texts, and each one's parent index."""
        starts = tokens.bounds[text_indices]
        ends = tokens.bounds[text_indices + 1]
        max_offsets = np.maximum(ends - starts - self.window, 0)
        counts = (ends > starts) + -(-max_offsets // self.stride)
        parent_indices = get_parent_indices(counts)
        offsets = np.minimum(
            self.stride * ranges(0, counts), max_offsets[parent_indices]
        )
        positions = starts[parent_indices] + offsets + np.arange(self.window)[:, None]
        codes = np.append(tokens.codes, PADDING)
        return (
            codes[np.where(positions < ends[parent_indices], positions, -1)],
            parent_indices,
        )


def fit_toxicity_classifier(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityClassifier:
    """Train on a bounded sample of the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    Other labels and null ids are ignored, and an id with both labels counts as toxic. With no toxic
    examples, every text scores near 0; with only toxic examples, near 1.
    """
    sample = sample_within_byte_limit(
        _sample_labelled_examples(docs, labels, config.sample_ids), config.sample_bytes
    )
    return fit_on_sample(
        sample["text"].combine_chunks(), sample["label"].to_numpy() == 1, config
    )


def score_toxicity(docs: DataFrame, classifier: ToxicityClassifier) -> DataFrame:
    """Return ``doc_id`` and the maximum window ``score`` (0 to 1) for every row, regardless of id.

    Null texts and texts without words score 0.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            scores = classifier.scores(chunk["text"])
            yield pa.record_batch({"doc_id": chunk["doc_id"], "score": scores})

    return docs.select(doc_id(), valid_utf8_text()).mapInArrow(
        score_batches, "doc_id bigint, score double"
    )


def fit_on_sample(
    texts: pa.Array, is_toxic: np.ndarray, config: TrainingConfig
) -> ToxicityClassifier:
    """Train a classifier on a sample that fits in local memory."""
    unique_indices = _deduplicate_examples(texts, is_toxic)
    texts, is_toxic = texts.take(unique_indices), is_toxic[unique_indices]
    tokens = _tokenize(texts)
    word_scores, gram_scores = (
        _select_features(counts, config.frequent)
        for counts in _count_features(texts, is_toxic)
    )
    network = AttentionNetwork.untrained(
        np.append(word_scores, 0), gram_scores.values, config.size
    )
    classifier = ToxicityClassifier(
        word_scores.index, gram_scores.index, network, config.window, config.stride
    )
    clean_indices = np.flatnonzero(~is_toxic)
    toxic_indices = np.flatnonzero(is_toxic)
    if not (len(clean_indices) and len(toxic_indices)):
        network.weights["output.bias"][:] = 20 if len(toxic_indices) else -20
        return classifier

    rng = np.random.default_rng(0)
    optimizer = Adam(network.weights)
    features = classifier.spellings(tokens)
    targets = np.where(is_toxic, 1 - config.label_noise, config.label_noise)
    for step in range(config.updates):
        batch = np.append(
            rng.choice(clean_indices, config.clean_per_update),
            rng.choice(toxic_indices, config.toxic_per_update),
        )
        windows, parent_indices = classifier.windows(tokens, batch)
        batch_features, windows = features.of(windows)
        is_dropped = rng.random(len(batch_features.word_rows)) < config.word_dropout
        batch_features = batch_features._replace(
            word_rows=np.where(is_dropped, -1, batch_features.word_rows)
        )
        top_windows = (
            pd.Series(network.logits(batch_features, windows))
            .groupby(parent_indices)
            .idxmax()
        )
        gradients = network.gradients(
            batch_features, windows[:, top_windows], targets[batch]
        )
        optimizer.descend(gradients, config.rate * (1 - step / config.updates))
    return classifier


def _sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, ids_per_label: int
) -> DataFrame:
    valid_labels = labels.select(doc_id(), F.col("toxic").cast("int")).where(
        "toxic IN (0, 1)"
    )
    matched_labels = valid_labels.join(docs.select(doc_id()), "doc_id", "left_semi")
    doc_labels = matched_labels.groupBy("doc_id").agg(F.max("toxic").alias("label"))
    sampled_labels = union_all(
        doc_labels.where(F.col("label") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(ids_per_label)
        for label in (0, 1)
    )
    sampled_labels = F.broadcast(materialize(sampled_labels, "sampled_labels"))
    return (
        docs.select(doc_id(), valid_utf8_text())
        .join(sampled_labels, "doc_id")
        .select("label", "text")
    )


def _deduplicate_examples(texts: pa.Array, is_toxic: np.ndarray) -> np.ndarray:
    """Return indices of texts with words, dropping any that repeat an earlier MinHash and label.

    A cluster of toxic near-duplicates would otherwise make every word in their text look toxic.
    """
    shingles = build_shingle_sets(texts, WORDS_PER_SHINGLE)
    non_empty = np.flatnonzero(np.diff(shingles.bounds))
    is_duplicate = np.zeros(len(non_empty), bool)
    for seed in range(NUM_MINHASHES):
        minhashes = np.minimum.reduceat(
            mix64(shingles.hashes + seed), shingles.bounds[non_empty]
        )
        is_duplicate |= pd.Index(minhashes + is_toxic[non_empty]).duplicated()
    return non_empty[~is_duplicate]


def _tokenize(texts: pa.Array) -> Tokens:
    words = split_words(pc.utf8_lower(texts), LETTERS_AND_DIGITS)
    codes, unique_hashes = pd.factorize(words.hashes)
    word_indices = np.empty(len(unique_hashes), np.int64)
    word_indices[codes] = np.arange(len(codes))
    # A word's n-grams include its surrounding spaces; a short word yields a single n-gram.
    padded_lengths = words.ends[word_indices] - words.starts[word_indices] + 2
    counts = np.maximum(padded_lengths - GRAM_BYTES + 1, 1)
    blocks = sliding_uint64(np.insert(words.data, 0, SPACE))[
        ranges(words.starts[word_indices], counts)
    ]
    grams = blocks & np.repeat(
        LOW_BYTE_MASKS[np.minimum(padded_lengths, GRAM_BYTES)], counts
    )
    return Tokens(
        codes,
        words.bounds,
        unique_hashes,
        grams.view(np.int64),
        lengths_to_bounds(counts),
    )


def _count_features(texts: pa.Array, is_toxic: np.ndarray) -> list[pd.DataFrame]:
    """Count words and n-grams overall and in toxic texts, counting each word once per text."""
    empty_counts = pd.DataFrame(
        {"size": [], "sum": []}, index=np.array([], np.int64), dtype=np.int64
    )
    word_counts = [empty_counts]
    gram_counts = [empty_counts]
    for rows in iter_chunk_slices(texts):
        tokens = _tokenize(texts[rows])
        occurrences = pd.DataFrame(
            {"text": get_parent_indices(np.diff(tokens.bounds)), "code": tokens.codes}
        )
        text_indices, codes = occurrences.drop_duplicates().to_numpy().T
        labels = pd.Series(is_toxic[rows][text_indices])
        grams_per_word = np.diff(tokens.gram_bounds)[codes]
        grams = tokens.grams[ranges(tokens.gram_bounds[codes], grams_per_word)]
        word_counts.append(labels.groupby(tokens.words[codes]).agg(["size", "sum"]))
        gram_counts.append(
            labels.repeat(grams_per_word).groupby(grams).agg(["size", "sum"])
        )
    return [
        pd.concat(partials).groupby(level=0).sum()
        for partials in (word_counts, gram_counts)
    ]


def _select_features(counts: pd.DataFrame, num_frequent: int) -> pd.Series:
    """Select the features to embed and score their association with toxic texts from 0 to 1."""
    toxic_counts = counts["sum"]
    clean_counts = counts["size"] - counts["sum"]
    base_rate = (toxic_counts.sum() + 1) / (counts["size"].sum() + 2)
    toxic_rate = (toxic_counts + base_rate / 2) / (counts["size"] + 0.5)
    llr = toxic_counts * np.log(toxic_rate / base_rate) + clean_counts * np.log(
        (1 - toxic_rate) / (1 - base_rate)
    )
    is_significant = (llr > SIGNIFICANCE_THRESHOLD) & (toxic_rate > base_rate)
    scores = ((toxic_rate - base_rate) / (1 - base_rate)) ** 2 * is_significant
    return scores[
        is_significant
        | (counts["size"].rank(ascending=False, method="first") <= num_frequent)
    ]
