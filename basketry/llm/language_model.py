"""Train a gated recurrent language model on Spark and use it to score full documents.

Tokens are whitespace-delimited words, with A-Z lowercased, plus one end token per document. The
most frequent tokens each get a dedicated symbol in the network. All others are hashed into shared
symbols, whose probability is split among their tokens by exact corpus counts. Training runs for one
epoch: each task applies truncated backpropagation to its partition, and the weights are averaged
between stages.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.arrays import (
    lengths_to_bounds,
    chunks,
    iter_chunk_slices,
    sum_sequences,
    to_lists,
)
from basketry.llm.corpus import doc_id, valid_utf8_text
from basketry.llm.word_network import WordNetwork
from basketry.llm.words import split_words
from basketry.operators.tables import size_histogram
from basketry.sources.scratch import materialize

END_TOKEN = 0
SMOOTHING = 0.1
# Maximum number of token counts shipped to tasks (8 MB); the rest are looked up with a join.
MOST_CARRIED_TOKENS = 500_000
# Documents are batched in chunks of this size, so a long document is rarely processed alone.
CHUNK_BYTES = 16 << 20
WEIGHTS_PER_ROW = 1024
PARTIAL_SCORE_SCHEMA = (
    "doc_id bigint, n_tokens bigint, log_counts double, network_score double, "
    "uncounted array<bigint>"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Network size and training hyperparameters.

    Each of the ``stages`` trains on a separate shard of the documents with a decaying learning
    rate. Backpropagation is truncated to ``window`` steps. Tasks with little text use a smaller
    batch size (fewer lanes) to get enough updates. Tokens outside the ``vocabulary`` are hashed
    into ``shared_symbols`` buckets, or fewer if the buckets would average less than ``min_count``
    occurrences.
    """

    vocabulary: int = 4096
    min_count: int = 5
    state_size: int = 16
    classes: int = 48
    stages: int = 4
    window: int = 16
    most_lanes: int = 768
    fewest_updates: int = 60
    rate: float = 0.02
    shared_symbols: int = 1024


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent ``tokens`` and their ``counts``; the first ``n_own`` have dedicated symbols.

    ``masses`` holds the smoothed count of each symbol: dedicated symbols first, then shared ones.
    """

    tokens: pd.Index
    counts: np.ndarray
    n_own: int
    masses: np.ndarray

    def symbols(self, tokens: np.ndarray, indices: np.ndarray) -> np.ndarray:
        """Map tokens to symbols given their vocabulary indices, where -1 means out of vocabulary."""
        shared_symbols = self.n_own + tokens % (len(self.masses) - self.n_own)
        return np.where(
            (indices >= 0) & (indices < self.n_own), indices, shared_symbols
        ).astype(np.int32)


@dataclass(frozen=True)
class LanguageModel:
    """A trained network with the ``count`` of every training ``token`` and the corpus totals."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    lexicon: Vocabulary
    network: WordNetwork


def fit_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Count tokens and train on every row's full text. Empty input yields a model that scores 0.

    The counts are exact. The weights vary slightly with how the documents are partitioned.
    """
    counts = materialize(_count_tokens(docs), "token_counts")
    n_tokens, n_distinct = counts.agg(F.sum("count"), F.count("*")).first()
    vocab = _build_vocabulary(counts, n_tokens or 0, config)
    n_dedicated = vocab.n_own
    training_vocab = Vocabulary(
        vocab.tokens[:n_dedicated],
        vocab.counts[:n_dedicated],
        n_dedicated,
        vocab.masses,
    )
    network = WordNetwork.untrained(vocab.masses, config.state_size, config.classes)
    assigned_stage = F.pmod(F.xxhash64("doc_id", "text"), config.stages)
    for stage in range(config.stages):
        learning_rate = config.rate * (1 - stage / config.stages)
        network = _train_stage(
            network,
            docs.where(assigned_stage == stage),
            training_vocab,
            config,
            learning_rate,
        )
    return LanguageModel(counts, n_tokens or 0, n_distinct, vocab, network)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for every row.

    Scores are log10 probabilities of the untruncated text. ``base_score`` uses only smoothed token
    counts; ``score`` uses the network, whose hidden state spans the whole document. A null or empty
    text consists of just the end token. Rows with null or duplicate ids are scored normally.
    """
    vocab, network = model.lexicon, model.network

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, limit=CHUNK_BYTES):
            yield _compute_partial_scores(chunk, vocab, network)

    partial_scores = docs.select(doc_id(), valid_utf8_text()).mapInArrow(
        score_partition, PARTIAL_SCORE_SCHEMA
    )
    # `number` is only a join key between rows and their tokens; materializing makes it stable.
    partial_scores = materialize(
        partial_scores.withColumn("number", F.monotonically_increasing_id()), "scores"
    )
    oov_tokens = partial_scores.select("number", F.explode("uncounted").alias("token"))
    matches_by_row = oov_tokens.join(model.counts, "token").groupBy("number")
    corrections = matches_by_row.agg(
        F.count("*").alias("n_found"),
        F.sum(F.log10(F.col("count") / SMOOTHING + 1)).alias("gain"),
    )
    scores = partial_scores.withColumn(
        "n_carried", F.col("n_tokens") - F.size("uncounted")
    )
    scores = (
        scores.drop("uncounted")
        .join(corrections, "number", "left")
        .fillna(0, ["n_found", "gain"])
    )

    total_mass = model.n_tokens + SMOOTHING * (model.n_distinct + 1)
    base_score = F.col("log_counts") - F.col("n_tokens") * math.log10(total_mass)
    return scores.select(
        "doc_id",
        "n_tokens",
        (F.col("n_carried") + F.col("n_found")).alias("n_known"),
        (base_score + F.col("gain")).alias("base_score"),
        (F.col("network_score") + F.col("gain")).alias("score"),
    )


def hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the token hashes, including end tokens, and the bounds of each text."""
    tokens, lengths = [], []
    for rows in iter_chunk_slices(texts):
        words = split_words(texts[rows])
        tokens.append(np.insert(words.hashes, words.bounds[1:], END_TOKEN))
        lengths.append(np.diff(words.bounds) + 1)
    return np.concatenate(tokens), lengths_to_bounds(np.concatenate(lengths))


def _count_tokens(docs: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, limit=CHUNK_BYTES):
            tokens, counts = np.unique(
                hash_tokens(chunk["text"])[0], return_counts=True
            )
            yield pa.record_batch({"token": tokens, "count": counts})

    partial_counts = docs.select(valid_utf8_text()).mapInArrow(
        count_partition, "token bigint, count bigint"
    )
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))


def _build_vocabulary(
    counts: DataFrame, n_tokens: int, config: TrainingConfig
) -> Vocabulary:
    histogram = size_histogram(counts, "count")
    within_limit = histogram.where(
        f"all_groups - groups_up_to + groups <= {MOST_CARRIED_TOKENS}"
    )
    count_threshold = within_limit.agg(F.min("count")).first()[0]
    top_tokens = counts.where(F.col("count") >= F.lit(count_threshold)).toArrow()
    top_tokens = top_tokens.sort_by([("count", "descending"), ("token", "ascending")])
    tokens = top_tokens["token"].to_numpy()
    token_counts = top_tokens["count"].to_numpy()
    n_dedicated = min(
        config.vocabulary - 1, int((token_counts >= config.min_count).sum())
    )

    shared_occurrences = n_tokens - int(token_counts[:n_dedicated].sum())
    n_shared = min(
        config.shared_symbols, max(1, shared_occurrences // config.min_count)
    )
    bucket_stats = counts.groupBy(F.pmod("token", F.lit(n_shared))).agg(
        F.sum("count"), F.count("*")
    )
    bucket_ids, *totals = (column.to_numpy() for column in bucket_stats.toArrow())
    occurrences, distinct_counts = np.zeros((2, n_shared), np.int64)
    occurrences[bucket_ids], distinct_counts[bucket_ids] = totals
    np.subtract.at(
        occurrences, tokens[:n_dedicated] % n_shared, token_counts[:n_dedicated]
    )
    np.subtract.at(distinct_counts, tokens[:n_dedicated] % n_shared, 1)
    # Each shared symbol reserves probability mass for tokens not seen in training.
    masses = np.append(
        token_counts[:n_dedicated] + SMOOTHING,
        occurrences + SMOOTHING * (distinct_counts + 1),
    )
    return Vocabulary(pd.Index(tokens), token_counts, n_dedicated, masses)


def _train_stage(
    network: WordNetwork,
    docs: DataFrame,
    vocab: Vocabulary,
    config: TrainingConfig,
    learning_rate: float,
) -> WordNetwork:
    """Train a copy of the network per partition and average the copies, weighted by token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_network = network.with_weights(network.flattened())
        n_tokens = 0
        for chunk in chunks(batches, limit=CHUNK_BYTES):
            tokens, bounds = hash_tokens(chunk["text"])
            target_batch_size = len(tokens) // (config.window * config.fewest_updates)
            batch_size = min(max(target_batch_size, 1), config.most_lanes)
            # Smaller batches give noisier gradients, so scale down the learning rate.
            scaled_rate = learning_rate * (batch_size / config.most_lanes) ** 0.25
            symbols = vocab.symbols(tokens, vocab.tokens.get_indexer(tokens))
            local_network.train(symbols, bounds, batch_size, config.window, scaled_rate)
            n_tokens += len(tokens)
        if n_tokens:
            flat_weights = local_network.flattened()
            starts = np.arange(0, len(flat_weights), WEIGHTS_PER_ROW)
            rows = to_lists(flat_weights, np.append(starts, len(flat_weights)))
            yield pa.record_batch(
                {"start": starts, "weights": rows, "seen": [n_tokens] * len(rows)}
            )

    partition_weights = docs.select(valid_utf8_text()).mapInArrow(
        train_partition, "start bigint, weights array<float>, seen bigint"
    )
    weighted_mean = vector_to_array(
        Summarizer.mean(array_to_vector("weights"), F.col("seen")), "float32"
    )
    mean_weights = (
        partition_weights.groupBy("start")
        .agg(weighted_mean.alias("weights"))
        .toArrow()
        .sort_by("start")
    )
    if not len(mean_weights):
        return network
    return network.with_weights(
        mean_weights["weights"].combine_chunks().flatten().to_numpy()
    )


def _compute_partial_scores(
    chunk: pa.RecordBatch, vocab: Vocabulary, network: WordNetwork
) -> pa.RecordBatch:
    """Compute unnormalized scores, treating out-of-vocabulary tokens as unseen."""
    tokens, bounds = hash_tokens(chunk["text"])
    vocab_indices = vocab.tokens.get_indexer(tokens)
    symbols = vocab.symbols(tokens, vocab_indices)
    log_counts = np.log10(np.append(vocab.counts, 0) + SMOOTHING)[vocab_indices]
    symbol_log_probs = network.log_probabilities(symbols, bounds) / math.log(10)
    within_symbol_log_probs = log_counts - np.log10(vocab.masses)[symbols]
    oov_positions = np.flatnonzero(vocab_indices < 0)
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "n_tokens": np.diff(bounds),
            "log_counts": sum_sequences(log_counts, bounds),
            "network_score": sum_sequences(
                symbol_log_probs + within_symbol_log_probs, bounds
            ),
            "uncounted": to_lists(
                tokens[oov_positions], oov_positions.searchsorted(bounds)
            ),
        }
    )
