"""Score documents by pseudo-log-likelihood under a fixed-window masked language model trained on the corpus.

Each token is masked in turn and predicted from its left and right context, and a document's score is the sum of
these conditional log-probabilities (Salazar et al., "Masked Language Model Scoring", 2020). The prediction is
class-factored: a small network predicts the token's class, and corpus counts give its probability within that class.
The vocabulary is therefore open: every corpus token has an exact count, in a table never collected to the driver.

Training also uses every token. Each task trains a replica of the network on its documents, and Spark averages the
replicas' weights several times per epoch.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodrome.llm.adam import Adam, Weights, init_weights
from prodrome.llm.tables import build_lookup, most_frequent, select_texts
from prodrome.llm.words import (
    PUNCTUATION_BYTE_CLASSES,
    Words,
    to_list_array,
    iter_chunks,
    hash_bytes,
    parent_indices,
    split_words,
)
from prodrome.sources.scratch import checkpoint_with_metrics, materialize_as_parquet

# The most frequent tokens each have a context embedding; the rest share embeddings by suffix hash.
# Symbol 0 is the padding around a document.
_DEDICATED_SYMBOLS = 1023
_SUFFIX_SYMBOLS = 1024
_SUFFIX_BYTES = 3


@dataclass(frozen=True)
class MaskedModelConfig:
    """Architecture and training hyperparameters. ``reach`` is the number of context tokens on each side.

    At most ``frequent_tokens`` are broadcast, in classes of roughly equal probability mass. All other tokens belong
    to the last class, and their counts are looked up with a join.
    """

    reach: int = 2
    embedding: int = 16
    hidden: int = 32
    classes: int = 128
    frequent_tokens: int = 1 << 18
    epochs: int = 1
    averagings: int = 3
    batch_tokens: int = 2048
    rate: float = 0.02
    seed: int = 0

    def initial_weights(self) -> Weights:
        shapes = {
            "embedding": (self.embedding, 1 + _DEDICATED_SYMBOLS + _SUFFIX_SYMBOLS),
            "hidden": (2 * self.reach * self.embedding, self.hidden),
            "hidden_bias": (self.hidden, 1),
            "output": (self.hidden, self.classes),
            "output_bias": (self.classes, 1),
        }
        return init_weights(shapes, self.seed)


class _Lexicon(NamedTuple):
    """Frequent tokens sorted by descending count, with their classes and within-class log-probabilities."""

    tokens: np.ndarray
    classes: np.ndarray
    log_shares: np.ndarray
    class_counts: np.ndarray


class _TokenStream(NamedTuple):
    """A chunk's documents concatenated with padding around each one. Padding positions have target -1."""

    symbols: np.ndarray
    targets: np.ndarray
    positions: np.ndarray
    tokens: np.ndarray
    ranks: np.ndarray
    offsets: np.ndarray

    def batches(self, network: MaskedModelConfig) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each mini-batch's position slice and its symbols, including ``reach`` context symbols on each side."""
        context_radius = network.reach
        stream_end = len(self.symbols) - network.reach
        for start in range(context_radius, stream_end, network.batch_tokens):
            end = min(start + network.batch_tokens, stream_end)
            yield slice(start, end), self.symbols[
                start - context_radius : end + context_radius
            ]


@dataclass(frozen=True)
class MaskedModel:
    network: MaskedModelConfig
    weights: Weights
    lexicon: Broadcast
    counts: DataFrame

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, n_tokens, log_likelihood, perplexity`` for each input row.

        Tokens are lower-cased words and runs of ASCII punctuation. Tokens absent from the corpus get a count of one.
        Null, empty or blank text has log-likelihood 0 and null perplexity. Null ids are preserved, and
        duplicate rows are scored independently.
        """
        schema = (
            "doc_id bigint, n_tokens bigint, log_likelihood double, rare array<bigint>"
        )
        predict = partial(
            _predict, network=self.network, weights=self.weights, lexicon=self.lexicon
        )
        predictions = (
            select_texts(docs)
            .mapInArrow(predict, schema)
            .withColumn("number", F.monotonically_increasing_id())
        )
        predictions = materialize_as_parquet(predictions, "predictions")

        # Tokens with a count of one contribute log(1) = 0, so exclude them from the join.
        rare_tokens = predictions.select("number", F.explode("rare").alias("token"))
        rare_tokens = build_lookup(self.counts.where("count > 1"), "token").join(
            rare_tokens
        )
        log_counts = rare_tokens.groupBy("number").agg(
            F.sum(F.log("count")).alias("log_counts")
        )
        log_likelihood = F.col("log_likelihood") + F.coalesce("log_counts", F.lit(0.0))
        perplexity = F.exp(F.try_divide(-log_likelihood, "n_tokens")).alias(
            "perplexity"
        )
        scored = predictions.join(log_counts, "number", "left")
        return scored.select(
            "doc_id", "n_tokens", log_likelihood.alias("log_likelihood"), perplexity
        )


def fit_masked_model(
    docs: DataFrame, network: MaskedModelConfig = MaskedModelConfig()
) -> MaskedModel:
    """Count tokens and train on all documents. The weights vary slightly with how the corpus is partitioned."""
    docs = select_texts(docs)
    counts = docs.select("text").mapInArrow(_count_tokens, "token bigint, count bigint")
    counts, metrics = checkpoint_with_metrics(
        counts.groupBy("token").agg(F.sum("count").alias("count")),
        tokens=F.sum("count"),
    )
    lexicon = _build_lexicon(
        most_frequent(counts, network.frequent_tokens).toArrow(),
        metrics["tokens"] or 0,
        network.classes,
    )
    # Broadcast a plain tuple: unlike task closures, broadcasts aren't serialized with their class definitions.
    broadcast_lexicon = docs.sparkSession.sparkContext.broadcast(tuple(lexicon))

    # Initialize the output layer to predict the class priors.
    weights = network.initial_weights()
    weights["output"] *= 0
    weights["output_bias"][:, 0] = np.log(
        np.maximum(lexicon.class_counts, 1e-6) / lexicon.class_counts.sum()
    )
    num_steps = network.epochs * network.averagings
    for step in range(num_steps):
        shard = docs.where(
            F.pmod(F.xxhash64("doc_id", "text"), network.averagings)
            == step % network.averagings
        )
        learning_rate = network.rate * (1 - step / num_steps)
        train = partial(
            _train,
            network=network,
            weights=weights,
            lexicon=broadcast_lexicon,
            rate=learning_rate,
        )
        weights = _average_weights(
            shard.select("text").mapInArrow(
                train, "tokens bigint, weights array<float>"
            ),
            weights,
        )
    return MaskedModel(network, weights, broadcast_lexicon, counts)


def _average_weights(replicas: DataFrame, prev_weights: Weights) -> Weights:
    """Average the replicas' parameters, weighted by the number of tokens each was trained on."""
    weighted_mean = (
        F.sum(F.col("col").cast("double") * F.col("tokens")) / F.sum("tokens")
    ).cast("float")
    averages = (
        replicas.select("tokens", F.posexplode("weights"))
        .groupBy("pos")
        .agg(weighted_mean.alias("mean"))
        .toArrow()
    )
    if not len(averages):
        return prev_weights
    parts = np.split(
        averages.sort_by("pos")["mean"].to_numpy(),
        np.cumsum([value.size for value in prev_weights.values()]),
    )
    return {
        name: part.reshape(value.shape)
        for (name, value), part in zip(prev_weights.items(), parts)
    }


def _build_lexicon(
    frequent_tokens: pa.Table, total_tokens: int, num_classes: int
) -> _Lexicon:
    """Bin tokens by frequency, giving each class an equal share of the remaining mass. Rare tokens get the last class."""
    frequent_tokens = frequent_tokens.sort_by(
        [("count", "descending"), ("token", "ascending")]
    )
    counts = frequent_tokens["count"].to_numpy()
    cum_counts = np.cumsum(counts)
    class_ids = np.full(len(counts) + 1, num_classes - 1)
    start = 0
    for class_id in range(min(num_classes - 1, len(counts))):
        assigned_mass = cum_counts[start - 1] if start else 0
        end = min(
            np.searchsorted(
                cum_counts,
                assigned_mass
                + (cum_counts[-1] - assigned_mass) / (num_classes - 1 - class_id),
            )
            + 1,
            len(counts),
        )
        class_ids[start:end], start = class_id, end
    # Reserve a pseudocount of one for unseen tokens.
    class_counts = np.bincount(
        class_ids, np.append(counts, total_tokens - counts.sum() + 1)
    )
    within_class_log_probs = np.append(
        np.log(counts / class_counts[class_ids[:-1]]), -math.log(class_counts[-1])
    )
    return _Lexicon(
        frequent_tokens["token"].to_numpy(),
        class_ids,
        within_class_log_probs,
        class_counts,
    )


def _tokenise(chunk: pa.RecordBatch) -> tuple[Words, np.ndarray]:
    words = split_words(pc.utf8_lower(chunk["text"]), PUNCTUATION_BYTE_CLASSES)
    return words, words.hashes().view(np.int64)


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        yield pa.record_batch(
            list(np.unique(_tokenise(chunk)[1], return_counts=True)), ["token", "count"]
        )


def _iter_token_streams(
    batches: Iterable[pa.RecordBatch], lexicon: _Lexicon, context_radius: int
) -> Iterator[tuple[pa.RecordBatch, _TokenStream]]:
    """Yield each chunk with its token stream. Rare tokens have rank -1, which indexes their shared lexicon entry."""
    token_index = pd.Index(lexicon.tokens)
    for chunk in iter_chunks(batches):
        words, tokens = _tokenise(chunk)
        ranks = token_index.get_indexer(tokens)
        positions = np.arange(len(tokens)) + context_radius * (
            parent_indices(words.offsets) + 1
        )
        symbols = np.zeros(len(tokens) + context_radius * (len(chunk) + 1), np.int64)
        targets = np.full(len(symbols), -1)
        symbols[positions], targets[positions] = ranks + 1, lexicon.classes[ranks]
        fallback_idx = np.flatnonzero((ranks < 0) | (ranks >= _DEDICATED_SYMBOLS))
        end = words.end[fallback_idx]
        suffix_hashes = hash_bytes(
            words.data, np.maximum(words.start[fallback_idx], end - _SUFFIX_BYTES), end
        )
        symbols[positions[fallback_idx]] = (
            1 + _DEDICATED_SYMBOLS + suffix_hashes % _SUFFIX_SYMBOLS
        )
        yield chunk, _TokenStream(
            symbols, targets, positions, tokens, ranks, words.offsets
        )


def _train(
    batches: Iterable[pa.RecordBatch],
    network: MaskedModelConfig,
    weights: Weights,
    lexicon: Broadcast,
    rate: float,
) -> Iterator[pa.RecordBatch]:
    optimiser, num_tokens = Adam(weights), 0
    for _, stream in _iter_token_streams(
        batches, _Lexicon(*lexicon.value), network.reach
    ):
        num_tokens += len(stream.tokens)
        for batch_slice, symbols in stream.batches(network):
            optimiser.step(
                gradients(optimiser.weights, symbols, stream.targets[batch_slice]), rate
            )
    if num_tokens:
        flat_weights = np.concatenate(
            [value.ravel() for value in optimiser.weights.values()]
        )
        yield pa.record_batch(
            {
                "tokens": [num_tokens],
                "weights": to_list_array(
                    flat_weights, np.array([0, len(flat_weights)])
                ),
            }
        )


def _predict(
    batches: Iterable[pa.RecordBatch],
    network: MaskedModelConfig,
    weights: Weights,
    lexicon: Broadcast,
) -> Iterator[pa.RecordBatch]:
    """Compute each document's log-likelihood, assuming a count of one for its ``rare`` tokens."""
    local_lexicon = _Lexicon(*lexicon.value)
    for chunk, stream in _iter_token_streams(batches, local_lexicon, network.reach):
        class_log_probs = np.zeros(len(stream.symbols))
        for batch_slice, symbols in stream.batches(network):
            class_log_probs[batch_slice] = log_probabilities(
                weights, symbols, stream.targets[batch_slice]
            )
        token_log_probs = (
            class_log_probs[stream.positions] + local_lexicon.log_shares[stream.ranks]
        )
        rare_idx = np.flatnonzero(stream.ranks < 0)
        columns = {
            "doc_id": chunk["doc_id"],
            "n_tokens": np.diff(stream.offsets),
            "log_likelihood": np.bincount(
                parent_indices(stream.offsets), token_log_probs, len(chunk)
            ).astype(float),
            "rare": to_list_array(
                stream.tokens[rare_idx], np.searchsorted(rare_idx, stream.offsets)
            ),
        }
        yield pa.record_batch(columns)


def _context_slices(num_symbols: int, num_positions: int) -> list[slice]:
    """Return a slice into the symbols for each context window offset, excluding the masked centre."""
    context_radius = (num_symbols - num_positions) // 2
    return [
        slice(shift, shift + num_positions)
        for shift in range(2 * context_radius + 1)
        if shift != context_radius
    ]


def _forward(
    weights: Weights, symbols: np.ndarray, num_positions: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return context embeddings, hidden activations and max-shifted logits, each with one column per position."""
    embedded = weights["embedding"].take(symbols, axis=1)
    context = np.concatenate(
        [
            embedded[:, context_slice]
            for context_slice in _context_slices(len(symbols), num_positions)
        ]
    )
    hidden = weights["hidden"].T @ context
    hidden += weights["hidden_bias"]
    np.tanh(hidden, out=hidden)
    logits = weights["output"].T @ hidden
    logits += weights["output_bias"]
    logits -= logits.max(axis=0)
    return context, hidden, logits


def log_probabilities(
    weights: Weights, symbols: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the log-probability of each target class given its context, with its own symbol masked."""
    logits = _forward(weights, symbols, len(targets))[2]
    target_logits = logits[targets, np.arange(len(targets))]
    return target_logits - np.log(np.exp(logits, out=logits).sum(axis=0))


def gradients(weights: Weights, symbols: np.ndarray, targets: np.ndarray) -> Weights:
    """Compute gradients of the negative ``log_probabilities`` averaged over positions. Targets of -1 contribute zero."""
    context, hidden, logits = _forward(weights, symbols, len(targets))
    loss_weights = (targets >= 0).astype(logits.dtype) / len(targets)
    grad_logits = np.exp(logits, out=logits)
    grad_logits *= loss_weights / grad_logits.sum(axis=0)
    grad_logits[targets, np.arange(len(targets))] -= loss_weights
    grad_hidden = weights["output"] @ grad_logits
    grad_hidden *= 1 - hidden * hidden
    context_slices = _context_slices(len(symbols), len(targets))
    grad_embedded = np.zeros((len(weights["embedding"]), len(symbols)), logits.dtype)
    for context_slice, grad_context in zip(
        context_slices, np.split(weights["hidden"] @ grad_hidden, len(context_slices))
    ):
        grad_embedded[:, context_slice] += grad_context
    vocab_size = weights["embedding"].shape[1]
    return {
        "embedding": np.array(
            [np.bincount(symbols, row, vocab_size) for row in grad_embedded],
            logits.dtype,
        ),
        "hidden": context @ grad_hidden.T,
        "hidden_bias": grad_hidden.sum(axis=1, keepdims=True),
        "output": hidden @ grad_logits.T,
        "output_bias": grad_logits.sum(axis=1, keepdims=True),
    }
