"""Score document quality by attention-based multiple-instance learning.

A document is a bag of passages, and only documents have labels. Every passage is encoded, a gated attention layer
learns a weight for each passage, and the attention-weighted representation is scored (Ilse, Tomczak and Welling,
"Attention-based Deep Multiple Instance Learning", 2018). The model is fitted on a bounded sample of the labelled
documents. Scoring takes a single pass with no shuffle and uses only the text.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodrome.llm.adam import Adam, Weights, init_weights
from prodrome.llm.tables import text_or_empty, select_texts
from prodrome.llm.words import (
    to_list_array,
    iter_chunks,
    hash_ngrams,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    split_words,
)
from prodrome.sources.scratch import pin

THRESHOLD = 0.3
PASSAGE_WORDS = 64

_BYTE_BINS = 100
_LENGTH_BINS = 16
_WORD_BINS = 64
_REPEATED_NGRAMS = (1, 2, 4)
NUM_FEATURES = _BYTE_BINS + _LENGTH_BINS + _WORD_BINS + len(_REPEATED_NGRAMS) + 1

# One bin per printable ASCII character, plus bins for line feeds, other controls, and UTF-8 continuation and lead bytes.
_BYTE_TO_BIN = np.repeat(
    [96, 95, 96, *range(95), 96, 97, 98, 99], [10, 1, 21, *[1] * 95, 1, 64, 32, 32]
).astype(np.uint8)
_MIN_SCALE = 25


@dataclass(frozen=True)
class Training:
    """Training hyperparameters. ``max_documents`` and ``max_passages`` limit the sample collected to the driver."""

    max_documents: int = 8000
    max_passages: int = 80_000
    hidden: int = 32
    attention: int = 16
    steps: int = 600
    batch_documents: int = 128
    rate: float = 0.005
    decay: float = 2.0
    seed: int = 0


class _ForwardPass(NamedTuple):
    """Activations from one forward pass. ``pooled`` and ``score`` are per document; the rest are per passage."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    score: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    weights: Weights
    mean: np.ndarray
    scale: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, a ``score`` from 0 to 1, and per-passage ``attention`` weights for each input row.

        Null, empty or blank text has no passages and scores 0. Null ids are preserved, and duplicate rows get the
        same result.
        """

        def score_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in iter_chunks(batches):
                yield pa.record_batch(
                    [chunk["doc_id"], *self._judge(chunk["text"])],
                    ["doc_id", "score", "attention"],
                )

        return select_texts(docs).mapInArrow(
            score_batches, "doc_id bigint, score double, attention array<float>"
        )

    def keep_good(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Filter to documents whose ``score`` is at least ``threshold``, preserving all columns."""

        @F.arrow_udf("double")
        def score(text: pa.Array) -> pa.Array:
            chunks = iter_chunks([pa.record_batch({"text": text})])
            return pa.concat_arrays([self._judge(chunk["text"])[0] for chunk in chunks])

        return docs.where(score(text_or_empty()) >= threshold)

    def _judge(self, text: pa.Array) -> tuple[pa.Array, pa.ListArray]:
        features, offsets = extract_passage_features(text)
        result = forward(
            self.weights, (features - self.mean) / self.scale, np.unique(offsets)
        )
        scores = np.zeros(len(text))
        # Round because the floating-point error of a matrix product depends on the batch shape.
        scores[np.diff(offsets) > 0] = result.score.round(9)
        return pa.array(scores), to_list_array(
            result.attention.astype(np.float32), offsets
        )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, config: Training = Training()
) -> QualityModel:
    """Fit a quality model to ``labels(doc_id, quality)``, where 1 is good and 0 is bad.

    Sampling uses a hash of the id, so it doesn't depend on row order. Other label values, null ids and texts without
    words are excluded from training. For duplicate ids, the labels are averaged and one of the texts is used.
    If the training sample is empty, every text with words scores 0.5.
    """
    return _fit(*_sample_training_data(docs, labels, config), config)


def _fit(
    features: np.ndarray, offsets: np.ndarray, targets: np.ndarray, config: Training
) -> QualityModel:
    weights = initial_weights(config)
    if not len(targets):
        return QualityModel(
            weights | {"output": np.zeros(config.hidden)},
            np.zeros(NUM_FEATURES),
            np.ones(NUM_FEATURES),
        )

    mean = features.mean(axis=0)
    scale = np.maximum([column.std() for column in features.T], _MIN_SCALE)
    optimiser = Adam(weights, config.decay)
    rng = np.random.default_rng(config.seed)
    bag_sizes = np.diff(offsets)
    for step in range(config.steps):
        bag_idx = rng.integers(len(targets), size=config.batch_documents)
        passages = (
            features[concat_ranges(offsets[bag_idx], bag_sizes[bag_idx])] - mean
        ) / scale
        grads = gradients(
            optimiser.weights,
            passages,
            sizes_to_offsets(bag_sizes[bag_idx]),
            targets[bag_idx],
        )
        optimiser.step(grads, config.rate * (1 - step / config.steps))
    return QualityModel(optimiser.weights, mean, scale)


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, config: Training
) -> tuple[np.ndarray, ...]:
    """Sample whole documents within the document and passage limits, returning passage features, offsets and labels."""

    def featurize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            features, offsets = extract_passage_features(chunk["text"])
            packed = pa.array(
                [bag.tobytes() for bag in np.split(features, offsets[1:-1])]
            )
            yield pa.record_batch(
                [chunk["doc_id"], chunk["label"], packed],
                ["doc_id", "label", "features"],
            )

    docs = select_texts(docs)
    sample_order = [F.xxhash64("doc_id", F.lit(config.seed)), "doc_id"]
    labels = labels.select(
        F.col("doc_id").cast("bigint"), F.col("quality").cast("double")
    ).where("quality IN (0, 1)")
    labels = labels.groupBy("doc_id").agg(F.avg("quality").alias("label"))
    sampled_labels = (
        labels.join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(sample_order)
        .limit(config.max_documents)
    )
    sample = (
        docs.join(F.broadcast(pin(sampled_labels)), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )
    bags = pin(
        sample.mapInArrow(
            featurize_batches, "doc_id bigint, label double, features binary"
        )
    )

    remaining_bytes = config.max_passages * NUM_FEATURES
    skipped_ids = []
    for doc_id, num_bytes in (
        bags.select("doc_id", F.length("features"))
        .orderBy(sample_order)
        .take(config.max_documents)
    ):
        if 0 < num_bytes <= remaining_bytes:
            remaining_bytes -= num_bytes
        else:
            skipped_ids.append(doc_id)
    rows = sorted(bags.where(~F.col("doc_id").isin(skipped_ids)).collect())
    features = np.frombuffer(b"".join(bag.features for bag in rows), np.uint8).reshape(
        -1, NUM_FEATURES
    )
    return (
        features,
        sizes_to_offsets([len(bag.features) // NUM_FEATURES for bag in rows]),
        np.array([bag.label for bag in rows]),
    )


def extract_passage_features(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one feature row per passage and the offsets of each text's passages.

    Each text is split evenly into passages of at most ``PASSAGE_WORDS`` words. Features are square-rooted ratios quantized
    to uint8: histograms of bytes, word lengths and word hashes, duplicate n-gram fractions, and relative passage length.
    """
    words = split_words(text)
    word_counts = np.diff(words.offsets)
    word_hashes = words.hashes()
    passage_counts = -(-word_counts // PASSAGE_WORDS)
    offsets = sizes_to_offsets(passage_counts)
    doc_idx = parent_indices(offsets)
    passage_idx = concat_ranges(np.zeros_like(passage_counts), passage_counts)
    num_passages = offsets[-1]
    start, end = (
        words.offsets[doc_idx]
        + word_counts[doc_idx] * (passage_idx + n) // passage_counts[doc_idx]
        for n in (0, 1)
    )

    def compute_histograms(
        sizes: np.ndarray, bin_idx: np.ndarray, num_bins: int
    ) -> np.ndarray:
        flat_idx = np.repeat(np.arange(num_passages) * num_bins, sizes) + bin_idx
        return (
            np.bincount(flat_idx, minlength=num_passages * num_bins).reshape(
                num_passages, num_bins
            )
            / sizes[:, None]
        )

    def duplicate_ngram_fraction(n: int) -> np.ndarray:
        ngrams, ngram_offsets = hash_ngrams(word_hashes, start, end, n)
        keys = np.sort(parent_indices(ngram_offsets) << 32 | ngrams.astype(np.uint32))
        return np.bincount(
            keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=num_passages
        ) / np.diff(ngram_offsets)

    byte_counts = words.end[end - 1] - words.start[start]
    columns = [
        compute_histograms(
            byte_counts,
            _BYTE_TO_BIN[words.data[concat_ranges(words.start[start], byte_counts)]],
            _BYTE_BINS,
        ),
        compute_histograms(
            end - start,
            np.minimum(words.end - words.start, _LENGTH_BINS) - 1,
            _LENGTH_BINS,
        ),
        compute_histograms(
            end - start, (word_hashes % _WORD_BINS).astype(np.int64), _WORD_BINS
        ),
        *map(duplicate_ngram_fraction, _REPEATED_NGRAMS),
        (end - start) / PASSAGE_WORDS,
    ]
    return (255 * np.sqrt(np.column_stack(columns), dtype=np.float32)).astype(
        np.uint8
    ), offsets


def initial_weights(config: Training) -> Weights:
    shapes = {
        "encoder": (NUM_FEATURES, config.hidden),
        "encoder_bias": (config.hidden,),
        "content": (config.hidden, config.attention),
        "gate": (config.hidden, config.attention),
        "attention": (config.attention,),
        "output": (config.hidden,),
        "output_bias": (1,),
    }
    return init_weights(shapes, config.seed)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def forward(
    weights: Weights, passages: np.ndarray, offsets: np.ndarray
) -> _ForwardPass:
    """Run the forward pass on bags of passages. Every bag must be non-empty."""
    bag_idx = parent_indices(offsets)
    starts = offsets[:-1]
    encoded = np.maximum(passages @ weights["encoder"] + weights["encoder_bias"], 0)
    content = np.tanh(encoded @ weights["content"])
    gate = _sigmoid(encoded @ weights["gate"])
    logits = (content * gate) @ weights["attention"]
    attention = np.exp(logits - np.maximum.reduceat(logits, starts)[bag_idx])
    attention /= np.add.reduceat(attention, starts)[bag_idx]
    pooled = np.add.reduceat(attention[:, None] * encoded, starts)
    score = _sigmoid(pooled @ weights["output"] + weights["output_bias"])
    return _ForwardPass(encoded, content, gate, attention, pooled, score)


def gradients(
    weights: Weights, passages: np.ndarray, offsets: np.ndarray, targets: np.ndarray
) -> Weights:
    """Compute gradients of the mean cross-entropy between the bags' scores and their targets."""
    encoded, content, gate, attention, pooled, score = forward(
        weights, passages, offsets
    )
    bag_idx = parent_indices(offsets)
    error = (score - targets) / len(targets)
    weighted_error = attention * error[bag_idx]
    grad_logits = weighted_error * ((encoded - pooled[bag_idx]) @ weights["output"])
    grad_gated = np.outer(grad_logits, weights["attention"])
    grad_content = grad_gated * gate * (1 - content**2)
    grad_gate = grad_gated * content * gate * (1 - gate)
    grad_encoded = (
        np.outer(weighted_error, weights["output"])
        + grad_content @ weights["content"].T
        + grad_gate @ weights["gate"].T
    )
    grad_encoded *= encoded > 0
    return {
        "encoder": passages.T @ grad_encoded,
        "encoder_bias": grad_encoded.sum(axis=0),
        "content": encoded.T @ grad_content,
        "gate": encoded.T @ grad_gate,
        "attention": grad_logits @ (content * gate),
        "output": error @ pooled,
        "output_bias": error.sum(keepdims=True),
    }
