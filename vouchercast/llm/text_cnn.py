"""A small convolutional text classifier in NumPy (based on Kim, 2014).

Each word vector is the sum of two hashed embeddings, one for the word and one for its stem. The model applies
convolutional filters of several widths, followed by global max pooling and a logistic output layer.
A single offending phrase therefore has the same effect in a long text as in a short one.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from io import BytesIO

import numpy as np
from xxhash import xxh32_intdigest

from vouchercast.llm.batches import (
    NON_ALPHANUMERIC,
    SLICE_BYTES,
    TokenizedTexts,
    chunk_by_weight,
)

FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
EMBEDDING_DIM = 8
STEM_LENGTH = 4
# Slope for negative inputs, which preserves the ordering of weak activations.
LEAKY_RELU_SLOPE = 0.1

BATCH_SIZE = 32
EPOCHS = 2
MIN_STEPS = 300
LEARNING_RATE = 0.02
EMBEDDING_LEARNING_RATE = 0.02

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_WINDOWS_PER_STEP = 2**15


def hash_words(texts: Sequence[bytes]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the 32-bit word and stem hash buckets of the vocabulary, and each text as vocabulary indices."""
    tokenized = TokenizedTexts.split(texts, NON_ALPHANUMERIC)
    vocabulary = [
        word.decode(errors="replace").lower()
        for word in tokenized.vocabulary.to_pylist()
    ]
    word_hashes = [xxh32_intdigest(word.encode(), 0) for word in vocabulary]
    stem_hashes = [
        xxh32_intdigest(word[:STEM_LENGTH].encode(), 1) for word in vocabulary
    ]
    return (
        np.array([word_hashes, stem_hashes], np.uint32).T,
        np.split(tokenized.ids, tokenized.offsets[1:])[:-1],
    )


@dataclass(frozen=True)
class TextCnn:
    """Model weights. ``embeddings`` has one row for each of the ``buckets`` from training, plus a final zero row.

    Every filter is zero-padded to the maximum filter width.
    """

    buckets: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def from_bytes(cls, data: bytes) -> TextCnn:
        """Deserialize a model from the output of ``to_bytes``."""
        return cls(**np.load(BytesIO(data)))

    def to_bytes(self) -> bytes:
        """Serialize the weights as a compressed NumPy archive."""
        np.savez_compressed(archive := BytesIO(), **vars(self))
        return archive.getvalue()

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability of label 1 for each text, without truncating it."""
        buckets, sequences = hash_words(texts)
        embedding_ids = self.rows_of(buckets)
        return np.array(
            [
                self.forward(self.best_windows(embedding_ids[sequence]))[-1]
                for sequence in sequences
            ],
            np.float64,
        )

    def rows_of(self, buckets: np.ndarray) -> np.ndarray:
        """Map hash buckets to row indices in ``embeddings``. Unknown buckets map to the zero row."""
        indices = np.searchsorted(self.buckets, buckets)
        return np.where(
            np.append(self.buckets, 0)[indices] == buckets, indices, len(self.buckets)
        ).astype(np.int32)

    def best_windows(self, embedding_ids: np.ndarray) -> np.ndarray:
        """Max-pool over one text, returning the embedding row indices of each filter's highest-scoring window."""
        padded = np.concatenate(
            [
                embedding_ids,
                np.full((_MAX_FILTER_WIDTH, 2), len(self.buckets), embedding_ids.dtype),
            ]
        )
        kernel = self.filters.reshape(len(self.filters), -1)
        running_max = np.full(len(kernel), -np.inf)
        best_starts = np.zeros(len(kernel), np.int64)
        for chunk_start in range(0, len(embedding_ids) + 1, _WINDOWS_PER_STEP):
            word_ids, stem_ids = padded[
                chunk_start : chunk_start + _WINDOWS_PER_STEP + _MAX_FILTER_WIDTH - 1
            ].T
            vectors = self.embeddings.take(word_ids, axis=0) + self.embeddings.take(
                stem_ids, axis=0
            )
            window_count = len(vectors) - _MAX_FILTER_WIDTH + 1
            feature_maps = (
                kernel
                @ np.hstack(
                    [
                        vectors[offset : offset + window_count]
                        for offset in range(_MAX_FILTER_WIDTH)
                    ]
                ).T
            )
            chunk_max = feature_maps.max(axis=1)
            best_starts = np.where(
                chunk_max > running_max,
                chunk_start + feature_maps.argmax(axis=1),
                best_starts,
            )
            running_max = np.maximum(running_max, chunk_max)
        return padded[best_starts[:, None] + np.arange(_MAX_FILTER_WIDTH)]

    def forward(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word vectors, pooled activations and probability for the best windows of a text or batch."""
        vectors = self.embeddings[windows].sum(axis=-2)
        preactivations = (vectors * self.filters).sum(
            axis=(-2, -1)
        ) + self.filter_biases
        pooled = np.maximum(preactivations, LEAKY_RELU_SLOPE * preactivations)
        logits = (pooled @ self.weights + self.bias).astype(np.float64)
        return vectors, pooled, np.exp(-np.logaddexp(0, -logits))


def train_cnn(texts: Sequence[bytes], labels: Sequence[int], seed: int) -> TextCnn:
    """Train all weights by backpropagation with logistic loss. If a class is missing, the model predicts a constant."""
    labels = np.array(labels, np.float32)
    rng = np.random.default_rng(seed)
    examples = []
    for chunk in chunk_by_weight([len(text) + 1 for text in texts], SLICE_BYTES):
        buckets, sequences = hash_words(texts[chunk])
        examples += [buckets[sequence] for sequence in sequences]
    network = _initialize_network(examples, labels, rng)
    if not 0 < labels.sum() < len(labels):
        return network
    examples = [network.rows_of(buckets) for buckets in examples]
    optimizer = _Adam(
        [network.filters, network.filter_biases, network.weights, network.bias]
    )
    num_steps = max(MIN_STEPS, EPOCHS * len(examples) // BATCH_SIZE)
    for step in range(num_steps):
        batch_indices = rng.integers(len(examples), size=BATCH_SIZE)
        windows = np.stack([network.best_windows(examples[i]) for i in batch_indices])
        grad_vectors, dense_grads = compute_gradients(
            network, windows, labels[batch_indices]
        )
        # Use plain SGD for embeddings: updates scale with word frequency, so rare words stay near 0.
        np.subtract.at(
            network.embeddings,
            windows,
            EMBEDDING_LEARNING_RATE * grad_vectors[..., None, :],
        )
        network.embeddings[-1] = 0
        optimizer.step(dense_grads, LEARNING_RATE * (1 - step / num_steps))
    return network


def compute_gradients(
    network: TextCnn, windows: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return gradients of the summed batch loss for the word vectors and for [filters, filter biases, weights, bias]."""
    vectors, pooled, scores = network.forward(windows)
    grad_logits = (scores - labels).astype(pooled.dtype)
    grad_preactivations = (
        grad_logits[:, None]
        * network.weights
        * np.where(pooled > 0, 1, LEAKY_RELU_SLOPE)
    )
    grad_filters = (
        np.einsum("bf,bfwd->fwd", grad_preactivations, vectors) * _build_filter_masks()
    )
    grad_vectors = grad_preactivations[:, :, None, None] * network.filters
    return grad_vectors, [
        grad_filters,
        grad_preactivations.sum(axis=0),
        grad_logits @ pooled,
        grad_logits.sum(),
    ]


def _build_filter_masks() -> np.ndarray:
    """Return a mask of the positions that each filter covers in the widest window."""
    return (
        np.arange(_MAX_FILTER_WIDTH)
        < np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)[:, None]
    )[:, :, None]


def _initialize_network(
    examples: Sequence[np.ndarray], labels: np.ndarray, rng: np.random.Generator
) -> TextCnn:
    """Initialize the first embedding dimension from word counts, and give every filter positive weights on it.

    With purely random initialization, max pooling overfits by memorizing each example's rare words.
    """
    buckets, log_ratios = _compute_log_likelihood_ratios(examples, labels)
    embeddings = np.zeros((len(buckets) + 1, EMBEDDING_DIM), np.float32)
    embeddings[:-1, 0] = log_ratios
    masks = _build_filter_masks()
    filters = (
        rng.normal(0, 0.3, (len(masks), _MAX_FILTER_WIDTH, EMBEDDING_DIM)) * masks
    ).astype(np.float32)
    filters[:, :, 0] = np.abs(filters[:, :, 0])
    # With no training examples, the smoothed prior favours label 0.
    bias = np.array(
        math.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 1)), np.float32
    )
    return TextCnn(
        buckets, embeddings, filters, *np.zeros((2, len(filters)), np.float32), bias
    )


def _compute_log_likelihood_ratios(
    examples: Sequence[np.ndarray], labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets found in at least two examples and their log-likelihood ratios for label 1, clipped at 0.

    To correct for multiple comparisons, each ratio is shrunk towards 0 unless its test statistic exceeds the
    maximum expected by chance across all buckets.
    """
    bucket_sets = [np.empty(0, np.uint32), *map(np.unique, examples)]
    buckets, counts = np.unique(np.concatenate(bucket_sets), return_counts=True)
    buckets = buckets[counts > 1]
    counts = counts[counts > 1]
    positive_buckets = np.sort(
        np.concatenate(
            [bucket_sets[0], *(bucket_sets[i + 1] for i in np.flatnonzero(labels))]
        )
    )
    positive_counts = np.searchsorted(
        positive_buckets, buckets, "right"
    ) - np.searchsorted(positive_buckets, buckets)
    prior = (labels.sum() + 0.5) / (len(labels) + 1)
    positive_rate = (positive_counts + prior) / (counts + 1)
    llr_statistic = positive_counts * np.log(positive_rate / prior) + (
        counts - positive_counts
    ) * np.log((1 - positive_rate) / (1 - prior))
    shrinkage_factor = 1 / (1 + np.exp(math.log(len(buckets) + 1) - llr_statistic))
    return buckets, shrinkage_factor * np.maximum(
        np.log(positive_rate / (1 - positive_rate) * (1 - prior) / prior), 0
    )


class _Adam:
    """Adam optimizer (Kingma and Ba, 2015) with the paper's default decay rates. Updates parameters in place."""

    def __init__(self, parameters: Sequence[np.ndarray]) -> None:
        self.parameters = parameters
        self.means = [np.zeros_like(parameter) for parameter in parameters]
        self.squares = [np.zeros_like(parameter) for parameter in parameters]
        self.steps = 0

    def step(self, gradients: Sequence[np.ndarray], rate: float) -> None:
        self.steps += 1
        rate *= math.sqrt(1 - 0.999**self.steps) / (1 - 0.9**self.steps)
        for parameter, first_moment, second_moment, gradient in zip(
            self.parameters, self.means, self.squares, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            parameter -= rate * first_moment / (np.sqrt(second_moment) + 1e-8)
