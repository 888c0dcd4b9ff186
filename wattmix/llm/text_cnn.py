"""A small convolutional text classifier in NumPy.

A word vector is the sum of hashed embeddings of the word and its prefixes, so inflected forms
share parameters. Convolution filters of several widths are applied to the vectors, followed by
global max pooling and a logistic output layer.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from wattmix.llm.batches import DictionaryEncodedWords, hash_strings
from wattmix.session import register_pickle_by_value

register_pickle_by_value(__name__)

NUM_HASH_BUCKETS = 2**20
EMBEDDING_DIM = 8
KERNEL_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
STEM_LENGTHS = (3, 5)
EMBEDDINGS_PER_WORD = 1 + len(STEM_LENGTHS)

_MAX_KERNEL_WIDTH = max(KERNEL_WIDTHS)
_WINDOW_BATCH_SIZE = 2**14
# Small samples train for extra epochs to reach the target step count, capped at _MAX_EPOCHS.
_WANTED_STEPS, _MAX_EPOCHS = 8000, 40
_RATE, _EMBEDDING_RATE = 0.05, 0.05
# All filters share one weight matrix. The mask selects the entries within each kernel's width.
_FILTER_WIDTHS = np.repeat(KERNEL_WIDTHS, FILTERS_PER_WIDTH)
_KERNEL_MASK = (
    np.arange(_MAX_KERNEL_WIDTH * EMBEDDING_DIM)
    < _FILTER_WIDTHS[:, None] * EMBEDDING_DIM
)


def hash_words(texts: pa.Array) -> tuple[DictionaryEncodedWords, np.ndarray]:
    """Return the dictionary-encoded words and each distinct word's embedding indices.

    Words are lowercased before hashing.
    """
    words = DictionaryEncodedWords.of(pc.split_pattern_regex(texts, r"[^\pL\pM\pN]+"))
    lowercased = pc.utf8_lower(words.vocabulary)
    hashes = [hash_strings(lowercased)]
    for length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(lowercased, 0, length).dictionary_encode()
        hashes.append(
            hash_strings(stems.dictionary)[stems.indices.to_numpy()] + np.uint64(length)
        )
    return words, (np.column_stack(hashes) % np.uint64(NUM_HASH_BUCKETS)).astype(
        np.int32
    )


def _sigmoid(logit: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logit.astype(float))


@dataclass(frozen=True)
class TextCNN:
    """Model weights. ``head`` holds one weight per filter, followed by the intercept."""

    embeddings: np.ndarray
    filters: np.ndarray
    biases: np.ndarray
    head: np.ndarray

    def _vectors(self, indices: np.ndarray) -> np.ndarray:
        """Return the word vectors, with a zero padding vector appended at index -1."""
        vectors = sum(self.embeddings.take(column, axis=0) for column in indices.T)
        return np.concatenate([vectors, np.zeros((1, EMBEDDING_DIM), np.float32)])

    def _pool(
        self, vectors: np.ndarray, codes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's max-pooled activation for one text, and its argmax window."""
        padding = np.full(_MAX_KERNEL_WIDTH, -1)
        windows = sliding_window_view(
            np.concatenate([padding, codes, padding]), _MAX_KERNEL_WIDTH
        )
        running_max = np.full(len(self.filters), -np.inf, np.float32)
        positions = np.zeros(len(self.filters), np.int64)
        for start in range(0, len(windows), _WINDOW_BATCH_SIZE):
            inputs = vectors.take(windows[start : start + _WINDOW_BATCH_SIZE], axis=0)
            responses = self.filters @ inputs.reshape(len(inputs), -1).T
            batch_argmax = responses.argmax(axis=1)
            batch_max = responses[np.arange(len(batch_argmax)), batch_argmax]
            positions = np.where(
                batch_max > running_max, start + batch_argmax, positions
            )
            running_max = np.maximum(running_max, batch_max)
        return np.maximum(running_max + self.biases, 0), windows[positions]

    def _predict(self, activations: np.ndarray) -> np.ndarray:
        return _sigmoid(activations @ self.head[:-1] + self.head[-1])

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        words, indices = hash_words(texts)
        vectors = self._vectors(indices)
        spans = zip(words.offsets, words.offsets[1:])
        pooled = (
            self._pool(vectors, words.codes[start:end])[0] for start, end in spans
        )
        return np.fromiter(map(self._predict, pooled), float, len(texts))

    def gradients(
        self, indices: np.ndarray, label: float
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the embedding indices to update and each field's log-loss gradient for a text."""
        vectors = self._vectors(indices)
        activations, windows = self._pool(vectors, np.arange(len(indices)))
        error = self._predict(activations) - label
        bias_grad = error * self.head[:-1] * (activations > 0)
        word_grad = (bias_grad[:, None] * self.filters).reshape(
            *windows.shape, EMBEDDING_DIM
        )
        non_padding = windows >= 0
        return indices[windows[non_padding]].ravel(), [
            np.repeat(word_grad[non_padding], indices.shape[1], axis=0),
            bias_grad[:, None]
            * vectors[windows].reshape(self.filters.shape)
            * _KERNEL_MASK,
            bias_grad,
            error * np.append(activations, 1),
        ]


def _fit_noisy_or(texts: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Fit a noisy-OR model and return the probability that each hash bucket alone yields label 1.

    Max pooling only propagates gradients to the windows it selects, and with random initialization
    it would rarely select the few informative words in a long text. This provides a warm start.
    """
    doc_buckets = [np.unique(indices) for indices in texts]
    doc_freq = np.bincount(np.concatenate(doc_buckets), minlength=NUM_HASH_BUCKETS)
    positives = [indices for indices, label in zip(doc_buckets, labels) if label]
    doc_idx = np.repeat(
        np.arange(len(positives)), [len(indices) for indices in positives]
    )
    buckets, bucket_idx = np.unique(np.concatenate(positives), return_inverse=True)
    bucket_probs = np.full(len(buckets), 0.01)
    for _ in range(60):
        doc_probs = -np.expm1(np.bincount(doc_idx, np.log1p(-bucket_probs)[bucket_idx]))
        inverse_prob_sums = np.bincount(bucket_idx, (1 / (doc_probs + 0.01))[doc_idx])
        bucket_probs *= inverse_prob_sums / (1.1 * doc_freq[buckets] + 2)
    return np.bincount(buckets, bucket_probs, NUM_HASH_BUCKETS)


def train(
    texts: list[np.ndarray], labels: np.ndarray, epochs: int, seed: int
) -> TextCNN:
    """Train with stochastic gradient descent on texts given as per-word embedding indices.

    With only one class, the model always predicts that class. With no examples, it predicts 0.
    """
    rng = np.random.default_rng(seed)
    num_filters = len(_KERNEL_MASK)
    shapes = [
        (NUM_HASH_BUCKETS, EMBEDDING_DIM),
        _KERNEL_MASK.shape,
        num_filters,
        num_filters + 1,
    ]
    model = TextCNN(*(np.zeros(shape, np.float32) for shape in shapes))
    if len(np.unique(labels)) < 2:
        model.head[-1] = 20 if labels.any() else -20
        return model

    used_buckets = np.flatnonzero(np.bincount(np.concatenate(texts).ravel()))
    model.embeddings[used_buckets] = rng.normal(
        0, 0.01, (len(used_buckets), EMBEDDING_DIM)
    )
    model.embeddings[:, 0] = np.sqrt(_fit_noisy_or(texts, labels))
    model.filters[:] = rng.normal(0, 0.5, _KERNEL_MASK.shape) * _KERNEL_MASK
    model.head[:-1] = 0.1

    dense_params = [model.filters, model.biases, model.head]
    adagrad_sums = [np.full(weights.shape, 0.1) for weights in dense_params]
    for _ in range(max(epochs, min(_WANTED_STEPS // len(texts), _MAX_EPOCHS))):
        for i in rng.permutation(len(texts)):
            indices, (embedding_grad, *dense_grads) = model.gradients(
                texts[i], labels[i]
            )
            np.subtract.at(
                model.embeddings,
                indices,
                (_EMBEDDING_RATE * embedding_grad).astype(np.float32),
            )
            for weights, adagrad_sum, gradient in zip(
                dense_params, adagrad_sums, dense_grads
            ):
                adagrad_sum += gradient**2
                weights -= _RATE * gradient / np.sqrt(adagrad_sum)
    return model
