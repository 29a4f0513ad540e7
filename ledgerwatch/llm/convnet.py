"""A small byte-level convolutional network, trained with Adam.

Each text is split into overlapping chunks. Each chunk passes through a byte embedding, a convolution,
max pooling and a hidden layer to produce a logit. The text's probability is the sigmoid of the
length-weighted mean of its chunk logits.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from ledgerwatch.llm.arrays import Ragged, sigmoid

FILTER_BYTES = 4
FILTERS = 32
EMBEDDING_SIZE = 8
HIDDEN_UNITS = 32

# Adjacent chunks overlap so that every window of FILTER_BYTES bytes is fully contained in a chunk.
CHUNK_STRIDE = 96
CHUNK_BYTES = CHUNK_STRIDE + FILTER_BYTES - 1

# This byte never occurs in UTF-8.
_PADDING = 0xFF
_CHUNKS_PER_BATCH = 32
_TEXTS_PER_STEP = 32
_CHUNKS_PER_TEXT = 8
_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 0.05
_GRID = 256


class Network(NamedTuple):
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Predict the probability of label 1 for each full text. Empty texts score 0."""
        chunks = chunk_texts(texts)
        conv_max = np.empty((len(chunks.values), FILTERS))
        for start in range(0, len(conv_max), _CHUNKS_PER_BATCH):
            batch = slice(start, start + _CHUNKS_PER_BATCH)
            conv_max[batch] = self.responses(_windows(chunks.values[batch])).max(axis=0)
        weights = _lengths(chunks.values)
        weight_sums = chunks.holding(weights).reduce()
        logits = chunks.holding(
            weights * self.layers(conv_max)[-1]
        ).reduce() / np.maximum(weight_sums, 1)
        return np.where(weight_sums > 0, sigmoid(logits), 0.0)

    def responses(self, windows: np.ndarray) -> np.ndarray:
        """Compute the convolution output, with shape ``(positions, chunks, filters)``."""
        embedded = self.embedding.take(windows, axis=0).reshape(-1, len(self.filters))
        return (embedded @ self.filters).reshape(*windows.shape[:2], FILTERS)

    def layers(self, conv_max: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute each chunk's pooled features, hidden activations and logit from the max-pooled convolution."""
        pooled = np.maximum(conv_max + self.filter_bias, 0)
        hidden = np.maximum(pooled @ self.hidden + self.hidden_bias, 0)
        return pooled, hidden, hidden @ self.output + self.output_bias


def chunk_texts(texts: Sequence[bytes]) -> Ragged:
    """Split each text into overlapping chunks.

    The last chunk is aligned to the end of the text, so only texts shorter than one chunk are padded.
    """
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    max_offsets = np.maximum(sizes - CHUNK_BYTES, 0)
    chunk_ids = Ragged.ranges(
        0, np.where(sizes > 0, -(-max_offsets // CHUNK_STRIDE) + 1, 0)
    )
    text_starts = np.cumsum(max_offsets + CHUNK_BYTES) - (max_offsets + CHUNK_BYTES)
    starts = chunk_ids.spread(text_starts) + np.minimum(
        chunk_ids.values * CHUNK_STRIDE, chunk_ids.spread(max_offsets)
    )
    data = b"".join(
        text.ljust(CHUNK_BYTES, bytes([_PADDING])) for text in [*texts, b""]
    )
    return chunk_ids.holding(
        sliding_window_view(np.frombuffer(data, np.uint8), CHUNK_BYTES)[starts]
    )


def constant_network(label: int) -> Network:
    """Build a network that predicts ``label`` for every non-empty text."""
    zero_network = Network(*map(np.zeros_like, _init_network(np.random.default_rng(0))))
    return zero_network._replace(output_bias=np.float32([100 if label else -100]))


def train(chunks: Ragged, labels: np.ndarray, steps: int, seed: int = 0) -> Network:
    """Train a network on class-balanced mini-batches. ``chunks`` must have one non-empty row per text."""
    rng = np.random.default_rng(seed)
    network = _init_network(rng)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    for step in range(1, steps + 1):
        text_ids = np.concatenate(
            [rng.choice(indices, _TEXTS_PER_STEP // 2) for indices in class_indices]
        )
        chunk_ids = rng.integers(
            chunks.sizes[text_ids, None], size=(len(text_ids), _CHUNKS_PER_TEXT)
        )
        gradients = loss_gradients(
            network,
            chunks.values[chunks.offsets[text_ids, None] + chunk_ids],
            labels[text_ids],
        )
        learning_rate = _LEARNING_RATE * min(step / 20, 1 - (step - 1) / steps)
        for weights, gradient, first_moment, second_moment in zip(
            network, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-6)
            )
            weights -= learning_rate * (update + _WEIGHT_DECAY * weights)
    # Quantize the weights so that float32 sums are exact and scores do not depend on how texts are batched.
    embedding, filters = (np.round(weights * _GRID) / _GRID for weights in network[:2])
    return network._replace(embedding=embedding, filters=filters)


def loss_gradients(network: Network, chunks: np.ndarray, labels: np.ndarray) -> Network:
    """Compute the gradients of the mean log loss. ``chunks`` has shape ``(texts, chunks per text, CHUNK_BYTES)``."""
    windows = _windows(chunks.reshape(-1, CHUNK_BYTES))
    conv_output = network.responses(windows)
    max_positions = conv_output.argmax(axis=0)
    pooled, hidden, logits = network.layers(
        np.take_along_axis(conv_output, max_positions[None], axis=0)[0]
    )
    errors = sigmoid(logits.reshape(len(chunks), -1).mean(axis=1)) - labels
    grad_logits = (np.repeat(errors, chunks.shape[1]) / len(logits)).astype(
        logits.dtype
    )
    grad_hidden = np.outer(grad_logits, network.output) * (hidden > 0)
    grad_conv_max = grad_hidden @ network.hidden.T * (pooled > 0)
    # Max pooling backpropagates only through the window where each filter reached its maximum.
    max_windows = windows[max_positions, np.arange(len(max_positions))[:, None]]
    flat_indices = (
        np.arange(FILTERS * FILTER_BYTES).reshape(FILTERS, FILTER_BYTES) * 256
        + max_windows
    )
    grad_bytes = np.bincount(
        flat_indices.ravel(),
        np.repeat(grad_conv_max, FILTER_BYTES),
        FILTERS * FILTER_BYTES * 256,
    )
    grad_bytes = grad_bytes.reshape(-1, 256).astype(logits.dtype)
    return Network(
        embedding=grad_bytes.T @ network.filters.T.reshape(-1, EMBEDDING_SIZE),
        filters=(grad_bytes @ network.embedding).reshape(FILTERS, -1).T,
        filter_bias=grad_conv_max.sum(axis=0),
        hidden=pooled.T @ grad_hidden,
        hidden_bias=grad_hidden.sum(axis=0),
        output=hidden.T @ grad_logits,
        output_bias=grad_logits.sum(keepdims=True),
    )


def _init_network(rng: np.random.Generator) -> Network:
    def sample_normal(std: float, *shape: int) -> np.ndarray:
        return rng.normal(0, std, shape).astype(np.float32)

    fan_in = FILTER_BYTES * EMBEDDING_SIZE
    return Network(
        embedding=sample_normal(0.2, 256, EMBEDDING_SIZE),
        filters=sample_normal(fan_in**-0.5, fan_in, FILTERS),
        filter_bias=sample_normal(0, FILTERS),
        hidden=sample_normal(FILTERS**-0.5, FILTERS, HIDDEN_UNITS),
        hidden_bias=sample_normal(0, HIDDEN_UNITS),
        output=sample_normal(HIDDEN_UNITS**-0.5, HIDDEN_UNITS),
        output_bias=sample_normal(0, 1),
    )


def _windows(chunks: np.ndarray) -> np.ndarray:
    """Return the sliding byte windows, with shape ``(positions, chunks, FILTER_BYTES)``."""
    return sliding_window_view(chunks, FILTER_BYTES, axis=1).transpose(1, 0, 2)


def _lengths(chunks: np.ndarray) -> np.ndarray:
    return np.count_nonzero(chunks != _PADDING, axis=1)
