"""A small byte-level convolutional text classifier, implemented in NumPy.

Each text is split into chunks that overlap by the filter width minus one byte, so every byte window
belongs to exactly one chunk. Each filter is max-pooled within a chunk. The mean and maximum of
these activations across all chunks feed a logistic layer that outputs a single probability.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from pulsemart.llm.texts import sizes_to_offsets, offsets_to_segment_ids

EMBEDDING_SIZE = 8
FILTER_BYTES = 6
N_FILTERS = 32
CHUNK_WINDOWS = 128

# This byte never occurs in valid UTF-8. It marks the start of a text and pads its last chunk.
_PADDING = b"\xff"
# Small enough for a batch's feature maps to fit in the CPU cache.
_CHUNKS_PER_BATCH = 16


class Network(NamedTuple):
    """The model weights, or their gradients."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


@dataclass(frozen=True)
class TrainingConfig:
    """Adam settings for cross-entropy loss. The learning rate decays to 0 over ``steps`` batches of whole texts."""

    steps: int = 400
    batch_texts: int = 16
    rate: float = 0.02
    seed: int = 0


class Chunks(NamedTuple):
    """Chunked texts: the chunk bytes, each text's chunk offsets, and the fraction of its text each chunk covers."""

    data: np.ndarray
    bounds: np.ndarray
    share: np.ndarray


def split_into_chunks(texts: Sequence[bytes]) -> Chunks:
    """Split texts into overlapping chunks without truncation. An empty text yields one chunk of padding."""
    n_windows = np.array([len(text) + 1 for text in texts])
    n_chunks = -(-n_windows // CHUNK_WINDOWS)
    padded_sizes = n_chunks * CHUNK_WINDOWS + FILTER_BYTES - 1
    padded = b"".join(
        (_PADDING + text).ljust(size, _PADDING)
        for text, size in zip(texts, padded_sizes)
    )
    bounds = sizes_to_offsets(n_chunks)
    text_ids = offsets_to_segment_ids(bounds)
    offset = (np.arange(bounds[-1]) - bounds[text_ids]) * CHUNK_WINDOWS
    views = sliding_window_view(
        np.frombuffer(padded, np.uint8), CHUNK_WINDOWS + FILTER_BYTES - 1
    )
    share = (
        np.minimum(n_windows[text_ids] - offset, CHUNK_WINDOWS) / n_windows[text_ids]
    )
    return Chunks(
        views[sizes_to_offsets(padded_sizes)[text_ids] + offset],
        bounds,
        share[:, None].astype(np.float32),
    )


def init_network(seed: int = 0) -> Network:
    """Initialize random embeddings and filters, with a zero output layer that predicts 0.5 for every text."""
    rng = np.random.default_rng(seed)
    fan_in = FILTER_BYTES * EMBEDDING_SIZE
    weights = (
        rng.normal(0, 0.5, (256, EMBEDDING_SIZE)),
        rng.normal(0, fan_in**-0.5, (fan_in, N_FILTERS)),
        np.zeros(N_FILTERS),
        np.zeros(2 * N_FILTERS),
        np.zeros(1),
    )
    return Network(*[weight.astype(np.float32) for weight in weights])


def predict(network: Network, texts: Sequence[bytes]) -> np.ndarray:
    """Return the probability of label 1 for each text. Requires at least one text."""
    chunks = split_into_chunks(texts)
    max_pooled = np.concatenate(
        [feature_maps.max(axis=0) for feature_maps in _convolve(network, chunks)]
    )
    return _output_probability(
        network,
        _pool_activations(np.maximum(max_pooled + network.filter_bias, 0), chunks),
    )


def fit(
    texts: Sequence[bytes],
    labels: Sequence[int],
    training: TrainingConfig = TrainingConfig(),
) -> Network:
    """Train a network on binary labels (0 or 1). Return the untrained network if there are no texts."""
    network = init_network(training.seed)
    rng = np.random.default_rng(training.seed)
    if not texts:
        return network
    batches = np.resize(
        rng.permutation(len(texts)),
        (training.steps, min(training.batch_texts, len(texts))),
    )
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in network] for _ in range(2)
    )
    for step, batch in enumerate(batches, 1):
        grads = compute_gradients(
            network, [texts[row] for row in batch], np.take(labels, batch)
        )
        step_size = (
            training.rate
            * (1 - (step - 1) / training.steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weight, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def compute_gradients(
    network: Network, texts: Sequence[bytes], labels: np.ndarray
) -> Network:
    """Compute gradients of the mean cross-entropy. They flow only through each filter's argmax window per chunk."""
    chunks = split_into_chunks(texts)
    text_ids = offsets_to_segment_ids(chunks.bounds)
    argmax = np.concatenate(
        [feature_maps.argmax(axis=0) for feature_maps in _convolve(network, chunks)]
    )
    argmax_bytes = chunks.data[
        np.arange(len(argmax))[:, None, None],
        argmax[:, :, None] + np.arange(FILTER_BYTES),
    ]
    argmax_inputs = network.embedding.take(argmax_bytes, axis=0).reshape(
        *argmax.shape, -1
    )
    activations = np.maximum(
        np.einsum("cfi,if->cf", argmax_inputs, network.filters) + network.filter_bias, 0
    )
    pooled = _pool_activations(activations, chunks)

    logit_grad = ((_output_probability(network, pooled) - labels) / len(texts)).astype(
        pooled.dtype
    )
    is_max = (activations == pooled[text_ids, N_FILTERS:]).astype(pooled.dtype)
    max_share = is_max / np.add.reduceat(is_max, chunks.bounds[:-1])[text_ids]
    mean_weights, max_weights = np.split(network.output, 2)
    conv_grad = (
        logit_grad[text_ids, None]
        * (chunks.share * mean_weights + max_share * max_weights)
        * (activations > 0)
    )
    input_grad = (conv_grad[:, :, None] * network.filters.T).reshape(-1, EMBEDDING_SIZE)
    return Network(
        np.stack(
            [np.bincount(argmax_bytes.ravel(), column, 256) for column in input_grad.T],
            axis=1,
        ),
        np.einsum("cfi,cf->if", argmax_inputs, conv_grad),
        conv_grad.sum(axis=0),
        logit_grad @ pooled,
        logit_grad.sum(keepdims=True),
    )


def _convolve(network: Network, chunks: Chunks) -> Iterator[np.ndarray]:
    """Yield feature maps of shape (window, chunk, filter), one batch of chunks at a time."""
    for start in range(0, len(chunks.data), _CHUNKS_PER_BATCH):
        batch = chunks.data[start : start + _CHUNKS_PER_BATCH]
        embedded = network.embedding.take(batch, axis=0).reshape(len(batch), -1)
        windows = sliding_window_view(embedded, len(network.filters), axis=1)[
            :, ::EMBEDDING_SIZE
        ].swapaxes(0, 1)
        inputs = np.ascontiguousarray(windows).reshape(-1, len(network.filters))
        yield (inputs @ network.filters).reshape(CHUNK_WINDOWS, len(batch), N_FILTERS)


def _pool_activations(activations: np.ndarray, chunks: Chunks) -> np.ndarray:
    starts = chunks.bounds[:-1]
    return np.hstack(
        [
            np.add.reduceat(activations * chunks.share, starts),
            np.maximum.reduceat(activations, starts),
        ]
    )


def _output_probability(network: Network, pooled: np.ndarray) -> np.ndarray:
    logit = (pooled.astype(np.float64) * network.output).sum(
        axis=1
    ) + network.output_bias
    return 0.5 + 0.5 * np.tanh(logit / 2)
