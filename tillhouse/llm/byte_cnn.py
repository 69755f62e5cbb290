"""A small byte-level CNN text classifier implemented in NumPy.

Each document is split into overlapping chunks. Bytes are embedded and convolved with learned filters, and
each filter keeps its top two activations per chunk (k-max pooling; Kalchbrenner et al., 2014), which are
equal for repeated text. A hidden layer encodes each chunk from these features, and mean and max pooling
over all chunks feed the output layer, which predicts the document's probability.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

CHUNK_BYTES = 256
# Exceeds the filter width so that every convolution window fits entirely within some chunk.
OVERLAP_BYTES = 8
# This byte never occurs in valid UTF-8.
PAD_BYTE = 0xFF

_EMBEDDING = 8
_FILTER_WIDTH = 5
_FILTERS = 32
_HIDDEN = 16
_CHUNKS_PER_BATCH = 32


def chunks_of(data: bytes) -> np.ndarray:
    """Split `data` into overlapping chunks, one per row. The last is aligned to the end; only short input is padded."""
    last_start = max(len(data) - CHUNK_BYTES, 0)
    return _extract_chunks(
        data, np.array([*range(0, last_start, CHUNK_BYTES - OVERLAP_BYTES), last_start])
    )


def _extract_chunks(data: bytes, starts: np.ndarray) -> np.ndarray:
    padded = np.frombuffer(data.ljust(CHUNK_BYTES, bytes([PAD_BYTE])), np.uint8)
    return padded[starts[:, None] + np.arange(CHUNK_BYTES)]


class Network(NamedTuple):
    """Model weights. The same structure is also used for their gradients."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probability(self, data: bytes) -> float:
        """Predict the probability of label 1 from this document alone. Memory use is bounded regardless of length."""
        stride = (CHUNK_BYTES - OVERLAP_BYTES) * _CHUNKS_PER_BATCH
        hidden_sum = np.zeros(_HIDDEN)
        hidden_max = np.zeros(_HIDDEN)
        n_chunks = 0
        for start in range(0, max(len(data) - OVERLAP_BYTES, 1), stride):
            batch = data[
                max(min(start, len(data) - CHUNK_BYTES), 0) : start
                + stride
                + OVERLAP_BYTES
            ]
            hidden = self._describe(self._max_pooled(chunks_of(batch))[0])
            hidden_sum = hidden_sum + hidden.sum(axis=0)
            hidden_max = np.maximum(hidden_max, hidden.max(axis=0))
            n_chunks += len(hidden)
        return float(
            _sigmoid(
                np.concatenate([hidden_sum / n_chunks, hidden_max]) @ self.output
                + self.output_bias[0]
            )
        )

    def gradients(
        self,
        documents: Sequence[np.ndarray],
        labels: np.ndarray,
        sample_weights: np.ndarray,
    ) -> "Network":
        """Compute the gradients of the weighted cross-entropy loss for a batch of chunked documents."""
        chunks = np.concatenate(documents)
        counts = np.array([len(document) for document in documents])
        doc_offsets = np.cumsum(counts) - counts
        doc_index = np.repeat(np.arange(len(counts)), counts)
        features, positions = self._max_pooled(chunks)
        hidden = self._describe(features)
        hidden_max = np.maximum.reduceat(hidden, doc_offsets)
        pooled = np.hstack(
            [np.add.reduceat(hidden, doc_offsets) / counts[:, None], hidden_max]
        )

        d_logit = sample_weights * (
            _sigmoid(pooled @ self.output + self.output_bias) - labels
        )
        d_mean, d_max = np.hsplit(np.outer(d_logit, self.output), 2)
        is_max = hidden == hidden_max[doc_index]
        d_max = d_max / np.add.reduceat(is_max, doc_offsets, dtype=np.int64)
        d_hidden = (
            (d_mean / counts[:, None])[doc_index] + d_max[doc_index] * is_max
        ) * (hidden > 0)
        d_top1, d_margin = np.hsplit(d_hidden @ self.hidden.T, 2)
        d_top_k = np.stack([d_top1 + d_margin, -d_margin])

        # Only bytes in each filter's top two windows receive a gradient. Sum it by filter, offset and byte value.
        window_bytes = chunks[
            np.arange(len(chunks))[:, None, None],
            positions[..., None] + np.arange(_FILTER_WIDTH),
        ]
        bins = (
            np.arange(_FILTERS * _FILTER_WIDTH).reshape(_FILTERS, _FILTER_WIDTH) * 256
            + window_bytes
        )
        grad_by_byte = np.bincount(
            bins.ravel(), d_top_k.repeat(_FILTER_WIDTH), _FILTERS * _FILTER_WIDTH * 256
        )
        grad_by_byte = grad_by_byte.reshape(-1, 256)
        return Network(
            embedding=grad_by_byte.T @ self.filters.reshape(-1, _EMBEDDING),
            filters=(grad_by_byte @ self.embedding).reshape(self.filters.shape),
            hidden=features.T @ d_hidden,
            hidden_bias=d_hidden.sum(axis=0),
            output=pooled.T @ d_logit,
            output_bias=d_logit.sum(keepdims=True),
        )

    def _max_pooled(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the top activation, its margin over the second, and the positions of both, per chunk and filter."""
        embedded = self.embedding.take(chunks, axis=0).reshape(len(chunks), -1)
        windows = sliding_window_view(embedded, _FILTER_WIDTH * _EMBEDDING, axis=1)[
            :, ::_EMBEDDING
        ]
        activations = self.filters @ np.ascontiguousarray(windows).transpose(0, 2, 1)
        grid = np.ogrid[: len(chunks), :_FILTERS]
        top1_index = activations.argmax(axis=2)
        top1, activations[*grid, top1_index] = activations[*grid, top1_index], -np.inf
        top2_index = activations.argmax(axis=2)
        return np.hstack([top1, top1 - activations[*grid, top2_index]]), np.stack(
            [top1_index, top2_index]
        )

    def _describe(self, features: np.ndarray) -> np.ndarray:
        return np.maximum(features @ self.hidden + self.hidden_bias, 0)


def _sigmoid(logit: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logit / 2)


def init_network(prior: float, rng: np.random.Generator) -> Network:
    """Initialize a network with random weights and an output layer that predicts `prior` for every input."""

    def init_weights(fan_in: int, *shape: int) -> np.ndarray:
        return rng.normal(0, fan_in**-0.5, shape).astype(np.float32)

    odds = np.clip(prior, 1e-6, 1) / np.clip(1 - prior, 1e-6, 1)
    hidden_weights = init_weights(_FILTERS, 2 * _FILTERS, _HIDDEN)
    return Network(
        embedding=init_weights(_EMBEDDING, 256, _EMBEDDING),
        filters=init_weights(_EMBEDDING, _FILTERS, _FILTER_WIDTH * _EMBEDDING),
        hidden=hidden_weights - hidden_weights.mean(axis=0),
        hidden_bias=np.full(_HIDDEN, 0.1, np.float32),
        output=np.zeros(2 * _HIDDEN, np.float32),
        output_bias=np.log([odds]).astype(np.float32),
    )


def _sample_chunks(
    data: bytes, max_chunks: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample chunks at random offsets, which augments small training sets."""
    n_chunks = min(max_chunks, 1 + len(data) // CHUNK_BYTES)
    return _extract_chunks(
        data,
        rng.integers(max(len(data) - CHUNK_BYTES, 0), size=n_chunks, endpoint=True),
    )


def train(
    documents: Sequence[bytes],
    labels: np.ndarray,
    prior: float,
    steps: int,
    seed: int = 0,
    samples_per_label: int = 16,
    chunks_per_document: int = 6,
    learning_rate: float = 0.01,
    weight_decay: float = 1.0,
) -> Network:
    """Train the network with AdamW. If either label has no examples, return it untrained.

    Each step samples `samples_per_label` documents per label and up to `chunks_per_document` chunks from each.
    The loss is reweighted to `prior`, the true proportion of label 1, to calibrate predictions for the full corpus.
    """
    rng = np.random.default_rng(seed)
    network = init_network(prior, rng)
    rows_by_label = [np.flatnonzero(labels == label) for label in (0, 1)]
    if not all(map(len, rows_by_label)):
        return network

    sample_weights = (
        np.repeat([1 - prior, prior], samples_per_label) / samples_per_label
    )
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_rows = np.concatenate(
            [rng.choice(rows, samples_per_label) for rows in rows_by_label]
        )
        batch = [
            _sample_chunks(documents[row], chunks_per_document, rng)
            for row in batch_rows
        ]
        step_size = learning_rate * min(1, 2 * (1 - (step - 1) / steps))
        gradients = network.gradients(batch, labels[batch_rows], sample_weights)
        for param, gradient, first_moment, second_moment in zip(
            network, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-6)
            )
            param -= step_size * (update + weight_decay * param * (param.ndim > 1))
    return network
