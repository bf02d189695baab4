"""A small byte-level convolutional network for text classification.

Each text is split into overlapping chunks. Each filter is convolved over a chunk and max-pooled. The mean and
maximum of the pooled activations across chunks feed one logistic unit, so the score reflects both the text as a
whole and any single low-quality passage.

A narrow filter cannot detect repeated words. Bytes that repeat a recent n-gram are therefore replaced with the
special ``ECHO`` token, so what the filters learn from one repeated word generalizes to all others.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shelfcast.llm.arrays import (
    lengths_to_offsets,
    get_utf8_buffers,
    parent_indices,
    positions_in_list,
)

# Special tokens beyond the byte range: one marks a repeat, and one pads the chunk of a short text.
ECHO, _PADDING = 256, 257

# A byte is a repeat if the n-gram of this length ending at it also ends at most ``echo_distance`` bytes earlier.
REPEAT_BYTES = 8

# Number of chunks convolved at a time, small enough to keep their activations in the CPU cache.
_CHUNKS_PER_BATCH = 20


@dataclass(frozen=True)
class NetworkSettings:
    filters: int = 32
    filter_bytes: int = 3
    chunk_bytes: int = 128
    overlap_bytes: int = 8
    echo_distance: int = 24
    steps: int = 600
    texts_per_step: int = 32
    learning_rate: float = 0.02
    weight_decay: float = 0.1
    seed: int = 42

    def __post_init__(self) -> None:
        if not self.filter_bytes - 1 <= self.overlap_bytes < self.chunk_bytes:
            raise ValueError(
                "chunks must overlap by the width of a filter, and by less than their length"
            )


@dataclass(frozen=True)
class Chunks:
    """Chunk positions in ``data`` for a batch of texts. ``bounds`` holds the offsets that group chunks by text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def covering(cls, texts: pa.Array, settings: NetworkSettings) -> "Chunks":
        """Split each text into at least one chunk, aligning the last chunk with the end of the text."""
        data, text_offsets = get_utf8_buffers(texts)
        stride = settings.chunk_bytes - settings.overlap_bytes
        last_start = np.maximum(np.diff(text_offsets) - settings.chunk_bytes, 0)
        chunk_offsets = lengths_to_offsets(1 + (last_start + stride - 1) // stride)
        text_idx = parent_indices(chunk_offsets)
        starts = text_offsets[text_idx] + np.minimum(
            positions_in_list(chunk_offsets) * stride, last_start[text_idx]
        )
        tokens = np.where(
            _find_repeats(data, text_offsets, settings.echo_distance),
            np.uint16(ECHO),
            data,
        )
        return cls(
            np.append(tokens, np.uint16(_PADDING)),
            starts,
            text_offsets[text_idx + 1],
            chunk_offsets,
        )

    def symbols(
        self, positions: np.ndarray, chunk_slice: slice = slice(None)
    ) -> np.ndarray:
        """Return the tokens at ``positions``, whose last axis corresponds to the chunks in ``chunk_slice``."""
        indices = self.starts[chunk_slice] + positions
        return np.where(
            indices < self.ends[chunk_slice],
            self.data.take(indices, mode="clip"),
            np.intp(_PADDING),
        )


class ByteNetwork:
    def __init__(self, settings: NetworkSettings = NetworkSettings()) -> None:
        """Initialize an untrained network, which predicts 0.5 for every text."""
        self.settings = settings
        shape = (settings.filter_bytes, _PADDING + 1, settings.filters)
        self.filters = (
            np.random.default_rng(settings.seed)
            .normal(0, 0.1, shape)
            .astype(np.float32)
        )
        self.weights = np.zeros((2, settings.filters))
        self.intercept = np.zeros(1)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text, without truncating it."""
        chunks = Chunks.covering(texts, self.settings)
        pooled = np.concatenate(
            [activations.max(axis=0) for activations in self._convolve(chunks)]
        )
        return self._output(_aggregate_chunks(pooled, chunks.bounds))

    def fit(self, texts: pa.Array, labels: np.ndarray) -> "ByteNetwork":
        """Minimize log loss on binary ``labels`` with AdamW. Does nothing if there are no examples."""
        if not len(labels):
            return self
        settings = self.settings
        rng = np.random.default_rng(self.settings.seed)
        self.intercept[0] = np.log(
            (labels.sum() + 1) / (len(labels) - labels.sum() + 1)
        )
        parameters = (self.filters, self.weights, self.intercept)
        moments = [
            (np.zeros(param.shape), np.zeros(param.shape)) for param in parameters
        ]
        for step in range(1, settings.steps + 1):
            batch_idx = rng.choice(
                len(labels), min(len(labels), settings.texts_per_step), replace=False
            )
            learning_rate = settings.learning_rate * min(
                1, 2 * (1 - step / settings.steps)
            )
            gradients = self.gradients(texts.take(batch_idx), labels[batch_idx])
            for param, gradient, (exp_avg, exp_avg_sq) in zip(
                parameters, gradients, moments
            ):
                exp_avg += 0.1 * (gradient - exp_avg)
                exp_avg_sq += 0.01 * (gradient**2 - exp_avg_sq)
                update = (
                    exp_avg
                    / (1 - 0.9**step)
                    / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-6)
                )
                param -= learning_rate * (update + settings.weight_decay * param)
        return self

    def gradients(
        self, texts: pa.Array, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the gradients of the mean log loss with respect to the filters, weights and intercept."""
        chunks = Chunks.covering(texts, self.settings)
        batch_maxima = [
            (activations.max(axis=0), activations.argmax(axis=0))
            for activations in self._convolve(chunks)
        ]
        pooled, max_positions = map(np.concatenate, zip(*batch_maxima))
        features = _aggregate_chunks(pooled, chunks.bounds)
        grad_logits = (self._output(features) - labels) / len(labels)

        text_idx = parent_indices(chunks.bounds)
        is_max = pooled == features[text_idx, 1]
        max_coeffs = (
            is_max / np.add.reduceat(is_max, chunks.bounds[:-1], dtype=int)[text_idx]
        )
        mean_coeffs = 1 / np.diff(chunks.bounds)[text_idx, None]
        grad_pooled = grad_logits[text_idx, None] * (
            mean_coeffs * self.weights[0] + max_coeffs * self.weights[1]
        )

        grad_filters = np.zeros(self.filters.shape)
        filter_idx = np.arange(self.settings.filters)[:, None]
        for offset, grad_at_offset in enumerate(grad_filters):
            np.add.at(
                grad_at_offset,
                (chunks.symbols(max_positions.T + offset), filter_idx),
                grad_pooled.T,
            )
        return (
            grad_filters,
            np.tensordot(grad_logits, features, 1),
            grad_logits.sum(keepdims=True),
        )

    def _convolve(self, chunks: Chunks):
        """Yield activations of shape (position, chunk, filter), one batch of chunks at a time."""
        positions = np.arange(self.settings.chunk_bytes)[:, None]
        output_len = self.settings.chunk_bytes - self.settings.filter_bytes + 1
        for batch_start in range(0, len(chunks.starts), _CHUNKS_PER_BATCH):
            tokens = chunks.symbols(
                positions, slice(batch_start, batch_start + _CHUNKS_PER_BATCH)
            )
            activations = self.filters[0].take(tokens[:output_len], axis=0)
            for offset in range(1, len(self.filters)):
                activations += self.filters[offset].take(
                    tokens[offset : offset + output_len], axis=0
                )
            yield activations

    def _output(self, features: np.ndarray) -> np.ndarray:
        logits = (features * self.weights).sum(axis=(1, 2)) + self.intercept
        return np.exp(-np.logaddexp(0, -logits))


def _find_repeats(
    data: np.ndarray, offsets: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return a mask of the bytes that end an n-gram seen at most ``max_distance`` bytes earlier in the same text."""
    lookback = max_distance + REPEAT_BYTES
    positions = np.minimum(positions_in_list(offsets), lookback).astype(
        np.min_scalar_type(lookback)
    )
    is_repeat = np.zeros(len(data), bool)
    for distance in range(1, min(max_distance, len(data) - REPEAT_BYTES) + 1):
        matches = data[distance:] == data[:-distance]
        for _ in range(REPEAT_BYTES - 1):
            matches = matches[1:] & matches[:-1]
        min_position = distance + REPEAT_BYTES - 1
        is_repeat[min_position:] |= matches & (positions[min_position:] >= min_position)
    return is_repeat


def _aggregate_chunks(pooled: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the mean and maximum of each filter's activation over the chunks of each text."""
    means = (
        np.add.reduceat(pooled, offsets[:-1], dtype=float) / np.diff(offsets)[:, None]
    )
    return np.stack([means, np.maximum.reduceat(pooled, offsets[:-1])], axis=1)
