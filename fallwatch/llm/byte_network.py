"""A byte-level convolutional network: an embedding, filters of several widths, max pooling and a softmax."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from fallwatch.llm.adam import Adam
from fallwatch.llm.arrays import lengths_to_offsets, concat_ranges

FILTER_WIDTHS = (2, 3, 5)
WINDOW_STRIDE = 128

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
# Windows overlap by this much, so that a filter is applied once at every byte of a text.
_OVERLAP = _MAX_FILTER_WIDTH - 1
_EMBEDDING_DIM = 8
_BATCH_SIZE = 64
_LEARNING_RATE = 0.02
_TRUNCATION_RATE = 0.3
_SPACE = ord(" ")
# Lowercases A-Z and maps non-letter ASCII bytes to spaces, since digits and punctuation are not language-specific.
_NORMALISATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)
).lower()


def byte_windows(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return normalised, space-padded, fixed-length windows covering each text, and each window's text index."""
    counts = np.array([len(text) // WINDOW_STRIDE + 1 for text in texts])
    padded_sizes = counts * WINDOW_STRIDE + _OVERLAP
    data = b"".join(
        (b" " + text).ljust(size) for text, size in zip(texts, padded_sizes.tolist())
    ).translate(_NORMALISATION_TABLE)
    starts = np.repeat(
        lengths_to_offsets(padded_sizes)[:-1], counts
    ) + WINDOW_STRIDE * concat_ranges(np.zeros_like(counts), counts)
    windows = sliding_window_view(
        np.frombuffer(data, np.uint8), WINDOW_STRIDE + _OVERLAP
    )[starts]
    return windows, np.repeat(np.arange(len(texts)), counts)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class ByteNetwork:
    """A byte-level CNN. Filters are the columns of one matrix, and ``reach`` masks weights beyond each one's width."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray
    reach: np.ndarray

    @classmethod
    def untrained(
        cls, num_classes: int, filters_per_width: int, dtype: type = np.float32
    ) -> "ByteNetwork":
        rng = np.random.default_rng(0)
        fan_in = np.repeat(FILTER_WIDTHS, filters_per_width) * _EMBEDDING_DIM
        filter_mask = np.arange(_MAX_FILTER_WIDTH * _EMBEDDING_DIM)[:, None] < fan_in
        parameters = (
            rng.normal(size=(256, _EMBEDDING_DIM)),
            rng.normal(size=filter_mask.shape) * filter_mask / np.sqrt(fan_in),
            np.zeros(len(fan_in)),
            rng.normal(size=(len(fan_in), num_classes)) / len(fan_in),
            np.zeros(num_classes),
        )
        return cls(*(param.astype(dtype) for param in parameters), filter_mask)

    @property
    def parameters(self) -> tuple[np.ndarray, ...]:
        return (
            self.embedding,
            self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        )

    def _convolved(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded input patches and the feature maps, both with position as the first axis."""
        embedded = self.embedding.take(windows, axis=0).reshape(len(windows), -1)
        patches = sliding_window_view(
            embedded, _MAX_FILTER_WIDTH * _EMBEDDING_DIM, axis=1
        )[:, ::_EMBEDDING_DIM].swapaxes(0, 1)
        feature_maps = patches.reshape(-1, len(self.filters)) @ self.filters
        return patches, feature_maps.reshape(len(patches), len(windows), -1)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities of each window. Batches are kept small to fit in the CPU cache."""
        batches = (
            windows[start : start + _BATCH_SIZE // 4]
            for start in range(0, len(windows), _BATCH_SIZE // 4)
        )
        pooled = np.concatenate(
            [self._convolved(batch)[1].max(axis=0) for batch in batches]
        )
        return _softmax(
            np.maximum(pooled + self.filter_bias, 0) @ self.output + self.output_bias
        )

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the gradients of the mean cross-entropy. Max pooling backpropagates only to each filter's argmax."""
        rows = np.arange(len(windows))
        patches, feature_maps = self._convolved(windows)
        max_positions = feature_maps.argmax(axis=0)
        hidden = np.maximum(feature_maps.max(axis=0) + self.filter_bias, 0)
        grad_logits = _softmax(hidden @ self.output + self.output_bias)
        grad_logits[rows, labels] -= 1
        grad_logits /= len(windows)
        grad_pooled = grad_logits @ self.output.T * (hidden > 0)
        grad_filters = (
            np.einsum("wfi,wf->if", patches[max_positions, rows[:, None]], grad_pooled)
            * self.reach
        )
        grad_embedding = np.zeros_like(self.embedding)
        patch_bytes = windows[
            rows[:, None, None],
            max_positions[:, :, None] + np.arange(_MAX_FILTER_WIDTH),
        ]
        np.add.at(
            grad_embedding,
            patch_bytes.ravel(),
            (grad_pooled[:, :, None] * self.filters.T).reshape(-1, _EMBEDDING_DIM),
        )
        return (
            grad_embedding,
            grad_filters,
            grad_pooled.sum(axis=0),
            hidden.T @ grad_logits,
            grad_logits.sum(axis=0),
        )

    def train(self, windows: np.ndarray, labels: np.ndarray, steps: int) -> None:
        """Train with Adam using class-balanced sampling. Some windows are truncated to simulate short texts."""
        rng = np.random.default_rng(0)
        optimiser = Adam(self.parameters)
        weights = 1 / np.bincount(labels)[labels]
        for step, indices in enumerate(
            rng.choice(len(windows), (steps, _BATCH_SIZE), p=weights / weights.sum())
        ):
            lengths = rng.integers(
                2 * _MAX_FILTER_WIDTH,
                int(WINDOW_STRIDE / _TRUNCATION_RATE),
                (_BATCH_SIZE, 1),
            )
            batch = np.where(
                np.arange(windows.shape[1]) < lengths, windows[indices], _SPACE
            )
            optimiser.step(
                self.gradients(batch, labels[indices]),
                _LEARNING_RATE * (1 - step / steps),
            )
