"""A CNN classifier over byte windows: embedding, multi-width convolution, max pooling and softmax."""

from dataclasses import dataclass
from typing import Self

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from harvestlens.llm.kernels import ragged
from harvestlens.llm.kernels.texts import Texts

PADDING = np.uint8(ord(" "))

_BATCH_WINDOWS = 64
_LEARNING_RATE = 0.02
_MOMENTUM = 0.9
_SQUARE_DECAY = 0.99
# Randomly truncate this fraction of the training windows to improve accuracy on short texts.
_SHORTENED_SHARE, _SHORTEST = 0.5, 12


@dataclass(frozen=True)
class Architecture:
    window_bytes: int = 128
    embedding_size: int = 8
    filter_widths: tuple[int, ...] = (2, 3, 5)
    filters_per_width: int = 16

    @property
    def reach(self) -> int:
        return max(self.filter_widths)

    def windows(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Prefix each text with a space and split it into padded windows with enough overlap for the widest filter.

        Returns the windows, the number of bytes each window contributes, and the number of windows per text.
        """
        stride = self.window_bytes - self.reach + 1
        lengths = texts.lengths + 1
        counts = -(-lengths // stride)
        offsets = ragged.counts_to_offsets(counts * stride + self.reach - 1)
        padded = np.full(offsets[-1], PADDING)
        padded[
            ~ragged.uncovered_mask(
                offsets[:-1] + 1, offsets[:-1] + lengths, offsets[-1]
            )
        ] = texts.lowered().data
        window_starts = ragged.concat_ranges(0, counts) * stride
        windows = sliding_window_view(padded, self.window_bytes)[
            np.repeat(offsets[:-1], counts) + window_starts
        ]
        return (
            windows,
            np.minimum(np.repeat(lengths, counts) - window_starts, stride),
            counts,
        )


@dataclass(frozen=True)
class ByteCnn:
    """A byte-level CNN. Filters are padded to the maximum width, and `mask` keeps the padding at zero."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    dense: np.ndarray
    dense_bias: np.ndarray
    mask: np.ndarray

    @classmethod
    def untrained(
        cls, architecture: Architecture, class_count: int, rng: np.random.Generator
    ) -> Self:
        widths = np.repeat(architecture.filter_widths, architecture.filters_per_width)[
            :, None, None
        ]
        mask = np.arange(architecture.reach)[:, None] < widths
        filters = (
            rng.normal(
                size=(len(widths), architecture.reach, architecture.embedding_size)
            )
            * mask
        )
        weights = (
            rng.normal(0, 0.5, (256, architecture.embedding_size)),
            filters / np.sqrt(widths * architecture.embedding_size),
            np.zeros(len(widths)),
            rng.normal(0, 0.1, (len(widths), class_count)),
            np.zeros(class_count),
        )
        return cls(*(param.astype(np.float32) for param in weights), mask)

    @property
    def weights(self) -> tuple[np.ndarray, ...]:
        return (
            self.embedding,
            self.filters,
            self.filter_bias,
            self.dense,
            self.dense_bias,
        )

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        batches = (
            windows[start : start + _BATCH_WINDOWS]
            for start in range(0, len(windows), _BATCH_WINDOWS)
        )
        return self._classify(
            np.concatenate([self._responses(batch).max(axis=0).T for batch in batches])
        )[1]

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return mean cross-entropy gradients for `weights`. Max pooling backpropagates only through the argmax."""
        activations = self._responses(windows)
        batch_idx = np.arange(len(windows))
        features, grad_logits = self._classify(activations.max(axis=0).T)
        grad_logits[batch_idx, labels] -= 1
        grad_logits /= len(windows)

        grad_pooled = grad_logits @ self.dense.T * (features > 0)
        argmax_positions = activations.argmax(axis=0).T[:, :, None] + np.arange(
            self.filters.shape[1]
        )
        argmax_bytes = windows[batch_idx[:, None, None], argmax_positions]
        grad_inputs = (grad_pooled[:, :, None, None] * self.filters).reshape(
            argmax_bytes.size, -1
        )
        grad_embedding = np.column_stack(
            [np.bincount(argmax_bytes.ravel(), column, 256) for column in grad_inputs.T]
        )
        grad_filters = (
            np.einsum("bf,bfwd->fwd", grad_pooled, self.embedding[argmax_bytes])
            * self.mask
        )
        return (
            grad_embedding,
            grad_filters,
            grad_pooled.sum(axis=0),
            features.T @ grad_logits,
            grad_logits.sum(axis=0),
        )

    def _responses(self, windows: np.ndarray) -> np.ndarray:
        """Return convolution outputs shaped (position, filter, window). This layout avoids copying input patches."""
        filters = self.filters.reshape(len(self.filters), -1)
        embedded = (
            self.embedding.take(windows.T, axis=0)
            .transpose(0, 2, 1)
            .reshape(-1, len(windows))
        )
        patches = sliding_window_view(embedded, filters.shape[1], axis=0)[
            :: self.embedding.shape[1]
        ]
        return filters @ patches.transpose(0, 2, 1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_bias, 0)
        logits = (features @ self.dense + self.dense_bias).astype(np.float64)
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train(
    windows: np.ndarray,
    labels: np.ndarray,
    architecture: Architecture,
    steps: int,
    seed: int = 0,
) -> ByteCnn:
    """Train a network with Adam on random mini-batches, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    network = ByteCnn.untrained(architecture, labels.max() + 1, rng)
    first_moments, second_moments = (
        [np.zeros(param.shape) for param in network.weights] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_idx = rng.integers(len(windows), size=_BATCH_WINDOWS)
        cutoffs = rng.integers(
            min(_SHORTEST, architecture.window_bytes),
            architecture.window_bytes + 1,
            (_BATCH_WINDOWS, 1),
        )
        padding_mask = (np.arange(architecture.window_bytes) >= cutoffs) & (
            rng.random(cutoffs.shape) < _SHORTENED_SHARE
        )
        gradients = network.gradients(
            np.where(padding_mask, PADDING, windows[batch_idx]), labels[batch_idx]
        )

        step_size = (
            _LEARNING_RATE
            * (1 - (step - 1) / steps)
            * np.sqrt(1 - _SQUARE_DECAY**step)
            / (1 - _MOMENTUM**step)
        )
        for param, gradient, first_moment, second_moment in zip(
            network.weights, gradients, first_moments, second_moments
        ):
            first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
            second_moment += (1 - _SQUARE_DECAY) * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network
