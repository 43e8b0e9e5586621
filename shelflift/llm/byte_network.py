"""A small byte-level convolutional neural network, implemented in NumPy.

The network consists of a byte embedding, convolutional filters of several widths, max pooling over
each window and a softmax classification layer (Kim, 2014).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

WINDOW_BYTES = 128
FILTER_WIDTHS = (2, 3, 5)
MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
# Windows overlap just enough for the filters to be applied once at every byte offset.
STRIDE = WINDOW_BYTES - MAX_FILTER_WIDTH + 1
EMBEDDING_SIZE = 8
# This byte never occurs in UTF-8.
PADDING = b"\xff"

WINDOWS_PER_STEP = 64
LEARNING_RATE = 0.02
MIN_CROP_BYTES = 12


@dataclass
class ByteNetwork:
    """Network weights. All filters share one matrix, with narrower filters zero-padded."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def logits(self, windows: np.ndarray) -> np.ndarray:
        """Compute class logits for each row of ``WINDOW_BYTES`` bytes, in cache-sized blocks."""
        pooled = np.empty((len(windows), len(self.filter_bias)), np.float32)
        for start in range(0, len(windows), WINDOWS_PER_STEP):
            block = slice(start, start + WINDOWS_PER_STEP)
            pooled[block] = self._responses(_extract_patches(windows[block])).max(
                axis=0
            )
        return np.maximum(pooled + self.filter_bias, 0) @ self.output + self.output_bias

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean cross-entropy loss for each weight array."""
        rows = np.arange(len(windows))
        patches = _extract_patches(windows)
        responses = self._responses(patches)
        features = np.maximum(responses.max(axis=0) + self.filter_bias, 0)
        logit_grad = softmax(features @ self.output + self.output_bias)
        logit_grad[rows, labels] -= 1
        logit_grad /= len(windows)

        # Max pooling backpropagates the gradient to one patch per window and filter.
        feature_grad = (logit_grad @ self.output.T) * (features > 0)
        max_patches = patches[responses.argmax(axis=0), rows[:, None]]
        inputs = self.embedding.take(max_patches, axis=0).reshape(
            *feature_grad.shape, -1
        )
        input_grad = (feature_grad[:, :, None] * self.filters.T).reshape(
            -1, EMBEDDING_SIZE
        )
        embedding_grads = [
            np.bincount(max_patches.ravel(), column, minlength=256)
            for column in input_grad.T
        ]
        mask = _build_filter_mask(len(self.filter_bias) // len(FILTER_WIDTHS))
        return {
            "embedding": np.column_stack(embedding_grads),
            "filters": np.einsum("wfi,wf->if", inputs, feature_grad) * mask,
            "filter_bias": feature_grad.sum(axis=0),
            "output": features.T @ logit_grad,
            "output_bias": logit_grad.sum(axis=0),
        }

    def _responses(self, patches: np.ndarray) -> np.ndarray:
        inputs = self.embedding.take(patches, axis=0).reshape(
            -1, MAX_FILTER_WIDTH * EMBEDDING_SIZE
        )
        return (inputs @ self.filters).reshape(*patches.shape[:2], -1)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def pad_to_windows(chunks: Sequence[bytes]) -> np.ndarray:
    """Pad chunks of at most ``WINDOW_BYTES`` bytes and stack them as the rows of an array."""
    padded = b"".join(chunk.ljust(WINDOW_BYTES, PADDING) for chunk in chunks)
    return np.frombuffer(padded, np.uint8).reshape(-1, WINDOW_BYTES)


def train(
    texts: Sequence[Sequence[bytes]], filters_per_width: int, steps: int
) -> ByteNetwork:
    """Train a network with Adam on random crops of texts grouped by class, using a fixed seed.

    Classes are sampled uniformly, and crop lengths vary so the model also learns short texts.
    """
    rng = np.random.default_rng(0)
    mask = _build_filter_mask(filters_per_width)
    network = ByteNetwork(
        embedding=0.5 * rng.standard_normal((256, EMBEDDING_SIZE), np.float32),
        filters=0.2 * rng.standard_normal(mask.shape, np.float32) * mask,
        filter_bias=np.zeros(mask.shape[1], np.float32),
        output=0.1 * rng.standard_normal((mask.shape[1], len(texts)), np.float32),
        output_bias=np.zeros(len(texts), np.float32),
    )
    weights = vars(network)
    first_moment = dict.fromkeys(weights, 0.0)
    second_moment = dict.fromkeys(weights, 0.0)
    for step in range(1, steps + 1):
        labels = rng.integers(len(texts), size=WINDOWS_PER_STEP)
        crops = [_crop(texts[label], *rng.random(3)) for label in labels]
        learning_rate = LEARNING_RATE * (1 - (step - 1) / steps)
        for name, gradient in network.gradients(pad_to_windows(crops), labels).items():
            first_moment[name] = 0.9 * first_moment[name] + 0.1 * gradient
            second_moment[name] = 0.99 * second_moment[name] + 0.01 * gradient**2
            denominator = np.sqrt(second_moment[name] / (1 - 0.99**step)) + 1e-8
            weights[name] -= (
                learning_rate * first_moment[name] / (1 - 0.9**step) / denominator
            )
    return network


def _crop(
    texts: Sequence[bytes], index_frac: float, start_frac: float, length_frac: float
) -> bytes:
    text = texts[int(index_frac * len(texts))]
    length = min(WINDOW_BYTES, MIN_CROP_BYTES + int(length_frac * 1.25 * WINDOW_BYTES))
    start = int(start_frac * max(len(text) - length + 1, 1))
    return text[start : start + length]


def _extract_patches(windows: np.ndarray) -> np.ndarray:
    """Return sliding patches of ``MAX_FILTER_WIDTH`` bytes, indexed by position and window."""
    return sliding_window_view(windows.T, MAX_FILTER_WIDTH, axis=0)


def _build_filter_mask(filters_per_width: int) -> np.ndarray:
    widths = np.repeat(FILTER_WIDTHS, filters_per_width)
    return (
        np.arange(MAX_FILTER_WIDTH * EMBEDDING_SIZE)[:, None] < widths * EMBEDDING_SIZE
    )
