"""A gated-attention network for multiple-instance learning (Ilse, Tomczak and Welling, 2018).

A document is a bag of passages, and only the bag has a label. Each passage x is encoded as
h = tanh(x W + b). Its attention weight is the softmax of w . (tanh(h V) * sigmoid(h U)) over the
bag, and a logistic unit scores the weighted mean of the encodings.
"""

from typing import NamedTuple

import numpy as np

from tallyhouse.llm.batches import lengths_to_offsets, concat_ranges

_ENCODING, _ATTENTION = 32, 16
_STEPS, _BAGS_PER_STEP = 600, 128
_LEARNING_RATE, _WEIGHT_DECAY = 0.01, 1e-3
_MOMENTUM, _MEMORY = 0.9, 0.999


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(x / 2)) / 2


class Bags(NamedTuple):
    """Passage features grouped by bag; bag ``i`` spans rows ``offsets[i]:offsets[i + 1]``."""

    features: np.ndarray
    offsets: np.ndarray

    def take(self, indices: np.ndarray) -> "Bags":
        """Return the bags at the given indices."""
        sizes = np.diff(self.offsets)[indices]
        return Bags(
            self.features[concat_ranges(self.offsets[indices], sizes)],
            lengths_to_offsets(sizes),
        )


class GatedAttention(NamedTuple):
    """The parameters of the network, or a gradient of the same shape."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    focus: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, num_features: int, rng: np.random.Generator) -> "GatedAttention":
        """Initialise a network that predicts 0.5 for every bag."""

        def init_weights(input_dim: int, *output_dims: int) -> np.ndarray:
            return rng.normal(0, input_dim**-0.5, (input_dim, *output_dims))

        return cls(
            encoder=init_weights(num_features, _ENCODING),
            encoder_bias=np.zeros(_ENCODING),
            content=init_weights(_ENCODING, _ATTENTION),
            gate=init_weights(_ENCODING, _ATTENTION),
            focus=init_weights(_ATTENTION),
            output=np.zeros(_ENCODING),
            output_bias=np.zeros(1),
        )

    def encode(self, features: np.ndarray) -> np.ndarray:
        """Return the encoding of each passage."""
        return np.tanh(features @ self.encoder + self.encoder_bias)

    def attend(self, encoded: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each passage's attention weight; weights sum to 1 within a bag."""
        logits = (
            np.tanh(encoded @ self.content) * _sigmoid(encoded @ self.gate)
        ) @ self.focus
        starts, sizes = offsets[:-1], np.diff(offsets)
        weights = np.exp(logits - np.repeat(np.maximum.reduceat(logits, starts), sizes))
        return weights / np.repeat(np.add.reduceat(weights, starts), sizes)

    def score(
        self, encoded: np.ndarray, weights: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the probability of label 1 for each bag."""
        pooled = np.add.reduceat(encoded * weights[:, None], offsets[:-1])
        return _sigmoid(pooled @ self.output + self.output_bias)

    def gradient(self, bags: Bags, labels: np.ndarray) -> "GatedAttention":
        """Compute the gradient of the mean cross-entropy loss over the bags."""
        encoded = self.encode(bags.features)
        weights = self.attend(encoded, bags.offsets)
        errors = (self.score(encoded, weights, bags.offsets) - labels) / len(labels)

        bag_ids = np.repeat(np.arange(len(labels)), np.diff(bags.offsets))
        scores = encoded @ self.output
        d_scores = errors[bag_ids] * weights
        d_logits = d_scores * (scores - np.bincount(bag_ids, weights * scores)[bag_ids])
        content = np.tanh(encoded @ self.content)
        gate = _sigmoid(encoded @ self.gate)
        d_gated = np.outer(d_logits, self.focus)
        d_content = d_gated * gate * (1 - content**2)
        d_gate = d_gated * content * gate * (1 - gate)
        d_encoded = (
            np.outer(d_scores, self.output)
            + d_content @ self.content.T
            + d_gate @ self.gate.T
        )
        d_preactivation = d_encoded * (1 - encoded**2)
        return GatedAttention(
            encoder=bags.features.T @ d_preactivation,
            encoder_bias=d_preactivation.sum(axis=0),
            content=encoded.T @ d_content,
            gate=encoded.T @ d_gate,
            focus=(content * gate).T @ d_logits,
            output=encoded.T @ d_scores,
            output_bias=errors.sum(keepdims=True),
        )


def train(bags: Bags, labels: np.ndarray, seed: int = 0) -> GatedAttention:
    """Fit all parameters jointly with Adam; deterministic for a given seed and bag order."""
    rng = np.random.default_rng(seed)
    network = GatedAttention.untrained(bags.features.shape[1], rng)
    if not len(labels):
        return network
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step in range(1, _STEPS + 1):
        batch_indices = rng.permutation(len(labels))[:_BAGS_PER_STEP]
        grads = network.gradient(bags.take(batch_indices), labels[batch_indices])
        bias_correction = np.sqrt(1 - _MEMORY**step) / (1 - _MOMENTUM**step)
        step_size = _LEARNING_RATE * (1 - step / _STEPS) * bias_correction
        for param, grad, m, v in zip(
            network, grads, first_moments, second_moments, strict=True
        ):
            grad += _WEIGHT_DECAY * param
            m += (1 - _MOMENTUM) * (grad - m)
            v += (1 - _MEMORY) * (grad**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
    return network
