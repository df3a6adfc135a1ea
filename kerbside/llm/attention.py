"""A multiple-instance classifier with gated attention pooling (Ilse, Tomczak and Welling, 2018).

An instance ``x`` is embedded as ``h = tanh(xE + e)``. Its attention weight within its bag is the
softmax of ``(tanh(hV) * sigmoid(hU)) w``, and a logistic unit scores the weighted mean of the
embeddings. All parameters are trained jointly from bag-level labels.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from kerbside.llm.arrays import lengths_to_offsets, row_indices, concat_ranges

_EMBEDDING_SIZE, _ATTENTION_SIZE = 32, 16
_STEPS, _BAGS_PER_STEP = 1000, 128
_LEARNING_RATE, _WEIGHT_PENALTY = 0.01, 1e-4


class ForwardOutput(NamedTuple):
    """Forward pass outputs. The first four fields are per instance and the last two per bag."""

    embedded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    score: np.ndarray


class GatedAttention:
    """A gated attention network. Bags are the rows of a ragged array and must not be empty.

    An unfitted model scores every bag 0.5.
    """

    def __init__(self, num_features: int, seed: int = 0):
        self._random = np.random.default_rng(seed)

        def init_weights(fan_in: int, *output_dims: int) -> np.ndarray:
            return self._random.normal(0, fan_in**-0.5, (fan_in, *output_dims))

        self.weights = {
            "embed": init_weights(num_features, _EMBEDDING_SIZE),
            "embed_bias": np.zeros(_EMBEDDING_SIZE),
            "content": init_weights(_EMBEDDING_SIZE, _ATTENTION_SIZE),
            "gate": init_weights(_EMBEDDING_SIZE, _ATTENTION_SIZE),
            "attend": init_weights(_ATTENTION_SIZE),
            "score": np.zeros(_EMBEDDING_SIZE),
            "score_bias": np.zeros(1),
        }

    def forward(self, instances: np.ndarray, offsets: np.ndarray) -> ForwardOutput:
        """Run the forward pass and return the activations and bag scores."""
        w = self.weights
        bag_ids = row_indices(offsets)
        starts = offsets[:-1]
        embedded = np.tanh(instances @ w["embed"] + w["embed_bias"])
        content = np.tanh(embedded @ w["content"])
        gate = _sigmoid(embedded @ w["gate"])
        logits = (content * gate) @ w["attend"]
        attention = np.exp(logits - np.maximum.reduceat(logits, starts)[bag_ids])
        attention /= np.add.reduceat(attention, starts)[bag_ids]
        pooled = np.add.reduceat(attention[:, None] * embedded, starts)
        score = _sigmoid(pooled @ w["score"] + w["score_bias"])
        return ForwardOutput(embedded, content, gate, attention, pooled, score)

    def gradients(
        self, instances: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the gradient of the mean bag-level cross-entropy with respect to each weight."""
        w, bag_ids = self.weights, row_indices(offsets)
        embedded, content, gate, attention, pooled, score = self.forward(
            instances, offsets
        )
        error = (score - labels) / len(labels)
        weighted_error = error[bag_ids] * attention
        grad_logits = weighted_error * ((embedded - pooled[bag_ids]) @ w["score"])
        grad_product = np.outer(grad_logits, w["attend"])
        grad_content = grad_product * gate * (1 - content**2)
        grad_gate = grad_product * content * gate * (1 - gate)
        grad_embedded = (
            np.outer(weighted_error, w["score"]) + grad_content @ w["content"].T
        )
        grad_preactivation = (grad_embedded + grad_gate @ w["gate"].T) * (
            1 - embedded**2
        )
        return {
            "embed": instances.T @ grad_preactivation,
            "embed_bias": grad_preactivation.sum(axis=0),
            "content": embedded.T @ grad_content,
            "gate": embedded.T @ grad_gate,
            "attend": (content * gate).T @ grad_logits,
            "score": pooled.T @ error,
            "score_bias": error.sum(keepdims=True),
        }

    def fit(
        self, instances: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> None:
        """Train with Adam on random mini-batches of bags, given ``labels`` between 0 and 1."""
        exp_avg = dict.fromkeys(self.weights, 0.0)
        exp_avg_sq = dict.fromkeys(self.weights, 0.0)
        bag_sizes = np.diff(offsets)
        for step in range(1, _STEPS + 1):
            bag_ids = self._random.integers(len(labels), size=_BAGS_PER_STEP)
            batch = instances[
                concat_ranges(offsets[bag_ids], bag_sizes[bag_ids])
            ].astype(np.float64)
            lr = (
                _LEARNING_RATE
                * (1 - step / _STEPS)
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, grad in self.gradients(
                batch, lengths_to_offsets(bag_sizes[bag_ids]), labels[bag_ids]
            ).items():
                grad += _WEIGHT_PENALTY * self.weights[name]
                exp_avg[name] = 0.9 * exp_avg[name] + 0.1 * grad
                exp_avg_sq[name] = 0.999 * exp_avg_sq[name] + 0.001 * grad**2
                self.weights[name] -= (
                    lr * exp_avg[name] / (np.sqrt(exp_avg_sq[name]) + 1e-8)
                )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
