"""A small gated attention network for multiple-instance classification (Ilse, Tomczak and Welling, 2018).

Each instance is encoded independently. A tanh branch and a sigmoid gate produce its attention logit, the logits are
normalised by softmax within each bag, and a logistic layer scores the weighted mean of the encodings. Bags are
processed in batches: `bag_sizes` gives the number of consecutive rows of `instances` in each bag (at least one).
"""

from dataclasses import dataclass
from math import prod
from typing import NamedTuple

import numpy as np


class ForwardResult(NamedTuple):
    """Per-bag probabilities of label 1, per-instance attention weights and intermediate activations."""

    chances: np.ndarray
    attention: np.ndarray
    encoded: np.ndarray
    interest: np.ndarray
    gate: np.ndarray
    pooled: np.ndarray


@dataclass(frozen=True)
class GatedAttention:
    """The network architecture. Weights are passed as one flat array, which is easy to average and serialise."""

    inputs: int
    hidden: int = 24
    gates: int = 12

    def initial_weights(self, seed: int) -> np.ndarray:
        """Return random initial weights with a zeroed classifier, so every bag starts at probability 0.5."""
        rng = np.random.default_rng(seed)
        weights = np.zeros(sum(map(prod, self._shapes())))
        for layer in self._layers(weights)[:4]:
            layer[:] = rng.normal(0, 0.5 / np.sqrt(len(layer)), layer.shape)
        return weights

    def shrinkable(self) -> np.ndarray:
        """Return a mask of the weights that may be regularised towards zero.

        Attention layers are excluded: their weights multiply each other, so they would never recover from zero.
        """
        mask = np.ones(sum(map(prod, self._shapes())), bool)
        for layer in self._layers(mask)[1:4]:
            layer[:] = False
        return mask

    def judge(
        self, weights: np.ndarray, instances: np.ndarray, bag_sizes: np.ndarray
    ) -> ForwardResult:
        encoder, tanh_layer, gate_layer, attention_layer, classifier = self._layers(
            weights
        )
        bag_offsets = np.cumsum(bag_sizes) - bag_sizes
        encoded = np.tanh(_affine(instances, encoder))
        tanh_output = np.tanh(_affine(encoded, tanh_layer))
        gate = _sigmoid(_affine(encoded, gate_layer))
        logits = (tanh_output * gate) @ attention_layer
        attention = np.exp(
            logits - np.maximum.reduceat(logits, bag_offsets).repeat(bag_sizes)
        )
        attention /= np.add.reduceat(attention, bag_offsets).repeat(bag_sizes)
        pooled = np.add.reduceat(attention[:, None] * encoded, bag_offsets)
        return ForwardResult(
            _sigmoid(_affine(pooled, classifier)),
            attention,
            encoded,
            tanh_output,
            gate,
            pooled,
        )

    def gradient(
        self,
        weights: np.ndarray,
        instances: np.ndarray,
        bag_sizes: np.ndarray,
        labels: np.ndarray,
    ) -> np.ndarray:
        """Return the gradient of the bags' mean log loss with respect to the weights, by backpropagation."""
        _, tanh_layer, gate_layer, attention_layer, classifier = self._layers(weights)
        probabilities, attention, encoded, tanh_output, gate, pooled = self.judge(
            weights, instances, bag_sizes
        )
        grad_log_odds = (probabilities - labels) / len(labels)
        grad_instance_scores = grad_log_odds.repeat(bag_sizes) * attention
        grad_logits = grad_instance_scores * (
            encoded @ classifier[:-1] - (pooled @ classifier[:-1]).repeat(bag_sizes)
        )
        grad_tanh_output = np.outer(grad_logits, attention_layer) * gate
        grad_tanh_input = grad_tanh_output * (1 - tanh_output**2)
        grad_gate_input = grad_tanh_output * tanh_output * (1 - gate)
        grad_encoded = (
            np.outer(grad_instance_scores, classifier[:-1])
            + grad_tanh_input @ tanh_layer[:-1].T
            + grad_gate_input @ gate_layer[:-1].T
        )
        layer_grads = (
            _affine_gradient(instances, grad_encoded * (1 - encoded**2)),
            _affine_gradient(encoded, grad_tanh_input),
            _affine_gradient(encoded, grad_gate_input),
            grad_logits @ (tanh_output * gate),
            _affine_gradient(pooled, grad_log_odds),
        )
        return np.concatenate([grad.ravel() for grad in layer_grads])

    def _shapes(self) -> list[tuple[int, ...]]:
        branch_shape = (self.hidden + 1, self.gates)
        return [
            (self.inputs + 1, self.hidden),
            branch_shape,
            branch_shape,
            (self.gates,),
            (self.hidden + 1,),
        ]

    def _layers(self, weights: np.ndarray) -> list[np.ndarray]:
        end_offsets = np.cumsum([prod(shape) for shape in self._shapes()])
        return [
            weights[end - prod(shape) : end].reshape(shape)
            for end, shape in zip(end_offsets, self._shapes())
        ]


def _affine(values: np.ndarray, layer: np.ndarray) -> np.ndarray:
    """Apply an affine transform, using the last row of `layer` as the bias."""
    return values @ layer[:-1] + layer[-1]


def _affine_gradient(values: np.ndarray, grad_output: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [values.T @ grad_output, grad_output.sum(axis=0, keepdims=True)]
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
