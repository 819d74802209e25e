"""A small neural network that predicts a token's class from its left and right context."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

# Logits beyond this would overflow single precision.
_MAX_LOGIT = 70


@dataclass(frozen=True)
class WindowNetwork:
    """Embeddings of `reach` tokens to the left and right, one tanh layer, and a softmax over the classes.

    All weights are stored in one flat array, which tasks exchange and average. The output biases are the weights of
    an extra hidden unit fixed at 1.
    """

    inputs: int
    classes: int
    reach: int = 2
    embedding: int = 12
    hidden: int = 32

    def initial_weights(self, class_log_probs: np.ndarray, seed: int) -> np.ndarray:
        """Initialize random weights that predict the given class probabilities regardless of context."""
        weights = np.zeros(sum(map(math.prod, self._shapes())), np.float32)
        embeddings, hidden_weights, _, output_weights = self._layers(weights)
        rng = np.random.default_rng(seed)
        embeddings[:] = rng.normal(0, 0.1, embeddings.shape)
        hidden_weights[:] = rng.normal(
            0, len(hidden_weights) ** -0.5, hidden_weights.shape
        )
        output_weights[:, -1] = class_log_probs
        return weights

    def log_probs(
        self, weights: np.ndarray, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the log-probability of each target class given its row of `contexts`."""
        _, _, exp_logits, normalizers = self._forward(weights, contexts)
        return np.log(
            exp_logits[targets, np.arange(len(targets))], dtype=np.float64
        ) - np.log(normalizers, dtype=np.float64)

    def gradient(
        self, weights: np.ndarray, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the mean negative log-likelihood."""
        _, hidden_weights, _, output_weights = self._layers(weights)
        window, hidden, grad_logits, normalizers = self._forward(weights, contexts)
        # Leave the logit gradients unnormalized: dividing in the narrower hidden layer is cheaper.
        grad_logits[targets, np.arange(len(targets))] -= normalizers
        scale = 1 / (normalizers * len(targets))
        grad_hidden = output_weights[:, :-1].T @ grad_logits
        grad_hidden *= (1 - hidden[:-1] * hidden[:-1]) * scale
        hidden *= scale

        grad_embeddings = np.zeros(self.inputs * self.embedding, weights.dtype)
        flat_indices = (
            np.ascontiguousarray(contexts.T)[:, None, :] * self.embedding
            + np.arange(self.embedding)[:, None]
        )
        np.add.at(
            grad_embeddings,
            flat_indices.ravel(),
            (hidden_weights @ grad_hidden).ravel(),
        )
        grads = (
            grad_embeddings,
            (grad_hidden @ window).T,
            grad_hidden.sum(axis=1),
            grad_logits @ hidden.T,
        )
        return np.concatenate([grad.ravel() for grad in grads])

    def _forward(
        self, weights: np.ndarray, contexts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return embeddings (row per token), activations and exp(logits) (column per token), and softmax normalizers."""
        embeddings, hidden_weights, hidden_bias, output_weights = self._layers(weights)
        window = embeddings.take(contexts, axis=0).reshape(len(contexts), -1)
        hidden = np.ones((self.hidden + 1, len(contexts)), weights.dtype)
        activations = np.matmul(hidden_weights.T, window.T, out=hidden[:-1])
        np.tanh(np.add(activations, hidden_bias, out=activations), out=activations)
        logits = output_weights @ hidden
        if np.abs(output_weights).sum(axis=1).max() > _MAX_LOGIT:
            np.clip(logits, -_MAX_LOGIT, _MAX_LOGIT, out=logits)
        exp_logits = np.exp(logits, out=logits)
        return window, hidden, exp_logits, exp_logits.sum(axis=0)

    def _shapes(self) -> list[tuple[int, int]]:
        window_dim = 2 * self.reach * self.embedding
        return [
            (self.inputs, self.embedding),
            (window_dim, self.hidden),
            (self.hidden, 1),
            (self.classes, self.hidden + 1),
        ]

    def _layers(self, weights: np.ndarray) -> list[np.ndarray]:
        layers, offset = [], 0
        for shape in self._shapes():
            layers.append(weights[offset : offset + math.prod(shape)].reshape(shape))
            offset += math.prod(shape)
        return layers


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates its own copy of the weights."""

    def __init__(self, weights: np.ndarray, learning_rate: float) -> None:
        self.weights = weights.copy()
        self._rate, self._steps = learning_rate, 0
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)

    def step(self, gradient: np.ndarray) -> None:
        self._steps += 1
        # The epsilon keeps the moving averages of zero-gradient weights out of the slow subnormal range.
        gradient = gradient + np.float32(1e-15)
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        step_size = (
            self._rate * math.sqrt(1 - 0.99**self._steps) / (1 - 0.9**self._steps)
        )
        self.weights -= step_size * self._mean / (np.sqrt(self._square) + 1e-6)
