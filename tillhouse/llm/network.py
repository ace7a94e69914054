"""A small two-layer neural network for binary classification, calibrated with temperature scaling."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

CALIBRATION_STRIDE = 5
_BATCH = 128
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-3
_DROPOUT = 0.2
_TEMPERATURES = np.geomspace(0.05, 20, 241)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class Network:
    """A feed-forward network with standardised inputs, one ReLU hidden layer and a single output."""

    centre: np.ndarray
    scale: np.ndarray
    parameters: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log odds of label 1."""
        hidden_weights, hidden_bias, weights, bias = self.parameters
        return (
            np.maximum(
                (features - self.centre) / self.scale @ hidden_weights + hidden_bias, 0
            )
            @ weights
            + bias
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1."""
        return sigmoid(self.logits(features) / self.temperature)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss (Guo et al., 2017), or 1 if either class is missing.

    Targets are smoothed following Platt (1999), so a perfectly classified sample cannot drive the temperature to zero.
    """
    num_positive = np.count_nonzero(labels == 1)
    num_negative = np.count_nonzero(labels == 0)
    if not num_positive or not num_negative:
        return 1.0
    targets = np.where(
        labels == 1, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    losses = [
        np.mean(np.logaddexp(0, logits / t) - targets * logits / t)
        for t in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def _train_with_adam(
    inputs: np.ndarray, labels: np.ndarray, hidden: int, updates: int, seed: int
) -> tuple[np.ndarray, ...]:
    """Minimise log loss using Adam, with input dropout and linear learning rate decay."""
    rng = np.random.default_rng(seed)
    num_features = inputs.shape[1]
    parameters = (
        rng.normal(0, num_features**-0.5, (num_features, hidden)),
        np.zeros(hidden),
        np.zeros(hidden),
        np.zeros(1),
    )
    hidden_weights, hidden_bias, weights, bias = parameters
    moments = [np.zeros((2, *param.shape)) for param in parameters]
    for step in range(1, updates + 1 if len(labels) else 0):
        batch_indices = rng.integers(len(labels), size=_BATCH)
        batch = (
            inputs[batch_indices]
            * (rng.random((_BATCH, num_features)) >= _DROPOUT)
            / (1 - _DROPOUT)
        )
        activations = np.maximum(batch @ hidden_weights + hidden_bias, 0)
        output_grad = (
            sigmoid(activations @ weights + bias) - labels[batch_indices]
        ) / _BATCH
        hidden_grad = np.outer(output_grad, weights) * (activations > 0)
        gradients = (
            batch.T @ hidden_grad,
            hidden_grad.sum(axis=0),
            activations.T @ output_grad,
            output_grad.sum(keepdims=True),
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / (updates + 1))
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for param, gradient, (first_moment, second_moment) in zip(
            parameters, gradients, moments
        ):
            gradient = gradient + _WEIGHT_DECAY * param
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return parameters


def fit_network(
    features: np.ndarray, labels: np.ndarray, hidden: int, updates: int, seed: int
) -> Network:
    """Train on a stratified 80% split and calibrate on the rest. With no examples, the network always predicts 0.5."""
    is_holdout = np.zeros(len(labels), bool)
    for label in (0, 1):
        is_holdout[
            np.flatnonzero(labels == label)[
                CALIBRATION_STRIDE - 1 :: CALIBRATION_STRIDE
            ]
        ] = True
    train_features = features[~is_holdout]
    scaling_features = (
        train_features if len(train_features) else np.zeros((1, features.shape[1]))
    )
    mean = scaling_features.mean(axis=0)
    std = scaling_features.std(axis=0)
    scale = std + 0.1 * std.mean() + 1e-6
    network = Network(
        mean,
        scale,
        _train_with_adam(
            (train_features - mean) / scale, labels[~is_holdout], hidden, updates, seed
        ),
    )
    return replace(
        network,
        temperature=fit_temperature(
            network.logits(features[is_holdout]), labels[is_holdout]
        ),
    )
