"""Logistic regression on small count tables aggregated from a corpus by Spark."""

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    prior: np.ndarray,
    l2_penalty: float = 1.0,
) -> np.ndarray:
    """Fit weights to aggregated rows, given each row's sample count (`counts`) and positive rate (`targets`).

    L2 regularisation of strength `l2_penalty` shrinks the weights towards `prior`, the result for empty input.
    Uses Newton's method, halving each step until it no longer increases the loss.
    """

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return counts @ (
            np.logaddexp(0, logits) - targets * logits
        ) + l2_penalty / 2 * np.sum((weights - prior) ** 2)

    weights = prior
    for _ in range(100):
        predicted = sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - targets)) + l2_penalty * (
            weights - prior
        )
        hessian = (
            features.T * (counts * predicted * (1 - predicted))
        ) @ features + l2_penalty * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-8:
            break
    return weights
