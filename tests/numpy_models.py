"""NumPy reference implementations of logistic regression on a dense feature matrix."""

import numpy as np


def sigmoid(margins):
    return np.exp(-np.logaddexp(0, -margins))


def logistic_objective(weights, features, labels, l2_penalty):
    margins = features @ weights
    loss = np.mean(np.logaddexp(0, margins) - labels * margins)
    return loss + l2_penalty / 2 * np.sum((weights * features.std(axis=0, ddof=1)) ** 2)


def minimise_logistic_objective(features, labels, l2_penalty):
    """Return the weights that minimise ``logistic_objective``, using Newton's method."""
    has_variance = np.ptp(features, axis=0) > 0
    stddevs = features[:, has_variance].std(axis=0, ddof=1)
    scaled = features[:, has_variance] / stddevs
    solution = np.zeros(has_variance.sum())
    for _ in range(15):
        probs = sigmoid(scaled @ solution)
        gradient = scaled.T @ (probs - labels) / len(labels) + l2_penalty * solution
        hessian = (scaled.T * probs * (1 - probs)) @ scaled / len(
            labels
        ) + l2_penalty * np.eye(len(solution))
        solution -= np.linalg.solve(hessian, gradient)
    weights = np.zeros(features.shape[1])
    weights[has_variance] = solution / stddevs
    return weights


def run_gradient_descent(features, labels, steps):
    weights = np.zeros(features.shape[1])
    for step in range(1, steps + 1):
        weights -= (
            features.T
            @ (sigmoid(features @ weights) - labels)
            / len(labels)
            / np.sqrt(step)
        )
    return weights
