"""Regularized logistic regression for the classifiers' size-limited training samples."""

import numpy as np

TOLERANCE = 1e-5
MAX_NEWTON_STEPS = 50
MAX_SWEEPS = 40


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def log_loss(
    logits: np.ndarray, labels: np.ndarray, shares: np.ndarray | float = 1.0
) -> float:
    """Return the total log loss, using ``shares`` as sample weights."""
    return float(np.sum(shares * (np.logaddexp(0, logits) - labels * logits)))


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    lasso: float = 0.0,
    ridge: float = 0.0,
    shares: np.ndarray | float = 1.0,
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimize ``log_loss + lasso * |w| + ridge * w^2 / 2``.

    Newton steps are solved by coordinate descent (Friedman, Hastie and Tibshirani, 2010). A small
    L2 penalty keeps the intercept finite when a class is missing, and zero when there are no rows.
    """
    design_matrix = np.column_stack([np.ones(len(labels), np.float32), features])
    l1_penalties = np.r_[0.0, np.full(features.shape[1], lasso)]
    l2_penalties = np.r_[0.01, np.full(features.shape[1], ridge)]

    def compute_loss(weights: np.ndarray) -> float:
        penalty = l1_penalties @ abs(weights) + l2_penalties @ weights**2 / 2
        return log_loss(design_matrix @ weights, labels, shares) + penalty

    weights = np.zeros(design_matrix.shape[1])
    for _ in range(MAX_NEWTON_STEPS):
        probabilities = sigmoid(design_matrix @ weights)
        variances = np.maximum(
            shares * probabilities * (1 - probabilities), 1e-6
        ).astype(design_matrix.dtype)
        hessian = (design_matrix.T * variances) @ design_matrix + np.diag(
            l2_penalties + 1e-9
        )
        gradient = (
            design_matrix.T @ (shares * (probabilities - labels))
            + l2_penalties * weights
        )
        step = _coordinate_descent(weights, gradient, hessian, l1_penalties) - weights
        prev_loss = compute_loss(weights)
        while compute_loss(weights + step) > prev_loss and abs(step).max() > TOLERANCE:
            step /= 2
        weights = weights + step
        if prev_loss - compute_loss(weights) < TOLERANCE * (1 + prev_loss):
            break
    return float(weights[0]), weights[1:]


def _coordinate_descent(
    initial_weights: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    l1_penalties: np.ndarray,
) -> np.ndarray:
    """Minimize a quadratic objective with an L1 penalty, updating one weight at a time."""
    weights = initial_weights.copy()
    gradient = gradient.copy()
    for _ in range(MAX_SWEEPS):
        prev_weights = weights.copy()
        for j, hessian_row in enumerate(hessian):
            rho = hessian_row[j] * weights[j] - gradient[j]
            new_weight = (
                np.sign(rho) * max(abs(rho) - l1_penalties[j], 0.0) / hessian_row[j]
            )
            if new_weight != weights[j]:
                gradient += (new_weight - weights[j]) * hessian_row
                weights[j] = new_weight
        if abs(weights - prev_weights).max() < TOLERANCE:
            break
    return weights
