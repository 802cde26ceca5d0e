"""Logistic regression on a bounded sample, with leave-one-out scores for calibration."""

import numpy as np

_MAX_ITERATIONS = 100
_TOLERANCE = 1e-4


def probability(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities with the logistic (sigmoid) function."""
    return (1 + np.tanh(log_odds / 2)) / 2


def log_odds(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the log-odds predicted by a fitted model. The last weight is the intercept."""
    return features @ weights[:-1].astype(features.dtype) + weights[-1]


def fit(
    features: np.ndarray, targets: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit with Newton's method and return the weights and each row's leave-one-out log-odds.

    The latter are approximated by one Newton step from the solution (Rad and Maleki, 2020). The
    ridge ``penalty`` keeps the fit well defined for empty input, one class or separable classes.
    """
    design = np.hstack([features, np.ones((len(features), 1), features.dtype)])

    def compute_loss(weights: np.ndarray) -> float:
        logits = log_odds(features, weights)
        return (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + penalty * weights @ weights / 2

    weights = np.zeros(design.shape[1])
    for _ in range(_MAX_ITERATIONS):
        logits = log_odds(features, weights)
        errors = probability(logits) - targets
        variances = probability(logits) * probability(-logits)
        weighted_design = design * np.sqrt(variances).astype(design.dtype)[:, None]
        hessian = weighted_design.T @ weighted_design + penalty * np.eye(len(weights))
        gradient = errors.astype(design.dtype) @ design + penalty * weights
        step = np.linalg.solve(hessian, gradient)
        current_loss = compute_loss(weights)
        if gradient @ step <= _TOLERANCE * (1 + current_loss):
            inverse_hessian = np.linalg.inv(hessian).astype(design.dtype)
            leverage = np.einsum("ij,ij->i", design @ inverse_hessian, design)
            return weights, logits + errors * leverage / np.maximum(
                1 - variances * leverage, 1e-3
            )
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    raise RuntimeError(f"The logistic fit did not converge in {_MAX_ITERATIONS} steps")
