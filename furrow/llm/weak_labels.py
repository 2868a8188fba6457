"""Weak supervision from labeling functions that vote 1, -1 or 0 (abstain), without ground-truth labels."""

import numpy as np

_ASSUMED_ACCURACY, _ASSUMED_VOTES = 0.85, 20
_ACCURACY_RANGE = (0.55, 0.99)


def log_odds(probability: np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))


def logistic(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def estimate_accuracies(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeling function's accuracy by expectation-maximisation (Dawid and Skene, 1979).

    Row i of ``votes`` occurs ``counts[i]`` times, and abstentions are ignored. Assumes balanced classes and
    independent, better-than-chance labeling functions. A weak prior stabilises estimates where coverage is low.
    """
    accuracies = np.full(votes.shape[1], _ASSUMED_ACCURACY)
    for _ in range(1000):
        positive_prob = logistic(votes @ log_odds(accuracies))[:, None]
        expected_correct = counts @ np.select(
            [votes > 0, votes < 0], [positive_prob, 1 - positive_prob]
        )
        estimate = (expected_correct + _ASSUMED_ACCURACY * _ASSUMED_VOTES) / (
            counts @ np.abs(votes) + _ASSUMED_VOTES
        )
        accuracies, previous = np.clip(estimate, *_ACCURACY_RANGE), accuracies
        if np.abs(accuracies - previous).max() < 1e-8:
            break
    return accuracies


def fit_logistic(
    feature_indices: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    num_features: int,
    l2_penalty: float = 2.0,
) -> np.ndarray:
    """Fit a logistic regression on soft ``targets`` and return its ``num_features`` weights.

    Each row of ``feature_indices`` lists an example's active features. Each step minimises an upper bound
    on the loss that is separable by weight, so updates cannot overshoot.
    """
    features_per_row = feature_indices.shape[1]

    def sum_by_feature(values: np.ndarray) -> np.ndarray:
        return np.bincount(
            feature_indices.ravel(), np.repeat(values, features_per_row), num_features
        )

    weights = np.zeros(num_features)
    curvature = sum_by_feature(counts) * features_per_row / 4 + l2_penalty
    for _ in range(200):
        errors = logistic(weights[feature_indices].sum(axis=1)) - targets
        weights -= (sum_by_feature(errors * counts) + l2_penalty * weights) / curvature
    return weights
