"""Weak supervision: train a classifier from the votes of noisy labeling functions, without hand-labeled data.

Both steps only need the corpus count of each combination of votes and features. Spark computes those
counts, and the number of combinations is independent of the data size.
See Ratner et al., "Data Programming: Creating Large Training Sets, Quickly" (2016).
"""

from __future__ import annotations

import numpy as np

# Prior accuracy of a labeling function. The prior's weight is a fixed pseudo-count plus a fraction of the votes
# cast, which stabilises the estimate for a function that rarely overlaps with the others.
PRIOR_RELIABILITY = 0.85
PRIOR_VOTES = 10
PRIOR_SHARE = 0.05

# Labeling functions are assumed better than chance; without this floor, swapping the classes would fit equally well.
MIN_RELIABILITY = 0.6

_TOLERANCE = 1e-9


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def log_odds(probability: np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeling function's accuracy by expectation-maximisation.

    Votes are 1, -1, or 0 to abstain. Abstentions do not count towards accuracy.
    """
    num_votes = counts @ np.abs(votes)
    prior_weight = PRIOR_VOTES + PRIOR_SHARE * num_votes
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    while True:
        positive_prob = _sigmoid(votes @ log_odds(reliabilities))[:, None]
        num_correct = counts @ (
            (votes > 0) * positive_prob + (votes < 0) * (1 - positive_prob)
        )
        updated = np.maximum(
            (num_correct + prior_weight * PRIOR_RELIABILITY)
            / (num_votes + prior_weight),
            MIN_RELIABILITY,
        )
        if np.abs(updated - reliabilities).max() < _TOLERANCE:
            return updated
        reliabilities = updated


def fit_soft_logistic(
    features: np.ndarray, logits: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit logistic regression to soft labels given as ``logits``, L2-regularised towards the ``prior`` weights."""
    labels = _sigmoid(logits)

    def loss(weights: np.ndarray) -> float:
        scores = features @ weights
        return (
            counts @ (np.logaddexp(0, scores) - labels * scores)
            + np.sum((weights - prior) ** 2) / 2
        )

    weights = prior
    while True:
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - labels)) + weights - prior
        step = np.linalg.solve(
            (features.T * (counts * probs * (1 - probs))) @ features
            + np.eye(len(prior)),
            gradient,
        )
        while loss(weights - step) >= loss(weights):
            step = step / 2
            if np.abs(step).max() < _TOLERANCE:
                return weights
        weights = weights - step
