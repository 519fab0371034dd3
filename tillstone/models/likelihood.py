"""Maximum likelihood estimation over a DataFrame using Newton's method, with one pass over the data per step."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from tillstone.models.numeric import sum_over_rows

TOLERANCE = 1e-3

# If backtracking from a Newton step larger than this finds no improvement, the fit has stalled before converging.
_STALLED_STEP = 0.1
_DELTA = 1e-3

# A weak normal prior centred on the initial values keeps the estimate finite on small datasets.
_PRIOR_PRECISION = 0.1

LogLikelihood = Callable[[np.ndarray, np.ndarray], float]


class StalledFitError(ArithmeticError):
    """Raised when the likelihood is not finite or stops improving before the estimate converges."""


def _derivatives(
    log_likelihood: LogLikelihood, log_params: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Return the log-likelihood at ``log_params`` with its finite-difference gradient and flattened Hessian."""

    def evaluate(offset: np.ndarray | float) -> float:
        return log_likelihood(np.exp(log_params + offset), rows)

    steps = _DELTA * np.eye(len(log_params))
    value = evaluate(0.0)
    forward_diff = np.array([evaluate(step) for step in steps]) - value
    backward_diff = np.array([evaluate(-step) for step in steps]) - value
    hessian = np.diag(forward_diff + backward_diff)
    for i, j in zip(*np.triu_indices(len(log_params), k=1), strict=True):
        hessian[i, j] = hessian[j, i] = (
            evaluate(steps[i] + steps[j]) - value - forward_diff[i] - forward_diff[j]
        )
    return np.concatenate(
        [
            [value],
            (forward_diff - backward_diff) / (2 * _DELTA),
            hessian.ravel() / _DELTA**2,
        ]
    )


def maximize(
    rows: DataFrame, log_likelihood: LogLikelihood, start: np.ndarray
) -> np.ndarray:
    """Find the positive parameters that maximize ``log_likelihood(parameters, matrix)`` summed over materialized rows.

    There is no iteration limit: the fit runs until it converges or raises :class:`StalledFitError`.
    """
    n_params = len(start)
    prior_mean = log_params = np.log(start)
    step = np.zeros(n_params)
    best_objective = -np.inf
    newton_step_size = np.inf
    while True:
        candidate = log_params + step
        sums = sum_over_rows(
            rows, rows.columns, partial(_derivatives, log_likelihood, candidate)
        )
        objective = (
            sums[0] - _PRIOR_PRECISION / 2 * ((candidate - prior_mean) ** 2).sum()
        )
        if objective > best_objective and np.isfinite(sums).all():
            log_params, best_objective = candidate, objective
            gradient = sums[1 : n_params + 1] - _PRIOR_PRECISION * (
                candidate - prior_mean
            )
            # Taking absolute eigenvalues gives an ascent direction even where the objective is not concave.
            eigvals, eigvecs = np.linalg.eigh(
                sums[n_params + 1 :].reshape(n_params, n_params)
            )
            step = eigvecs @ np.clip(
                eigvecs.T @ gradient / (np.abs(eigvals) + _PRIOR_PRECISION), -1, 1
            )
            newton_step_size = np.abs(step).max()
        else:
            step = step / 2
        if np.abs(step).max() < TOLERANCE:
            if newton_step_size > _STALLED_STEP:
                raise StalledFitError(
                    f"The fit stalled at the parameters {np.exp(log_params)}"
                )
            return np.exp(log_params)
