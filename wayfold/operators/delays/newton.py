"""Proximal Newton update for fitting elastic-net models (Lee, Sun and Saunders, 2014).

Spark averages the loss and its derivatives over the examples. This module solves the remaining
subproblem of about a dozen variables per model. The first weight is the unpenalised intercept.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Newton's method converges quadratically, so after a decrease this small the rest is negligible.
_CONVERGENCE_TOLERANCE = 1e-7
_NUMERICAL_TOLERANCE = 1e-11
MAX_SWEEPS = 200


def advance_models(models: pd.DataFrame) -> pd.DataFrame:
    """Evaluate each model's `trial` weights using `loss, gradient, hessian` and propose new ones.

    A model is never marked `done` if its subproblem was not solved within `max_sweeps`.
    """
    states = [_update_model(model) for model in models.itertuples()]
    return pd.DataFrame(states, columns=["weights", "objective", "trial", "done"])


def _update_model(model) -> tuple[np.ndarray, float, np.ndarray, bool]:
    trial = np.array(model.trial)
    l1, l2 = (
        np.r_[0.0, np.full(len(trial) - 1, penalty)] for penalty in (model.l1, model.l2)
    )
    objective = model.loss + l1 @ np.abs(trial) + l2 @ trial**2 / 2
    if objective > model.objective + _NUMERICAL_TOLERANCE:
        return model.weights, model.objective, (trial + model.weights) / 2, False

    hessian = np.zeros((len(trial), len(trial)))
    hessian[np.triu_indices(len(trial))] = model.hessian
    hessian += np.triu(hessian, 1).T + np.diag(l2 + _NUMERICAL_TOLERANCE)
    gradient = model.gradient + l2 * trial
    subproblem = hessian, hessian @ trial - gradient, l1
    proposal = minimise_lasso(*subproblem, trial, model.max_sweeps)
    predicted_decrease = gradient @ (trial - proposal) + l1 @ (
        np.abs(trial) - np.abs(proposal)
    )
    converged = predicted_decrease < _CONVERGENCE_TOLERANCE and _is_optimal(
        *subproblem, proposal
    )
    return proposal if converged else trial, objective, proposal, converged


def minimise_lasso(
    a: np.ndarray,
    b: np.ndarray,
    l1: np.ndarray,
    initial_w: np.ndarray,
    max_sweeps: int = MAX_SWEEPS,
) -> np.ndarray:
    """Return the w that minimises w'Aw / 2 - b'w + l1'|w|.

    Each coordinate descent sweep selects the active set of nonzero weights. These are then solved
    for jointly, since coordinate descent alone converges slowly on highly correlated features.
    """
    w = initial_w.copy()
    for _ in range(max_sweeps):
        previous_w = w.copy()
        for i in range(len(w)):
            partial_residual = b[i] - a[i] @ w + a[i, i] * w[i]
            w[i] = (
                np.sign(partial_residual)
                * max(abs(partial_residual) - l1[i], 0.0)
                / a[i, i]
            )
        if np.abs(w - previous_w).max() < _NUMERICAL_TOLERANCE:
            break
        _solve_nonzero_weights(a, b, l1, w)
    return w


def _is_optimal(a: np.ndarray, b: np.ndarray, l1: np.ndarray, w: np.ndarray) -> bool:
    residual = b - a @ w
    kkt_violation = np.where(
        w == 0, np.abs(residual) - l1, np.abs(residual - l1 * np.sign(w))
    )
    return kkt_violation.max() < _CONVERGENCE_TOLERANCE


def _solve_nonzero_weights(
    a: np.ndarray, b: np.ndarray, l1: np.ndarray, w: np.ndarray
) -> None:
    """Optimise `w` in place with fixed signs. Penalised weights that would flip stop at zero."""
    while (active := np.flatnonzero(w)).size:
        solution = np.linalg.solve(
            a[np.ix_(active, active)], (b - l1 * np.sign(w))[active]
        )
        sign_flips = np.flatnonzero((solution * w[active] < 0) & (l1[active] > 0))
        if not sign_flips.size:
            w[active] = solution
            return
        step_sizes = w[active][sign_flips] / (w[active] - solution)[sign_flips]
        w[active] += step_sizes.min() * (solution - w[active])
        w[active[sign_flips[step_sizes.argmin()]]] = 0.0
