"""Robust regression using Huber loss to reduce the influence of outliers."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql.functions import col, when

from slopewise.functions.polynomial import prediction
from slopewise.model import Model
from slopewise.operators.study import Study

# Huber's tuning constant, in error standard deviations: 95% as efficient as least squares on normal errors.
HUBER_TUNING = 1.345
MAX_HUBER_PASSES = 200

# The fit has converged when a step changes the predictions by less than this fraction of delta.
_HUBER_TOLERANCE = 1e-9


@dataclass(frozen=True)
class RobustFit:
    model: Model
    delta: float
    passes: int


@dataclass(frozen=True)
class _HuberState:
    """Huber loss at `weights`, with its negative gradient (`downhill`) and Hessian (`curvature`) in an orthonormal basis."""

    weights: np.ndarray
    loss: float
    downhill: np.ndarray
    curvature: np.ndarray


def _evaluate_huber_loss(
    study: Study, weights: np.ndarray, delta: float, basis: np.ndarray
) -> _HuberState:
    """Compute the loss and its derivatives in one pass, from the factors of rows with residuals below, within and above +/-delta."""
    design = study.design
    residual = col(design.target) - prediction(design.model(weights))
    loss_region = when(residual > delta, 1).when(residual < -delta, -1).otherwise(0)
    loss = 0.0
    neg_gradient = np.zeros(basis.shape[1])
    hessian = np.zeros((basis.shape[1],) * 2)
    for sign, factor in design.summarizer.collect(
        study.holdout.train, loss_region
    ).items():
        inputs = factor.r[:, :-1] @ basis
        errors = factor.r[:, -1] - factor.r[:, :-1] @ weights
        if sign == 0:
            loss += errors @ errors / 2
            neg_gradient += errors @ inputs
            hessian += inputs.T @ inputs
        else:
            clipped_errors = sign * delta * factor.r[:, 0]
            loss += clipped_errors @ errors - factor.n * delta**2 / 2
            neg_gradient += clipped_errors @ inputs
    return _HuberState(weights, loss, neg_gradient, hessian)


def fit_huber(study: Study) -> RobustFit:
    """Minimise Huber loss on the training set, with delta fixed from the RMSE of the ordinary least squares (OLS) fit.

    The loss is piecewise quadratic, so Newton's method needs about four passes where reweighted least
    squares needs twenty. A step that fails to reduce the loss is retried with more damping; at full
    damping the Hessian is that of OLS, which guarantees a descent step.
    """
    design, train = study.design, study.train
    ols_model = study.models[design.degree]
    delta = HUBER_TUNING * train.score(ols_model).rmse
    if delta == 0:
        return RobustFit(ols_model, delta, 0)
    basis = train.orthonormal_basis()
    weights = np.array([ols_model.intercept, *ols_model.coefficients.values()])
    best, damping = None, 1e-6
    for n_passes in range(1, MAX_HUBER_PASSES + 1):
        candidate = _evaluate_huber_loss(study, weights, delta, basis)
        if (
            best is None
            or damping == 1
            or candidate.loss <= best.loss * (1 + _HUBER_TOLERANCE)
        ):
            best, damping = candidate, max(damping / 10, 1e-7)
        else:
            damping = min(1.0, max(damping * 10, 0.01))
        step = np.linalg.solve(
            (1 - damping) * best.curvature + damping * np.eye(basis.shape[1]),
            best.downhill,
        )
        weights = best.weights + basis @ step
        if np.linalg.norm(step) <= _HUBER_TOLERANCE * delta * math.sqrt(train.n):
            return RobustFit(design.model(weights, train.n), delta, n_passes)
    raise ArithmeticError(
        f"The robust fit did not converge in {MAX_HUBER_PASSES} passes."
    )
