"""Linear quantile regression (Koenker and Bassett, 1978), with a duality-gap certificate for each fit.

The pinball loss is not differentiable at zero, so it is smoothed over a *width* that shrinks as the fit improves. Each
pass over the data evaluates several Newton step lengths for all quantile levels and returns fixed-size aggregates, so
there is no shuffle and no per-row or per-partition state. The same pass builds a feasible solution of the dual linear
program, whose objective is a lower bound on the loss. The solver stops when the loss is within tolerance of that bound.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import astuple, dataclass, field
from functools import partial
from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, greatest

from slopewise.model import Model
from slopewise.operators.least_squares import Design, Factor
from slopewise.operators.predict import predict_each
from slopewise.operators.study import Study
from slopewise.operators.summaries import Summarizer, iter_slices
from slopewise.sources.tables import local_table

# A fit's mean loss exceeds the minimum by at most RELATIVE_TOLERANCE * minimum + ABSOLUTE_TOLERANCE.
RELATIVE_TOLERANCE = 5e-5
ABSOLUTE_TOLERANCE = 5e-7
MAX_PASSES = 300

_STEP_LENGTHS = np.array([0, 1, 0.5, 0.2, 0.05, 0.01])
# Each pass evaluates every step at the current smoothing width and at that width scaled by this factor.
_WIDTH_SHRINK_FACTOR = 0.25


@dataclass(frozen=True)
class QuantileFit:
    """A fitted model with its mean training loss. `bound` is a lower bound on the loss of any linear model."""

    model: Model
    loss: float
    bound: float
    passes: int


def fit_quantiles(
    df: DataFrame, design: Design, factor: Factor, levels: Sequence[float]
) -> list[QuantileFit]:
    """Fit one model per quantile level between 0 and 1.

    `df` must contain only complete rows, and `factor` must be their factor for `design`.
    """
    ols_model = factor.fit(unit_free=True)
    rmse = factor.score(ols_model).rmse
    basis = factor.orthonormal_basis(unit_free=True) * math.sqrt(factor.n)
    ols_weights = np.array([ols_model.intercept, *ols_model.coefficients.values()])
    states = [_SolverState.near(ols_weights, basis, rmse, level) for level in levels]
    while pending := [state for state in states if not state.is_done]:
        if pending[0].passes == MAX_PASSES:
            raise ArithmeticError(
                f"The quantile fits did not converge in {MAX_PASSES} passes."
            )
        sums = Summarizer(
            design.columns, partial(_evaluate_losses, design, pending), _LossSums
        ).total(df)
        for state, *level_sums in zip(pending, *sums.pack()):
            state.advance(_LossSums(*level_sums), factor.n)
    return [
        QuantileFit(
            design.model(state.best, factor.n), state.loss, state.bound, state.passes
        )
        for state in states
    ]


def quantile_report(study: Study, percentiles: Sequence[int]) -> DataFrame:
    """Report each level's coefficients, mean train and test loss, and fraction of test rows at or below the prediction."""
    holdout, rows = study.holdout, []
    if holdout.n_train:
        levels = [percentile / 100 for percentile in percentiles]
        fits = dict(
            zip(
                percentiles,
                fit_quantiles(holdout.train, study.design, study.train, levels),
            )
        )
        scored = predict_each(
            holdout.test,
            {percentile: fit.model for percentile, fit in fits.items()},
            "level_pct",
        )
        residual = col(study.design.target) - col("prediction")
        level = col("level_pct") / 100
        metric_exprs = avg(greatest(level * residual, (level - 1) * residual)), avg(
            (residual <= 0).cast("int")
        )
        for percentile, *test_metrics in (
            scored.groupBy("level_pct").agg(*metric_exprs).collect()
        ):
            metrics = (
                holdout.n_train,
                holdout.n_test,
                fits[percentile].loss,
                *test_metrics,
            )
            rows += [
                (percentile, *term, *metrics)
                for term in fits[percentile].model.named_coefficients()
            ]
    metrics_schema = "n_train bigint, n_test bigint, loss_train double, loss_test double, coverage_test double"
    return local_table(
        study.spark,
        rows,
        f"level_pct int, term string, coefficient double, {metrics_schema}",
    )


@dataclass(frozen=True)
class _LossSums:
    """Mergeable aggregates from one solver pass.

    `loss` is the exact pinball loss per step length. The smoothed loss (`rounded`), the dual objective of its
    derivatives (`dual`), its negative gradient (`downhill`) and its Hessian (`curvature`) are per step length and width.
    `bound` is the objective value of dual variables that are feasible once divided by `overshoot`.
    """

    overshoot: np.ndarray
    bound: np.ndarray
    loss: np.ndarray
    rounded: np.ndarray
    dual: np.ndarray
    downhill: np.ndarray
    curvature: np.ndarray

    @staticmethod
    def merge(partial_sums: Sequence[_LossSums]) -> _LossSums:
        overshoots, *additive_fields = zip(*(sums.pack() for sums in partial_sums))
        return _LossSums(
            np.max(overshoots, axis=0),
            *(np.sum(values, axis=0) for values in additive_fields),
        )

    def pack(self) -> tuple:
        return astuple(self)

    @staticmethod
    def unpack(packed: tuple) -> _LossSums:
        return _LossSums(*packed)


@dataclass(eq=False)
class _SolverState:
    """Solver state for one level. `newton` is the full Newton step from `weights`, in a basis that whitens the inputs."""

    level: float
    basis: np.ndarray
    weights: np.ndarray
    width: float
    newton: np.ndarray
    damping: float = 1.0
    best: np.ndarray = field(init=False)
    loss: float = math.inf
    bound: float = 0.0
    passes: int = 0

    @staticmethod
    def near(
        ols_weights: np.ndarray, basis: np.ndarray, rmse: float, level: float
    ) -> _SolverState:
        """Warm-start from the least-squares fit, shifting the intercept to quantile `level` assuming normal residuals."""
        weights = np.append(
            ols_weights[0] + NormalDist().inv_cdf(level) * rmse, ols_weights[1:]
        )
        return _SolverState(
            level,
            basis,
            weights,
            max(rmse / 2, ABSOLUTE_TOLERANCE),
            np.zeros(basis.shape[1]),
        )

    @property
    def tolerance(self) -> float:
        return RELATIVE_TOLERANCE * self.bound + ABSOLUTE_TOLERANCE

    @property
    def is_done(self) -> bool:
        return self.loss <= self.bound + self.tolerance

    def measure(self, expanded: np.ndarray) -> tuple:
        """Compute the `_LossSums` fields for a matrix whose rows are the constant, the terms and the target."""
        inputs = self.basis.T @ expanded[:-1]
        asymmetry = self.level - 0.5
        prediction_deltas = self.newton @ inputs
        residuals = (expanded[-1] - self.weights @ expanded[:-1]) - (
            self.damping * _STEP_LENGTHS
        )[:, None] * prediction_deltas
        widths = self.width * np.array([1, _WIDTH_SHRINK_FACTOR])[:, None]
        residuals_3d = residuals[:, None]
        smooth_abs = np.sqrt(residuals_3d * residuals_3d + widths * widths)
        gradients = asymmetry + residuals_3d / (2 * smooth_abs)
        curvatures = (widths / smooth_abs) ** 2 / (2 * smooth_abs)
        # Applying a full linearised Newton step to the gradients makes them orthogonal to every input.
        duals = gradients[0, 0] - curvatures[0, 0] * prediction_deltas
        return (
            max(duals.max() / self.level, duals.min() / (self.level - 1), 1.0),
            duals @ residuals[0],
            (asymmetry * residuals + np.abs(residuals) / 2).sum(axis=-1),
            (asymmetry * residuals_3d + smooth_abs / 2).sum(axis=-1),
            (gradients * residuals_3d).sum(axis=-1),
            gradients @ inputs.T,
            np.array(
                [
                    [(inputs * curvature) @ inputs.T for curvature in by_width]
                    for by_width in curvatures
                ]
            ),
        )

    def advance(self, sums: _LossSums, n: int) -> None:
        """Take the best line-search step, and shrink the width once smoothing error dominates the duality gap."""
        candidates = self.weights + (self.damping * _STEP_LENGTHS)[:, None] * (
            self.basis @ self.newton
        )
        if self.passes:
            self.bound = max(self.bound, float(sums.bound / sums.overshoot / n))
        if sums.loss.min() / n < self.loss:
            self.best, self.loss = candidates[sums.loss.argmin()], float(
                sums.loss.min() / n
            )
        best_index = sums.rounded[:, 0].argmin()
        newton_steps = np.linalg.solve(
            sums.curvature[best_index], sums.downhill[best_index][..., None]
        )[..., 0]
        smoothing_gap = sums.loss[best_index] - sums.dual[best_index, 0]
        shrink = bool(
            smoothing_gap
            > max(
                newton_steps[0] @ sums.downhill[best_index, 0], n * self.tolerance / 2
            )
        )
        self.damping = (
            1.0
            if best_index or shrink or not self.passes
            else self.damping * _STEP_LENGTHS[-1]
        )
        self.weights, self.newton, self.width = (
            candidates[best_index],
            newton_steps[int(shrink)],
            self.width * _WIDTH_SHRINK_FACTOR**shrink,
        )
        self.passes += 1


def _evaluate_losses(
    design: Design, searches: Sequence[_SolverState], block: np.ndarray
) -> _LossSums:
    slice_sums = (
        [state.measure(expanded) for state in searches]
        for expanded in map(design.expand, iter_slices(block))
    )
    return _LossSums.merge(
        [_LossSums(*map(np.array, zip(*by_level))) for by_level in slice_sums]
    )
