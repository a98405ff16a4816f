"""A sparse rule ensemble (Friedman and Popescu, 2008) that runs as a Spark column expression.

Shallow gradient-boosted trees generate the candidate rules, one per root-to-node path. A logistic regression with a
lasso penalty then fits the rule weights, shrinking most of them to zero.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, expr

from slopewise.functions.columns import literal, quoted

_SHRINKAGE = 0.3
_MIN_LEAF_ROWS = 2
_NEWTON_STEPS = 30
_SWEEPS_PER_STEP = 30
_TOLERANCE = 1e-3


class Condition(NamedTuple):
    column: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{quoted(self.column)} {'>' if self.above else '<='} {literal(self.threshold)}"


Rule = tuple[Condition, ...]
Sample = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class RuleEnsemble:
    """The log-odds of label 1 are `intercept` plus the weight of each rule whose conditions all hold."""

    intercept: float
    weights: Mapping[Rule, float]

    @classmethod
    def fit(
        cls,
        sample: Sample,
        labels: np.ndarray,
        n_trees: int = 40,
        max_depth: int = 3,
        penalty: float = 1e-3,
        seed: int = 42,
    ) -> RuleEnsemble:
        """Fit on finite features and 0/1 labels. If either class is missing, the model predicts the smoothed prior."""
        prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        rules = (
            _generate_candidate_rules(sample, labels, prior, n_trees, max_depth, seed)
            if 0 < labels.sum() < len(labels)
            else []
        )
        if not rules:
            return cls(prior, {})
        intercept, weights = fit_lasso_logistic(
            np.column_stack([_holds(rule, sample) for rule in rules]), labels, penalty
        )
        return cls(
            intercept,
            {rule: float(weight) for rule, weight in zip(rules, weights) if weight},
        )

    def probability(self) -> Column:
        """Return the probability of label 1 as an expression over the feature columns used in training."""
        terms = (
            f"if({' AND '.join(map(str, rule))}, {literal(weight)}, 0D)"
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + exp(-expr(" + ".join([literal(self.intercept), *terms]))))


def fit_lasso_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimize the mean log loss plus `penalty` times the weights' L1 norm.

    `features` is a boolean matrix. Each Newton step is solved by coordinate descent, over the distinct rows only.
    """
    _, unique_idx, inverse_idx = np.unique(
        np.packbits(features, axis=1), axis=0, return_index=True, return_inverse=True
    )
    design = features[unique_idx].astype(np.float32)
    row_freq = np.bincount(inverse_idx) / len(labels)
    positive_freq = np.bincount(inverse_idx, labels) / len(labels)
    intercept = 0.0
    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(intercept + design @ weights)
        curvature = row_freq * np.maximum(probs * (1 - probs), 1e-3)
        residuals = positive_freq - row_freq * probs
        mean = curvature @ design / curvature.sum()
        scaled = (design - mean.astype(np.float32)) * np.sqrt(
            curvature, dtype=np.float32
        )[:, None]
        weight_step = (
            _coordinate_descent(
                scaled.T @ scaled,
                residuals @ design - mean * residuals.sum(),
                weights,
                penalty,
            )
            - weights
        )
        intercept_step = residuals.sum() / curvature.sum() - mean @ weight_step
        intercept = intercept + intercept_step
        weights = weights + weight_step
        if max(abs(intercept_step), np.abs(weight_step).max()) < _TOLERANCE:
            break
    return float(intercept), weights


def _coordinate_descent(
    hessian: np.ndarray, neg_grad: np.ndarray, weights: np.ndarray, penalty: float
) -> np.ndarray:
    weights = weights.copy()
    diagonal = hessian.diagonal().astype(float)
    for _ in range(_SWEEPS_PER_STEP):
        for j in np.flatnonzero(
            ((weights != 0) | (np.abs(neg_grad) > penalty)) & (diagonal > 0)
        ):
            residual_corr = neg_grad[j] + diagonal[j] * weights[j]
            new_weight = (
                np.sign(residual_corr)
                * max(abs(residual_corr) - penalty, 0)
                / diagonal[j]
            )
            neg_grad = neg_grad - hessian[j] * (new_weight - weights[j])
            weights[j] = new_weight
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _holds(rule: Rule, sample: Sample) -> np.ndarray:
    return np.all(
        [(sample[column] > threshold) == above for column, above, threshold in rule],
        axis=0,
    )


def _generate_candidate_rules(
    sample: Sample,
    labels: np.ndarray,
    prior: float,
    n_trees: int,
    max_depth: int,
    seed: int,
) -> list[Rule]:
    """Extract rules from boosted trees, each grown on a random half of the columns.

    Rules that match the same rows are deduplicated, keeping the shortest.
    """
    rng = np.random.default_rng(seed)
    log_odds, rules = np.full(len(labels), prior), {}
    for _ in range(n_trees):
        probs = _sigmoid(log_odds)
        residuals = labels - probs
        columns = {
            str(name): sample[name] for name in rng.permutation(list(sample))[::2]
        }
        for rule, rows, is_leaf in _grow_tree(
            columns, residuals, np.arange(len(labels)), (), max_depth
        ):
            if is_leaf:
                log_odds[rows] += (
                    _SHRINKAGE
                    * residuals[rows].sum()
                    / (probs[rows] @ (1 - probs[rows]) + 1)
                )
            if rule:
                coverage_key = np.packbits(_holds(rule, sample)).tobytes()
                rules[coverage_key] = min(rules.get(coverage_key, rule), rule, key=len)
    return sorted(rules.values(), key=len)


def _grow_tree(
    sample: Sample, residuals: np.ndarray, rows: np.ndarray, path: Rule, max_depth: int
) -> Iterator[tuple[Rule, np.ndarray, bool]]:
    """Grow a regression tree, yielding `(path, row indices, is_leaf)` for each node."""
    split = (
        _find_best_split(sample, residuals, rows)
        if max_depth and len(rows) >= 2 * _MIN_LEAF_ROWS
        else None
    )
    yield path, rows, split is None
    if split:
        column, threshold = split
        for above in (False, True):
            child_rows = rows[(sample[column][rows] > threshold) == above]
            yield from _grow_tree(
                sample,
                residuals,
                child_rows,
                (*path, Condition(column, above, threshold)),
                max_depth - 1,
            )


def _find_best_split(
    sample: Sample, residuals: np.ndarray, rows: np.ndarray
) -> tuple[str, float] | None:
    n_left = np.arange(1, len(rows))
    meets_min_leaf = np.minimum(n_left, len(rows) - n_left) >= _MIN_LEAF_ROWS
    centred = residuals[rows] - residuals[rows].mean()
    best_gain = 1e-12
    best_split = None
    for column, values in sample.items():
        order = np.argsort(values[rows])
        sorted_values = values[rows[order]]
        gains = (
            np.cumsum(centred[order])[:-1] ** 2
            / (n_left * (len(rows) - n_left))
            * (meets_min_leaf & (np.diff(sorted_values) > 0))
        )
        idx = gains.argmax()
        if gains[idx] > best_gain:
            best_gain = gains[idx]
            best_split = (
                column,
                float(sorted_values[idx] + sorted_values[idx + 1]) / 2,
            )
    return best_split
